"""Tests for the custom estimators used in ``pyspark.ml`` pipelines."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom.models.estimators import (
    IndicatorEncoder,
    ScorecardClassifier,
    Standardizer,
    WoeEncoder,
)
from tests.comparing import assert_tables_equal, fit_reference_logistic


@pytest.fixture
def loans(table):
    regions = ["east", "it's west", "north", None]
    rows = [
        (i, float(i % 37), regions[i % 4], float(i % 37 + i % 11 > 30))
        for i in range(200)
    ]
    return table(rows, "id bigint, debt double, region string, defaulted double")


def test_fitted_pipeline_round_trips_with_native_mllib_persistence(loans, tmp_path):
    pipeline = Pipeline(
        stages=[
            WoeEncoder(inputCols=["debt"], labelCol="defaulted", numBins=4),
            ScorecardClassifier(
                inputCols=["debt"], labelCol="defaulted", numBins=4, lossWeight=0.5
            ),
            IndicatorEncoder(inputCols=["region"]),
            Standardizer(inputCols=["debt"]),
        ]
    )
    model = pipeline.fit(loans)
    model.save(str(tmp_path / "model"))
    assert_tables_equal(
        PipelineModel.load(str(tmp_path / "model")).transform(loans),
        model.transform(loans),
    )

    result = model.transform(loans).toPandas()
    assert (result["debt"].mean(), np.std(result["debt"])) == pytest.approx((0, 1))
    assert result.filter(like="region").sum().to_dict() == {
        "region_it's west": 50,
        "region_north": 50,
    }
    assert result["debt_WOE"].nunique() in (3, 4)
    coefs, _ = fit_reference_logistic(
        result[["debt_WOE"]].to_numpy(), result["defaulted"].to_numpy(), c=0.5
    )
    expected_log_odds = coefs[0] + coefs[1] * result["debt_WOE"].to_numpy()
    assert result["log_odds"].tolist() == pytest.approx(expected_log_odds, abs=1e-3)


def test_save_and_load_preserves_estimator_params(spark, tmp_path):
    WoeEncoder(inputCols=["debt"], minIv=0.1).save(str(tmp_path / "encoder"))
    loaded = WoeEncoder.load(str(tmp_path / "encoder"))
    params = [loaded.getOrDefault(name) for name in ("inputCols", "minIv", "numBins")]
    assert params == [["debt"], 0.1, 5]
