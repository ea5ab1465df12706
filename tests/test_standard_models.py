"""Tests for models trained once with default settings and evaluated on held-out accounts."""

import math

import numpy as np
import pytest
from riskloom.plans import stages
from riskloom.plans.inputs_sql import SPLIT
from riskloom.plans.stages_sql import ENGINEER_WOE_FEATURES
from riskloom.workflow.runner import Workflow
from tests.comparing import fit_reference_logistic, pair_auc, run_sql


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("standard"))


@pytest.fixture(scope="module")
def run(spark, sample_book, one_class_book, out_dir, tmp_path_factory):
    """Return a job runner that also checks single-class input gives the same schema and no rows."""
    one_class_dir = str(tmp_path_factory.mktemp("untrainable"))

    def run_job(job):
        df = job(spark, sample_book, out_dir)
        empty_df = job(spark, one_class_book, one_class_dir)
        assert empty_df.dtypes == df.dtypes and empty_df.isEmpty()
        return df.toPandas()

    return run_job


@pytest.fixture(scope="module")
def scores(run):
    return run(stages.credit_risk_full_run).set_index("id").sort_index()


@pytest.fixture(scope="module")
def flow(spark, out_dir, scores):
    """Return a workflow that reads the saved outputs, without access to the source data."""
    return Workflow(spark, None, out_dir)


@pytest.fixture(scope="module")
def accounts(sample_book):
    split = run_sql(sample_book, f"WITH {SPLIT} SELECT * FROM split_book")
    return split.to_pandas().set_index("id").sort_index()


def test_gbdt_outperforms_delay_count_baseline_and_is_calibrated(scores, accounts):
    test = accounts.query("split == 'test'")
    assert scores["label"].equals(test["label"])
    assert pair_auc(test.label, scores.gbdt_prob) > pair_auc(
        test.label, test.delay_count
    )
    assert scores.gbdt_prob.mean() == pytest.approx(test.label.mean(), abs=0.03)
    assert (scores.gbdt_prediction == (scores.gbdt_prob > 0.5)).all()


def test_lr_probabilities_and_scores_match_reference_solver(scores, sample_book):
    woe_long = run_sql(sample_book, ENGINEER_WOE_FEATURES).to_pandas()
    woe_wide = woe_long.pivot(
        index=["split", "id", "label"], columns="feature", values="woe"
    )
    train = woe_wide.loc["train"]
    test = woe_wide.loc["test"].sort_index()
    coefs, _ = fit_reference_logistic(
        train.to_numpy(), train.index.get_level_values("label").to_numpy()
    )
    expected_probs = 1 / (1 + np.exp(-coefs[0] - test.to_numpy() @ coefs[1:]))
    assert scores.lr_prob.tolist() == pytest.approx(expected_probs, abs=0.001)
    points = 600 + 50 / math.log(2) * np.log(
        (1 - scores.lr_prob) / (19 * scores.lr_prob)
    )
    assert scores.score.tolist() == pytest.approx(points.clip(300, 900).tolist())
