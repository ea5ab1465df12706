"""Tests that approximate jobs match exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from riskloom.columns import NUMERIC_FEATURES, WOE_CANDIDATES
from riskloom.operators.discrimination import ranking_metrics, approx_ranking_metrics
from riskloom.plans import evaluation, evidence, monitoring, profiling
from riskloom.plans.evaluation_sql import MODEL_COMPARISON
from riskloom.plans.inputs_sql import BOOK
from riskloom.plans.monitoring_sql import EXACT_SCORING_COVERAGE
from tests.comparing import run_sql


@pytest.fixture(params=["sample_book", "awkward_book", "empty_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate: float, values: pd.Series, quantile: float) -> bool:
    n_values = len(values)
    return (
        (values == estimate).any()
        and (values < estimate).sum() <= (quantile + 0.001) * n_values + 1
        and (values <= estimate).sum() >= (quantile - 0.001) * n_values - 1
    )


def test_approx_feature_profile_is_within_tolerance(spark, book):
    accounts = run_sql(book, f"WITH {BOOK} SELECT * FROM book").to_pandas()
    profile = {
        row.feature: row
        for row in profiling.approx_feature_profile(spark, book).collect()
    }
    assert set(profile) == set(NUMERIC_FEATURES)
    for name, row in profile.items():
        values = accounts[name].dropna()
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.empty:
            assert (row.min_value, row.max_value, row.p50) == (None, None, None)
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for percentile in (1, 25, 50, 75, 99):
            assert is_near_quantile(row[f"p{percentile:02d}"], values, percentile / 100)


def test_approx_woe_bins_have_edges_within_tolerance_and_exact_counts(spark, book):
    accounts = run_sql(book, f"WITH {BOOK} SELECT * FROM labelled").to_pandas()
    actual = evidence.approx_woe_table(spark, book).toPandas().sort_values("bin_idx")
    assert set(actual["feature"]) == {
        name for name in WOE_CANDIDATES if accounts[name].nunique() > 1
    }
    for name, bins in actual.groupby("feature"):
        values = accounts[name].dropna()
        edges = [bins["lower_edge"].iloc[0], *bins["upper_edge"]]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        for quantile in (0.2, 0.4, 0.6, 0.8):
            assert any(is_near_quantile(edge, values, quantile) for edge in edges)
        binned = pd.cut(accounts[name], edges, include_lowest=True)
        counts = accounts.groupby(binned, observed=False)["label"].agg(["size", "sum"])
        assert (
            bins[["n_samples", "n_bad"]].to_numpy().tolist()
            == counts.to_numpy().tolist()
        )
        bad = counts["sum"].clip(lower=0.5) / accounts["label"].sum()
        good = (counts["size"] - counts["sum"]).clip(lower=0.5) / (
            1 - accounts["label"]
        ).sum()
        assert bins["woe"].tolist() == pytest.approx(np.log(bad / good).tolist())


def test_approx_auc_and_ks_are_within_tolerance_for_logged_models(spark, book):
    exact = {
        row["model_name"]: row for row in run_sql(book, MODEL_COMPARISON).to_pylist()
    }
    actual = evaluation.approx_auc_ks(spark, book).collect()
    assert {row.model_name for row in actual} == set(exact)
    for row in actual:
        expected = [exact[row.model_name][name] for name in ("n_accounts", "auc", "ks")]
        assert [row.n_accounts, row.approx_auc, row.approx_ks] == pytest.approx(
            expected, abs=0.001
        )


def test_approx_auc_and_ks_are_within_tolerance_across_score_distributions(spark):
    accounts = spark.range(0, 120_000, numPartitions=6).selectExpr(
        "pmod(hash(id), 1000000) / 1e6 AS risk",
        "pmod(hash(id, 1), 1000000) / 1e6 AS luck",
    )
    scored = accounts.selectExpr("""stack(4,
               'crowded', 0.3 + risk / 1e9, int(luck < risk),
               'tied', if(risk < 0.6, 0.5D, round(risk, 1)), int(luck < risk),
               'steep', pow(risk, 60), int(luck < risk),
               'rare', risk, int(luck < risk / 5000)) AS (model_name, prob, label)""")
    exact = {row.model_name: row for row in ranking_metrics(scored).collect()}
    for row in approx_ranking_metrics(scored).collect():
        assert row[1:] == pytest.approx(exact[row.model_name][1:5], abs=0.001)


def test_approx_scoring_coverage_is_within_tolerance(spark, book):
    exact = sorted(
        tuple(row.values()) for row in run_sql(book, EXACT_SCORING_COVERAGE).to_pylist()
    )
    actual = sorted(monitoring.approx_scoring_coverage(spark, book).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(actual, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
