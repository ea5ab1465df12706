"""Test binning and weight-of-evidence (WoE) encoding against hand-computed values and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.columns import WOE_CANDIDATES
from riskloom.functions.intervals import rounded_bounds
from riskloom.operators.binning import Binning, rank_features
from riskloom.operators.encoding import WoeEncoding, get_candidate_features
from riskloom.operators.pooling import pool_monotonic_bins
from riskloom.plans import evidence, evidence_sql
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def bins_of(table):
    def fit_bins(values, labels=None):
        train_df = table(
            zip(values, labels or [0] * len(values)), "x double, label int"
        )
        return (
            Binning.exact(train_df, ["x"]).table(train_df).orderBy("bin_idx").collect()
        )

    return fit_bins


@pytest.fixture
def encode(table):
    def encode_values(bins, values, **options):
        encoding = WoeEncoding.select(bins, **options)
        encoded_df = encoding.transform(
            table([(value,) for value in values], "x double")
        )
        return [row.x_WOE for row in encoded_df.collect()]

    return encode_values


def test_woe_matches_hand_computed_values(bins_of, encode):
    bins = bins_of(range(1, 11), [0, 0, 0, 0, 0, 1, 0, 1, 1, 1])
    low, middle, high = -0.980829, 0.405465, 1.791759
    assert [row.bin_label for row in bins][::4] == ["(0.999, 2.8]", "(8.2, 10.0]"]
    assert [row.woe for row in bins] == pytest.approx(
        [low, low, middle, middle, high], abs=1e-6
    )
    assert bins[0].iv == pytest.approx(1.222823, abs=1e-6)
    encoded = encode(bins, [1.0, 4.6, 10.0, 0.5, 11.0, None, float("nan")])
    assert encoded == pytest.approx([low, low, high, 0, 0, 0, 0], abs=1e-6)


@pytest.mark.parametrize(
    ("values", "labels"),
    [
        ([0] * 6 + [1, 2, 3, 6], ["(-0.001, 0.4]", "(0.4, 2.2]", "(2.2, 6.0]"]),
        ([0] * 8 + [1] * 2, ["(-0.001, 1.0]"]),
        ([3] * 5, []),
        ([None, None], []),
    ],
)
def test_tied_values_share_a_bin(bins_of, values, labels):
    assert [row.bin_label for row in bins_of(values)] == labels


def test_boundary_values_are_encoded_using_rounded_bounds(bins_of, encode):
    bins = bins_of([i / 3 for i in range(6)], [0, 0, 1, 0, 1, 1])
    assert bins[0].n_samples == 2
    assert encode(bins, [0.0, 1 / 3]) == [bins[0].woe, bins[1].woe]
    assert encode(bins, [-1e-9, 0.0, 1 / 3], exact_edges=True) == [
        0,
        bins[0].woe,
        bins[0].woe,
    ]


def test_bounds_and_counts_match_pandas(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {
            "money": rng.lognormal(9, 2, 203).round(),
            "tiny": rng.normal(0, 1e-4, 203),
            "crowded": 5 + rng.random(203) * 1e-4,
            "tied": rng.choice([0.0, 0.0, 0.0, 1.0, 2.0, 2.5, 3.0, 8.0], 203),
        }
    )
    train_df = spark.createDataFrame(pdf).withColumn("label", F.lit(0))
    bins_pdf = (
        Binning.exact(train_df, list(pdf))
        .table(train_df)
        .toPandas()
        .sort_values("bin_idx")
    )
    for name in pdf:
        expected = pd.qcut(pdf[name], 5, duplicates="drop").value_counts(sort=False)
        actual = bins_pdf[bins_pdf["feature"] == name]
        assert actual["n_samples"].tolist() == expected.tolist()
        assert actual["lower_bound"].tolist() == [
            interval.left for interval in expected.index
        ]
        assert actual["upper_bound"].tolist() == [
            interval.right for interval in expected.index
        ]


def test_edges_round_half_to_even(table):
    edges_df = table([([1.0625, 1.1875, 2.0],)], "edges array<double>")
    assert edges_df.select(rounded_bounds("edges")).first()[0] == [
        1.062 - 0.001,
        1.188,
        2.0,
    ]


@pytest.mark.parametrize("book", ["sample_book", "awkward_book"])
def test_rounded_bounds_match_reference_sql_and_bin_labels(request, spark, book):
    folder = request.getfixturevalue(book)
    bounds_df = evidence.rounded_bin_bounds(spark, folder)
    assert_tables_equal(
        bounds_df.drop("bin_label"), run_sql(folder, evidence_sql.UNLABELLED_BIN_BOUNDS)
    )
    for row in bounds_df.collect():
        assert [float(part) for part in row.bin_label.strip("(]").split(", ")] == list(
            row[2:4]
        )


def test_iv_thresholds_are_exclusive_and_ties_keep_candidate_order(table):
    ivs = [0.02, 0.3, 0.1 + 1e-14, 0.1 + 2e-14, 0.31, 0.0201]
    iv_df = table(
        [(i, 5, iv) for i, iv in enumerate(ivs)],
        "feature_idx int, n_bins int, iv double",
    )
    ranking = rank_features(iv_df, list("abcdefg")).orderBy("iv_rank").collect()
    assert [(row.feature, row.strength, row.is_selected) for row in ranking] == [
        ("e", "strong", True),
        ("b", "medium", True),
        ("c", "medium", True),
        ("d", "medium", True),
        ("f", "weak", True),
        ("a", "none", False),
        ("g", "none", False),
    ]


def test_pooling_compares_rates_exactly_for_large_counts(table):
    n = 10**12
    counts = [
        (n, n // 10),
        (n, n // 5),
        (3 * n, 3 * n // 5),
        (n, n // 5 + 1),
        (n, n // 2),
        (n, n // 4),
    ]
    bins_df = table(
        [
            ("x", i, float(i), i + 1.0, *pair, 2 * n, 6 * n)
            for i, pair in enumerate(counts)
        ],
        "feature string, bin_idx int, lower_edge double, upper_edge double, "
        "n_samples bigint, n_bad bigint, total_bad bigint, total_good bigint",
    )
    pooled = (
        pool_monotonic_bins(bins_df)
        .orderBy("bin_idx")
        .select("lower_edge", "upper_edge")
        .collect()
    )
    assert pooled == [(0, 1), (1, 3), (3, 4), (4, 6)]


def test_missing_candidate_features_are_skipped():
    assert get_candidate_features({"pay_amt_1", "age", "pay_status_1"}) == [
        "age",
        "pay_amt_1",
    ]
    assert len(WOE_CANDIDATES) == 20
