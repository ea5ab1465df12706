"""Tests for feature cleaning, derivation, encoding and scaling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.columns import HISTORY_COLUMNS, MODEL_FEATURES, NUMERIC_FEATURES
from riskloom.functions.intervals import cut
from riskloom.operators import features
from riskloom.operators.scaling import Scaler
from riskloom.sources.tables import read_input
from riskloom.validation import SchemaError

HISTORY_SCHEMA = ", ".join(f"{name} bigint" for name in ("limit_bal", *HISTORY_COLUMNS))


@pytest.mark.parametrize(
    ("limit", "statuses", "bills", "payments", "expected"),
    [
        (10_000, [2, 0, -1, 3, 1, -2], [5000] * 6, [1000] * 6, (0.5, 0.2, 3, 3, 1)),
        (0, [-2] * 6, [100] * 6, [0] * 6, (100.0, 1.0, -2, 0, 0)),
        (20_000, [-1] * 6, [-200] * 6, [500] * 6, (-0.01, 1.0, -1, 0, 0)),
        (50_000, [2] * 6, [200] * 6, [1000] * 6, (0.004, 2.0, 2, 6, 0)),
        (None, [None] * 6, [500] * 6, [None] * 6, (None, None, None, 0, 0)),
        (
            1000,
            [1, *[None] * 5],
            [300, 500, *[None] * 4],
            [-40] * 6,
            (0.4, 0.0, 1, 1, 0),
        ),
        (1000, [0] * 6, [None] * 6, [None] * 6, (None, 1.0, 0, 0, 0)),
    ],
)
def test_behaviour_features_match_hand_computed_values(
    table, limit, statuses, bills, payments, expected
):
    account_df = table([(limit, *statuses, *bills, *payments)], HISTORY_SCHEMA)
    assert tuple(features.add_behaviour_features(account_df).first())[-5:] == expected


def test_add_behaviour_features_is_idempotent(table):
    features_df = features.add_behaviour_features(
        table([(9000, *range(18))], HISTORY_SCHEMA)
    )
    assert (
        features.add_behaviour_features(features_df).first().asDict()
        == features_df.first().asDict()
    )


def test_undocumented_codes_map_to_other_and_unknown_codes_to_null(table):
    codes_df = table(
        [(1, 5, 0), (2, 1, 2), (0, 7, 9), (None,) * 3],
        "sex int, education int, marriage int",
    )
    labelled_df = features.label_categories(codes_df)
    assert labelled_df.collect() == [
        ("male", "other", "other"),
        ("female", "graduate", "single"),
        (None, None, None),
        (None, None, None),
    ]
    decoded = (
        features.decode_one_hot(features.one_hot_encode(labelled_df))
        .select(codes_df.columns)
        .collect()
    )
    assert decoded[:2] == labelled_df.take(2)
    assert set(decoded[2:]) == {("female", "other", "other")}


def test_collect_category_levels_drops_first_in_code_point_order(table):
    df = table([("b",), ("a",), ("Z",), (None,), ("b",)], "grade string")
    levels = features.collect_category_levels(df, ["grade"])
    assert levels == {"grade": ["a", "b"]}
    assert features.one_hot_encode(df, levels).collect() == [
        (0, 1),
        (1, 0),
        (0, 0),
        (0, 0),
        (0, 1),
    ]


def test_model_view_has_the_33_features_in_order(spark, small_book):
    view_df = features.model_view(read_input(spark, small_book, "accounts"))
    assert [name for name in view_df.columns if name not in ("id", "label")] == list(
        MODEL_FEATURES
    )
    assert (len(NUMERIC_FEATURES), len(MODEL_FEATURES)) == (27, 33)
    assert features.get_numeric_columns(MODEL_FEATURES) == list(NUMERIC_FEATURES)


def test_accounts_split_into_labelled_and_unlabelled(table):
    accounts_df = table([(0,), (1,), (2,), (None,)], "label int")
    assert features.labelled(accounts_df).collect() == [(0,), (1,)]
    assert features.labelled(accounts_df, classes=[1]).collect() == [(1,)]
    assert features.unlabelled(accounts_df).collect() == [(2,), (None,)]


@pytest.mark.parametrize("right", [False, True])
def test_cut_matches_pandas(table, right):
    values = [None, *np.arange(-4, 10.5, 0.5).tolist()]
    edges = [-3, -1, 0, 1.5, 9]
    bins = (
        table([(v,) for v in values], "x double")
        .select(cut("x", edges, right))
        .collect()
    )
    expected = pd.cut(pd.Series(values, dtype=float), edges, right=right).cat.codes
    assert [
        -1 if bin_idx is None else bin_idx for (bin_idx,) in bins
    ] == expected.tolist()


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark, table):
    rows = [(x, 0.1, None) for x in (1.0, 2.0, 6.0, None, float("nan"))]
    train_df = table(rows, "x double, same double, absent double").repartition(3)
    scaler = Scaler.fit(train_df, train_df.columns)
    assert Scaler.from_table(scaler.to_table(spark)) == scaler
    scaled = scaler.transform(
        table([(6.0, 1.1, 5.0), (None, 0.1, None)], train_df.schema)
    ).collect()
    assert scaled[0] == pytest.approx((3 / np.std([1, 2, 6]), 1.0, None))
    assert scaled[1] == (None, 0.0, None)


def test_scaler_rejects_string_columns(spark):
    with pytest.raises(SchemaError, match="must be numeric: name"):
        Scaler.fit(spark.range(1).withColumn("name", F.lit("a")), ["id", "name"])
