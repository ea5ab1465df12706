"""Tests for train/test splitting, fold assignment and sampling."""

from hashlib import md5

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import sampling
from riskloom.operators.sampling import (
    SplitBoundaries,
    assign_folds,
    draw_sample,
    compute_holdout_sizes,
    split_accounts,
)
from riskloom.session import checkpoint
from tests.comparing import assert_tables_equal

LABELS = {account_id: int(account_id % 4 == 0) for account_id in range(-50, 951)}


@pytest.fixture
def accounts(table):
    return table([*LABELS.items(), (2000, None), (2001, 2)], "id bigint, label int")


def sort_ids_by_hash(label: int, seed: int = 42) -> list[int]:
    ids = [account_id for account_id in LABELS if LABELS[account_id] == label]
    return sorted(
        ids, key=lambda account_id: md5(f"{seed}:{account_id}".encode()).hexdigest()
    )


@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_holdout_is_exact_and_proportional(n_good, n_bad):
    sizes = compute_holdout_sizes(n_good, n_bad)
    total = n_good + n_bad
    assert sum(sizes.values()) == (3 * total + 9) // 10
    assert 0 <= sizes[0] <= n_good and 0 <= sizes[1] <= n_bad
    assert 2 * abs(sizes[0] * total - sum(sizes.values()) * n_good) <= total


@pytest.mark.parametrize("narrow", [False, True], ids=["one pass", "several passes"])
def test_holdout_contains_lowest_hashes_per_class(monkeypatch, accounts, narrow):
    if narrow:
        monkeypatch.setattr(sampling, "DIGITS_PER_PASS", 1)
        monkeypatch.setattr(sampling, "BUCKETS_PER_PASS", 1)
    split = dict(
        split_accounts(accounts.repartition(5), seed=7).select("id", "split").collect()
    )
    sizes = compute_holdout_sizes(751, 250)
    expected = {
        i for label in (0, 1) for i in sort_ids_by_hash(label, seed=7)[: sizes[label]]
    }
    assert set(split) == set(LABELS)
    assert {
        account_id for account_id in split if split[account_id] == "test"
    } == expected


@pytest.mark.parametrize("narrow", [False, True], ids=["one pass", "several passes"])
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 1)],
        [*LABELS.items(), *[*LABELS.items()][:600], (None, 1), (3, 1), (2000, None)],
    ],
    ids=["empty", "one account", "repeated and missing ids"],
)
def test_precomputed_hash_prefix_split_matches_full_hash_split(
    monkeypatch, table, rows, narrow
):
    if narrow:
        monkeypatch.setattr(sampling, "DIGITS_PER_PASS", 1)
        monkeypatch.setattr(sampling, "BUCKETS_PER_PASS", 2)
    df = table(rows, "id bigint, label int")
    prefix_df = checkpoint(df.withColumn("digits", sampling.hash_prefix(7)))
    boundaries = SplitBoundaries.find(prefix_df, seed=7, prefix="digits")
    assert boundaries == SplitBoundaries.find(df, seed=7)
    assert_tables_equal(
        prefix_df.select(
            "id", "label", boundaries.column(prefix_df, "digits").alias("split")
        ),
        df.withColumn("split", boundaries.column(df)),
    )


def test_single_account_is_assigned_to_test_split(table):
    assert split_accounts(table([(1, 1)], "id bigint, label int")).collect() == [
        (1, 1, "test")
    ]


def test_split_rejects_heavily_duplicated_id(spark):
    duplicates = spark.range(5000).select(F.lit(1).alias("id"), F.lit(0).alias("label"))
    with pytest.raises(ValueError, match="ids are unique"):
        split_accounts(duplicates)


@pytest.mark.usefixtures("many_ranges")
def test_folds_are_assigned_round_robin_per_class(accounts):
    expected = {
        i: rank % 5
        for label in (0, 1)
        for rank, i in enumerate(sort_ids_by_hash(label))
    }
    assert dict(assign_folds(accounts, 5).select("id", "fold_no").collect()) == expected


def test_smaller_sample_is_prefix_of_larger_sample(accounts):
    small_sample = draw_sample(accounts, 10).orderBy("draw_no").collect()
    full_sample = (
        draw_sample(accounts.repartition(7), 5000).orderBy("draw_no").collect()
    )
    assert small_sample == full_sample[:10]
    assert [row.draw_no for row in full_sample] == list(range(1, len(LABELS) + 3))
