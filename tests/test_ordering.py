"""Test that row numbers, running totals, lead values and lookups do not depend on partitioning."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from riskloom.operators import lookups
from riskloom.operators.latest import get_latest_records
from riskloom.operators.lookups import LookupTable, collect_parameter_rows, salted_join
from riskloom.operators.ordering import sort_by_score, sort_groups
from tests.comparing import assert_tables_equal

pytestmark = pytest.mark.usefixtures("many_ranges")

SCHEMA = "team string, position int, amount bigint, note int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed data in which one group has most of the rows and two have a single row."""
    rng = random.Random(1)
    teams = ["a", *["hot"] * 400, *["m"] * 30, "z"]
    positions = rng.sample(range(10_000), len(teams))
    return [
        (t, p, rng.randrange(-5, 9), rng.choice([None, p]))
        for t, p in zip(teams, positions)
    ]


def group_rows_descending(rows):
    ordered = sorted(rows, key=lambda row: (row[0], -row[1]))
    return [list(group) for _, group in groupby(ordered, key=lambda row: row[0])]


def test_row_numbers_are_consecutive_within_each_group(table, rows):
    numbered = sort_groups(
        table(rows, SCHEMA), ["team"], [F.desc("position")]
    ).numbered()
    expected = {
        (*row, i, len(group))
        for group in group_rows_descending(rows)
        for i, row in enumerate(group)
    }
    assert set(numbered.collect()) == expected


def test_filtered_rows_are_numbered_without_gaps(table, rows):
    ordered = sort_groups(table(rows, SCHEMA), ["team"], [F.desc("position")])
    groups = group_rows_descending([row for row in rows if row[2] > 3])
    expected = {
        (*row, i, len(group)) for group in groups for i, row in enumerate(group)
    }
    assert set(ordered.where(F.col("amount") > 3).numbered().collect()) == expected


@pytest.mark.parametrize("cyclic", [False, True])
def test_running_totals_and_lead_values_span_range_partitions(table, rows, cyclic):
    ordered = sort_groups(table(rows, SCHEMA), ["team"], [F.desc("position")])
    expected = set()
    for group in group_rows_descending(rows):
        sums = list(accumulate(row[2] for row in group))
        leads = [*(row[3] for row in group[1:]), group[0][3] if cyclic else None]
        expected |= {
            (*row, total, sums[-1], lead)
            for row, total, lead in zip(group, sums, leads)
        }
    assert set(ordered.scan(["amount"], ["note"], cyclic).rows().collect()) == expected


@pytest.mark.parametrize("share_before", ["(9999 - position) / 10000", "0D"])
def test_range_estimate_accuracy_does_not_affect_results(table, rows, share_before):
    sampled, estimated = (
        sort_groups(table(rows, SCHEMA), ["team"], [F.desc("position")], rank_estimate)
        .scan(["amount"], ["note"])
        .numbered()
        for rank_estimate in (None, F.expr(share_before))
    )
    assert_tables_equal(estimated, sampled)


def test_skewed_group_is_split_across_partitions(table, rows):
    totals_df = (
        sort_groups(table(rows, SCHEMA), ["team"], ["position"]).scan(["amount"]).rows()
    )
    partition_counts = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count("cum_amount")
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert max(sizes) < len(rows) / 4


def test_deduplication_keeps_entire_latest_record_including_nulls(table):
    versions = [
        (1, 5, 1, "old"),
        (1, 9, 2, "tied"),
        (1, 9, 3, None),
        (1, 9, 3, None),
        (2, 1, 4, "b"),
    ]
    latest_df = get_latest_records(
        table(versions, "id int, at int, no int, text string"), ["id"], ["at", "no"]
    )
    assert sorted(latest_df.collect()) == [(1, 9, 3, None), (2, 1, 4, "b")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_matches_plain_join(
    monkeypatch, table, rows, how
):
    monkeypatch.setattr(lookups, "MAX_SMALL_ROWS", 2)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 10)
    fact_df = table(rows, SCHEMA)
    dim_df = table(
        [("hot", 1), ("hot", 2), ("a", 3), ("absent", 4)], "team string, figure int"
    )
    lookup = LookupTable(dim_df, ["team"])
    assert lookup.rows is None
    assert_tables_equal(lookup.attach(fact_df, how), fact_df.join(dim_df, "team", how))


def test_salted_join_splits_hot_key_across_partitions(monkeypatch, table, rows):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 10)
    dim_df = table([("hot", 1)], "team string, figure int").hint("merge")
    joined = salted_join(table(rows, SCHEMA), dim_df, ["team"], "left")
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(rows) and max(sizes) < len(rows) / 3


def test_running_totals_by_score_span_fixed_range_partitions(table):
    scores = [float("nan"), *(n / 7 for n in range(300, -300, -1)), None]
    df = table(
        [("a", score, 1) for score in scores], "team string, score double, n int"
    )
    totals_df = (
        sort_by_score(df.repartition(7), ["team"], "score").scan(totals=["n"]).rows()
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert {row.cum_n: str(row.score) for row in actual} == dict(
        enumerate(map(str, scores), 1)
    )
    assert len({row.task for row in actual}) == 7


def test_collect_parameter_rows_enforces_row_limit(monkeypatch, spark):
    monkeypatch.setattr(lookups, "MAX_SMALL_ROWS", 5)
    assert len(collect_parameter_rows(spark.range(5), "bins")) == 5
    with pytest.raises(ValueError, match="More than 5 bins"):
        collect_parameter_rows(spark.range(6), "bins")
