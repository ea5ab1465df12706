"""Tests for cyclic permutation of feature values across accounts and the shuffles it requires."""

import re
from collections import Counter
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from riskloom.operators.permutation import BASELINE_IDX, build_permuted_copies
from tests.comparing import physical_plan

SCHEMA = "id bigint, label int, inputs array<double>"
REPEATS, SEED = 3, 42


def accounts(ids) -> list[tuple]:
    return [(key, key % 2, [float(key), key / 7]) for key in ids]


def build_expected_copies(rows: list[tuple]) -> Counter:
    copies = Counter(
        (key, label, 1, BASELINE_IDX, *inputs) for key, label, inputs in rows
    )
    for repeat in range(1, REPEATS + 1):
        shuffled = sorted(
            rows, key=lambda row, repeat=repeat: compute_shuffle_hash(repeat, row[0])
        )
        for (key, label, original), (_, _, permuted) in zip(
            shuffled, shuffled[1:] + shuffled[:1]
        ):
            copies[key, label, repeat, 0, permuted[0], original[1]] += 1
            copies[key, label, repeat, 1, original[0], permuted[1]] += 1
    return copies


def compute_shuffle_hash(repeat: int, key: int | None) -> str:
    text = ":".join(str(part) for part in (SEED, repeat, key) if part is not None)
    return md5(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="empty"),
        pytest.param(accounts([5]), id="one account"),
        pytest.param(accounts([1, 2]), id="empty ranges"),
        pytest.param(accounts([-3, 2**62, *range(300)]), id="many accounts"),
        pytest.param(accounts([*range(40), *range(10), *[7] * 30]), id="repeated ids"),
        pytest.param([*accounts(range(20)), (None, 1, [None, 0.5])], id="nulls"),
    ],
)
def test_permuted_feature_comes_from_next_account_in_hash_order(table, rows):
    copies = build_permuted_copies(table(rows, SCHEMA), 2, REPEATS, SEED).collect()
    assert Counter(
        (*copy[:4], *copy.inputs) for copy in copies
    ) == build_expected_copies(rows)


def test_permutation_shuffles_once_without_hash_column(table, monkeypatch):
    accounts_df = table(accounts(range(50)), SCHEMA)
    plans = []
    checkpoint = type(accounts_df).checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df, "formatted"))
        return checkpoint(df)

    monkeypatch.setattr(type(accounts_df), "checkpoint", checkpoint_spy)
    final_plan = physical_plan(
        build_permuted_copies(accounts_df, 2, REPEATS, SEED), "formatted"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join([*plans, final_plan])
    )
    assert [set(re.findall(r"(\w+)#", columns)) for columns in exchanges] == [
        {"id", "label", "inputs", "repeat", "_range"}
    ]


def test_small_input_is_repartitioned_before_rows_are_exploded(table):
    copies = build_permuted_copies(
        table(accounts(range(400)), SCHEMA).coalesce(1), 2, 1, SEED
    )
    sizes = [
        size for _, size in copies.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 4
