"""Test connected components and the checkpointing shared by the corpus operators."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import components
from riskloom.llm.components import (
    LINK_SCHEMA,
    connected_components,
    local_connected_components,
)
from riskloom.llm.frames import checkpoint_and_release_shuffle
from tests.llm import brute


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_components_use_smallest_id_as_root(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots)) == brute.find_connected_components(edges)


def test_chains_and_hubs_are_merged_across_tasks(table, many_ranges, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    shuffled = random.Random(1).sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(100)] + list(zip(shuffled, shuffled[1:]))
    edges += [(9999, n) for n in range(2000, 2300)] + [
        (5000, 5000),
        (-3, 7000),
        (7000, -3),
    ]
    expected = {
        node: root
        for node, root in brute.find_connected_components(edges).items()
        if node != root
    }
    assert dict(connected_components(table(edges, LINK_SCHEMA)).collect()) == expected


def test_checkpoint_is_reliable_and_preserves_spark_conf(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    checkpointed_df = checkpoint_and_release_shuffle(spark.range(100).repartition(3))
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(100))
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
