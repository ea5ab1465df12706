"""Distributed connected components, with no limit on edge count or component size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import checkpoint_and_release_shuffle, with_salt
from riskloom.llm.workers import Batches, map_batches

LINK_SCHEMA = "node bigint, parent bigint"

LINKS_IN_MEMORY = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component_id``, the smallest id in its component.

    ``links`` is an undirected edge list with non-null ``node`` and ``parent`` ids. Based on the
    small-star and large-star algorithm of Kiveris et al. (2014), each iteration has two steps:
    tasks contract their local edges into stars, and then every node is reassigned to its parent's
    smallest parent. Each iteration at least halves the length of a chain.
    """
    while True:
        pointers = with_salt(_contract_partitions(links), "node")
        unconverged = checkpoint_and_release_shuffle(_find_unconverged_nodes(pointers))
        if unconverged.isEmpty():
            return pointers.groupBy("node").agg(F.min("parent").alias("component_id"))
        joined = pointers.join(unconverged, ["parent", "salt"], "left")
        links = joined.select("node", F.coalesce("lowest", "parent").alias("parent"))
        # Also link a node's parents to each other, since its edges may not fit in memory at once.
        links = links.union(unconverged.select("highest", "lowest").distinct())


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges ``left[i]``-``right[i]`` and their min reachable ids."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Build a minimal equivalent edge list linking each node to its component's smallest id."""
    nodes, roots = local_connected_components(left, right)
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract_partitions(links: DataFrame) -> DataFrame:
    oriented = links.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    by_node = oriented.repartition("node").sortWithinPartitions("node", "parent")
    return checkpoint_and_release_shuffle(
        map_batches(by_node, _contract_batches, LINK_SCHEMA, limit=LINKS_IN_MEMORY)
    )


def _contract_batches(batches: Batches, limit: int) -> Batches:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.Table.from_batches(buffer)
        return build_star_links(links["node"].to_numpy(), links["parent"].to_numpy())

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def _find_unconverged_nodes(pointers: DataFrame) -> DataFrame:
    """Find nodes with multiple parents, or with both a parent and children, one row per salt."""
    endpoints = pointers.select(
        F.explode(F.array("node", "parent")).alias("id"), "parent", "salt"
    )
    per_salt = endpoints.groupBy("id", "salt").agg(
        F.min("parent").alias("lowest"), F.max("parent").alias("highest")
    )
    id_window = Window.partitionBy("id")
    return per_salt.select(
        F.col("id").alias("parent"),
        "salt",
        F.min("lowest").over(id_window).alias("lowest"),
        F.max("highest").over(id_window).alias("highest"),
    ).where("lowest < highest")
