"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table projects
vectors onto a few Gaussian directions and quantises each projection into cells. A bucket is a
combination of cells, so similar vectors are likely to collide. Pairs that collide in any table are
verified with an exact cosine check.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.buckets import (
    PART_ROWS,
    find_similar_pairs,
    partition_into_tiles,
    rebatch_by_tile,
)
from riskloom.llm.components import connected_components, local_connected_components
from riskloom.llm.frames import checkpoint_and_release_shuffle, with_salt
from riskloom.llm.text import digest
from riskloom.llm.workers import Batches, map_batches

# Comparing a vector with this many others costs about as much as shuffling it to one more table.
TARGET_COLLISIONS_PER_BUCKET = 64

# Each table in a pass writes one copy of the distinct vectors to the executors' local disks.
TABLES_PER_PASS = 3

_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class HashTables:
    """A family of LSH tables generated deterministically from a seed."""

    n_tables: int
    n_projections: int
    cell_width: float
    seed: int = 42

    @classmethod
    def for_search(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int = 42
    ) -> HashTables:
        """Size the tables to find a pair at ``min_cosine`` with probability ``recall``.

        Larger inputs use more projections to keep buckets small, and so need more tables to
        maintain the same recall.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("The cosine and the recall must lie between 0 and 1.")
        radius = math.sqrt(2 - 2 * min_cosine)
        width = 4 * radius
        p_near, p_orthogonal = (
            _collision_probability(width / dist) for dist in (radius, math.sqrt(2))
        )
        target_buckets = max(n_vectors / TARGET_COLLISIONS_PER_BUCKET, 2)
        n_projections = math.ceil(math.log(target_buckets) / -math.log(p_orthogonal))
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**n_projections)))
        return cls(n_tables, n_projections, width, seed)

    def passes(self, size: int) -> list[range]:
        """Split the table indices into consecutive ranges of at most ``size``."""
        if size < 1:
            raise ValueError("A pass needs at least one table.")
        indices = range(self.n_tables)
        return [indices[start : start + size] for start in indices[::size]]

    def buckets(
        self, unit_vectors: np.ndarray, chosen: range | None = None
    ) -> np.ndarray:
        """Return bucket ids with a row per vector and a column per ``chosen`` table (default all)."""
        chosen = chosen or range(self.n_tables)
        directions, shifts, multipliers = _sample_hash_params(
            self, unit_vectors.shape[1]
        )
        param_slice = slice(
            chosen.start * self.n_projections, chosen.stop * self.n_projections
        )
        directions = directions[:, param_slice]
        shifts = shifts[param_slice]
        bucket_ids = np.empty((len(unit_vectors), len(chosen)), np.int64)
        batch_size = max(_CELLS_PER_BATCH // len(shifts), 1)
        for start in range(0, len(unit_vectors), batch_size):
            projections = (
                _quantise(unit_vectors[start : start + batch_size]) @ directions
            )
            cells = np.floor(projections / self.cell_width + shifts).astype(np.int64)
            bucket_ids[start : start + batch_size] = (
                cells.reshape(-1, len(chosen), len(multipliers)) @ multipliers
            )
        return bucket_ids


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    seed: int = 42,
    part_rows: int = PART_ROWS,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``n_links``, ``component_id`` and ``kept`` per row.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns. Pairs below ``min_cosine``, in
    double precision, are never linked. Pairs at the threshold are found with probability
    ``recall``, closer pairs almost surely, and exact duplicates always. Each component is
    identified by its smallest ``vec_id``, and that vector is kept. Exact duplicates are collapsed
    before comparison, and links are counted in the tasks that find them.

    Tables are searched ``tables_per_pass`` at a time, which does not affect the result. This keeps
    local disk usage to a small multiple of the input and limits recomputation after an executor
    failure to one pass.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has
    a null id. Rows with a null id are kept and get a null ``component_id``. Vectors of different
    dimensions are not linked. Every row counts as a vector, and rows with the same id share a
    component. Other columns are ignored, and empty input produces empty output.
    """
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.when(is_valid, digest(F.col("embedding").cast("string"))).alias("value"),
    )
    salted = with_salt(checkpoint_and_release_shuffle(hashed), "vec_id")
    valid = salted.where(F.col("value").isNotNull())
    distinct_vectors = checkpoint_and_release_shuffle(
        valid.groupBy("value").agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("n_copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    tables = HashTables.for_search(distinct_vectors.count(), min_cosine, recall, seed)
    pass_results = [
        checkpoint_and_release_shuffle(
            _find_neighbours(distinct_vectors, tables, chosen, min_cosine, part_rows)
        )
        for chosen in tables.passes(tables_per_pass)
    ]
    neighbours = reduce(DataFrame.union, pass_results)

    value_window = Window.partitionBy("value")
    per_salt = valid.groupBy("value", "salt").agg(
        F.min("vec_id").alias("parent"), F.count("*").alias("n_copies")
    )
    totals = per_salt.withColumns(
        {
            "parent": F.min("parent").over(value_window),
            "n_copies": F.sum("n_copies").over(value_window),
        }
    ).join(
        neighbours.groupBy("value").agg(F.sum("n_near").alias("n_near")),
        "value",
        "left",
    )
    n_links = F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))
    link_counts = checkpoint_and_release_shuffle(
        valid.join(totals, ["value", "salt"]).select(
            "vec_id", "parent", n_links.alias("n_links")
        )
    )

    duplicate_links = link_counts.where("vec_id > parent").select("vec_id", "parent")
    components = connected_components(
        neighbours.select("node", "parent").union(duplicate_links)
    )
    invalid = salted.where(F.col("value").isNull()).select("vec_id", F.lit(0))
    all_vectors = link_counts.drop("parent").union(invalid)
    component_id = F.coalesce("component_id", "vec_id")
    return all_vectors.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _find_neighbours(
    distinct_vectors: DataFrame,
    tables: HashTables,
    chosen: range,
    min_cosine: float,
    part_rows: int,
) -> DataFrame:
    """Return links and partial ``n_near`` counts for pairs first colliding in ``chosen`` tables."""
    schema = f"{distinct_vectors.schema.toDDL()}, buckets array<bigint>"
    bucket_members = (
        map_batches(
            distinct_vectors, _assign_buckets, schema, tables=tables, chosen=chosen
        )
        .select(
            *distinct_vectors.columns, F.posexplode("buckets").alias("table", "bucket")
        )
        .withColumn("table", F.col("table") + chosen.start)
    )
    return map_batches(
        partition_into_tiles(bucket_members, "value", part_rows),
        _verify_candidates,
        "value binary, n_near bigint, node bigint, parent bigint",
        tables=tables,
        min_cosine=min_cosine,
    )


def _assign_buckets(batches: Batches, tables: HashTables, chosen: range) -> Batches:
    for batch in filter(len, batches):
        buckets = tables.buckets(_normalise_vectors(batch["embedding"]), chosen)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(chosen)
        yield batch.append_column(
            "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
        )


def _verify_candidates(
    batches: Batches, tables: HashTables, min_cosine: float
) -> Batches:
    for tiles in rebatch_by_tile(batches):
        unit_vectors = _normalise_vectors(tiles["embedding"])
        ids = tiles["vec_id"].to_numpy()
        n_copies = tiles["n_copies"].to_numpy()

        def are_similar(
            left: slice, right: slice, unit_vectors=unit_vectors
        ) -> np.ndarray:
            return unit_vectors[left] @ unit_vectors[right].T >= min_cosine

        for pairs in find_similar_pairs(tiles, are_similar):
            left_idx, right_idx = _filter_first_collisions(
                *pairs, tiles, unit_vectors, tables
            )
            n_near = np.zeros(len(tiles), np.int64)
            np.add.at(
                n_near,
                np.append(left_idx, right_idx),
                n_copies[np.append(right_idx, left_idx)],
            )
            matched_idx = np.flatnonzero(n_near)
            nodes, roots = local_connected_components(ids[left_idx], ids[right_idx])
            parents = roots[np.searchsorted(nodes, ids[matched_idx])]
            yield pa.record_batch(
                [
                    tiles["value"].take(matched_idx),
                    n_near[matched_idx],
                    ids[matched_idx],
                    parents,
                ],
                ["value", "n_near", "node", "parent"],
            )


def _filter_first_collisions(
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    tiles: pa.RecordBatch,
    unit_vectors: np.ndarray,
    tables: HashTables,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs of equal dimension with no collision in an earlier table, so each counts once."""
    dimensions = tiles["embedding"].value_lengths().to_numpy()
    keep_mask = dimensions[left_idx] == dimensions[right_idx]
    collision_tables = tiles["table"].to_numpy()[left_idx]
    table_range = range(collision_tables.max(initial=0) + 1)
    paired_idx = np.flatnonzero(np.bincount(np.append(left_idx, right_idx)))
    buckets = np.zeros((len(tiles), len(table_range)), np.int64)
    buckets[paired_idx] = tables.buckets(unit_vectors[paired_idx], table_range)
    pending = np.flatnonzero(keep_mask)
    for table in table_range[:-1]:
        pending = pending[collision_tables[pending] > table]
        collided_earlier = (
            buckets[left_idx[pending], table] == buckets[right_idx[pending], table]
        )
        keep_mask[pending[collided_earlier]] = False
        pending = pending[~collided_earlier]
    return left_idx[keep_mask], right_idx[keep_mask]


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise the vectors into the rows of a float64 matrix, zero-padding shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _collision_probability(relative_width: float) -> float:
    """Return the probability that two points share a cell, given the width-to-distance ratio."""
    boundary_term = (
        -math.expm1(-(relative_width**2) / 2) * math.sqrt(2 / math.pi) / relative_width
    )
    return math.erf(relative_width / math.sqrt(2)) - boundary_term


@lru_cache(maxsize=4)
def _sample_hash_params(
    tables: HashTables, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample projection directions, cell shifts, and multipliers that hash cells to a bucket id.

    Directions are sampled last and axis by axis, so padding a vector does not change its buckets.
    """
    rng = np.random.default_rng(tables.seed)
    shifts = rng.random(tables.n_tables * tables.n_projections)
    multipliers = rng.integers(-(2**63), 2**63, tables.n_projections)
    return _quantise(rng.standard_normal((dimension, len(shifts)))), shifts, multipliers


def _quantise(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-20, so dot products are exact and reproducible across machines."""
    return np.rint(values * 2**20) / 2**20
