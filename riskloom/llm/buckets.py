"""Self-join on hash buckets that compares rows within tasks without emitting candidate pairs.

Large buckets are split into parts by hash, and each pair of parts forms a tile. Every pair of rows
in a bucket is therefore compared in exactly one tile, tiles stay small regardless of skew, and the
tiles of a hot bucket are distributed across the cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.workers import Batches
from riskloom.operators.lookups import LookupTable

PART_ROWS = 512
MAX_BUFFERED_PAIRS = 2**18

_BUCKET_KEYS = ["table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile"]


def partition_into_tiles(
    df: DataFrame, key_col: str, part_rows: int = PART_ROWS
) -> DataFrame:
    """Partition the rows of each ``table`` and ``bucket`` into tiles for ``rebatch_by_tile``.

    ``key_col`` must be unique within a bucket. ``side`` is 0 in tiles that compare a part with
    itself, and -1 or 1 otherwise.
    """
    part_counts_df = df.groupBy(_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / part_rows).alias("n_parts")
    )
    joined_df = LookupTable(part_counts_df.where("n_parts > 1"), _BUCKET_KEYS).attach(
        df, "left"
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    salted_df = joined_df.withColumn("part", F.pmod(F.xxhash64(key_col), n_parts))
    replicated_df = salted_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    tiled_df = replicated_df.select(
        *df.columns,
        (F.least("part", "other") * n_parts + F.greatest("part", "other")).alias(
            "tile"
        ),
        F.signum(F.col("part") - F.col("other")).cast("tinyint").alias("side"),
    )
    return tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        "bucket", "table", "tile", "side", key_col
    )


def rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch a partition from ``partition_into_tiles`` so that no tile spans multiple batches."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = _tile_starts(combined)[-1]
        if last_start:
            yield combined.slice(0, last_start)
        pending = combined.slice(last_start)
    if pending is not None:
        yield pending


def find_similar_pairs(
    batch: pa.RecordBatch, is_similar: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all similar pairs in a ``rebatch_by_tile`` batch, in bounded chunks.

    ``is_similar`` compares two row slices and returns a boolean matrix.
    """
    starts = _tile_starts(batch)
    stops = np.append(starts[1:], len(batch))
    sides = batch["side"].to_numpy()
    splits = starts + np.add.reduceat(sides < 0, starts, dtype=np.int64)
    multi_row_tiles = np.column_stack([starts, splits, stops])[stops - starts > 1]
    pair_buffer, n_buffered = [], 0
    for start, split, stop in multi_row_tiles.tolist():
        if sides[start] == 0:
            left = right = slice(start, stop)
        else:
            left = slice(start, split)
            right = slice(split, stop)
        left_idx, right_idx = is_similar(left, right).nonzero()
        pair_buffer.append((left_idx + left.start, right_idx + right.start))
        n_buffered += len(left_idx)
        if n_buffered >= MAX_BUFFERED_PAIRS:
            yield _deduplicate_pairs(pair_buffer)
            pair_buffer, n_buffered = [], 0
    if pair_buffer:
        yield _deduplicate_pairs(pair_buffer)


def _deduplicate_pairs(
    pairs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    left_idx, right_idx = map(np.concatenate, zip(*pairs))
    return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = [np.diff(batch[name].to_numpy()) != 0 for name in _TILE_KEYS]
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(key_changes)]))
