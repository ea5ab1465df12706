"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into d + 3 blocks, fingerprints within Hamming distance d match exactly on at least three
blocks (Manku et al., 2007). Joining on every combination of three blocks therefore finds all
similar pairs. Each join key is about 32 bits long, so collisions between unrelated fingerprints
are rare even among billions.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.buckets import (
    PART_ROWS,
    find_similar_pairs,
    partition_into_tiles,
    rebatch_by_tile,
)
from riskloom.llm.components import LINK_SCHEMA, connected_components, build_star_links
from riskloom.llm.frames import (
    checkpoint_and_release_shuffle,
    unique_column_name,
    with_salt,
)
from riskloom.llm.text import null_to_empty
from riskloom.llm.workers import Batches, map_batches

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
BLOCKS_PER_KEY = 3

_SHINGLES_PER_BATCH = 2**16


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and cluster ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest ``doc_id``. Fingerprints are deduplicated
    before comparison, so exact duplicates add no comparisons.

    Null or blank texts have fingerprint 0 and are linked as usual. Rows with the same id belong to
    the same cluster. Rows with a null id are never linked and have a null ``component_id``. Texts
    are never truncated, other columns are ignored, and empty input yields empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= FINGERPRINT_BITS - BLOCKS_PER_KEY:
        raise ValueError(
            "Shingles need a word, and the distance must leave three bits to agree."
        )
    text = null_to_empty("text").cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text)
    fingerprints = checkpoint_and_release_shuffle(
        map_batches(
            texts,
            _compute_fingerprints,
            "doc_id bigint, fingerprint bigint",
            size=shingle_words,
        )
    )
    with_ids = fingerprints.where(F.col("doc_id").isNotNull())
    links = _link_equal_fingerprints(with_ids).union(
        _link_similar_fingerprints(with_ids, max_distance, part_rows)
    )
    clusters = connected_components(links).withColumnRenamed("node", "doc_id")
    return fingerprints.join(clusters, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``cluster_by_simhash`` cluster.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    duplicate_ids = clusters.where("doc_id > component_id").select("doc_id")
    canonical = docs.where(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    rank_col = unique_column_name(docs, "rank")
    id_window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    deduped = canonical.withColumn(rank_col, F.row_number().over(id_window)).where(
        F.col(rank_col) == 1
    )
    return docs.where(F.col("doc_id").isNull()).unionByName(deduped.drop(rank_col))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by strict majority vote on each bit of the shingle hashes.

    Shingles are ASCII-lowercased word n-grams. A text under ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(size)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def key_masks(max_distance: int) -> list[int]:
    """Return signed bit masks; fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, BLOCKS_PER_KEY)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(batches: Batches, size: int) -> Batches:
    for batch in batches:
        fingerprints = [fingerprint(text.as_py(), size) for text in batch["text"]]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": pa.array(fingerprints, "int64")}
        )


def _link_equal_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Link each duplicate to the smallest ``doc_id`` with the same fingerprint."""
    salted = with_salt(fingerprints, "doc_id")
    per_salt = salted.groupBy("fingerprint", "salt").agg(
        F.min("doc_id").alias("parent")
    )
    parents = per_salt.withColumn(
        "parent", F.min("parent").over(Window.partitionBy("fingerprint"))
    )
    duplicates = salted.join(parents, ["fingerprint", "salt"]).where("doc_id > parent")
    return duplicates.select(F.col("doc_id").alias("node"), "parent")


def _link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, part_rows: int
) -> DataFrame:
    """Link distinct fingerprints within ``max_distance``, using the smallest ``doc_id`` of each."""
    canonical = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    keys = F.array(
        *[F.col("fingerprint").bitwiseAND(mask) for mask in key_masks(max_distance)]
    )
    bucketed = canonical.select("*", F.posexplode(keys).alias("table", "bucket"))
    tiles = partition_into_tiles(bucketed, "fingerprint", part_rows)
    return map_batches(
        tiles, _verify_candidates, LINK_SCHEMA, max_distance=max_distance
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for tiles in rebatch_by_tile(batches):
        ids, fingerprints = tiles["doc_id"].to_numpy(), tiles[
            "fingerprint"
        ].to_numpy().view(np.uint64)

        def are_similar(
            left: slice, right: slice, fingerprints=fingerprints
        ) -> np.ndarray:
            return (
                np.bitwise_count(fingerprints[left, None] ^ fingerprints[right])
                <= max_distance
            )

        for left_idx, right_idx in find_similar_pairs(tiles, are_similar):
            yield build_star_links(ids[left_idx], ids[right_idx])
