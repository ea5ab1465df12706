"""Test SimHash clustering against a brute-force comparison of all pairs."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom.llm.buckets import partition_into_tiles
from riskloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    key_masks,
    cluster_by_simhash,
)
from tests.llm import brute, corpora


def collect_unsigned_fingerprints(clusters_df) -> Counter:
    return Counter(
        (doc_id, simhash % 2**64, cluster_id)
        for doc_id, simhash, cluster_id in clusters_df.collect()
    )


def test_edge_case_documents_match_brute_force(awkward_documents):
    expected = Counter(brute.simhash_groups(corpora.awkward()))
    assert (
        collect_unsigned_fingerprints(cluster_by_simhash(awkward_documents)) == expected
    )
    assert {(102, 0, 100), (None, 0, None)} <= set(expected)


@pytest.mark.parametrize("max_distance", [1, 3])
def test_overlapping_texts_are_clustered_across_hot_bucket_tiles(
    documents, max_distance
):
    words = corpora.generate_text(1, 900).split()
    rows = [
        (n * 37 % 150, " ".join(words[2 * n : 2 * n + 300]), "s") for n in range(150)
    ]
    expected = brute.simhash_groups(rows, max_distance)
    clusters_df = cluster_by_simhash(
        documents(rows), max_distance=max_distance, part_rows=2
    )
    assert collect_unsigned_fingerprints(clusters_df) == Counter(expected)
    assert (
        1
        < len({cluster_id for *_, cluster_id in expected})
        < len({simhash for _, simhash, _ in expected})
    )


def test_hot_bucket_is_partitioned_into_small_tiles(spark):
    bucket_df = spark.range(2000).withColumns({"table": F.lit(0), "bucket": F.lit(7)})
    tile_sizes_df = (
        partition_into_tiles(bucket_df, "id", part_rows=100).groupBy("tile").count()
    )
    assert tile_sizes_df.count() == 20 * 21 // 2
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 300


def test_fingerprints_at_hamming_distance_three_share_a_key():
    masks = [mask % 2**64 for mask in key_masks(3)]
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(difference & mask == 0 for mask in masks)


def test_single_shingle_fingerprint_equals_its_hash_and_tied_bits_are_zero(spark):
    hashes = spark.sql(
        "SELECT xxhash64('a b'), xxhash64('a b c'), xxhash64('b c d')"
    ).first()
    assert fingerprint(b" A\n\tb ", 3) == hashes[0]
    assert fingerprint(b"a b c d", 3) == hashes[1] & hashes[2]


def test_drop_near_duplicates_keeps_one_row_per_cluster(awkward_documents):
    deduped_df = drop_near_duplicates(awkward_documents)
    cluster_ids = {
        cluster_id for *_, cluster_id in brute.simhash_groups(corpora.awkward())
    } - {None}
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*cluster_ids, None, None]
    )
    assert deduped_df.columns == awkward_documents.columns


def test_empty_input_returns_no_rows(documents):
    assert cluster_by_simhash(documents([])).count() == 0
