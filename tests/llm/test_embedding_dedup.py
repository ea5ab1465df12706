"""Test LSH embedding deduplication against all-pairs cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.embedding_dedup import HashTables, cluster_embeddings
from tests.llm import brute, corpora

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_vector_pairs(cosine: float, n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of random unit vectors with the given cosine similarity."""
    base, orthogonal = np.random.default_rng(n_pairs).standard_normal((2, n_pairs, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_duplicates_hot_buckets_and_invalid_vectors_match_brute_force(table):
    rng = np.random.default_rng(1)
    centroid = rng.standard_normal(32)
    vectors = [
        *rng.standard_normal((100, 32)),
        *(centroid + 0.1 * rng.standard_normal((60, 32))),
    ]
    vectors += [centroid] * 5 + [
        1e30 * centroid,
        -centroid,
        np.append(centroid, 0),
        vectors[0],
    ]
    rows = [(n * 13 % 173, vector.tolist()) for n, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
        [None, *centroid[1:].tolist()],
    ]
    rows += [(1000 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [rows[3], (None, centroid.tolist())]
    clusters_df = cluster_embeddings(
        corpora.with_conflicting_columns(table(rows, VECTOR_SCHEMA)), part_rows=8
    )
    assert corpora.collect_multiset(clusters_df, *RESULT_COLUMNS) == Counter(
        brute.cluster_by_embedding(rows)
    )


def test_links_only_pairs_above_similarity_threshold(table):
    vectors = np.vstack(
        [*generate_vector_pairs(0.9001, 500), *generate_vector_pairs(0.8999, 300)]
    )
    clusters_df = cluster_embeddings(table(enumerate(vectors.tolist()), VECTOR_SCHEMA))
    linked = [row for row in clusters_df.collect() if row.n_links]
    assert all(
        row.vec_id < 1000 and row[1:3] == (1, row.vec_id % 500) for row in linked
    )
    assert len(linked) >= 0.97 * 1000


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**8])
def test_recall_at_threshold_holds_across_corpus_sizes(n_vectors):
    tables = HashTables.for_search(n_vectors, min_cosine=0.9, recall=0.99)
    left_buckets, right_buckets = map(tables.buckets, generate_vector_pairs(0.9, 2000))
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.97


def test_passes_cover_each_hash_table_once_with_same_buckets():
    tables = HashTables(n_tables=11, n_projections=5, cell_width=1.5)
    unit_vectors, _ = generate_vector_pairs(0.9, 50)
    buckets_by_pass = [
        tables.buckets(unit_vectors, table_ids) for table_ids in tables.passes(3)
    ]
    assert [buckets.shape[1] for buckets in buckets_by_pass] == [3, 3, 3, 2]
    assert np.array_equal(np.hstack(buckets_by_pass), tables.buckets(unit_vectors))
    with pytest.raises(ValueError, match="at least one table"):
        tables.passes(0)


def test_result_is_independent_of_pass_count(table):
    vectors_df = table(
        enumerate(np.vstack(generate_vector_pairs(0.9001, 200)).tolist()), VECTOR_SCHEMA
    )
    # At this recall many pairs collide in only one hash table, so skipping one changes the result.
    single_pass, multi_pass = (
        corpora.collect_multiset(
            cluster_embeddings(vectors_df, recall=0.8, tables_per_pass=size),
            *RESULT_COLUMNS
        )
        for size in (100, 1)
    )
    assert single_pass == multi_pass
    assert {n_links for _, n_links, _, _ in multi_pass} == {0, 1}


def test_empty_input_returns_no_rows(table):
    assert cluster_embeddings(table([], VECTOR_SCHEMA)).count() == 0
