"""Test document chunking and sequence packing with certified lower bounds."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    lower_bound,
    pack,
)
from riskloom.llm.queries import BYTE_TOKENIZER
from riskloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute, corpora

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def find_min_sequence_count(
    lengths: list[int], capacity: int, loads: tuple = ()
) -> int:
    if not lengths:
        return len(loads)
    candidates = {tuple(sorted((*loads, lengths[0])))} | {
        tuple(sorted((*loads[:n], load + lengths[0], *loads[n + 1 :])))
        for n, load in enumerate(loads)
        if load + lengths[0] <= capacity
    }
    return min(
        find_min_sequence_count(lengths[1:], capacity, candidate)
        for candidate in candidates
    )


def validate_packed_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=8), st.integers(20, 25))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    bound = lower_bound(np.array(lengths, np.int64), capacity)
    assert (
        sum(lengths) / capacity <= bound <= find_min_sequence_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "optimum"),
    [([51] * 10, 10), ([34] * 10, 5), ([90] * 10 + [11] * 9, 11)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, optimum):
    assert lower_bound(np.array(lengths), 100) == optimum > -(-sum(lengths) // 100)


def test_best_fit_picks_sequence_with_least_remaining_capacity():
    first_chunk_indices, offsets = pack_best_fit(np.array([12, 9, 9, 2, 2]), 20)
    assert (first_chunk_indices.tolist(), offsets.tolist()) == (
        [0, 1, 1, 1, 0],
        [0, 0, 9, 18, 12],
    )


def test_exchange_rounds_reduce_sequence_count(table):
    lengths = np.random.default_rng(3).integers(15, 60, 3000).tolist()
    chunks_df = table(
        [(n, 0, length) for n, length in enumerate(lengths)], PIECE_SCHEMA
    )
    packing = pack(chunks_df, capacity=100, partition_pieces=60)
    packed_rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert all(row.n_sequences >= row.lower_bound for row in certificates)
    n_initial_sequences = sum(
        row.n_sequences for row in certificates if row["round"] == 0
    )
    assert len(validate_packed_sequences(packed_rows, 100)) < n_initial_sequences


def test_edge_case_documents_are_chunked_and_packed_losslessly(awkward_documents):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    expected = Counter()
    for doc_id, text, _ in corpora.awkward():
        ids = [*brute.encode_text(path, text), 0]
        boundaries = sorted({0, *range(len(ids), 0, -256)})
        for chunk_no, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id,
                chunk_no,
                start,
                stop - start,
                brute.pack_token_ids(ids[start:stop]),
            ] += 1

    chunks_df = corpora.with_conflicting_columns(
        tokenize_and_chunk(awkward_documents, path, 0, 256)
    )
    packed_df = pack(chunks_df.withColumn("offset", F.lit("replaced")), 256).pieces
    assert (
        corpora.collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]

    sequences = validate_packed_sequences(packed_df.collect(), 256)
    assert (
        len(sequences)
        <= lower_bound(np.array([key[3] for key in expected.elements()]), 256) + 1
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in rows)
        for sequence_id, rows in sequences.items()
    }


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_chunk_length_raises(table, length):
    with pytest.raises(PySparkException, match="must be from 1 to 100"):
        pack(table([(1, 0, length)], PIECE_SCHEMA), capacity=100)


def test_empty_input_returns_no_rows(documents):
    chunks_df = tokenize_and_chunk(
        documents([]), resolve_tokenizer_path(BYTE_TOKENIZER), 0
    )
    assert pack(chunks_df).pieces.count() == 0
