"""Tests for Elias-Fano encoding and the token ID store."""

import io
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.elias_fano import EliasFano
from riskloom.llm.queries import WORD_TOKENIZER
from riskloom.llm.token_store import read_token_store, write_token_store
from riskloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute, corpora


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_sorted_values_round_trip(values):
    assert (
        list(EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))) == values
    )


@given(st.sampled_from([2, 1000]), st.integers(0, 1100), st.integers(0, 1100))
def test_select_matches_array_slice(max_gap, start, stop):
    values = np.cumsum(np.random.default_rng(0).integers(0, max_gap, 1024))
    assert (
        EliasFano.encode(values).select(start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_encoded_size_is_near_theoretical_minimum():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_value = 8 * len(EliasFano.encode(values).to_bytes()) / len(values)
    assert bits_per_value < np.log2(values[-1] / len(values)) + 2.2


def test_encode_rejects_decreasing_values():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("end_id", "id_size"), [(2, 2), (70_000, 4)])
def test_edge_case_documents_round_trip_in_order(
    spark, awkward_documents, tmp_path, many_ranges, small_batches, end_id, id_size
):
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    manifest_df = write_token_store(
        awkward_documents, str(tmp_path), tokenizer, end_id, 300
    )
    stored = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert manifest_df.count() > 8
    assert Counter((row.doc_id, row.ids) for row in stored) == Counter(
        (doc_id, brute.pack_token_ids([*brute.encode_text(tokenizer, text), end_id]))
        for doc_id, text, _ in corpora.awkward()
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    *offsets, total_tokens = accumulate(
        (len(row.ids) // 4 for row in stored), initial=0
    )
    assert [row.start for row in stored] == offsets
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.ids"))
        == id_size * total_tokens
    )

    for min_id, max_id in [(105, 301), (201, 201), (150, 160), (2**63 - 1, 2**63 - 1)]:
        expected = [row for row in stored[:-2] if min_id <= row.doc_id <= max_id]
        assert (
            sorted(read_token_store(spark, str(tmp_path), (min_id, max_id)).collect())
            == expected
        )


def test_empty_input_writes_empty_store(spark, documents, tmp_path):
    write_token_store(
        documents([]), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
