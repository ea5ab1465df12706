"""Test seed-and-extend substring deduplication against a brute-force index of all windows."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from riskloom.llm.winnowing import Words, winnow
from tests.llm import brute, corpora
from tests.llm.corpora import generate_text


def outcome(deduped_df) -> Counter:
    rows = deduped_df.collect()
    return Counter(
        (row.doc_id, " ".join(brute.words(row.text)), row.n_removed) for row in rows
    )


def test_edge_case_documents_match_brute_force(awkward_documents):
    deduped_df = remove_repeated_passages(awkward_documents)
    assert outcome(deduped_df) == Counter(brute.substring_dedup(corpora.awkward()))
    assert deduped_df.columns == [*awkward_documents.columns, "n_removed"]


@pytest.mark.parametrize(
    ("vocabulary", "min_words", "shingle_words"), [(2, 13, 5), (4, 6, 1), (9, 4, 4)]
)
def test_finds_all_duplicates_despite_anchor_collisions(
    documents, vocabulary, min_words, shingle_words
):
    rows = [(n * 7 % 110, generate_text(n, n, vocabulary), "s") for n in range(120)]
    rows += [
        (500, "w0 " * 300, "s"),
        (501, "w0 w1 " * 200, "s"),
        (502, "w0 " * 14, "s"),
    ]
    expected = brute.substring_dedup(rows, min_words)
    deduped_df = remove_repeated_passages(documents(rows), min_words, shingle_words)
    assert outcome(deduped_df) == Counter(expected)
    assert any(
        remaining_text and n_removed for _, remaining_text, n_removed in expected
    )


def test_heavily_duplicated_passage_is_kept_only_in_first_document(documents):
    rows = [(n, f"own{n} {generate_text(1, 20)} own{n}", "s") for n in range(3000)]
    deduped_df = remove_repeated_passages(documents(rows).coalesce(2))
    assert outcome(deduped_df) == Counter(brute.substring_dedup(rows))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(documents):
    long = generate_text(1, 70)
    min_length = generate_text(2, 13)
    short = generate_text(3, 12)
    rows = [
        (1, f"{long} a {min_length} b {short} c {long}", "s"),
        (
            2,
            f"First\tline\n{long.replace(' ', '  ')} middle {short} x {min_length}\nlast",
            "s",
        ),
        (3, None, "s"),
    ]
    passages_df = find_repeated_passages(documents(rows)).drop("text_hash")
    assert passages_df.collect() == [(2, [2, 86], [72, 99], 83)]
    texts = dict(
        remove_repeated_passages(documents(rows)).select("doc_id", "text").collect()
    )
    assert texts == {1: rows[0][1], 2: f"First\tline\nmiddle {short} x \nlast", 3: None}


def collect_window_anchors(texts: list[str]) -> list[tuple]:
    """Return (text index, window start, anchor offset, anchor hash) for each six-word window."""
    anchors = winnow(Words.of(pa.array(texts, pa.string())), 6, 2)
    return [
        (text_idx, window_start, position - window_start, anchor_hash)
        for anchor_hash, text_idx, position, start, stop in zip(*anchors)
        for window_start in range(start, stop - 5)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b\n", "é", "a-much-longer-word  "])).map(
            "".join
        )
    )
)
def test_each_window_has_one_anchor_determined_by_its_words(texts):
    assert collect_window_anchors(texts) == [
        (text_idx, window_start, *collect_window_anchors([" ".join(window)])[0][2:])
        for text_idx, text in enumerate(texts)
        for window_start, window in enumerate(
            brute.sliding_windows(brute.words(text), 6)
        )
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).count() == 0
