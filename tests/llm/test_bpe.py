"""Test BPE merge rounds and per-word encoding against the tokenizers library on full texts."""

import json
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from riskloom.llm import tokenizing
from riskloom.llm.bpe import (
    BytePairDecoder,
    BytePairEncoder,
    decode_documents,
    encode_documents,
)
from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.tokenizing import (
    Encoder,
    library_encoder,
    read_tokenizer_definition,
    splits_into_words,
    resolve_tokenizer_path,
)
from tests.llm import brute, corpora

FRAGMENTS = [*"aAsé 1'.,!\n\t  　\x85᠎́Σ", "  ", "<|endoftext|>", "the"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@cache
def definition(name: str) -> str:
    return read_tokenizer_definition(resolve_tokenizer_path(name))


@cache
def encoders(name: str) -> list[Encoder]:
    assert splits_into_words(json.loads(definition(name)))
    bpe_encode = BytePairEncoder(json.loads(definition(name))).encode
    return [
        library_encoder(definition(name)),
        Encoder(bpe_encode, True),
        Encoder(bpe_encode, False),
    ]


@cache
def decoder(name: str) -> BytePairDecoder:
    return BytePairDecoder(json.loads(definition(name)))


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=8))
def test_encode_matches_tokenizers_library(name, texts):
    expected = [brute.encode_text(resolve_tokenizer_path(name), text) for text in texts]
    for encoder in encoders(name):
        assert encoded(encoder, texts) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None)
@given(id_lists=st.lists(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000))))
def test_decode_matches_tokenizers_library(name, id_lists):
    expected = brute.tokenizer(resolve_tokenizer_path(name)).decode_batch(
        id_lists, False
    )
    assert (
        decoder(name).decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


@settings(deadline=None)
@given(
    merges=st.permutations(
        [("a", "b"), ("ab", "a"), ("a", "a"), ("aa", "aa"), ("b", "ab")]
    ),
    texts=st.lists(st.text("ab ?", max_size=14)),
)
def test_encode_handles_any_merge_order_and_unknown_characters(merges, texts):
    tokens = ["a", "b", *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    config = json.loads(tokenizer.to_str())
    encoder = Encoder(BytePairEncoder(config).encode, splits_into_words(config))
    assert encoded(encoder, texts) == [tokenizer.encode(text).ids for text in texts]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    for seed in range(10):
        text = corpora.generate_text(seed, 30, vocabulary=200)
        expected = brute.encode_text(resolve_tokenizer_path(BYTE_TOKENIZER), text)
        assert encoded(encoders(BYTE_TOKENIZER)[1], [text]) == [expected]


def test_edge_case_documents_round_trip(documents, tokenizer_path):
    rows = [
        *corpora.awkward(),
        (1, corpora.generate_text(6, 5000).replace(" ", "").replace("1", "th"), "s"),
    ]
    rows.append((2, "international" * 5000, "s"))
    encoded_df = encode_documents(
        corpora.with_conflicting_columns(documents(rows)), tokenizer_path
    )
    actual = decode_documents(encoded_df, tokenizer_path).collect()
    expected = [
        (doc_id, brute.encode_text(tokenizer_path, text)) for doc_id, text, _ in rows
    ]
    assert Counter((row.doc_id, *row.ids, row.text) for row in actual) == Counter(
        (doc_id, *ids, brute.tokenizer(tokenizer_path).decode(ids, False))
        for doc_id, ids in expected
    )


def test_decode_skips_null_and_unknown_ids(table):
    df = table(
        [(1, None), (2, [None, -1, 0, 10**6]), (3, [])], "doc_id int, ids array<int>"
    )
    decoded_df = decode_documents(df, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id", "text"
    )
    assert dict(decoded_df.collect()) == {1: None, 2: "!", 3: ""}


def test_unsupported_tokenizer_raises(documents, tmp_path):
    Tokenizer(models.BPE({"?": 0}, [], unk_token="?")).save(
        str(tmp_path / "other.json")
    )
    with pytest.raises(ValueError, match="unk_token"):
        encode_documents(documents([]), str(tmp_path / "other.json"))


def test_empty_input_returns_no_rows(documents):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert decode_documents(encode_documents(documents([]), path), path).count() == 0
