"""Byte-pair encoding and decoding using vectorized NumPy merge rounds.

The symbols of many words are stored in one flat array. Each round finds every word's lowest-ranked
pair by binary search over the sorted pair keys and merges it in all words at once. Words with no
mergeable pairs leave the active set, so later rounds are cheaper.

Word boundaries come from the normalizer and pre-tokenizer defined in the tokenizer file.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.tokenizing import (
    ID,
    Encoder,
    select_id_and_text,
    read_tokenizer_definition,
    splits_into_words,
)
from riskloom.llm.workers import (
    Batches,
    to_binary_array,
    map_batches,
    chunk_ranges_by_size,
    rebatch_by_text_size,
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

_NO_RANK = np.iinfo(np.int32).max
_IDS_PER_BATCH = 2**20
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each row's text with a BPE ``tokenizer.json`` and return ``doc_id`` and ``ids``.

    No special tokens are added, and there is no truncation or padding. Special tokens already in
    the text map to their ids. A null or empty text yields no ids. Rows are encoded independently,
    even with a null or duplicate ``doc_id``. Other columns are ignored, empty input gives an empty
    result, and no shuffle is needed.
    """
    definition = _read_validated_definition(tokenizer_path)
    return map_batches(
        select_id_and_text(docs),
        _encode_batches,
        _ENCODED_SCHEMA,
        definition=definition,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. A null ``ids`` array yields a
    null text, and null or out-of-vocabulary ids are skipped. Other columns are ignored.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(
        ids_df,
        _decode_batches,
        _DECODED_SCHEMA,
        definition=_read_validated_definition(tokenizer_path),
    )


def round_trip_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode each document to show how the tokenizer transforms its text.

    Equivalent to ``encode_documents`` followed by ``decode_documents``, but both steps run in one
    Python worker, so the ids are not serialized between them.
    """
    definition = _read_validated_definition(tokenizer_path)
    return map_batches(
        select_id_and_text(docs),
        _round_trip_batches,
        _DECODED_SCHEMA,
        definition=definition,
    )


class MergeTable:
    """BPE merge rules, given in rank order as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        sort_order = np.argsort(keys)
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, _NO_RANK).astype(np.int32)
        # In a trained vocabulary, a merge never creates a higher-priority pair. When that holds,
        # all occurrences of a pair within a word can be merged in the same round.
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(keys)))
        self._is_ordered = (
            np.maximum(creation_rank[left], creation_rank[right]) < np.arange(len(keys))
        ).all()

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the symbols and word ids. ``word_ids`` must be ascending."""
        finished = [(symbols[:0], word_ids[:0])]
        symbols = symbols.astype(np.int64)
        ranks = self._rank_pairs(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_RANK
            finished.append((symbols[~is_active], word_ids[~is_active]))

            to_merge = self._compatible(
                np.flatnonzero(is_active & (ranks == min_ranks)), word_ids
            )
            symbols[to_merge] = self._merged[ranks[to_merge]]
            is_active[to_merge + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[to_merge] = True

            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            merged_positions = np.flatnonzero(is_stale[is_active])
            stale_positions = np.append(
                merged_positions, np.maximum(merged_positions - 1, 0)
            )
            ranks[stale_positions] = self._rank_pairs(
                symbols, word_ids, stale_positions
            )
        symbols, word_ids = map(np.concatenate, zip(*finished))
        sort_order = np.argsort(word_ids, kind="stable")
        return symbols[sort_order], word_ids[sort_order]

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of ``positions``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_positions]
        key_idx = np.searchsorted(self._keys, keys)
        is_same_word = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(
            is_same_word & (self._keys[key_idx] == keys), self._ranks[key_idx], _NO_RANK
        )

    def _compatible(self, positions: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select the pairs that can be merged in one round, e.g. every other pair in ``aaaa``."""
        if not self._is_ordered:
            return positions[np.diff(word_ids[positions], prepend=-1) != 0]
        run_starts = np.where(np.diff(positions, prepend=-2) != 1, positions, 0)
        return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


class BytePairEncoder:
    """Encodes strings to token ids using a BPE tokenizer definition."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int64))
        self._inner_ids = _build_char_id_lookup(vocabulary, "")
        self._final_ids = _build_char_id_lookup(
            vocabulary, model["end_of_word_suffix"] or ""
        )

        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model_overrides = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        splitter = Tokenizer.from_str(json.dumps(definition | empty_model_overrides))
        self._normalizer = splitter.normalizer
        self._pre_tokenizer = splitter.pre_tokenizer

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Return the token ids for each text."""
        words, special_ids, word_offsets = [], {}, [0]
        for text in texts:
            for segment_idx, segment in enumerate(self._special.split(text)):
                if segment_idx % 2:
                    special_ids[len(words)] = self._special_ids[segment]
                    words.append(" ")
                else:
                    words.extend(self._words(segment))
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        last_char_idx = np.cumsum(lengths) - 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[last_char_idx] = self._final_ids.take(
            code_points[last_char_idx], mode="clip"
        )
        # Each special token is a single-symbol word, so it is never merged.
        symbols[last_char_idx[list(special_ids)]] = list(special_ids.values())
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ids, word_ids = self._merges.merge(
            symbols[symbols >= 0], word_ids[symbols >= 0]
        )
        return to_binary_array(ids.astype(ID), np.searchsorted(word_ids, word_offsets))

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None or not text:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


class BytePairDecoder:
    """Decodes token ids to strings using a BPE tokenizer definition."""

    def __init__(self, definition: dict):
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_token = {
            id_: token
            for token, id_ in (definition["model"]["vocab"] | added_tokens).items()
        }
        is_byte_level = definition["decoder"] is not None
        to_bytes = _token_to_bytes if is_byte_level else str.encode
        token_bytes = [
            to_bytes(id_to_token[id_]) if id_ in id_to_token else None
            for id_ in range(max(id_to_token) + 1)
        ]
        self._tokens = pa.array(token_bytes, pa.binary())
        self._is_known = np.append(
            self._tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._separator = b"" if is_byte_level else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = self._is_known.take(ids.astype(np.uint32), mode="clip")
        input_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        offsets = input_offsets - np.searchsorted(
            np.flatnonzero(~is_known), input_offsets
        )
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            self._tokens.take(ids[is_known]),
            mask=id_lists.is_null(),
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in joined], pa.string()
        )


def _read_validated_definition(tokenizer_path: str) -> str:
    definition_json = read_tokenizer_definition(tokenizer_path)
    definition = json.loads(definition_json)
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    for token in definition["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"{tokenizer_path} uses {', '.join(unsupported)}, which is not supported."
        )
    return definition_json


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup array from code point to the token id of that character plus ``suffix``.

    Unknown characters and the trailing sentinel entry map to -1.
    """
    ids = {
        ord(token[0]): id_
        for token, id_ in vocabulary.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(ids, default=0) + 2, -1, np.int64)
    lookup[list(ids)] = list(ids.values())
    return lookup


@lru_cache(maxsize=1)
def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Printable non-space bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _token_to_bytes(token: str) -> bytes:
    byte_values = [_build_char_to_byte_map().get(character) for character in token]
    return token.encode() if None in byte_values else bytes(byte_values)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    parsed = json.loads(definition)
    return Encoder(BytePairEncoder(parsed).encode, splits_into_words(parsed))


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> BytePairDecoder:
    return BytePairDecoder(json.loads(definition))


def _encode_batches(batches: Batches, definition: str) -> Batches:
    for batch in rebatch_by_text_size(batches):
        ids, offsets = _get_encoder(definition).encode(batch["text"])
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _decode_batches(batches: Batches, definition: str) -> Batches:
    for batch in batches:
        n_ids = batch["ids"].value_lengths().fill_null(0).to_numpy()
        for start, stop in chunk_ranges_by_size(n_ids, _IDS_PER_BATCH):
            chunk = batch.slice(start, stop - start)
            yield chunk.append_column(
                "text", _get_decoder(definition).decode(chunk["ids"])
            )


def _round_trip_batches(batches: Batches, definition: str) -> Batches:
    return _decode_batches(_encode_batches(batches, definition), definition)
