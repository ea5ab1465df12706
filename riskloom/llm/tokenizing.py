"""Batch tokenization that encodes each distinct word only once.

Most tokenizers pre-tokenize text into words first. Encoding the words separately then produces the
same token ids, and in natural language nearly every word is a cache hit.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, readable with
``numpy.frombuffer``.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.text import null_to_empty
from riskloom.llm.workers import (
    to_binary_array,
    offsets_and_bytes,
    chunk_ranges_by_size,
)

ID = np.dtype("<u4")

CACHE_BYTES = 64 * 2**20

# Split patterns whose matches never cross a word-to-space or letter-to-punctuation boundary.
_WORDWISE_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_NEW_BYTES_AT_ONCE = 2**18
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder) / name)


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a tokenizer's JSON. It is shipped with the tasks, so executors do not need the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


class Encoder:
    """Batch encoder that wraps a string encoding function with a size-bounded cache."""

    def __init__(
        self, encode_strings: Callable[[list[str]], pa.BinaryArray], by_words: bool
    ):
        self._encode_strings = encode_strings
        self._by_words = by_words
        self._cache = pa.table(
            {"word": pa.array([], "binary"), "ids": pa.array([], "binary")}
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Append ``end_id`` to each text if given."""
        offsets, data = offsets_and_bytes(texts)
        splits = (
            find_word_splits(data, offsets) if self._by_words else np.unique(offsets)
        )
        words = to_binary_array(data, splits).dictionary_encode()
        id_offsets, id_bytes = offsets_and_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        bounds = (
            id_offsets[np.searchsorted(splits, offsets)].astype(np.int64) // ID.itemsize
        )
        if end_id is None:
            return id_bytes.view(ID), bounds
        return np.insert(id_bytes.view(ID), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        # Build the hash set from the words, because hashing the smaller side is cheaper.
        hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        new_words = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        ranges = chunk_ranges_by_size(
            pc.binary_length(new_words).to_numpy(), _NEW_BYTES_AT_ONCE
        )
        new_ids = [
            self._encode_strings(
                [word.decode(errors="replace") for word in chunk.to_pylist()]
            )
            for chunk in (new_words[start:stop] for start, stop in ranges)
        ]
        misses = pa.table(
            {"word": new_words, "ids": pa.chunked_array(new_ids, pa.binary())}
        )
        lookup = pa.concat_tables([hits, misses]).combine_chunks()
        is_full = self._cache.nbytes + misses.nbytes > CACHE_BYTES
        self._cache = (
            lookup
            if is_full
            else pa.concat_tables([self._cache, misses.combine_chunks()])
        )
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encoder:
    """Return an encoder backed by the ``tokenizers`` library, cached per worker across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_strings(strings: list[str]) -> pa.BinaryArray:
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(strings, False, False)
        ]
        bounds = np.cumsum([0, *map(len, id_lists)])
        return to_binary_array(
            np.fromiter(chain.from_iterable(id_lists), ID, bounds[-1]), bounds
        )

    return Encoder(encode_strings, splits_into_words(json.loads(definition)))


def find_word_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted union of ``offsets`` and the safe word boundaries in UTF-8 ``data``.

    It is safe to split before a space that follows a non-whitespace character, and before a comma
    or period that follows an ASCII letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    suffixes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    is_split[spaces[~_build_whitespace_suffix_table()[suffixes]]] = True
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_split[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    return np.flatnonzero(is_split)


def splits_into_words(definition: dict) -> bool:
    """Return whether a tokenizer is known to split at every ``find_word_splits`` boundary."""
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    splitter, *later_steps = _get_component_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    if splitter.get("type") == "Split":
        keeps_matches = splitter["invert"] and splitter["behavior"] == "Removed"
        splits_words = (
            keeps_matches and splitter["pattern"].get("Regex") in _WORDWISE_PATTERNS
        )
    else:
        splits_words = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
    return bool(
        splits_words
        and not definition["model"].get("dropout")
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and all(step["type"] == "ByteLevel" for step in later_steps)
        and not splitter.get("add_prefix_space")
        and all(map(_is_intraword_token, definition["added_tokens"]))
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _is_intraword_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and not set(token["content"]) & set(" ,.")


@lru_cache(maxsize=1)
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of byte pairs that can end a UTF-8 whitespace or control character."""
    table = np.arange(2**16) % 256 <= ord(" ")
    multibyte_spaces = [
        char for char in map(chr, range(0x80, 0x3001)) if char.isspace()
    ]
    table[[int.from_bytes(char.encode()[-2:], "big") for char in multibyte_spaces]] = (
        True
    )
    return table
