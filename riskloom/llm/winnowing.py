"""Winnowing fingerprints (Schleimer et al., 2003), vectorised over a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.workers import offsets_and_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


class Words(NamedTuple):
    """Concatenated texts, with each word's byte range and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts into words. The last element of ``firsts`` is the total word count."""
        offsets, data = offsets_and_bytes(texts)
        starts, ends = word_bounds(data, offsets)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        n_bytes = np.minimum(lengths, 8)
        shift_bits = (64 - 8 * n_bytes).view(np.uint64)
        head, tail = (
            uint64_view[pos] << shift_bits for pos in (self.starts, self.ends - n_bytes)
        )
        return _mix_hashes(_mix_hashes(head + lengths.view(np.uint64)) + tail)

    def passages(
        self, text_no: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> pa.BinaryArray:
        """Return the bytes of the word range ``[start, stop)`` for each text in ``text_no``."""
        data = self.data.tobytes()
        base = self.firsts[text_no]
        ranges = zip(
            self.starts[base + start].tolist(), self.ends[base + stop - 1].tolist()
        )
        return pa.array([data[low:high] for low, high in ranges], pa.binary())


class Anchors(NamedTuple):
    """Fingerprints in text order, each with the word range of the windows that selected it."""

    hash: np.ndarray
    text_no: np.ndarray
    position: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def word_bounds(
    data: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end positions, splitting on ASCII whitespace and at ``offsets``."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def winnow(words: Words, min_words: int, shingle_words: int) -> Anchors:
    """Select the shingle with the minimum hash in each window, taking the leftmost on ties.

    Equal shingles have equal hashes, but collisions are possible, so matches must be verified.
    """
    n_windows = np.maximum(np.diff(words.firsts) - min_words + 1, 0)
    if not n_windows.any():
        return Anchors(*np.empty((2, 0), np.int64), *np.empty((3, 0), np.int32))
    shingle_hashes = word_hashes = words.hashes()
    for step in range(1, shingle_words):
        shingle_hashes = shingle_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[step:]

    # Pack the index into the low 32 bits, so a window's minimum hash also gives its position.
    packed = shingle_hashes & ~_LOW_32_MASK | np.arange(
        len(shingle_hashes), dtype=np.uint64
    )
    window_minima = _sliding_minimum(packed, min_words - shingle_words + 1)
    n_skipped = words.firsts[:-1] - (np.cumsum(n_windows) - n_windows)
    windows = np.arange(n_windows.sum()) + np.repeat(n_skipped, n_windows)
    argmins = (window_minima[windows] & _LOW_32_MASK).view(np.int64)

    changes = np.flatnonzero(argmins[1:] != argmins[:-1])
    run_starts = np.append(0, changes + 1)
    run_ends = np.append(changes, len(argmins) - 1)
    text_no = np.searchsorted(words.firsts, argmins[run_starts], "right") - 1
    positions = np.stack(
        [argmins[run_starts], windows[run_starts], windows[run_ends] + min_words]
    )
    relative_positions = (positions - words.firsts[text_no]).astype(np.int32)
    return Anchors(
        shingle_hashes[argmins[run_starts]].view(np.int64), text_no, *relative_positions
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
