"""Elias-Fano encoding of a non-decreasing sequence of integers.

For n values up to u, the low log2(u / n) bits of each value are stored verbatim. The high part of
value i, plus i, is the position of a set bit in a vector of at most 3n bits. This takes about
2 + log2(u / n) bits per value, within one bit of the theoretical minimum. Decoding value i requires
selecting the i-th set bit, so the position of every 256th set bit is stored as a select index.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SELECT_STEP = 256

_HEADER = struct.Struct("<IBI")
_SAMPLE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of up to a billion unsigned 64-bit values, with random access."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease.")
        size = len(values)
        mean_gap = int(values[-1]) // size if size else 0
        low_bits = max(mean_gap.bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(size, 8)
        low = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(set_bits[-1] + 1 if size else 0, np.uint8)
        high[set_bits] = 1
        return cls(
            size,
            low_bits,
            _pack_bits(low),
            _pack_bits(high),
            set_bits[::SELECT_STEP].astype(_SAMPLE_DTYPE),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise the output of ``to_bytes`` from the stream's current position."""
        size, low_bits, high_bytes = _HEADER.unpack(stream.read(_HEADER.size))

        def read_array(count: int, dtype: np.dtype = np.dtype(np.uint8)) -> np.ndarray:
            return np.frombuffer(stream.read(count * dtype.itemsize), dtype, count)

        low = read_array(-(-size * low_bits // 8))
        high = read_array(high_bytes)
        return cls(
            size,
            low_bits,
            low,
            high,
            read_array(-(-size // SELECT_STEP), _SAMPLE_DTYPE),
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bits and select samples, all little-endian."""
        header = _HEADER.pack(self.size, self.low_bits, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions ``[start, stop)``, unpacking only the nearby bits."""
        stop = min(stop, self.size)
        if start >= stop:
            return np.empty(0, np.uint64)
        first_bit = int(self.samples[start // SELECT_STEP])
        next_samples = self.samples[-(-stop // SELECT_STEP) :]
        end_bit = int(next_samples[0]) if len(next_samples) else 8 * len(self.high)
        set_bits = first_bit + np.flatnonzero(
            _unpack_bits(self.high, first_bit, end_bit)
        )
        high = set_bits[start % SELECT_STEP :][: stop - start] - np.arange(start, stop)

        low = np.zeros((stop - start, 64), np.uint8)
        unpacked_low = _unpack_bits(
            self.low, start * self.low_bits, stop * self.low_bits
        )
        low[:, : self.low_bits] = unpacked_low.reshape(stop - start, self.low_bits)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | _pack_bits(
            low
        ).view("<u8")

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < self.size:
            raise IndexError(position)
        return int(self.select(position, position + 1)[0])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
