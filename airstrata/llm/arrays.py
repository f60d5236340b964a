"""NumPy and Arrow building blocks for the work inside one task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd number, so that its powers can be inverted modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_BLOCK_ENTRIES = 2**18


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values after which all bits look independent (SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flip_masks(width: int, flips: int) -> np.ndarray:
    """All numbers of ``width`` bits in which exactly ``flips`` are set."""
    masks = np.arange(2**width)
    return masks[np.bitwise_count(masks) == flips]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the given ranges, the number of its range and its position."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts + counts - np.cumsum(counts))[owners],
    )


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of ``sizes``, each adding up to at most ``limit`` plus its last."""
    firsts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return (slice(low, high) for low, high in pairwise([*firsts, len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the offsets between its values."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class BucketIndex:
    """Values filed under the keys ``0 .. size - 1``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, size: int):
        self._values = values[np.argsort(keys, kind="stable")]
        self._counts = np.bincount(keys, minlength=size).astype(np.int32)
        self._starts = np.cumsum(self._counts, dtype=np.int32) - self._counts
        self._filled = self._counts > 0

    def lookup(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``keys`` beside the values found for them, in blocks of bounded size."""
        hits = np.flatnonzero(self._filled.take(keys))
        found = keys[hits]
        starts = self._starts.take(found)
        counts = self._counts.take(found)
        for block in blocks(counts, _BLOCK_ENTRIES):
            owners, positions = expand_ranges(starts[block], counts[block])
            yield hits[block][owners], self._values[positions]


class PrefixHashes(NamedTuple):
    """Gives the polynomial hash of any stretch of a sequence in constant time."""

    sums: np.ndarray
    inverse_powers: np.ndarray

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]

    def sliding(self, width: int) -> np.ndarray:
        """The hash of the ``width`` symbols from each position on."""
        return (self.sums[width:] - self.sums[:-width]) * self.inverse_powers[:-width]


class PolynomialHasher:
    """Polynomial hashing modulo 2**64, which keeps the powers of its base between calls."""

    def __init__(self, base: int = HASH_BASE):
        self._base = base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def prefixes(self, symbols: np.ndarray) -> PrefixHashes:
        size = len(symbols) + 1
        if len(self._powers) < size:
            room = size + size // 4
            self._powers = np.cumprod(np.full(room, self._base, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(room, pow(self._base, -1, 2**64), np.uint64)
            )
        sums = np.zeros(size, np.uint64)
        np.multiply(symbols, self._powers[: size - 1], out=sums[1:])
        return PrefixHashes(np.cumsum(sums, out=sums), self._inverse_powers[:size])
