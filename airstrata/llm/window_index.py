"""Find benchmark items in texts using the SimHash of item-sized sliding windows.

Texts are tokenized into case-folded alphanumeric words and processed only as hashes. A window's
fingerprint is computed from its word bigrams, so a single edit flips few bits. Fingerprints are
split into four blocks, and any two within ``radius`` bits differ by at most ``radius // 4`` in
at least one block. Items are indexed under every block value within that distance, so four
lookups per window find every fingerprint within the radius.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from airstrata.llm.arrays import (
    HASH_BASE,
    BucketIndex,
    PolynomialHasher,
    flip_masks,
    expand_ranges,
    splitmix64,
)

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_CHARS_PER_BATCH = 2**17
_WINDOWS_PER_BATCH = 2**14
_WINDOW_CACHE_SIZE = 2**10

_SEPARATOR = re.compile(r"[\W_]")
# Kana and Han characters are written without spaces, so each counts as a word.
_CJK_RANGE = slice(0x3040, 0xA000)
_OTHER, _LETTER, _WHOLE_WORD = range(3)


class WordHasher:
    """Tokenizes texts and hashes each word."""

    def __init__(self):
        characters = np.arange(0x110000, dtype=np.uint32).view("U1")
        self._roles = np.strings.isalnum(characters).astype(np.uint8)
        self._roles[_CJK_RANGE] *= _WHOLE_WORD
        self._polynomial = PolynomialHasher()

    def words(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word hashes of all texts and the text boundary offsets."""
        casefolded = [(text or "").casefold() for text in texts]
        joined = "\n".join(casefolded)
        hashes = [np.empty(0, np.uint64)]
        starts = [np.empty(0, np.int64)]
        position = 0
        while position < len(joined):
            limit = position + _CHARS_PER_BATCH
            separator = _SEPARATOR.search(joined, limit, limit + _CHARS_PER_BATCH)
            end = separator.end() if separator else limit
            chunk_hashes, chunk_starts = self._hash_piece(joined[position:end])
            hashes.append(chunk_hashes)
            starts.append(chunk_starts + position)
            position = end
        text_starts = np.cumsum([0, *(len(text) + 1 for text in casefolded)])
        return np.concatenate(hashes), np.searchsorted(
            np.concatenate(starts), text_starts
        )

    def _hash_piece(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        char_classes = np.pad(self._roles.take(code_points), 1)
        is_boundary = (char_classes[:-1] & char_classes[1:]) != _LETTER
        starts = np.flatnonzero(is_boundary & (char_classes[1:] != _OTHER))
        ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _OTHER))
        return (
            splitmix64(self._polynomial.prefixes(code_points).between(starts, ends)),
            starts,
        )


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes = hashes * np.uint64(HASH_BASE) + words[offset : offset + count]
    return splitmix64(hashes)


class SimHashPrefixSums:
    """Per-bit prefix sums over ``features``, giving any window's SimHash in constant time."""

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._lane = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(features.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._lane, copy=False)
        )
        # Pack several counters into each machine word. Carries cancel when sums are subtracted.
        packed = bits.view(np.uint64)
        self._sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash of every sliding window of ``size`` features."""
        counts = (self._sums[size:] - self._sums[:-size]).view(self._lane)
        return np.packbits(counts > size // 2).view(np.uint64)


class HammingMultiIndex:
    """A multi-index for finding all ``fingerprints`` within ``radius`` bits of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.concatenate(
            [flip_masks(_BLOCK_BITS, n) for n in range(radius // _NUM_BLOCKS + 1)]
        )
        entry_ids = np.repeat(np.arange(len(fingerprints), dtype=np.int32), len(masks))
        self._tables = [
            BucketIndex((keys[:, None] ^ masks).ravel(), entry_ids, 2**_BLOCK_BITS)
            for keys in _block_keys(fingerprints)
        ]

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, entry indices) within the radius, once per matching block."""
        for table, keys in zip(self._tables, _block_keys(queries)):
            for query_ids, entry_ids in table.lookup(keys):
                differing_bits = queries[query_ids] ^ self._fingerprints.take(entry_ids)
                hits = np.flatnonzero(np.bitwise_count(differing_bits) <= self._radius)
                if hits.size:
                    yield query_ids[hits], entry_ids[hits]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class BenchmarkItem(NamedTuple):
    """A benchmark item. Shingles missing from ``weights`` have a default weight of 1."""

    item_id: int | None
    words: np.ndarray
    weights: dict[int, float]


class MatchConfig(NamedTuple):
    """Settings for matching a window to a benchmark item.

    An item's window size is its length rounded down to a roughly geometric sequence with ratio
    ``size_step``, so a few passes cover all items. Each item is fingerprinted at its start,
    middle and end. Exact verification always uses the item's full length.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    size_step: float = 1.25


class Match(NamedTuple):
    item_id: int | None
    first_word: int
    similarity: float


class _SizeClass(NamedTuple):
    """Indexed windows of one size, each with its item index and offset within that item."""

    blocks: HammingMultiIndex
    items: np.ndarray
    offsets: np.ndarray


class WindowIndex:
    """A fingerprint index over ``items``, each of which must be at least one shingle long."""

    def __init__(self, items: Sequence[BenchmarkItem], config: MatchConfig):
        self._items, self._matching = items, config
        windows_by_size = defaultdict(list)
        for item_idx, item in enumerate(items):
            bigrams = hash_shingles(item.words, 2)
            size = window_size(len(bigrams), config.size_step)
            fingerprints, max_offset = (
                SimHashPrefixSums(bigrams, size).fingerprints(size),
                len(bigrams) - size,
            )
            windows_by_size[size] += [
                (fingerprints[i], item_idx, i) for i in {0, max_offset // 2, max_offset}
            ]
        self._classes = {}
        for size, entries in windows_by_size.items():
            fingerprints, item_indices, offsets = map(np.array, zip(*entries))
            index = HammingMultiIndex(fingerprints, config.radius)
            self._classes[size] = _SizeClass(index, item_indices, offsets)
        self._widest = max(windows_by_size, default=1)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> list[list[Match]]:
        """Return the best match of each item found in each text, preferring the earliest on ties."""

        # Cache scores: in repetitive text, such as a table of zeros, a candidate recurs at every word.
        @lru_cache(_WINDOW_CACHE_SIZE)
        def score_window(item_idx: int, window: bytes) -> float:
            return self._similarity(
                self._items[item_idx], np.frombuffer(window, np.uint64)
            )

        best_matches = defaultdict(dict)
        for text_idx, item_idx, start in self._candidates(words, bounds):
            best = best_matches[text_idx].get(item_idx)
            if best and best.similarity == 1 and best.first_word <= start:
                continue
            item = self._items[item_idx]
            text_words = words[bounds[text_idx] : bounds[text_idx + 1]]
            first_word = max(start, 0)
            similarity = score_window(
                item_idx, text_words[first_word : start + len(item.words)].tobytes()
            )
            if similarity >= self._matching.threshold and (
                not best
                or (similarity, -first_word) > (best.similarity, -best.first_word)
            ):
                best_matches[text_idx][item_idx] = Match(
                    item.item_id, first_word, similarity
                )
        text_matches = (
            best_matches.get(text_idx, {}) for text_idx in range(len(bounds) - 1)
        )
        return [
            [by_item[item_idx] for item_idx in sorted(by_item)]
            for by_item in text_matches
        ]

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield candidates as [text index, item index, word offset of the item in the text]."""
        words, bounds = self._padded(words, bounds)
        for batch_start in range(0, len(words), _WINDOWS_PER_BATCH):
            batch_words = words[
                batch_start : batch_start + _WINDOWS_PER_BATCH + self._widest
            ]
            prefix_sums = SimHashPrefixSums(hash_shingles(batch_words, 2), self._widest)
            candidates = [np.empty((0, 3), np.int64)]
            for size, size_class in self._classes.items():
                fingerprints = prefix_sums.fingerprints(size)[:_WINDOWS_PER_BATCH]
                for positions, entry_ids in size_class.blocks.within_radius(
                    fingerprints
                ):
                    positions = positions + batch_start
                    text_indices = np.searchsorted(bounds, positions, side="right") - 1
                    starts = (
                        positions - bounds[text_indices] - size_class.offsets[entry_ids]
                    )
                    rows = np.column_stack(
                        [text_indices, size_class.items[entry_ids], starts]
                    )
                    candidates.append(rows[positions + size < bounds[text_indices + 1]])
            yield from _distinct_rows(np.concatenate(candidates)).tolist()

    def _padded(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad short texts with filler words, so a text with most of an item can fill a window."""
        lengths = np.diff(bounds)
        padding = np.clip(self._widest + 1 - lengths, 0, lengths // 4)
        text_indices, positions = expand_ranges(lengths, padding)
        filler = splitmix64(positions.astype(np.uint64))
        return (
            np.insert(words, bounds[text_indices + 1], filler),
            bounds + np.r_[0, np.cumsum(padding)],
        )

    def _similarity(self, item: BenchmarkItem, window: np.ndarray) -> float:
        """Compute the weighted Jaccard similarity of the item and window shingle multisets."""
        size = self._matching.shingle_words
        item_counts, window_counts = (
            Counter(hash_shingles(words, size).tolist())
            for words in (item.words, window)
        )

        def sum_weights(shingles: Counter) -> float:
            return sum(
                count * item.weights.get(shingle, 1.0)
                for shingle, count in shingles.items()
            )

        return sum_weights(item_counts & window_counts) / sum_weights(
            item_counts | window_counts
        )


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    """Sort and deduplicate rows. ``np.unique`` sorts them as records, which is much slower."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return np.concatenate([rows[:1], rows[1:][np.diff(rows, axis=0).any(axis=1)]])


def window_size(num_bigrams: int, size_step: float) -> int:
    """Round ``num_bigrams`` down to a size class. Sizes are odd to avoid SimHash bit ties."""
    size = 1
    while (next_size := max(size + 2, int(size * size_step) + 1) | 1) <= num_bigrams:
        size = next_size
    return size
