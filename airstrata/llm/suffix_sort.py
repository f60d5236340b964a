"""Suffix sorting with merge sort and logarithmic-time, hash-based comparisons.

Two suffixes are compared by binary searching polynomial prefix hashes for their longest common
extension (LCE), then comparing the next byte. The final order is verified against the raw
bytes, so a hash collision costs time but can't change the result. Each step is vectorized
over all pending comparisons.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airstrata.llm.arrays import PolynomialHasher, PrefixHashes, find_run_starts

# Maps two arrays of suffix start offsets to one number per pair.
PairwiseFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PREFIX_BYTES = 8
_COMPARISON_BATCH_BYTES = 2**20


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, hasher: PolynomialHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``starts`` sorted by their first ``depth`` bytes, and an equals-previous mask.

    Each suffix must have at least ``depth`` bytes in ``data``. The sort is stable.
    """
    if not len(starts):
        return starts, np.zeros(0, bool)
    data = np.pad(data, (0, _PREFIX_BYTES))
    prefixes = np.ndarray(len(data) - _PREFIX_BYTES, ">u8", data, strides=1)[
        starts
    ].astype(np.uint64)
    prefixes >>= 8 * max(0, _PREFIX_BYTES - depth)
    prefix_order = np.argsort(prefixes, kind="stable")
    starts = starts[prefix_order]
    prefixes = prefixes[prefix_order]
    bucket_starts = find_run_starts(prefixes)
    tie_indices = np.flatnonzero(prefixes[1:] == prefixes[:-1]) + 1

    exact_lce = _make_exact_lce(data, depth)
    for lce in (_make_hashed_lce(hasher.prefixes(data), depth), exact_lce):
        order = _merge_sort(starts, bucket_starts, _make_comparator(data, depth, lce))
        previous = order[tie_indices - 1]
        current = order[tie_indices]
        comparisons = _make_comparator(data, depth, exact_lce)(
            starts[previous], starts[current]
        )
        if np.all((comparisons < 0) | ((comparisons == 0) & (previous < current))):
            break
    equals_previous = np.zeros(len(starts), bool)
    equals_previous[tie_indices] = comparisons == 0
    return starts[order], equals_previous


def _make_hashed_lce(hashes: PrefixHashes, depth: int) -> PairwiseFn:
    def hashes_match(
        a: np.ndarray, b: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        return hashes.between(a, a + length) == hashes.between(b, b + length)

    def compute_lce(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lengths = np.full(len(a), depth)
        mismatches = np.flatnonzero(~hashes_match(a, b, depth))
        a = a[mismatches]
        b = b[mismatches]
        matched_lengths = np.zeros(len(mismatches), np.int64)
        for power in reversed(range(depth.bit_length())):
            candidate_lengths = np.minimum(matched_lengths + 2**power, depth)
            matched_lengths = np.where(
                hashes_match(a, b, candidate_lengths),
                candidate_lengths,
                matched_lengths,
            )
        lengths[mismatches] = matched_lengths
        return lengths

    return compute_lce


def _make_exact_lce(data: np.ndarray, depth: int) -> PairwiseFn:
    windows = sliding_window_view(data, depth + 1)
    batch_size = _COMPARISON_BATCH_BYTES // depth + 1

    def compute_lce(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lengths = np.empty(len(a), np.int64)
        for batch_start in range(0, len(a), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            is_mismatch = windows[a[batch]] != windows[b[batch]]
            is_mismatch[:, depth] = True
            lengths[batch] = is_mismatch.argmax(axis=1)
        return lengths

    return compute_lce


def _make_comparator(data: np.ndarray, depth: int, lce: PairwiseFn) -> PairwiseFn:
    """Build a comparator that is negative if the first suffix is smaller and 0 if they're equal."""

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lengths = lce(a, b)
        return (data[a + lengths].astype(np.int16) - data[b + lengths]) * (
            lengths < depth
        )

    return compare


def _merge_sort(
    starts: np.ndarray, bucket_starts: np.ndarray, compare: PairwiseFn
) -> np.ndarray:
    """Return the permutation that stably sorts each bucket of ``starts``, merging bottom-up.

    To merge two runs, binary search the left run for the insertion point of each element of
    the right run. Elements of the left run then fill the remaining positions.
    """
    bucket_sizes = np.diff(bucket_starts, append=len(starts))
    order = np.arange(len(starts))
    indices = order.copy()
    bucket_size = np.repeat(bucket_sizes, bucket_sizes)
    offset = indices - np.repeat(bucket_starts, bucket_sizes)
    run_length = 1
    while (needs_merge := bucket_size > run_length).any():
        indices = indices[needs_merge]
        bucket_size = bucket_size[needs_merge]
        offset = offset[needs_merge]
        in_right_run = (offset & run_length) > 0
        right = indices[in_right_run]
        middle = right - (offset[in_right_run] & (run_length - 1))
        low, high = middle - run_length, middle.copy()
        active = np.arange(len(right))
        while active.size:
            probe = (low[active] + high[active]) // 2
            precedes = compare(starts[order[probe]], starts[order[right[active]]]) <= 0
            low[active[precedes]] = probe[precedes] + 1
            high[active[~precedes]] = probe[~precedes]
            active = active[low[active] < high[active]]
        # Insertion points decrease only on a hash collision; the running max avoids losing suffixes.
        destinations = np.maximum.accumulate(low) + right - middle
        is_occupied = np.zeros(len(starts), bool)
        is_occupied[destinations] = True
        left_values = order[indices[~in_right_run]]
        right_values = order[right]
        order[destinations], order[indices[~is_occupied[indices]]] = (
            right_values,
            left_values,
        )
        run_length *= 2
    return order
