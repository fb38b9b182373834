"""Suffix array construction and search for a single partition of a corpus."""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import run_start_mask, sort_with_indices


class SuffixArray(NamedTuple):
    """Suffixes sorted by a fixed-length prefix.

    `order` lists their start positions in sorted order. `pointers` maps each position to its bucket,
    identified by the 1-based index of the bucket's first entry in `order`. Suffixes share a bucket
    if their prefixes are equal.
    """

    symbols: np.ndarray
    order: np.ndarray
    pointers: np.ndarray

    def lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search ranges of `order` whose suffixes share a prefix of `depth` symbols.

        Returns the first index in each range where the next symbol is at least that range's target.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def build_suffix_array(symbols: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes of a non-negative symbol array by exactly their first `depth` symbols.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their
    leading q symbols. Each bucket with multiple suffixes is then refined by sorting them on the
    bucket pointer at a given offset. Those pointers were refined in the previous pass, so the offset
    doubles each time. Suffixes in singleton buckets are never moved again.
    """
    size = len(symbols)
    keys, sorted_depth = _encode_q_grams(symbols, depth)
    order = np.empty(size, np.int64)
    pointers = np.zeros(size + 1, np.int64)
    ranks = suffixes = np.arange(size)
    while True:
        keys, sort_indices = sort_with_indices(keys)
        order[ranks] = suffixes = suffixes[sort_indices]
        is_bucket_start = run_start_mask(keys)
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start) + 1
        tied = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if sorted_depth == depth or not len(tied):
            return SuffixArray(symbols, order, pointers[:size])
        ranks, suffixes = ranks[tied], suffixes[tied]
        offset = min(sorted_depth, depth - sorted_depth)
        next_pointers = pointers.take(suffixes + offset, mode="clip")
        keys = pointers[suffixes] << size.bit_length() | next_pointers
        sorted_depth += offset


def _encode_q_grams(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's first q symbols into an integer, and return the packed values and q.

    q is as large as possible, up to `depth`, while leaving enough bits for a position.
    """
    size = len(symbols)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    q = min(depth, max((63 - size.bit_length()) // bits, 1))
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(q, np.int64)])
    grams = np.zeros(size, np.int64)
    for shift in range(q):
        grams <<= bits
        grams |= padded[shift : shift + size]
    return grams, q
