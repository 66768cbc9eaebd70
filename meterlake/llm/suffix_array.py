"""Suffix array construction and repeat detection for batches of sequences.

The sequences are concatenated into one symbol array. Their alphabets must be disjoint, and each
must end with a unique sentinel so that no match crosses a sequence boundary.
"""

import numpy as np

from meterlake.llm.arrays import run_starts, sort_with_indices


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    active_indices = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(active_indices):
        keys, sort_indices = sort_with_indices(keys)
        suffix_array[active_indices] = suffixes = suffix_array[active_indices][
            sort_indices
        ]
        is_run_start = run_starts(keys)
        rank[suffixes] = np.maximum.accumulate(active_indices * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        active_indices = active_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If the same symbol precedes both suffixes, their match ends at the same offset as the match at
    the previous text position. Only the remaining pairs are compared, and their LCP lengths sum to
    O(n log n) (Karkkainen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    size = len(symbols)
    first_symbols = symbols[suffix_array]
    preceding_symbols = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(
        ~run_starts(first_symbols) & run_starts(preceding_symbols)
    )
    pending = suffix_array[irreducible]
    offsets = suffix_array[irreducible - 1] - suffix_array[irreducible]
    ends = np.arange(size)
    ends[pending] += 1
    width = 1
    while len(pending):
        window = ends[pending, None] + np.arange(width)
        matches = symbols.take(window, mode="clip") == symbols.take(
            window + offsets[:, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        ends[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending = pending[all_match]
        offsets = offsets[all_match]
        width = min(2 * width, size // max(len(pending), 1))
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of repeated spans that would not repeat if extended.

    The longest repeat starting at a position is the depth of its suffix's innermost LCP interval,
    which is the larger of its two adjacent LCP values. That repeat is maximal unless it is
    contained in the one starting at the previous position.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(run_starts(ends) & (ends > np.arange(len(ends))))
    return starts, ends[starts]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping sorted spans, first dropping those under ``min_length``."""
    meets_min_length = ends - starts >= min_length
    starts = starts[meets_min_length]
    ends = ends[meets_min_length]
    is_group_start = starts > np.roll(ends, 1)
    is_group_start[:1] = True
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
