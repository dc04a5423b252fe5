"""Suffix arrays and maximal repeats for integer sequences that end in a unique sentinel symbol."""

import numpy as np

from shelfwise.llm.batches import run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling on suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_idx = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied_idx):
        sort_order = np.argsort(keys)
        suffix_array[tied_idx] = suffix_array[tied_idx][sort_order]
        is_group_start = run_starts(keys[sort_order])
        rank[suffix_array[tied_idx]] = np.maximum.accumulate(tied_idx * is_group_start)
        tied_idx = tied_idx[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            rank[suffix_array[tied_idx]] * size
            + rank[suffix_array[tied_idx] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, doubling the comparison width each round."""
    lengths, active_idx, width = (
        np.zeros(len(left), np.int64),
        np.flatnonzero(symbols[left] == symbols[right]),
        2,
    )
    while len(active_idx):
        offsets = lengths[active_idx, None] + np.arange(width)
        lhs, rhs = (
            symbols.take(starts[active_idx, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        n_matched = np.logical_and.accumulate(lhs == rhs, axis=1).sum(axis=1)
        lengths[active_idx] += n_matched
        active_idx, width = active_idx[n_matched == width], 2 * width
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same symbol, the LCP is one less than that of the suffix starting one position
    earlier, so only the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    is_irreducible = symbols[current - 1] != symbols[previous - 1]
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[current] += _match_lengths(symbols, current, previous)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted starts and ends of repeats of at least ``min_length`` symbols not contained in a longer repeat."""
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    # The innermost LCP interval containing a suffix gives the longest repeat starting at that position.
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        run_starts(ends) & (ends - np.arange(len(ends)) >= min_length)
    )
    return starts, ends[starts]
