"""Re-Pair grammar compression of token ids (Larsson and Moffat, DCC 1999).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each round replaces many pairs at once.
When two occurrences overlap, the more frequent pair takes priority, as it would with sequential replacement.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from shelfwise.llm.batches import (
    get_buffer_and_offsets,
    split_bytes,
    sizes_to_offsets,
    run_starts,
)

TOKEN_ID = np.dtype("<u4")

# Minimum number of uses for a rule's savings to exceed its storage cost.
MIN_PAIR_COUNT = 4
PAIRS_PER_ROUND = 16_383
# Stop after the first round that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02

_SLOT_BITS = 18
# Use 2-byte symbols if that leaves capacity for one round of rules; otherwise use 4-byte symbols.
_NARROW_TERMINALS = (1 << 16) - PAIRS_PER_ROUND


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    The lowest symbols map to the token ids in ``terminals``. Each remaining symbol maps to a row of ``rules``, a pair
    of lower symbols. ``lengths`` holds each symbol's expanded length, and ``sequence`` expands to the original input.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_record(self) -> dict[str, int | bytes]:
        """Serialize the four arrays as little-endian bytes, with the symbol width in ``symbol_bytes``."""
        return {"symbol_bytes": self.sequence.itemsize} | {
            name: array.tobytes() for name, array in vars(self).items()
        }

    @classmethod
    def from_record(cls, record: Mapping[str, int | bytes]) -> "Grammar":
        """Deserialize a record produced by ``to_record``."""
        symbol_dtype = f"<u{record['symbol_bytes']}"
        return cls(
            np.frombuffer(record["terminals"], TOKEN_ID),
            np.frombuffer(record["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(record["lengths"], "<u4"),
            np.frombuffer(record["sequence"], symbol_dtype),
        )

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, using ``lengths`` to expand only symbols that overlap the range."""
        offsets = sizes_to_offsets(self.lengths.take(self.sequence))
        first_idx = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first_idx : np.searchsorted(offsets, end)]
        is_needed = np.bincount(symbols, minlength=len(self.lengths)) > 0
        table_offsets = sizes_to_offsets(self.lengths * is_needed)
        table = self._spell(
            np.flatnonzero(is_needed), table_offsets[:-1][is_needed], table_offsets[-1]
        )
        expanded, _ = get_buffer_and_offsets(
            split_bytes(table, table_offsets * TOKEN_ID.itemsize).take(symbols)
        )
        return np.frombuffer(expanded, TOKEN_ID)[
            start - offsets[first_idx] : end - offsets[first_idx]
        ]

    def _spell(self, symbols: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
        """Expand symbols into token ids at the given output offsets, one grammar level at a time."""
        ids = np.empty(size, TOKEN_ID)
        while len(symbols):
            is_rule = symbols >= len(self.terminals)
            ids[offsets[~is_rule]] = self.terminals[symbols[~is_rule]]
            left, right = self.rules[symbols[is_rule] - len(self.terminals)].T
            symbols = np.concatenate([left, right])
            offsets = np.concatenate(
                [offsets[is_rule], offsets[is_rule] + self.lengths[left]]
            )
        return ids


def _frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` of the most frequent pairs, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    run_offsets = np.flatnonzero(run_starts(sorted_pairs))
    counts = np.diff(run_offsets, append=len(sorted_pairs))
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    return sorted_pairs[
        run_offsets[
            frequent_idx[np.argsort(counts[frequent_idx], kind="stable")[-limit:]]
        ]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``candidates``, or 0 if absent.

    On a hash collision, the less frequent candidate also gets 0 and is deferred to a later round.
    """
    bits = 8 * pairs.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * (0x9E3779B97F4A7C15 >> (64 - bits)) >> (bits - _SLOT_BITS)
        ).astype(np.intp)

    hash_table = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        hash_to_slots(candidates),
        np.arange(1, len(candidates) + 1, dtype=np.uint16),
    )
    ranks = hash_table.take(hash_to_slots(pairs))
    return ranks * (np.insert(candidates, 0, 0).take(ranks) == pairs)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one round, returning the shortened sequence and up to ``limit`` new rules numbered from ``next_symbol``."""
    width = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()
    candidates = _frequent_pairs(pairs, limit)
    ranks = _lookup_pair_ranks(pairs, candidates)
    # Break ties in favor of odd positions so that a run of one symbol forms non-overlapping pairs.
    priority = np.pad(2 * ranks, 1)
    priority[2:-1:2] += ranks[1::2] > 0
    positions = np.flatnonzero(
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    candidate_idx = ranks.take(positions).astype(np.intp) - 1
    meets_min_count = (
        np.bincount(candidate_idx, minlength=len(candidates)) >= MIN_PAIR_COUNT
    )
    replace_mask = meets_min_count.take(candidate_idx)
    new_symbols = (np.cumsum(meets_min_count) + next_symbol - 1).astype(sequence.dtype)
    positions = positions[replace_mask]
    sequence[positions] = new_symbols.take(candidate_idx[replace_mask])
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.take(np.flatnonzero(keep_mask)), candidates[meets_min_count].view(
        sequence.dtype
    ).reshape(-1, 2)


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress a sequence of ids from a tokenizer's vocabulary into a Re-Pair grammar."""
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype(TOKEN_ID)
    symbol_dtype = np.dtype("<u2" if len(terminals) <= _NARROW_TERMINALS else "<u4")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(token_ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), "<u4")
    while len(sequence) > 1 and (
        max_new_rules := min(
            np.iinfo(symbol_dtype).max + 1 - len(lengths), PAIRS_PER_ROUND
        )
    ):
        prev_length = len(sequence)
        sequence, new_rules = _replace_pairs(sequence, len(lengths), max_new_rules)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if prev_length - len(sequence) < MIN_GAIN * prev_length:
            break
    return Grammar(terminals, rules, lengths, sequence)
