"""Re-Pair compression (Larsson and Moffat, 1999): replace frequent symbol pairs with new symbols.

Each pass counts all adjacent pairs and replaces the most frequent ones in a single batch. When two
pairs overlap, the more frequent one takes priority, as it would with sequential replacement.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.common.ragged import lengths_to_offsets, run_offsets

SYMBOLS_PER_CHECKPOINT = 256

# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
_MIN_PAIR_COUNT = 5
_RULES_PER_PASS = 4096
_MIN_GAIN_PER_PASS = 0.005
_HASH_BITS = 18


def symbol_dtype(terminals: int) -> np.dtype:
    """Return uint16 if it fits the terminals plus one pass of rules, otherwise uint32."""
    return np.dtype("<u2" if terminals + _RULES_PER_PASS <= 2**16 else "<u4")


def _pair_keys(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the symbol width."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()


def _most_frequent_pairs(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` pairs that meet ``_MIN_PAIR_COUNT``, by ascending frequency."""
    sorted_keys = np.sort(keys)
    # Drop the first _MIN_PAIR_COUNT - 1 occurrences of each pair, which filters out rare pairs.
    frequent = sorted_keys[_MIN_PAIR_COUNT - 1 :][
        sorted_keys[_MIN_PAIR_COUNT - 1 :] == sorted_keys[: 1 - _MIN_PAIR_COUNT]
    ]
    offsets = run_offsets(frequent)
    return frequent[offsets[:-1]][np.argsort(np.diff(offsets), kind="stable")[-limit:]]


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    bits = 8 * keys.itemsize
    odd_multiplier = keys.dtype.type(int(2**bits * (5**0.5 - 1) / 2) | 1)
    return (keys * odd_multiplier >> (bits - _HASH_BITS)).astype(np.intp)


def _find_occurrences(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping matches and each match's index into ``pairs``.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    rank_by_slot = np.zeros(2**_HASH_BITS, np.uint16)
    np.maximum.at(
        rank_by_slot, _hash_slots(pairs), np.arange(1, len(pairs) + 1, dtype=np.uint16)
    )
    rank = rank_by_slot[_hash_slots(keys)]
    rank *= np.append(pairs[:1], pairs).take(rank) == keys

    # All pairs in a run of one symbol have the same rank, so break ties in favour of even positions.
    priority = np.ones(len(keys) + 2, np.uint16)
    priority[1:-1] = 2 * rank
    priority[1:-1:2] += 1
    is_selected = (
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:]) & (rank > 0)
    )
    positions = np.flatnonzero(is_selected)
    return positions, rank[positions].astype(np.intp) - 1


def _replace_frequent_pairs(
    sequence: np.ndarray, next_symbol: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules."""
    keys = _pair_keys(sequence)
    pairs = _most_frequent_pairs(keys, limit)
    if len(pairs):
        positions, pair_idx = _find_occurrences(keys, pairs)
        is_frequent = np.bincount(pair_idx, minlength=len(pairs)) >= _MIN_PAIR_COUNT
        pairs = pairs[is_frequent]
        positions = positions[is_frequent[pair_idx]]
        pair_idx = pair_idx[is_frequent[pair_idx]]
        sequence[positions] = (next_symbol + lengths_to_offsets(is_frequent))[pair_idx]
        sequence = np.delete(sequence, positions + 1)
    return sequence, pairs.view(sequence.dtype).reshape(-1, 2)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair compressed token sequence that supports random access.

    Symbols below ``terminals`` are token ids; symbol ``terminals + n`` expands to ``rules[n]``.
    ``rule_lengths`` holds each rule's expanded length, and ``marks`` the token offset of every
    256th symbol of ``sequence``. Together they locate any token without expanding earlier ones.
    """

    terminals: int
    marks: np.ndarray
    rule_lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        terminals = int(token_ids.max(initial=0)) + 1
        sequence = token_ids.astype(symbol_dtype(terminals))
        rules = np.zeros((0, 2), sequence.dtype)
        lengths = np.ones(terminals, "<u4")
        while len(sequence) > _MIN_PAIR_COUNT and (
            n_free_symbols := 256**sequence.itemsize - len(lengths)
        ):
            prev_length = len(sequence)
            sequence, new_rules = _replace_frequent_pairs(
                sequence, len(lengths), min(n_free_symbols, _RULES_PER_PASS)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)]
            )
            if prev_length - len(sequence) < _MIN_GAIN_PER_PASS * prev_length:
                break
        marks = lengths_to_offsets(lengths[sequence])[::SYMBOLS_PER_CHECKPOINT].copy()
        return cls(terminals, marks, lengths[terminals:], rules, sequence)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.rule_lengths])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the blocks that cover them."""
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            start_block * SYMBOLS_PER_CHECKPOINT : stop_block * SYMBOLS_PER_CHECKPOINT
        ]
        positions = lengths_to_offsets(self._lengths.take(symbols))
        token_ids = np.empty(positions[-1], "<u4")
        positions = positions[:-1]
        while len(symbols):
            token_ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left)]
            )
        return token_ids[
            start - self.marks[start_block] : stop - self.marks[start_block]
        ]
