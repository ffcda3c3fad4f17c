"""Re-Pair compression of a sequence of ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces many distinct pairs
at once; where two overlap, the more frequent one takes priority, as it would with sequential replacement.
"""

from dataclasses import dataclass

import numpy as np

from lapledger.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Storing a rule and its length costs three symbols, so a rule needs at least four uses to save space.
_MIN_PAIR_COUNT = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed id sequence in which symbols below ``first_rule`` are terminals (literal ids).

    Symbol ``first_rule + i`` expands to the pair ``rules[i]`` and decodes to ``lengths[i]`` ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        symbols = ids.astype(np.uint32)
        first_rule = int(symbols.max(initial=0)) + 1
        rules = np.zeros((0, 2), np.uint32)
        lengths = np.ones(first_rule, np.uint32)
        while (previous_length := len(symbols)) > _MIN_PAIR_COUNT:
            symbols, new_rules = _replace_pairs(symbols, len(lengths))
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
            )
            if previous_length - len(symbols) < _MIN_GAIN * previous_length:
                break
        return cls(first_rule, rules, lengths[first_rule:], symbols)

    def decode(self) -> np.ndarray:
        """Decode the full id sequence. Each rule is expanded once and then copied to every occurrence."""
        lengths = self._symbol_lengths()
        expansions = np.arange(len(lengths), dtype=np.uint32)
        while len(expansions) < lengths.sum():
            expansions = self._expand(expansions)
        return expansions[
            concat_ranges(
                lengths_to_offsets(lengths)[self.symbols], lengths[self.symbols]
            )
        ]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, using rule lengths to skip symbols outside the range."""
        lengths = self._symbol_lengths()
        symbols = self.symbols
        while start < stop:
            offsets = lengths_to_offsets(lengths[symbols])
            first_idx = np.searchsorted(offsets[1:], start, "right")
            symbols = symbols[first_idx : np.searchsorted(offsets, stop)]
            if (symbols < self.first_rule).all():
                return symbols
            symbols = self._expand(symbols)
            start = start - offsets[first_idx]
            stop = stop - offsets[first_idx]
        return symbols[:0]

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand one level by replacing each nonterminal with its pair."""
        positions = np.flatnonzero(symbols >= self.first_rule)
        pairs = self.rules[symbols[positions] - self.first_rule]
        expanded = symbols.copy()
        expanded[positions] = pairs[:, 1]
        return np.insert(expanded, positions, pairs[:, 0])


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass, returning the shortened sequence and the new rules, numbered from ``next_symbol``."""
    ranks = _pair_ranks(symbols, next_symbol)
    # All pairs in a run of one symbol have the same rank, so break ties by selecting every other position.
    priority = np.zeros(len(ranks) + 2, np.int32)
    priority[1:-1] = 2 * ranks
    priority[1:-1:2] += 1
    is_candidate = (
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:]) & (ranks > 0)
    )
    positions = np.flatnonzero(is_candidate)
    candidate_ranks = ranks[positions]
    is_frequent = np.bincount(candidate_ranks) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(is_frequent[candidate_ranks])
    positions = positions[selected]
    rule_ids = (np.cumsum(is_frequent) - 1)[candidate_ranks[selected]]

    position_by_rule = np.zeros(is_frequent.sum(), np.int64)
    position_by_rule[rule_ids] = positions
    rules = np.stack([symbols[position_by_rule], symbols[position_by_rule + 1]], axis=1)
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    symbols[positions] = next_symbol + rule_ids
    return np.compress(keep_mask, symbols), rules


def _pair_ranks(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Rank the pair starting at each position. More frequent pairs rank higher; those below the minimum count get 0."""
    pairs, positions = _sort_with_indices(
        symbols[:-1].astype(np.int64) * alphabet_size + symbols[1:], alphabet_size**2
    )
    counts = np.diff(run_offsets(pairs))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    # Break ties randomly. With id order, a repeated ascending sequence would have only its last pair replaced per pass.
    tie_breakers = np.random.default_rng(0).random(len(frequent))
    rank_by_pair = np.zeros(len(counts), np.int32)
    rank_by_pair[frequent[np.argsort(counts[frequent] + tie_breakers)]] = np.arange(
        1, len(frequent) + 1
    )
    ranks = np.empty(len(pairs), np.int32)
    ranks[positions] = np.repeat(rank_by_pair, counts)
    return ranks


def _sort_with_indices(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices. All values must be below ``upper_bound``.

    Indices are packed into the spare bits when they fit, which is six times faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        indices = np.argsort(values)
        return values[indices], indices
    values <<= index_bits
    values |= np.arange(len(values))
    values.sort()
    return values >> index_bits, values & ((1 << index_bits) - 1)
