"""Re-Pair compression of a sequence of token ids (based on Larsson and Moffat)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallymill.llm.common.arrays import find_runs

# A rule stores two symbols and a length, so it needs at least this many uses to save space.
_MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols, each representing a token or a pair of lower-numbered symbols.

    A symbol ``s < len(terminals)`` is the token ``terminals[s]``. Higher symbols map to the rules
    in order: rule ``r`` expands to ``lefts[r], rights[r]`` and covers ``lengths[r]`` tokens.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the tokens in ``[start, stop)`` without expanding rules outside that range."""
        n_terminals = len(self.terminals)
        symbol_lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        symbols = self.sequence.astype(np.int64)
        ends = np.cumsum(symbol_lengths[symbols])
        total_tokens = int(ends[-1]) if len(ends) else 0
        stop = total_tokens if stop is None else min(stop, total_tokens)
        tokens = np.empty(max(stop - start, 0), "<u4")
        lefts = self.lefts.astype(np.int64)
        rights = self.rights.astype(np.int64)
        while len(symbols):
            if len(tokens) < total_tokens:
                overlaps_range = (ends > start) & (
                    ends - symbol_lengths[symbols] < stop
                )
                symbols = symbols[overlaps_range]
                ends = ends[overlaps_range]
            terminal_indices = np.flatnonzero(symbols < n_terminals)
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            tokens[ends[terminal_indices] - (start + 1)] = self.terminals[
                symbols[terminal_indices]
            ]
            rules = symbols[nonterminal_indices] - n_terminals
            ends = ends[nonterminal_indices]
            right_symbols = rights[rules]
            symbols = np.concatenate([lefts[rules], right_symbols])
            ends = np.concatenate([ends - symbol_lengths[right_symbols], ends])
        return tokens


def compress(tokens: np.ndarray, min_gain: float = 0.005) -> Grammar:
    """Build a grammar by repeatedly replacing frequent pairs with new symbols.

    Stops when a pass would shorten the sequence by a fraction of ``min_gain`` or less.

    The classic algorithm replaces one pair per pass. Here a pass replaces every occurrence that
    is more frequent than both pairs overlapping it, since classic Re-Pair would merge it first.
    """
    sequence, terminals = pd.factorize(tokens)
    symbol_lengths = np.ones(len(terminals), np.int64)
    lefts = rights = np.empty(0, np.int64)
    while len(sequence) > 1:
        n_symbols = len(symbol_lengths)
        pair_ids, pairs = pd.factorize(
            sequence[:-1] * n_symbols + sequence[1:], size_hint=1 << 16
        )
        positions = _select_merge_positions(pair_ids)
        is_frequent = (
            np.bincount(pair_ids[positions], minlength=len(pairs)) >= _MIN_USES
        )
        positions = positions[is_frequent[pair_ids[positions]]]
        if len(positions) <= min_gain * len(sequence):
            break
        left, right = np.divmod(pairs[is_frequent], n_symbols)
        lefts = np.append(lefts, left)
        rights = np.append(rights, right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[left] + symbol_lengths[right]
        )
        sequence[positions] = (np.cumsum(is_frequent) + (n_symbols - 1))[
            pair_ids[positions]
        ]
        sequence = np.delete(sequence, positions + 1)
    return Grammar(terminals, lefts, rights, symbol_lengths[len(terminals) :], sequence)


def _select_merge_positions(pair_ids: np.ndarray) -> np.ndarray:
    """Return the positions of frequent pairs that outrank both neighbouring pairs.

    In a run such as ``aaaa``, every other position is selected so that merges don't overlap.
    """
    counts = np.bincount(pair_ids)
    rank = (counts * len(counts) + np.arange(len(counts)))[pair_ids]
    is_candidate = rank >= _MIN_USES * len(counts)
    is_candidate[1:] &= rank[1:] >= rank[:-1]
    is_candidate[:-1] &= rank[:-1] >= rank[1:]
    positions = np.flatnonzero(is_candidate)
    run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[run_starts], run_lengths)) & 1 == 0
    ]
