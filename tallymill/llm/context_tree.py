"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens), computed from count tables.

Each byte is modelled as eight binary decisions. A node is identified by the current byte's bit
prefix and a context of preceding bytes; its children extend that context by one older byte. Each
node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's weighted
probabilities, which makes the root a Bayesian mixture over all prunings of the tree.

An n-gram is packed into an integer, with the context in the high bytes (most recent first) and the
next byte in the lowest byte. A node id stores the bit prefix above the context, so dropping its
lowest byte gives the parent id.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallymill.llm.common.arrays import find_runs
from tallymill.llm.common.texts import Texts

MAX_DEPTH = 6
# Nodes at this depth or deeper belong to the subtree keyed by their two most recent bytes.
SUBTREE_DEPTH = 2
# Sentinel byte that never occurs in UTF-8. It ends a text and pads the context before its start.
BOUNDARY = 0xFF


@dataclass(frozen=True)
class Nodes:
    """The nodes at one depth, sorted by node id (``numbers``).

    ``counts`` has a row for zeros and one for ones. ``log_weighted`` is the natural logarithm of
    the weighted probability, and ``own_share`` the fraction of it from the node's own KT estimate.
    """

    numbers: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls,
        node_ids: np.ndarray,
        counts: np.ndarray,
        child_log_probs: np.ndarray | None,
    ) -> "Nodes":
        """Aggregate id-sorted entries into nodes. ``child_log_probs`` is None for leaves."""
        starts, _ = find_runs(node_ids)
        counts = np.add.reduceat(counts, starts, axis=1)
        log_kt = (
            _log_gamma(counts[0], 0.5) + _log_gamma(counts[1], 0.5) - math.log(math.pi)
        )
        log_kt -= _log_gamma(counts.sum(axis=0), 1)
        if child_log_probs is None:
            return cls(node_ids[starts], counts, log_kt, np.ones(len(log_kt)))
        log_sum = np.logaddexp(log_kt, np.add.reduceat(child_log_probs, starts))
        return cls(
            node_ids[starts], counts, log_sum - math.log(2), np.exp(log_kt - log_sum)
        )

    def parents(self) -> "Nodes":
        """Aggregate these nodes into their parents."""
        return Nodes.weigh(self.numbers >> 8, self.counts, self.log_weighted)

    def predict(
        self, node_ids: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix these nodes' KT estimates for ``bits`` with their children's predictions."""
        idx = np.searchsorted(self.numbers, node_ids)
        kt_probs = (self.counts[bits, idx] + 0.5) / (
            self.counts[0, idx] + self.counts[1, idx] + 1
        )
        return child_probs + self.own_share[idx] * (kt_probs - child_probs)


def extract_ngrams(texts: Texts, depth: int) -> np.ndarray:
    """Return the packed n-gram for every byte and every end-of-text marker."""
    data = texts.data.copy()
    data[texts.offsets[1:] - 1] = BOUNDARY
    shifted = Texts(np.concatenate([np.zeros(depth, np.uint8), data]), texts.offsets)
    contexts = shifted.eight_bytes()[: len(data)].view("<i8") & (1 << 8 * depth) - 1
    for context_len in range(depth):
        positions = texts.offsets[:-1] + context_len
        contexts[positions[positions < texts.offsets[1:]]] |= (
            1 << 8 * (depth - context_len)
        ) - 1
    return contexts << 8 | data


def compute_subtree_roots(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> list[Nodes]:
    """Return the subtree roots for each of the eight bits. ``grams`` must cover whole subtrees."""
    return [
        _build_subtrees(grams, counts, depth, bit_index)[2][-1]
        for bit_index in range(8)
    ]


def log10_probabilities(
    grams: np.ndarray, counts: np.ndarray, depth: int, crown: list[Nodes]
) -> np.ndarray:
    """Return log10 P(byte | context) per n-gram. ``crown`` holds the levels above the subtrees."""
    log_probs = np.zeros(len(grams))
    for bit_index in range(8):
        leaves, bits, levels = _build_subtrees(grams, counts, depth, bit_index)
        probs = np.zeros(len(grams))
        for height, nodes in enumerate([*levels, *crown]):
            probs = nodes.predict(leaves >> 8 * height, bits, probs)
        log_probs += np.log10(probs)
    return log_probs


def _build_subtrees(
    grams: np.ndarray, counts: np.ndarray, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray, list[Nodes]]:
    """Return each n-gram's leaf id and bit at ``bit_index``, and the subtree levels bottom-up."""
    bit_prefix = (grams & 0xFF | 0x100) >> (8 - bit_index)
    leaves = bit_prefix << 8 * depth | grams >> 8
    bits = grams >> (7 - bit_index) & 1
    order = np.argsort(leaves)
    bit_counts = np.stack([counts * (1 - bits), counts * bits])
    levels = [Nodes.weigh(leaves[order], bit_counts[:, order], None)]
    while len(levels) <= depth - SUBTREE_DEPTH:
        levels.append(levels[-1].parents())
    return leaves, bits, levels


def _log_gamma(counts: np.ndarray, pseudocount: float) -> np.ndarray:
    codes, uniques = pd.factorize(counts)
    return np.array([math.lgamma(count + pseudocount) for count in uniques.tolist()])[
        codes
    ]
