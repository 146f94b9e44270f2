"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan) as adapted by eSAIS (Bingmann, Fischer and Osipov).
A suffix is *S-type* if it sorts before the next one, otherwise *L-type*. An S-type suffix that
follows an L-type one is an *LMS* (leftmost S-type) suffix, also called a seed here. From the
sorted LMS suffixes, an ascending scan induces the order of the L-type suffixes, from which a
descending scan induces that of the S-type ones. The LMS suffixes are sorted by naming (ranking)
the LMS substrings and recursing on the reduced text of names.

Each scan keeps ``(key, position, LCP)`` tuples in a ``SpillingQueue`` and processes them in
batches. Texts and results are workspace arrays, which are memory-mapped when large.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.common.arrays import is_run_start
from tallymill.llm.external_memory import SpillingQueue, Workspace

# Texts are compared this many symbols at a time, so they need this many trailing zeros.
PADDING = 8

_UNKNOWN = -1
_SAMPLES_PER_RANGE = 16

# Ordered suffix positions, and the LCP of each suffix with the previous one in that order.
# The LCP array has one extra entry, so reversing both arrays gives the opposite ordering.
Ordering = tuple[np.ndarray, np.ndarray]


def build_suffix_array(text: np.ndarray, limit: int, workspace: Workspace) -> Ordering:
    """Return the suffix and LCP arrays of a text of positive symbols followed by ``PADDING`` zeros.

    The first zero is the sentinel and counts as the text's last symbol, so its suffix sorts first.
    LCP values are capped at ``limit``.
    """
    level = _Level(text, workspace)
    if level.length == 1:
        return np.zeros(1, np.int64), np.zeros(2, np.uint8)
    return level.induce(_sort_seeds(level, limit), limit)


def _sort_seeds(level: "_Level", limit: int) -> Ordering:
    workspace = level.workspace
    lms_positions = level.seeds()
    names, order, n_names = _name_substrings(level, lms_positions)
    if n_names < len(lms_positions):
        # LMS positions are at least two symbols apart, so the recursion needs only half the limit.
        order, reduced_lcp = build_suffix_array(names, (limit + 1) // 2, workspace)
    else:
        reduced_lcp = workspace.zeros(len(lms_positions), np.uint8)

    positions, lcp = level.new_ordering(len(lms_positions), limit)
    for chunk in workspace.chunks(len(lms_positions)):
        positions[chunk] = lms_positions[order[chunk]]
        lcp_slice = slice(max(chunk.start, 1), chunk.stop)
        known_lcp = (
            lms_positions[order[lcp_slice] + reduced_lcp[lcp_slice]]
            - positions[lcp_slice]
        )
        prev_positions = positions[lcp_slice.start - 1 : lcp_slice.stop - 1]
        lcp[lcp_slice] = level.common_prefix(
            prev_positions, positions[lcp_slice], known_lcp, limit
        )
    return positions, lcp


def _name_substrings(
    level: "_Level", lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Rank the LMS substrings, which run from each LMS position to the next.

    Returns the reduced text of ranks, the LMS indices in rank order, and the distinct rank count.
    """
    workspace = level.workspace
    lms_index_lookup = workspace.zeros(level.length // 2 + 1, lms_positions.dtype)
    for chunk in workspace.chunks(len(lms_positions)):
        lms_index_lookup[lms_positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
    # Inducing from unsorted LMS positions sorts all suffixes up to their next LMS position.
    partially_sorted, _ = level.induce(
        (lms_positions, workspace.zeros(len(lms_positions) + 1, np.uint8)), limit=0
    )

    names = workspace.zeros(len(lms_positions) - 1 + PADDING, lms_positions.dtype)
    order = workspace.zeros(len(lms_positions), lms_positions.dtype)
    order[0], n_ranked, last_name = len(lms_positions) - 1, 1, 0
    for chunk in workspace.chunks(level.length - 1):
        positions = partially_sorted[1:][chunk]
        positions = positions[level.is_seed(positions)]
        lms_indices = order[n_ranked : n_ranked + len(positions)] = lms_index_lookup[
            positions >> 1
        ]
        prev_positions = lms_positions[
            order[n_ranked - 1 : n_ranked - 1 + len(lms_indices)]
        ]
        lengths = lms_positions[lms_indices + 1] - positions + 1
        is_duplicate = (
            level.common_prefix(prev_positions, positions, 0, lengths) == lengths
        )
        is_duplicate[is_duplicate] = level.is_seed(
            (prev_positions + lengths - 1)[is_duplicate]
        )
        names[lms_indices] = last_name + np.cumsum(~is_duplicate)
        n_ranked = n_ranked + len(lms_indices)
        last_name = last_name + np.count_nonzero(~is_duplicate)
    return names, order, last_name + 1


class _Level:
    """One SA-IS recursion level. A suffix's key is twice its first symbol, plus one if S-type."""

    def __init__(self, text: np.ndarray, workspace: Workspace) -> None:
        self.workspace = workspace
        self.length = len(text) - PADDING + 1
        self._windows = sliding_window_view(text, PADDING)
        self._position_type = np.int32 if len(text) < 2**31 else np.int64
        self._top_key = (2 << int(text.max()).bit_length()) - 1
        self._keys = workspace.zeros(self.length, np.min_scalar_type(self._top_key))
        self._keys[-1] = 1
        for chunk in reversed(workspace.chunks(self.length - 1)):
            symbols = text[chunk].astype(np.int64)
            next_symbols = text[1:][chunk]
            run_ends = np.flatnonzero(symbols != next_symbols)
            is_s_type = np.append(
                (symbols < next_symbols)[run_ends], self._keys[chunk.stop] & 1
            )
            run_lengths = np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            self._keys[chunk] = 2 * symbols + np.repeat(is_s_type, run_lengths)

    def is_seed(self, positions: np.ndarray) -> np.ndarray:
        return self._keys[positions] & 1 > self._keys[positions - 1] & 1

    def seeds(self) -> np.ndarray:
        lms_positions = self.workspace.zeros(self.length // 2, self._position_type)
        count = 0
        for chunk in self.workspace.chunks(self.length):
            chunk_lms = chunk.start + np.flatnonzero(
                self.is_seed(np.arange(chunk.start, chunk.stop))
            )
            lms_positions[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        return lms_positions[:count]

    def new_ordering(self, length: int, limit: int) -> Ordering:
        zeros = self.workspace.zeros
        return zeros(length, self._position_type), zeros(
            length + 1, np.min_scalar_type(limit)
        )

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, known_lcp, limit
    ) -> np.ndarray:
        """Compute each suffix pair's LCP by direct comparison, from ``known_lcp`` to ``limit``."""
        lcp = known_lcp + np.zeros(len(left), np.int64)
        limit = limit + np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(lcp < limit)
        while len(pairs):
            offsets = lcp[pairs]
            mismatches = (
                self._windows[left[pairs] + offsets]
                != self._windows[right[pairs] + offsets]
            )
            mismatch_bits = mismatches.view("<u8")[:, 0]
            n_matched = (
                np.bitwise_count(~mismatch_bits & (mismatch_bits - np.uint64(1))) >> 3
            )
            lcp[pairs] = offsets = offsets + n_matched
            pairs = pairs[(n_matched == PADDING) & (offsets < limit[pairs])]
        return np.minimum(lcp, limit)

    def induce(self, lms_ordering: Ordering, limit: int) -> Ordering:
        """Induce the ascending order of all suffixes from the order of the LMS suffixes."""
        l_positions, lcp = self._scan(lms_ordering, limit, descending=False)
        positions, lcp = self._scan(
            (l_positions[::-1], lcp[::-1]), limit, descending=True
        )
        return positions[::-1], lcp[::-1]

    def _scan(self, ordering: Ordering, limit: int, descending: bool) -> Ordering:
        """Pop suffixes in order, pushing each one's predecessor if it has the type being induced.

        A descending scan complements the keys, so in both directions input suffixes have odd keys
        and induced suffixes have even keys. The ascending scan returns only the induced suffixes.
        """

        def get_keys(positions: np.ndarray) -> np.ndarray:
            return (self._keys[positions] ^ (self._top_key * descending)).astype(
                np.int64
            )

        queue = SpillingQueue(self.workspace, self._key_ranges(get_keys))
        for chunk in self.workspace.chunks(len(ordering[0])):
            keys, order = _stable_sort(get_keys(ordering[0][chunk]))
            queue.push(
                np.stack([keys, ordering[0][chunk][order], ordering[1][chunk][order]])
            )

        (out_positions, out_lcp), count = self.new_ordering(self.length, limit), 0
        # The sentinel suffix is never induced. Its LCP with any other is zero, and it goes last.
        last_position = out_positions[-1] = self.length - 1
        for tuples, key_range in queue.drain():
            min_pending_key = key_range.stop if len(key_range) > 1 else key_range.start
            if len(key_range) > 1:
                tuples = _induce_sort_range(tuples, get_keys, min_pending_key)
            keys, positions, lcp = tuples
            if limit:
                lcp[is_run_start(keys)] = _UNKNOWN
                lcp[positions == self.length - 1] = 0
                unresolved = np.flatnonzero(lcp == _UNKNOWN)
                prev_positions = np.where(
                    unresolved > 0, positions[unresolved - 1], last_position
                )
                lcp[unresolved] = self.common_prefix(
                    prev_positions, positions[unresolved], 0, limit
                )
            last_position = positions[-1]

            out_tuples = (
                tuples if descending else tuples.compress(keys & 1 == 0, axis=1)
            )
            out_slice = slice(count, count := count + out_tuples.shape[1])
            out_positions[out_slice], out_lcp[out_slice] = out_tuples[1], out_tuples[2]
            queue.push(
                _induce_predecessors(positions, lcp, get_keys, min_pending_key, limit)
            )
        count += descending
        return out_positions[:count], out_lcp[: count + 1]

    def _key_ranges(self, get_keys: Callable) -> np.ndarray:
        """Return range partition bounds at sampled key quantiles.

        Each pivot key, and therefore each frequent key, gets its own range.
        """
        sample_size = _SAMPLES_PER_RANGE * (2 * self.length // self.workspace.batch)
        sample = np.sort(
            get_keys(np.random.default_rng(0).integers(self.length, size=sample_size))
        )
        pivots = sample[_SAMPLES_PER_RANGE // 2 :: _SAMPLES_PER_RANGE]
        return np.unique(np.concatenate([[0, self._top_key + 1], pivots, pivots + 1]))


def _induce_predecessors(
    positions: np.ndarray, lcp: np.ndarray, get_keys: Callable, min_key: int, limit: int
) -> np.ndarray:
    """Return the predecessor tuples induced by a sorted batch, ordered by key.

    The LCP of two suffixes with the same first symbol is one more than the LCP of their
    successors, which is the range minimum of the LCP values between those successors.
    """
    keys = get_keys(positions - 1)
    source_indices = np.flatnonzero(
        (keys & 1 == 0) & (keys >= min_key) & (positions > 0)
    )
    keys, order = _stable_sort(keys[source_indices])
    source_indices = source_indices[order]
    induced_lcp = np.full(len(keys), _UNKNOWN)
    if limit and len(repeats := np.flatnonzero(~is_run_start(keys))):
        extended_lcp = np.minimum(lcp + 1, limit).astype(np.min_scalar_type(limit))
        induced_lcp[repeats] = _range_minima(
            extended_lcp, source_indices[repeats - 1] + 1, source_indices[repeats] + 1
        )
    return np.stack([keys, positions[source_indices] - 1, induced_lcp])


def _induce_sort_range(
    tuples: np.ndarray, get_keys: Callable, stop_key: int
) -> np.ndarray:
    """Sort a multi-key range, including the suffixes it induces within the same range.

    Induced suffixes sort after queued suffixes with the same key, in the order of their
    successors. Successors may also be in the range, so ties are broken by prefix doubling along
    the successor chains.
    """
    n_queued = offset = tuples.shape[1]
    batches = [tuples]
    successor_batches = [np.arange(n_queued)]
    while len(positions := batches[-1][1]):
        keys = get_keys(positions - 1)
        source_indices = np.flatnonzero(
            (keys & 1 == 0) & (keys < stop_key) & (positions > 0)
        )
        batches.append(
            np.stack(
                [
                    keys[source_indices],
                    positions[source_indices] - 1,
                    np.full_like(source_indices, _UNKNOWN),
                ]
            )
        )
        successor_batches.append(offset - len(positions) + source_indices)
        offset += len(source_indices)
    tuples = np.concatenate(batches, axis=1)
    successors = np.concatenate(successor_batches)

    keys, order = _stable_sort(tuples[0])
    unresolved = np.arange(len(order))
    rank = np.empty(len(order), np.int64)
    is_group_start = is_run_start(keys, np.minimum(order, n_queued))
    while True:
        rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_group_start)
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(unresolved):
            return tuples.take(order, axis=1)
        tied = order[unresolved]
        composite_keys = rank[tied] * len(order) + rank[successors[tied]]
        successors[tied] = successors[successors[tied]]
        tie_order = np.argsort(composite_keys)
        order[unresolved], is_group_start = tied[tie_order], is_run_start(
            composite_keys[tie_order]
        )


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices.

    Packing each key and index into one integer and sorting those is faster than ``argsort``.
    """
    shift = len(keys).bit_length()
    packed = np.sort(keys << shift | np.arange(len(keys)))
    return packed >> shift, packed & ((1 << shift) - 1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table of power-of-two ranges."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level, row in enumerate(table[:-1]):
        np.minimum(
            row[: -(1 << level)],
            row[1 << level :],
            out=table[level + 1, : -(1 << level)],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
