"""Minimizers (Roberts et al.): anchor hashes shared by identical byte strings at any position."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.common.arrays import GOLDEN_GAMMA, mix64, is_run_start
from tallymill.llm.common.texts import Texts, text_slices

# Maximum length of a run of windows, so repetitive text can't become one huge passage.
SECTION_BYTES = 4096

_SLICE_BYTES = 1 << 15


class AnchoredRuns(NamedTuple):
    """Runs of windows that start in ``[start, stop)`` of text ``row`` and share an ``anchor``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchored_runs(column: pa.ChunkedArray, window: int) -> AnchoredRuns:
    """Group all ``window``-byte substrings of the texts into runs that share an anchor.

    A window's anchor is its minimum k-gram hash, where k is three fifths of the window size. That
    is long enough to make chance matches rare, while adjacent windows usually share an anchor.
    """
    parts = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    for rows in text_slices(column, _SLICE_BYTES):
        texts = Texts.of(column[rows])
        anchors = _compute_anchors(texts, window)
        offsets = texts.offsets[:-1]
        valid_ends = np.maximum(texts.offsets[1:] - window, offsets)
        is_boundary = is_run_start(anchors)
        is_boundary[offsets] = is_boundary[valid_ends] = is_boundary[
            ::SECTION_BYTES
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        row = np.searchsorted(offsets, boundaries, "right") - 1
        valid_idx = np.flatnonzero(boundaries < valid_ends[row])
        row = row[valid_idx]
        start = boundaries[valid_idx]
        stop = boundaries[valid_idx + 1]
        parts.append(
            (
                rows.start + row,
                start - offsets[row],
                stop - offsets[row],
                anchors[start],
            )
        )
    *positions, anchors = map(np.concatenate, zip(*parts))
    return AnchoredRuns(*positions, mix64(anchors))


def _compute_anchors(texts: Texts, window: int) -> np.ndarray:
    """Return the anchor of the window at each position; invalid if it crosses a text boundary."""
    kgram_size = max(3 * window // 5, 1)
    covered = min(kgram_size, 8)
    hashes = mix64((texts.eight_bytes() << np.uint64(64 - 8 * covered)) + GOLDEN_GAMMA)
    while step := min(covered, kgram_size - covered):
        hashes[:-step] = (
            hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    covered = 1
    while step := min(covered, window - kgram_size + 1 - covered):
        hashes[:-step] = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
