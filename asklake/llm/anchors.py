"""Minimizers (Roberts et al., 2004): keys shared by identical windows and most adjacent ones.

A window's anchor (its minimizer) is the minimum hash over its fixed-length substrings.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from asklake.llm.batches import concat_ranges

WINDOWS_AT_ONCE = 2**16


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    The number of windows per run is capped at the window size in bytes. A run is periodic if its
    anchor occurs more than once; only periodic runs can contain duplicate windows.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover each window of the texts delimited by ``offsets`` exactly once."""
    multipliers = (
        np.random.default_rng(anchor_bytes).integers(2**64, size=64, dtype=np.uint64)
        | 3
    )
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_AT_ONCE):
        chunk = data[chunk_start : chunk_start + WINDOWS_AT_ONCE + window - 1]
        hashes = (chunk + np.uint64(1)) * multipliers[0]
        for step, multiplier in zip(_doubling_steps(anchor_bytes), multipliers[1:]):
            hashes = hashes[:-step] * multiplier + hashes[step:]
        anchors = hashes
        for step in _doubling_steps(window - anchor_bytes + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])

        is_start = np.append(True, anchors[1:] != anchors[:-1])
        low, high = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(anchors)]
        )
        is_start[boundaries[low:high] - chunk_start] = True
        starts = np.flatnonzero(is_start)
        starts = concat_ranges(
            starts, -(-np.diff(starts, append=len(anchors)) // window), window
        )
        # An anchor is repeated if it slides out of the window and the minimum hash is unchanged.
        is_repeated = np.append(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:], False
        )

        rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        runs = AnchorRuns(
            rows,
            chunk_start + starts - offsets[rows],
            np.diff(starts, append=len(anchors)),
            anchors[starts].view(np.int64),
            np.logical_or.reduceat(is_repeated, starts),
        )
        in_bounds = chunk_start + starts + window <= offsets[rows + 1]
        yield AnchorRuns(*(column[in_bounds] for column in runs))


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from size 1 to ``width`` by doubling."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2
