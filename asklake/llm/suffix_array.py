"""Two-stage suffix sorting for a block of bytes (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np

from asklake.llm.batches import lengths_to_offsets

PAIRS_PER_BATCH = 2_048


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (smaller than their successor) are sorted directly; they fill the tail of
    their first byte's bucket. L-type suffixes are placed by induced sorting: each has a smaller
    successor, which a left-to-right scan of the buckets has already visited.
    """
    is_s_type = _s_type_mask(data)
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    alphabet = np.flatnonzero(np.diff(bounds))
    suffixes = np.empty(len(data), np.int64)

    prefixes = _prefix_windows(data, max(depth, 8))
    sort_keys = leading_bytes(data)
    s_starts = np.flatnonzero(is_s_type)
    s_starts = s_starts[np.argsort(data[s_starts], kind="stable")]
    s_bounds = np.searchsorted(data[s_starts], np.arange(257))
    for byte in alphabet:
        starts = s_starts[s_bounds[byte] : s_bounds[byte + 1]]
        suffixes[bounds[byte + 1] - len(starts) : bounds[byte + 1]] = _sort_by_prefix(
            starts, sort_keys, prefixes
        )

    bucket_heads = bounds[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        starts = successors[follows_l_type[successors]] - 1
        starts = starts[np.argsort(data[starts], kind="stable")]
        counts = np.bincount(data[starts], minlength=256)
        bucket_heads[:] += counts
        suffixes[
            (bucket_heads - counts.cumsum())[data[starts]] + np.arange(len(starts))
        ] = starts

    induce(np.array([len(data)]))
    for byte in alphabet:
        cursor = bounds[byte]
        while cursor < bucket_heads[byte]:
            pending = suffixes[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffixes[cursor : bounds[byte + 1]])
    return suffixes


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of adjacent ``suffixes``, capped at ``depth`` bytes."""
    prefixes = _prefix_windows(data, depth)
    lcp = np.minimum(len(data) - np.maximum(suffixes[:-1], suffixes[1:]), depth)
    for start in range(0, len(lcp), PAIRS_PER_BATCH):
        block = prefixes[suffixes[start : start + PAIRS_PER_BATCH + 1]]
        is_mismatch = block[:-1] != block[1:]
        match_lengths = is_mismatch.argmax(axis=1)
        match_lengths[(match_lengths == 0) & ~is_mismatch[:, 0]] = depth
        pairs = slice(start, start + PAIRS_PER_BATCH)
        lcp[pairs] = np.minimum(lcp[pairs], match_lengths)
    return lcp


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """Pack the first eight bytes of each suffix, zero-padded, into an order-preserving integer."""
    return _prefix_windows(data, 8).view(">u8")[:, 0].astype(np.uint64)


def _sort_by_prefix(
    starts: np.ndarray, sort_keys: np.ndarray, prefixes: np.ndarray
) -> np.ndarray:
    """Sort suffixes by their leading bytes, comparing full prefixes only to break ties."""
    starts = starts[np.argsort(sort_keys[starts])]
    equals_next = np.diff(sort_keys[starts]) == 0
    tie_indices = np.flatnonzero(
        np.append(equals_next, False) | np.append(False, equals_next)
    )
    # Order by descending offset so a suffix truncated by the end of the data sorts first in a tie.
    tied_starts = np.sort(starts[tie_indices])[::-1]
    tie_order = np.argsort(
        prefixes[tied_starts].view(f"V{prefixes.shape[1]}").ravel(), kind="stable"
    )
    starts[tie_indices] = tied_starts[tie_order]
    return starts


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. The byte after a run of equal bytes sets its type; the last run is L."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, depth)), depth)
