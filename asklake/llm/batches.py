"""Helpers to convert Arrow batches to flat numpy arrays and split them into bounded chunks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, lengths and step."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into chunks and return their index ranges.

    Each chunk is smaller than ``chunk_size``, excluding its last segment.
    """
    _, chunk_starts = np.unique(offsets[:-1] // chunk_size, return_index=True)
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches.

    Yields each batch with the row offsets of its groups. Groups must be of bounded size.
    """
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(combined[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if offsets[-1]:
            yield combined[: offsets[-1]], offsets
        pending = combined[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
