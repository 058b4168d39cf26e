"""Word shingle sets for a batch of texts, stored as 64-bit hashes in one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from asklake.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
)

CHUNK_BYTES = 1024**2
MATRIX_CELLS = 4 * 1024**2

# The shifts and multipliers of the SplitMix64 finaliser.
MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class ShingleSets(NamedTuple):
    """Flattened shingle sets, where set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-shingle values to one value per set, returning 0 for empty sets."""
        non_empty = self.sizes > 0
        reduced = np.zeros(len(non_empty), values.dtype)
        reduced[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        return reduced

    def intersections(self) -> np.ndarray:
        """Return pairwise intersection sizes for a small number of sets. The diagonal is undefined."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        is_duplicate = np.append(False, np.diff(self.hashes[order]) == 0)
        is_shared = is_duplicate | np.append(is_duplicate[1:], False)
        set_ids = np.repeat(np.arange(n_sets), self.sizes)[order[is_shared]]
        shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1

        counts = np.zeros((n_sets, n_sets), np.int64)
        block_width = MATRIX_CELLS // n_sets
        for start, end in iter_chunk_bounds(np.append(shingle_ids, 0), block_width):
            block_columns = shingle_ids[start:end] % block_width
            incidence = np.zeros((n_sets, block_columns[-1] + 1), np.float32)
            incidence[set_ids[start:end], block_columns] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
        return counts


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    for shift, multiplier in MIXING_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's set of hashed ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    n_words = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
    )

    # Zero-pad the end of each text so that a short text still forms one complete shingle.
    starts = lengths_to_offsets(n_words + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_hashes[concat_ranges(starts[:-1], n_words)] = word_hashes[token_ids[is_word]]
    weights = mix(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    window_sums = sum(
        padded_hashes[i : starts[-1] + i] * weight for i, weight in enumerate(weights)
    )

    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = mix(window_sums[concat_ranges(starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(
        hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
    )


def iter_shingled_batches(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Yield the rows in chunks of about 1 MiB of ``text``, each with its shingle sets."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            flatten_bytes(batch["text"])[1], CHUNK_BYTES
        ):
            yield batch[start:end], build_shingle_sets(
                batch["text"][start:end], shingle_size
            )
