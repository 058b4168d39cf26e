"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

1. A vector's signature records which side of each of 256 random hyperplanes it lies on. Each hash
   table buckets the vectors by a different subset of those bits.
2. Only signatures are shuffled to the buckets at first. A full vector is shuffled only if its
   bucket contains a similar signature, and only for the first table in which the pair collides.
3. Candidate pairs are verified with exact cosine similarity. Each tile returns link counts and a
   spanning forest instead of the pairs.

Vectors within half the threshold angle of a common pivot form a clique. Oversized buckets are
searched for such cliques first, and links within a clique are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.llm.components import find_component_roots
from asklake.llm.expressions import typed_literal
from asklake.llm.tiles import deal_into_tiles, find_tile_roots, read_tiles
from asklake.operators.skew import join_summary
from asklake.runtime.scratch import materialize, materialize_result

SIGNATURE_WORDS = 4
SIGNATURE_BITS = 64 * SIGNATURE_WORDS
MIN_KEY_BITS = 8
TARGET_BUCKET_SIZE = 32
BLOCK_SIZE = 256
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: a signature bitmask per table and the maximum candidate Hamming distance."""

    masks: np.ndarray
    max_distance: int

    @classmethod
    def plan(cls, vectors: int, min_cosine: float, miss_rate: float) -> "HashTables":
        """Choose a key length that keeps buckets small and enough tables to meet ``miss_rate``."""
        key_bits = max(
            MIN_KEY_BITS, math.ceil(math.log2(max(vectors, 1) / TARGET_BUCKET_SIZE))
        )
        p_flip = math.acos(min_cosine) / math.pi
        bits = SIGNATURE_BITS
        # For a pair at the threshold: Hamming distance PMF and collision probability per distance.
        pmf = [
            math.comb(bits, d) * p_flip**d * (1 - p_flip) ** (bits - d)
            for d in range(bits)
        ]
        pmf = pmf[: np.searchsorted(np.cumsum(pmf), 1 - miss_rate / 10) + 1]
        n_subsets = math.comb(bits, key_bits)
        p_collision = np.array(
            [math.comb(bits - d, key_bits) / n_subsets for d in range(len(pmf))]
        )
        n_tables = next(
            n for n in count(2) if (1 - (1 - p_collision) ** n) @ pmf >= 1 - miss_rate
        )
        masks = np.tile(np.arange(bits) < key_bits, (n_tables, 1))
        return cls(
            _pack_bits(np.random.default_rng(0).permuted(masks, axis=1)), len(pmf) - 1
        )

    def buckets(self, signature: Column) -> Column:
        """Return the signature's bucket in each hash table."""

        def hash_to_bucket(mask: Column, table: Column) -> Column:
            word_indices = range(SIGNATURE_WORDS)
            return F.xxhash64(
                table, *(signature[i].bitwiseAND(mask[i]) for i in word_indices)
            )

        return F.transform(
            typed_literal(self.masks.tolist(), "array<array<long>>"), hash_to_bucket
        )

    def near_pairs(
        self, signatures: np.ndarray, pair_mask: np.ndarray, table: int
    ) -> np.ndarray:
        """Filter ``pair_mask`` to pairs within ``max_distance`` that collide in no earlier table."""
        diff_bits = signatures[:, None] ^ signatures
        is_near = pair_mask & (
            np.bitwise_count(diff_bits.view(np.uint64)).sum(2) <= self.max_distance
        )
        left, right = np.nonzero(is_near)
        for mask in self.masks[:table]:
            if not len(left):
                break
            collided = ~(diff_bits[left, right] & mask).any(axis=1)
            is_near[left[collided], right[collided]] = False
            left, right = left[~collided], right[~collided]
        return is_near


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` input row.

    Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    There are no false positives. The false negative rate is ``miss_rate`` for pairs exactly at the
    threshold and much lower for more similar pairs. ``component_id`` is the smallest id in the
    connected component, and only that vector is marked as kept.

    Vectors that are null, empty, all zeros, or contain a null or non-finite value are invalid and
    never linked. Vectors of different dimensions are not linked to each other. Duplicate ids are
    resolved to the valid vector with the greatest hash, and all their rows share its result. Rows
    with a null id have no links or component and are kept. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("The cosine and the miss rate must lie between 0 and 1.")
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    linked_vectors = materialize_result(
        df.sparkSession,
        lambda: _link_similar_vectors(df, min_cosine, miss_rate, block_size),
    )
    return df.join(linked_vectors, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.ifnull("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _link_similar_vectors(
    df: DataFrame, min_cosine: float, miss_rate: float, block_size: int
) -> DataFrame:
    """Return ``id, n_links, root`` for each linked vector. ``root`` is null for component roots."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    vectors = materialize(
        df.filter(
            F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("id")
        .agg(F.max_by("vector", F.xxhash64("vector")).alias("vector"))
        .withColumn(
            "signature", F.arrow_udf(_compute_signatures, "array<long>")("vector")
        )
    )
    tables = HashTables.plan(vectors.count(), min_cosine, miss_rate)
    bucket_cols = F.posexplode(tables.buckets(F.col("signature"))).alias(
        "table", "bucket"
    )
    cliques = _find_cliques(
        vectors, vectors.select("id", bucket_cols), min_cosine, block_size
    )
    labelled_vectors = vectors.join(cliques, "id", "left").withColumn(
        "weight", F.lit(1)
    )

    bucketed_signatures = labelled_vectors.drop("vector").select("*", bucket_cols)
    candidate_ids = deal_into_tiles(bucketed_signatures, block_size).mapInArrow(
        partial(_screen_candidates, tables=tables), "id long, table int, bucket long"
    )
    candidates = materialize(candidate_ids.distinct()).join(labelled_vectors, "id")
    verified_links = deal_into_tiles(candidates, block_size).mapInArrow(
        partial(_verify_candidates, tables=tables, min_cosine=min_cosine),
        "id long, root long, n_links long",
    )

    sizes = cliques.groupBy("label").agg(F.count("*").alias("members"))
    clique_links = join_summary(cliques, sizes, ["label"]).select(
        "id", "label", F.col("members") - 1
    )
    links = materialize(verified_links.union(clique_links))
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(
        find_component_roots(links.select("id", "root")), "id", "left"
    )


def _find_cliques(
    vectors: DataFrame, bucketed_ids: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return ``id, label`` for vectors near an oversized bucket's pivot, labelled by pivot id."""
    id_hash = F.xxhash64("id")
    oversized_buckets = (
        bucketed_ids.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min_by("id", id_hash).alias("label"))
        .filter(F.col("members") > block_size)
    )
    candidates = join_summary(bucketed_ids, oversized_buckets, ["bucket"]).select(
        "id", "label"
    )
    candidates = materialize(candidates.distinct())
    pivots = candidates.groupBy("label").agg(F.count("*").alias("members"))
    pivots = pivots.join(vectors.select("id", "vector").toDF("label", "pivot"), "label")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
    return materialize(
        join_summary(candidates.join(vectors, "id"), pivots, ["label"])
        .filter(
            F.arrow_udf(_cosine_similarities, "double")("vector", "pivot")
            >= half_angle_cosine
        )
        .groupBy("id")
        .agg(F.min_by("label", F.xxhash64("label")).alias("label"))
    )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], tables: HashTables
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in read_tiles(batches):
        signatures = _signature_matrix(batch)
        table_ids = batch["table"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for tile, pair_mask in tiles:
            is_near = tables.near_pairs(
                signatures[tile], pair_mask, table_ids[tile.start]
            )
            is_candidate[tile] = is_near.any(axis=0) | is_near.any(axis=1)
        yield batch.select(["id", "table", "bucket"]).filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], tables: HashTables, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in read_tiles(batches):
        signatures = _signature_matrix(batch)
        table_ids = batch["table"].to_numpy()
        ids = batch["id"].to_numpy()
        roots = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for tile, pair_mask in tiles:
            cosines = np.zeros(pair_mask.shape)
            for indices, matrix in _iter_scaled_matrices(batch["vector"][tile]):
                norms = np.linalg.norm(matrix, axis=1)
                cosines[np.ix_(indices, indices)] = (
                    matrix @ matrix.T / np.outer(norms, norms)
                )
            is_similar = pair_mask & (cosines >= min_cosine)
            adjacency = tables.near_pairs(
                signatures[tile], is_similar, table_ids[tile.start]
            )
            n_links[tile] = adjacency.sum(axis=0) + adjacency.sum(axis=1)
            roots[tile] = ids[tile][find_tile_roots(adjacency)]
        yield pa.record_batch({"id": ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )


def _compute_signatures(vectors: pa.Array) -> pa.Array:
    words = np.zeros((len(vectors), SIGNATURE_WORDS), np.int64)
    for indices, matrix in _iter_scaled_matrices(vectors):
        dim = matrix.shape[1]
        hyperplanes = np.random.default_rng(dim).standard_normal((dim, SIGNATURE_BITS))
        words[indices] = _pack_bits(matrix @ hyperplanes > 0)
    return pa.ListArray.from_arrays(
        SIGNATURE_WORDS * np.arange(len(words) + 1), words.ravel()
    )


def _cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    cosines = np.zeros(len(ones))
    same_dim = np.flatnonzero(
        ones.value_lengths().to_numpy() == others.value_lengths().to_numpy()
    )
    for (indices, left), (_, right) in zip(
        _iter_scaled_matrices(ones.take(same_dim)),
        _iter_scaled_matrices(others.take(same_dim)),
    ):
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        cosines[same_dim[indices]] = (left * right).sum(axis=1) / norms
    return pa.array(cosines)


def _iter_scaled_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per vector length, scaled to avoid overflow when squaring."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield indices, np.ldexp(matrix, -exponents)


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["signature"].flatten().to_numpy().reshape(-1, SIGNATURE_WORDS)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)
