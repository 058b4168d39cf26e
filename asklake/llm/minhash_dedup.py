"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets several half keys of three minhashes each, and every pair of half keys forms the
key of one LSH table. This yields 120 tables from 48 minhashes, where plain banding would need 720.

1. Documents with identical shingle sets are linked up front, and only one is processed further.
2. Half keys unique to a single document are dropped before pairing.
3. Buckets with the same leader (minimum id) are merged, so each text is shuffled about once no
   matter how many tables it collides in. Each merged bucket is verified on the full shingle sets
   and produces a spanning forest.
4. A bucket too large for one task is verified in random blocks. Every block includes the bucket's
   most representative text, which connects large clusters of near duplicates. Documents that remain
   in separate components but share enough shingles to match are then compared exactly in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.llm.components import find_component_roots
from asklake.llm.corpus import text_or_empty
from asklake.llm.shingles import mix, build_shingle_sets, iter_shingled_batches
from asklake.llm.tiles import (
    deal_into_tiles,
    find_tile_roots,
    partition_by_tile,
    read_tiles,
)
from asklake.operators.skew import join_summary, salted_join
from asklake.runtime.scratch import materialize, materialize_result
from asklake.runtime.session import get_parallelism

HALF_KEY_HASHES = 3
BLOCK_SIZE = 256
# Small blocks connect an oversized bucket as well as large ones do, and are cheaper to verify.
CROWD_BLOCK_SIZE = 64
# An oversized bucket may have more blocks than fit in a single row's array.
BLOCKS_PER_LIST = 2**16
# Number of shingles per block slot; longer documents occupy several slots.
SHINGLES_PER_PLACE = 2_000

FINGERPRINT = ["n_shingles", "sum", "mixed_sum"]
SKETCH = "id long, n_shingles long, sum long, mixed_sum long, half_keys array<long>"


@dataclass(frozen=True)
class Likeness:
    """Settings for near-duplicate detection by Jaccard similarity of word shingle sets.

    ``miss_rate`` bounds the probability that a pair exactly at ``threshold`` shares no bucket. More
    similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )

    @property
    def half_keys(self) -> int:
        """Minimum number of half keys for at least two to match with probability ``1 - miss_rate``."""
        p_match = self.threshold**HALF_KEY_HASHES
        miss_rates = (
            (n, (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1))
            for n in count(2)
        )
        return next(n for n, p_miss in miss_rates if p_miss <= self.miss_rate)

    @property
    def tables(self) -> int:
        return self.half_keys * (self.half_keys - 1) // 2

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute a MinHash sketch for each ``id, text`` row, using the ``SKETCH`` schema."""
        seeds = np.arange(1, self.half_keys * HALF_KEY_HASHES + 1, dtype=np.uint64)
        multipliers = (mix(mix(seeds)) | 1).reshape(-1, HALF_KEY_HASHES)
        for batch, sets in iter_shingled_batches(batches, self.shingle_words):
            keys = np.zeros((len(batch), len(multipliers)), np.uint64)
            for (key_index, _), multiplier in np.ndenumerate(multipliers):
                minhashes = sets.reduce(np.minimum, sets.hashes * multiplier)
                keys[:, key_index] = mix(keys[:, key_index] + minhashes)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sets.sizes,
                    "sum": sets.reduce(np.add, sets.hashes).view(np.int64),
                    "mixed_sum": sets.reduce(np.add, mix(sets.hashes)).view(np.int64),
                    "half_keys": list(keys.view(np.int64)),
                }
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``id, root`` edges spanning the near duplicates in each tile of ``id, text`` rows."""
        threshold = Fraction(str(self.threshold))
        for batch, tiles in read_tiles(batches):
            ids = batch["id"].to_numpy()
            roots = ids.copy()
            for tile, pair_mask in tiles:
                sets = build_shingle_sets(batch["text"][tile], self.shingle_words)
                intersection = sets.intersections()
                union = np.add.outer(sets.sizes, sets.sizes) - intersection
                adjacency = pair_mask & (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                roots[tile] = ids[tile][find_tile_roots(adjacency)]
            yield pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode ``label, text`` rows into one ``label, shingle`` row per shingle hash."""
        for batch, sets in iter_shingled_batches(batches, self.shingle_words):
            labels = np.repeat(batch["label"].to_numpy(), sets.sizes)
            yield pa.record_batch(
                {"label": labels, "shingle": sets.hashes.view(np.int64)}
            )


def group_near_duplicates(
    docs: DataFrame, likeness: Likeness = Likeness(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    ``component_id`` is the minimum id in the connected component, and only that document is kept.
    Every edge is verified on the full sets of 64-bit shingle hashes, and bucket sizes are not capped.

    Text that is null or has no words matches nothing, and long text is not truncated. Rows with the
    same id are treated as one document with the edges of all its texts. A row with a null id matches
    nothing, has no component and is kept. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )

    def build() -> DataFrame:
        sketches = materialize(texts.mapInArrow(likeness.sketch, SKETCH))
        valid = sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        return sketches.join(
            _find_components(valid, texts, likeness, block_size), "id", "left"
        ).select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("root", "id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )

    return materialize_result(docs.sparkSession, build)


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Keep one document per ``group_near_duplicates`` component, with all columns unchanged.

    If several rows share a kept id, the row with the highest text hash is retained. Rows with a null
    id are always retained.
    """
    duplicate_ids = (
        group_near_duplicates(docs, likeness).filter(~F.col("kept")).select("doc_id")
    )
    packed = docs.select(
        "doc_id", F.struct("*").alias("row"), F.xxhash64("text").alias("ticket")
    )
    grouped = packed.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    deduplicated = grouped.agg(F.max_by("row", "ticket").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _find_components(
    sketches: DataFrame, texts: DataFrame, likeness: Likeness, block_size: int
) -> DataFrame:
    sketches = materialize(_join_group_leader(sketches, FINGERPRINT, "left"))
    representatives = sketches.filter(F.coalesce("leader", "id") == F.col("id"))

    buckets = materialize(_merge_buckets(_build_lsh_entries(representatives), likeness))
    sizes = representatives.groupBy("id").agg(F.min("n_shingles").alias("n_shingles"))
    candidates = materialize(
        texts.join(sizes.join(buckets, "id", "left_semi"), "id")
        .distinct()
        .withColumn("weight", F.ceil(F.col("n_shingles") / SHINGLES_PER_PLACE))
    )
    agg_exprs = [
        F.sum("weight").alias("members"),
        F.max(F.struct("reach", "id")).alias("centre"),
    ]
    bucket_stats = buckets.join(candidates, "id").groupBy("bucket").agg(*agg_exprs)
    buckets = join_summary(buckets, bucket_stats, ["bucket"])

    blocks = _assign_random_blocks(buckets, candidates, block_size)
    block_edges = blocks.mapInArrow(likeness.verify, "id long, root long")
    roots = find_component_roots(block_edges.union(sketches.select("id", "leader")))

    unresolved = _find_unresolved_members(
        buckets.filter(F.col("members") > block_size), roots, candidates, likeness
    )
    if unresolved is None:
        return roots
    tiles = deal_into_tiles(unresolved.join(candidates, "id"), block_size)
    tile_edges = materialize(tiles.mapInArrow(likeness.verify, "id long, root long"))
    return (
        roots if tile_edges.isEmpty() else find_component_roots(roots.union(tile_edges))
    )


def _join_group_leader(df: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows that share a key to their group's ``leader``, the minimum id with that key."""
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("members"), F.min("id").alias("leader")
    )
    return join_summary(df, groups.filter(F.col("members") > 1), keys, how)


def _build_lsh_entries(sketches: DataFrame) -> DataFrame:
    """Return ``id, bucket`` for each pair of a document's half keys, skipping unique half keys."""
    half_keys = sketches.select("id", F.explode("half_keys").alias("half"))
    per_document = materialize(
        _join_group_leader(half_keys, ["half"], "left_semi")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("half")).alias("halves"))
        .filter(F.size("halves") > 1)
    )

    def hash_with_preceding(half_key: Column, i: Column) -> Column:
        return F.transform(
            F.slice("halves", 1, i), lambda preceding: F.xxhash64(preceding, half_key)
        )

    keys = F.flatten(F.transform("halves", hash_with_preceding))
    return per_document.select("id", F.explode(keys).alias("bucket"))


def _merge_buckets(entries: DataFrame, likeness: Likeness) -> DataFrame:
    """Merge buckets, keeping every colliding pair together, and return ``bucket, id, reach``.

    ``reach`` counts a document's collisions in the merged bucket, so it is highest for the most
    representative text.
    """
    memberships = materialize(
        _join_group_leader(entries, ["bucket"])
        .groupBy("id", "leader")
        .agg(F.count("*").alias("tables"), F.sum("members").alias("reach"))
    )
    # Merge a leader's bucket into that of a likely duplicate; sharing only a passage is not enough.
    min_collisions = likeness.tables * likeness.threshold ** (2 * HALF_KEY_HASHES) / 3
    merge_targets = (
        memberships.filter(F.col("tables") >= min_collisions)
        .groupBy("id")
        .agg(F.min("leader"))
    )
    merged = salted_join(
        memberships, merge_targets.toDF("leader", "heir"), ["leader"], "left"
    )
    bucket = F.coalesce("heir", "leader").alias("bucket")
    return merged.groupBy(bucket, "id").agg(F.sum("reach").alias("reach"))


def _assign_random_blocks(
    buckets: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Assign each document in an oversized bucket to two random blocks, so the blocks overlap.

    The bucket's most representative document (``centre``) is added to every block, to connect
    variants that are similar to their original but not to each other.
    """
    n_oversized_blocks = F.ceil(
        2 * F.col("members") / min(block_size, CROWD_BLOCK_SIZE)
    )
    n_blocks = (
        F.when(F.col("members") > block_size, n_oversized_blocks)
        .otherwise(1)
        .cast("int")
    )
    random_blocks = F.array_distinct(
        F.array(*(lane([F.lit(seed), "id"], n_blocks) for seed in range(2)))
    )
    is_centre = F.col("id") == F.col("centre.id")
    chunk_starts = F.sequence(F.lit(0), n_blocks - 1, F.lit(BLOCKS_PER_LIST))
    chunks = buckets.withColumn(
        "first", F.explode(F.when(is_centre, chunk_starts).otherwise(random_blocks))
    )
    chunk_size = F.when(
        is_centre, F.least(n_blocks - F.col("first"), F.lit(BLOCKS_PER_LIST))
    )
    block_ids = F.sequence("first", F.col("first") + chunk_size.otherwise(1) - 1)
    assignments = chunks.select("bucket", "id", F.explode(block_ids).alias("block"))
    assignments = salted_join(assignments, candidates.select("id", "text"), ["id"])
    return partition_by_tile(
        assignments.withColumns({"partner": F.col("block"), "label": F.col("id")})
    )


def _find_unresolved_members(
    oversized_buckets: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    likeness: Likeness,
) -> DataFrame | None:
    """Return ``bucket, id, label`` for members of oversized buckets that may match another component.

    A document can only match if it shares at least the threshold fraction of its shingles with other
    components, which rules out documents that merely quote the same passage. Return None if no
    members qualify.
    """
    if oversized_buckets.isEmpty():
        return None
    label = F.coalesce("root", "id").alias("label")
    members = materialize(
        oversized_buckets.join(roots, "id", "left").select("bucket", "id", label)
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    members = join_summary(
        members, bucket_stats.filter("is_mixed"), ["bucket"], "left_semi"
    )
    if members.isEmpty():
        return None

    documents = candidates.join(members.select("id", "label").distinct(), "id")
    documents = documents.select("label", "text").repartition(
        get_parallelism(roots.sparkSession)
    )
    shingles = materialize(
        documents.mapInArrow(
            likeness.list_shingles, "label long, shingle long"
        ).distinct()
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("label").alias("label"), F.count("*").alias("n")
    )
    unshared = shingle_counts.filter(F.col("n") == 1).select("label", F.lit(-1))
    by_component = (
        shingles.select("label", F.lit(1).alias("n")).union(unshared).groupBy("label")
    )
    unresolved = materialize(
        salted_join(members, by_component.agg(F.sum("n").alias("shared")), ["label"])
        .join(candidates.select("id", "n_shingles").distinct(), "id")
        .filter(F.col("shared") >= F.floor(F.col("n_shingles") * likeness.threshold))
        .select("bucket", "id", "label")
    )
    return None if unresolved.isEmpty() else unresolved
