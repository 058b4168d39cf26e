"""Approximate top-k neighbours by overlap coefficient, for sets with many frequent items.

A node's nearest neighbours are small sets that it mostly contains, and large sets that mostly
contain it. Each item's posting list is therefore truncated to its smallest and largest sets. The
nodes with the highest estimated overlap become candidates, which are then scored exactly.

The search is adaptive: exact neighbours are computed for a random sample of nodes, and iteration
continues until the quality thresholds are met on that sample. Later rounds keep the current results
and try two-hop neighbours (Dong, Charikar and Li, 2011), at a fixed cost per node. The posting list
depth only increases when those rounds stall.
"""

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.operators.blocks import block_count, in_blocks
from asklake.operators.ranking import top_k
from asklake.operators.sets import (
    ItemSets,
    most_similar_first,
    overlap_coefficient,
    set_chunk_key,
)
from asklake.operators.skew import find_hot_keys, salted_join, repartition_small_input
from asklake.runtime.scratch import materialize

log = logging.getLogger(__name__)

INITIAL_DEPTH = 32
SMALL_POSTINGS_PER_LARGE = 3
ITEMS_PER_SHORTLIST = 1_000
# Work per block: the total number of items in its sets times the posting list depth.
COMPARISONS_PER_BLOCK = 24_000_000
EVAL_SAMPLE_SIZE = 200
MAX_BROADCAST_SAMPLE_ITEMS = 1_000_000
MIN_SIMILARITY_RATIO = 0.93
MIN_COVERAGE_RATIO = 0.985
# A round has stalled if it gains less than this fraction of the exact top-k total similarity.
MIN_ROUND_GAIN = 0.003

_POSTING_DTYPE = np.dtype([("hash", ">i8"), ("size", ">i8")])


def approximate_top_overlaps(
    sets: ItemSets, k: int, min_similarity: float, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return up to ``k`` neighbours per node as ``node, other, similarity``, with exact scores.

    On the evaluation sample, the result reaches ``MIN_SIMILARITY_RATIO`` of the exact top-k total
    similarity and covers ``MIN_COVERAGE_RATIO`` of the nodes that have a neighbour.
    """

    def select_top_k(scored: DataFrame) -> DataFrame:
        similar = scored.filter(F.col("similarity") >= min_similarity)
        ranked = top_k(similar, ["node"], most_similar_first(), k)
        return ranked.select("node", "other", "similarity")

    sample = (
        sets.packed.drop("items")
        .orderBy(F.xxhash64("node"), "node")
        .take(EVAL_SAMPLE_SIZE)
    )
    in_sample = F.col("node").isin([row.node for row in sample])
    sample_item_count = sum(row.size for row in sample)
    exact_metrics = _compute_sample_metrics(
        select_top_k(
            _compute_sample_overlaps(
                sets, sets.rows.filter(in_sample), sample_item_count
            )
        )
    )
    num_candidates, prev_similarity = 2 * k, -math.inf
    neighbours = materialize(
        select_top_k(
            _score_candidates(sets, _generate_candidates(sets, depth, num_candidates))
        )
    )
    while True:
        metrics = _compute_sample_metrics(neighbours.filter(in_sample))
        log.info(
            "Overlap search at depth %d reached %s of %s", depth, metrics, exact_metrics
        )
        if (
            metrics.similarity >= MIN_SIMILARITY_RATIO * exact_metrics.similarity
            and metrics.served >= MIN_COVERAGE_RATIO * exact_metrics.served
        ):
            return neighbours
        if (
            metrics.similarity - prev_similarity
            >= MIN_ROUND_GAIN * exact_metrics.similarity
        ):
            candidates = _find_two_hop_neighbours(neighbours, k)
        else:
            depth = 3 * depth
            num_candidates = 2 * num_candidates
            candidates = _generate_candidates(sets, depth, num_candidates)
        new_neighbours = select_top_k(_score_candidates(sets, candidates))
        neighbours = materialize(
            select_top_k(neighbours.union(new_neighbours).distinct())
        )
        prev_similarity = metrics.similarity


def _find_two_hop_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    """Return two-hop ``node, other_hash`` pairs via forward and top-``k`` reverse neighbours."""
    reverse_neighbours = top_k(
        neighbours, ["other"], [F.desc("similarity"), F.xxhash64("node", "other")], k
    )
    first_hop = materialize(
        neighbours.select("node", "other").union(
            reverse_neighbours.select("other", "node")
        )
    )
    second_hop = first_hop.select(
        F.col("node").alias("other"), F.xxhash64("other").alias("other_hash")
    )
    return materialize(
        salted_join(first_hop, second_hop, ["other"]).drop("other").distinct()
    )


def _compute_sample_metrics(sample_neighbours: DataFrame) -> Row:
    return sample_neighbours.agg(
        F.zeroifnull(F.sum("similarity")).alias("similarity"),
        F.size(F.collect_set("node")).alias("served"),
    ).first()


def _compute_sample_overlaps(
    sets: ItemSets, sample_df: DataFrame, sample_item_count: int
) -> DataFrame:
    others = sets.rows.withColumnsRenamed({"node": "other", "size": "other_size"})
    if sample_item_count <= MAX_BROADCAST_SAMPLE_ITEMS:
        joined = others.join(F.broadcast(sample_df), "item")
    else:
        joined = salted_join(
            others, sample_df.hint("merge"), ["item"], hot=sets.hot_items
        )
    return (
        joined.filter(F.col("node") != F.col("other"))
        .groupBy("node", "size", "other", "other_size")
        .agg(overlap_coefficient(F.count("*")).alias("similarity"))
    )


def _build_truncated_postings(sets: ItemSets, depth: int) -> DataFrame:
    """Encode each shared item's smallest and largest sets as ``_POSTING_DTYPE`` bytes.

    The resulting ``holders`` column is replicated to every block that contains the item, and bytes
    are cheaper to copy than arrays.
    """
    # Break ties the same way for every item, so a set with many duplicates still gets a full match.
    smallest = top_k(sets.rows, ["item"], ["size", "node"], depth)
    largest = top_k(
        sets.rows, ["item"], [F.desc("size"), "node"], depth // SMALL_POSTINGS_PER_LARGE
    )
    hex_fields = (
        F.lpad(F.hex(field), 16, "0") for field in (F.xxhash64("node"), "size")
    )
    postings = F.collect_set(F.concat(*hex_fields))
    return (
        smallest.union(largest)
        .groupBy("item")
        .agg(F.unhex(F.array_join(postings, "")).alias("holders"))
        .filter(F.length("holders") > _POSTING_DTYPE.itemsize)
    )


def _generate_candidates(sets: ItemSets, depth: int, num_candidates: int) -> DataFrame:
    """Return ``node, other_hash`` candidate pairs. Large sets get candidates for each chunk.

    Sets are hash-partitioned into blocks, so an item's posting list is shuffled once per block that
    contains the item rather than once per set.
    """

    def select_top_candidates(
        set_size: int, encoded_postings: list[bytes]
    ) -> np.ndarray:
        entries = np.frombuffer(b"".join(encoded_postings), _POSTING_DTYPE)
        hashes = entries["hash"].astype(np.int64)
        candidate_hashes, first_indices, shared_counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        sizes = entries["size"][first_indices]
        ranked_indices = np.lexsort(
            (-sizes, -shared_counts / np.minimum(sizes, set_size))
        )
        # Take one extra candidate because the node may match itself.
        return candidate_hashes[ranked_indices[: num_candidates + 1]]

    def generate_block_candidates(chunks: pa.Table, postings: pa.Table) -> pa.Table:
        items = chunks["items"].combine_chunks()
        posting_lists = postings["holders"].to_pylist()
        posting_indices = (
            pc.index_in(items.flatten(), postings["item"]).fill_null(-1).to_numpy()
        )
        indices_by_chunk = np.split(
            posting_indices, np.cumsum(items.value_lengths().to_numpy())[:-1]
        )
        candidate_lists = [
            select_top_candidates(
                size, [posting_lists[i] for i in indices[indices >= 0].tolist()]
            )
            for size, indices in zip(
                chunks["size"].to_pylist(), indices_by_chunk, strict=True
            )
        ]
        return pa.table(
            {
                "node": chunks["node"],
                "others": pa.array(candidate_lists, pa.list_(pa.int64())),
            }
        )

    fits_one_chunk = F.col("size") <= min(ITEMS_PER_SHORTLIST, sets.max_packed)
    grouped_by_chunk = sets.rows.filter(~fits_one_chunk).groupBy(
        "node", "size", set_chunk_key(ITEMS_PER_SHORTLIST)
    )
    chunks = sets.packed.filter(fits_one_chunk).withColumn("part", F.lit(0))
    chunks = chunks.unionByName(
        grouped_by_chunk.agg(F.collect_list("item").alias("items"))
    )
    total_items = sets.packed.agg(F.sum("size")).first()[0] or 0
    num_blocks = block_count(
        chunks.sparkSession, total_items * depth, COMPARISONS_PER_BLOCK
    )
    chunks = chunks.withColumn("_block", lane(["node", "part"], num_blocks))
    # The alias creates a new attribute, which Spark needs to disambiguate the two cogroup keys.
    block_items = chunks.select(
        F.explode("items").alias("item"), F.col("_block").alias("_block")
    )
    block_postings = block_items.distinct().join(
        _build_truncated_postings(sets, depth), "item"
    )

    node_type = chunks.schema["node"].dataType.simpleString()
    candidates = (
        in_blocks(chunks, num_blocks)
        .groupBy("_block")
        .cogroup(in_blocks(block_postings, num_blocks).groupBy("_block"))
        .applyInArrow(
            generate_block_candidates, f"node {node_type}, others array<bigint>"
        )
        .select("node", F.explode("others").alias("other_hash"))
    )
    all_single_chunk = sets.all_within(ITEMS_PER_SHORTLIST)
    return materialize(candidates if all_single_chunk else candidates.distinct())


def _score_candidates(sets: ItemSets, candidates: DataFrame) -> DataFrame:
    """Compute the exact similarity of each candidate pair. A hash collision only adds a candidate.

    Only the smaller set is shuffled with each pair, to the partition that holds the larger set.
    """

    def orient_pair(should_swap: Column) -> list[Column]:
        return [
            F.when(should_swap, F.col(opposite_col))
            .otherwise(F.col(col_name))
            .alias(col_name)
            for col_name, opposite_col in (("node", "other"), ("other", "node"))
        ]

    sizes = sets.packed.drop("items")
    others = sizes.toDF("other", "other_size").withColumn(
        "other_hash", F.xxhash64("other")
    )
    hot_keys = find_hot_keys(candidates, ["other_hash"])
    is_larger = F.col("size") > F.col("other_size")
    pairs = materialize(
        salted_join(
            candidates.join(sizes, "node"), others, ["other_hash"], hot=hot_keys
        )
        .filter(F.col("node") != F.col("other"))
        .select(*orient_pair(is_larger), is_larger.alias("turned"))
    )
    hot_smaller, hot_larger = (find_hot_keys(pairs, [key]) for key in ("node", "other"))
    pairs_with_items = salted_join(
        repartition_small_input(pairs), sets.packed, ["node"], hot=hot_smaller
    )
    intersections = sets.intersect(
        salted_join(pairs_with_items, sets.packed_as_other, ["other"], hot=hot_larger)
    )
    similarity = overlap_coefficient(F.size("shared")).alias("similarity")
    return intersections.select(*orient_pair(F.col("turned")), similarity)
