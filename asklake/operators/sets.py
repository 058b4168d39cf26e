"""Item sets, one per *node*, built from a two-column table: a node and a list of its items.

A node may span many rows; duplicates and nulls are dropped. Processing arrays is much cheaper than
processing one row per item, so arrays are used wherever a count shows their size is bounded.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.operators.skew import HotKeys, find_hot_keys, salted_join
from asklake.runtime.scratch import materialize

MAX_MERGED_LISTS = 64
MAX_PACKED_ITEMS = 6_000
MAX_BROADCAST_NODES = 200_000


def distinct_items(item_lists: DataFrame) -> DataFrame:
    """Return the distinct ``node, item`` rows."""
    merged, overflow = _merge_item_lists(item_lists)
    exploded = merged.select("node", F.explode_outer("items").alias("item")).dropna()
    return exploded if overflow is None else exploded.union(overflow)


def distinct_items_locally(item_lists: DataFrame) -> DataFrame:
    """Like ``distinct_items``, for long lists: avoid shuffling nodes whose rows are consecutive.

    Nodes must be scalar values. Row order affects only performance, never the result.
    """
    item_lists = item_lists.toDF("node", "items").filter(
        F.col("node").isNotNull() & (F.size("items") > 0)
    )
    runs = materialize(
        item_lists.mapInArrow(_merge_consecutive_lists, item_lists.schema)
    )
    multi_run_nodes = materialize(
        runs.groupBy("node").count().filter(F.col("count") > 1).select("node")
    )
    if multi_run_nodes.count() > MAX_BROADCAST_NODES:
        return distinct_items(runs)
    single_runs = runs.join(F.broadcast(multi_run_nodes), "node", "left_anti")
    exploded = single_runs.select(
        "node", F.explode_outer(F.array_distinct("items")).alias("item")
    ).dropna()
    return exploded.union(
        distinct_items(runs.join(F.broadcast(multi_run_nodes), "node", "left_semi"))
    )


def _merge_consecutive_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lists of up to ``MAX_MERGED_LISTS`` consecutive rows of the same node."""
    for batch in filter(len, batches):
        nodes, item_lists = batch.columns
        row_indices = np.arange(len(batch))
        is_run_start = np.append(True, pc.not_equal(nodes[1:], nodes[:-1]))
        index_in_run = row_indices - np.maximum.accumulate(row_indices * is_run_start)
        starts = np.flatnonzero(index_in_run % MAX_MERGED_LISTS == 0)
        offsets = item_lists.offsets.take(np.append(starts, len(batch)))
        merged = type(item_lists).from_arrays(
            offsets, item_lists.values, item_lists.type
        )
        yield pa.record_batch([nodes.take(starts), merged], schema=batch.schema)


def _merge_item_lists(item_lists: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return merged ``node, items``, plus ``node, item`` rows for any nodes with too many lists."""
    item_lists = item_lists.toDF("node", "items").filter(F.col("node").isNotNull())
    overflow = None
    skewed_nodes = (
        item_lists.groupBy("node").count().filter(F.col("count") > MAX_MERGED_LISTS)
    )
    if not skewed_nodes.isEmpty():
        with_counts = salted_join(
            item_lists, materialize(skewed_nodes), ["node"], "left"
        )
        item_lists = with_counts.filter(F.isnull("count"))
        skewed_lists = with_counts.filter(F.isnotnull("count"))
        overflow = (
            skewed_lists.select("node", F.explode("items").alias("item"))
            .dropna()
            .distinct()
        )
    items = F.array_compact(F.array_distinct(F.flatten(F.collect_list("items"))))
    return item_lists.groupBy("node").agg(items.alias("items")), overflow


class ItemSets:
    """Materialized item sets. Sets of up to ``max_packed`` items are *packed* into one array."""

    def __init__(self, item_lists: DataFrame, max_packed: int = MAX_PACKED_ITEMS):
        self.max_packed = max_packed
        self._is_large = F.col("size") > max_packed
        merged, overflow = _merge_item_lists(item_lists)
        chunks = merged.select(
            "node", F.size("items").cast("long").alias("size"), "items"
        )
        if overflow is not None:
            overflow = materialize(overflow)
            sizes = overflow.groupBy("node").agg(F.count("*").alias("size"))
            with_sizes = salted_join(overflow, sizes, ["node"])
            grouped_by_chunk = with_sizes.groupBy(
                "node", "size", set_chunk_key(max_packed)
            )
            chunks = chunks.union(
                grouped_by_chunk.agg(F.collect_list("item")).drop("part")
            )
        self._parts = materialize(chunks)

    @cached_property
    def rows(self) -> DataFrame:
        """Exploded ``node, size, item`` rows, where ``size`` is the size of the node's set."""
        return self._parts.select("node", "size", F.explode("items").alias("item"))

    @property
    def unpacked_rows(self) -> DataFrame:
        """Exploded ``node, item`` rows for the sets that are too large to pack."""
        return self.rows.filter(self._is_large).drop("size")

    @cached_property
    def packed(self) -> DataFrame:
        """``node, size, items`` for each non-empty set; ``items`` is null if too large to pack."""
        small_sets = self._parts.filter(F.col("size").between(1, self.max_packed))
        if self.all_packed:
            return small_sets
        large_sets = materialize(
            self._parts.filter(self._is_large).drop("items").distinct()
        )
        return small_sets.unionByName(large_sets, allowMissingColumns=True)

    @property
    def packed_as_other(self) -> DataFrame:
        """``packed`` as ``other, other_size, other_items``, for the right side of a pair."""
        return self.packed.toDF("other", "other_size", "other_items")

    def all_within(self, size: int) -> bool:
        """Return whether every set has at most ``size`` items."""
        return self._parts.filter(F.col("size") > size).isEmpty()

    @cached_property
    def all_packed(self) -> bool:
        """Whether every set is small enough to pack."""
        return self.all_within(self.max_packed)

    @cached_property
    def hot_nodes(self) -> HotKeys:
        """Hot keys for the nodes that account for a large fraction of ``rows``."""
        return {} if self.all_packed else find_hot_keys(self.rows, ["node"])

    @cached_property
    def hot_items(self) -> HotKeys:
        """Hot keys for the items that occur in a large fraction of the sets."""
        return find_hot_keys(self.rows, ["item"])

    def intersect(self, pairs: DataFrame) -> DataFrame:
        """Replace the two item arrays of distinct ``pairs`` with their intersection, ``shared``.

        The sides come from ``packed`` and ``packed_as_other``; ``shared`` is null if either is
        missing. For pairs with a large set, only the smaller set is exploded and looked up in the
        larger one, so a huge set adds no cost per pair.
        """
        passthrough_cols = pairs.drop("items", "other_items").columns
        packed_intersections = pairs.select(
            *passthrough_cols, F.array_intersect("items", "other_items").alias("shared")
        )
        if self.all_packed:
            return packed_intersections

        has_both_sets = F.col("size").isNotNull() & F.col("other_size").isNotNull()
        has_large_set = has_both_sets & (
            F.greatest("size", "other_size") > self.max_packed
        )
        is_smaller_first = F.col("size") <= F.col("other_size")
        nodes_by_size = F.when(is_smaller_first, F.array("node", "other")).otherwise(
            F.array("other", "node")
        )
        oriented_pairs = materialize(
            pairs.filter(has_large_set).select(
                *passthrough_cols,
                nodes_by_size[0].alias("smaller"),
                nodes_by_size[1].alias("larger"),
            )
        )
        probe_items = salted_join(
            oriented_pairs, self.rows.drop("size").toDF("smaller", "item"), ["smaller"]
        )
        large_set_items = self.unpacked_rows.toDF("larger", "item").withColumn(
            "held", F.lit(True)
        )
        large_intersections = (
            salted_join(
                probe_items, materialize(large_set_items), ["larger", "item"], "left"
            )
            .groupBy(*passthrough_cols)
            .agg(F.collect_list(F.when(F.col("held"), F.col("item"))).alias("shared"))
        )
        return packed_intersections.filter(~has_large_set).unionByName(
            large_intersections
        )


def set_chunk_key(chunk_size: int) -> Column:
    """Return a key splitting each set in ``ItemSets.rows`` into chunks of up to ~``chunk_size``."""
    return lane(["item"], F.ceil(F.col("size") / chunk_size)).alias("part")


def overlap_coefficient(shared_count: Column | str = "shared") -> Column:
    """Divide the number of shared items by the smaller of ``size`` and ``other_size``."""
    return F.try_divide(shared_count, F.least("size", "other_size"))


def most_similar_first() -> list[Column]:
    """Return the neighbour sort order: ``similarity`` descending, then ``other`` descending."""
    return [F.desc("similarity"), F.desc("other")]
