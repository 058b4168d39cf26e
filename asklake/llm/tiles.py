"""Pairwise comparison within hash buckets using bounded tiles, without materializing the pairs.

A bucket that fits in one block is a single tile. Larger buckets are split into blocks, and each
pair of blocks forms a tile that can run on any executor. Rows with the same ``label`` are already
known to be in the same group, so blocks of a bucket's dominant label are never paired with each
other. This makes the cost of a large group of duplicates linear rather than quadratic in its size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.llm.batches import rebatch_by_group
from asklake.operators.skew import join_summary
from asklake.runtime.session import get_parallelism

TILE_KEY = ["bucket", "low_block", "high_block"]


def deal_into_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate ``bucket, id, label, weight`` rows to their tiles, preserving any other columns.

    ``label`` may be null. The total weight of each block is approximately ``block_size``.
    """
    weighted_label = F.when(F.col("label").isNotNull(), F.struct("weight", "label"))
    oversized_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(F.sum("weight").alias("members"), F.max(weighted_label).alias("main"))
        .filter(F.col("members") > block_size)
    )
    main_weight = F.ifnull(F.col("main.weight"), F.lit(0))
    n_main_blocks = F.ceil(main_weight / block_size)
    n_other_blocks = F.ifnull(
        F.ceil((F.col("members") - main_weight) / block_size), F.lit(1)
    )
    has_main_label = F.col("label") == F.col("main.label")
    block = F.when(
        has_main_label, n_other_blocks + lane(["id"], n_main_blocks)
    ).otherwise(lane(["id"], n_other_blocks))
    n_partners = F.when(has_main_label, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    return partition_by_tile(
        join_summary(members, oversized_buckets, ["bucket"], "left")
        .filter(n_other_blocks > 0)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
    )


def partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort rows by ``bucket`` and the unordered ``block``, ``partner`` pair."""
    block_pair = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        df.withColumns(block_pair)
        .drop("partner", "weight")
        .repartition(get_parallelism(df.sparkSession), *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "id")
    )


def read_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[slice, np.ndarray]]]]:
    """Yield batches of complete tiles, with each tile's row slice and mask of pairs to compare."""

    def iter_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        has_label = batch["label"].is_valid().to_numpy(zero_copy_only=False)
        labels = batch["label"].fill_null(0).to_numpy()
        blocks = batch["block"].to_numpy()
        is_cross_block = batch["low_block"].to_numpy() != batch["high_block"].to_numpy()
        for start, stop in pairwise(bounds.tolist()):
            tile = slice(start, stop)
            skip_mask = np.equal.outer(labels[tile], labels[tile])
            skip_mask &= np.outer(has_label[tile], has_label[tile])
            if is_cross_block[start]:
                skip_mask |= np.equal.outer(blocks[tile], blocks[tile])
            candidate_mask = np.triu(~skip_mask, 1)
            if candidate_mask.any():
                yield tile, candidate_mask

    for batch, bounds in rebatch_by_group(batches, TILE_KEY):
        yield batch, iter_tiles(batch, bounds)


def find_tile_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component within a tile."""
    adjacency = adjacency | adjacency.T
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]
