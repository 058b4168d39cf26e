"""Tiled self-join, for jobs whose output is the full Cartesian product within each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.runtime.session import get_parallelism

TILE_SIDE = 256


def self_join_within_groups(
    df: DataFrame, group_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return all ordered row pairs per group, as ``group_col`` and structs ``left`` and ``right``.

    ``df`` must have ``position`` (0-based within the group) and ``group_size``. Each group's pair
    matrix is split into tiles that are distributed across the cluster, so a huge group loads all
    tasks evenly and no task holds more than ``tile_side`` rows per side at a time.
    """
    row_struct = F.struct(*(name for name in df.columns if name != group_col))
    chunks = df.groupBy(
        group_col, "group_size", F.floor(F.col("position") / tile_side).alias("strip")
    ).agg(F.collect_list(row_struct).alias("members"))
    chunk_indices = F.sequence(F.lit(0), F.floor((F.col("group_size") - 1) / tile_side))

    def build_join_side(
        members_col: str, chunk_axis: str, replicated_axis: str
    ) -> list[Column]:
        return [
            F.col("strip").alias(chunk_axis),
            F.explode(chunk_indices).alias(replicated_axis),
            F.col("members").alias(members_col),
        ]

    tile_keys = [group_col, "row", "column"]
    # Spark's size estimate ignores chunk replication, so hint a merge join to prevent a broadcast.
    return (
        chunks.select(group_col, *build_join_side("lefts", "row", "column"))
        .repartition(get_parallelism(df.sparkSession), *tile_keys)
        .join(
            chunks.select(group_col, *build_join_side("rights", "column", "row")).hint(
                "merge"
            ),
            tile_keys,
        )
        .select(group_col, "rights", F.explode("lefts").alias("left"))
        .select(group_col, "left", F.explode("rights").alias("right"))
    )
