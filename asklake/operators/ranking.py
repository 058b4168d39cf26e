"""Per-group top-k and consecutive row numbering, without sorting a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.runtime.scratch import materialize
from asklake.runtime.session import get_parallelism

MERGE_FAN_IN = 200

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    For small ``k``, Spark applies the limit in each task before the shuffle, so a group of any size
    shuffles at most ``k`` rows per task. For larger ``k``, salted partial top-k passes do the same.
    """
    spark = df.sparkSession
    uses_group_limit = k <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_salts = 1 if uses_group_limit else get_parallelism(spark)
    while num_salts > 1:
        salted = df.withColumn("_heat", lane(df.columns, num_salts))
        df = _filter_by_rank(
            salted, F.row_number(), [*keys, "_heat"], order_by, k
        ).select(*df.columns)
        num_salts = math.ceil(num_salts / MERGE_FAN_IN)
    return _filter_by_rank(df, F.row_number(), keys, order_by, k)


def distinct_top_k(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the ``top_k`` distinct rows without a deduplication shuffle. Ties share a rank."""
    return _filter_by_rank(df, F.dense_rank(), keys, order_by, k).distinct()


def _filter_by_rank(
    df: DataFrame, rank_expr: Column, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_offset(
    df: DataFrame,
    order_by: SortOrder,
    weight: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` per group; ``order_by`` must be a total order.

    Rows are range-partitioned and each partition is summed independently. Only the subtotals, one
    per shuffle partition and group, are combined in a single task.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialize the rows to keep them stable across both reads.
    partitioned = materialize(partitioned)

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_cols: SortOrder
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_frame), F.lit(0))

    # Structs compare null fields as equal, which makes the join key null-safe.
    range_key = F.struct(*within, "_range").alias("_key")
    partition_offsets = (
        partitioned.groupBy(*within, "_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            range_key,
            sum_preceding(F.col("_total"), within, ["_range"]).alias("_start"),
        )
    )
    return (
        partitioned.select("*", range_key)
        .withColumn("_inside", sum_preceding(weight, ["_key"], order_by))
        .join(partition_offsets, "_key")
        .select(*df.columns, (F.col("_start") + F.col("_inside")).alias(output_col))
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group; groups may be of any size."""
    offsets = with_running_offset(df, order_by, F.lit(1), output_col, within)
    return offsets.withColumn(output_col, F.col(output_col) + 1)


def collect_in_order(value: Column, order_by: Column | str) -> Column:
    """Aggregate a group of bounded size into a list of ``value`` sorted by ``order_by``."""
    entries = F.collect_list(
        F.struct(F.struct(order_by).alias("order"), value.alias("value"))
    )
    return F.sort_array(entries)["value"]
