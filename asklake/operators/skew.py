"""Joins and group aggregations that use salting to stay balanced under key skew."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asklake.functions.hashing import lane
from asklake.runtime import filesystem
from asklake.runtime.scratch import ROW_GROUP_BYTES, materialize
from asklake.runtime.session import get_parallelism

MIN_ROWS_PER_SALT = 5_000
MAX_HOT_KEYS = 1_000
SAMPLED_ROWS_PER_SALT = 50

HotKeys = Mapping[int, int]
"""Maps the hash of each hot key to its number of salt buckets."""

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
"""An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column."""


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys of ``df`` exceed the target number of rows per task.

    The estimate only affects partitioning; results never depend on it.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / MIN_ROWS_PER_SALT)
    top_keys = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("key"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    counts = {key: count for key, count in top_keys}
    rows_per_task = counts.pop(None, 0) / (2 * get_parallelism(df.sparkSession))
    rows_per_salt = max(MIN_ROWS_PER_SALT * fraction, rows_per_task)
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in counts.items()
        if count > rows_per_salt
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return ``df.join(lookup, keys, how)``, salting the hot keys of ``df`` across several tasks.

    Rows with a hot key are salted by their other columns, and only the matching ``lookup`` rows are
    replicated per salt. ``how`` must be an inner or left join (outer, semi or anti). Detecting hot
    keys costs an extra scan of ``df``; pass ``hot`` if they can be derived from a cheaper table.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(keys), how)
    salted = add_salt(df, keys, hot)
    replicated = replicate_for_salts(lookup, keys, hot)
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def add_salt(df: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add the salt column ``_lane`` to the large side of a salted join."""
    # Exclude floats: a recomputed sum may round differently, and salts must be stable on retry.
    non_float_cols = [
        name for name, dtype in df.dtypes if dtype not in ("float", "double")
    ]
    return df.withColumn("_lane", lane(non_float_cols, _salt_count(keys, hot)))


def replicate_for_salts(
    lookup: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Replicate each lookup row of a salted join once per salt (``_lane``) of its key."""
    return lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), _salt_count(keys, hot) - 1))
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` with an aggregate of ``df`` whose ``members`` column counts rows per key.

    Hot keys are derived from those counts, so ``df`` isn't sampled.
    """
    summary = materialize(summary)
    num_salts = F.ceil(F.col("members") / MIN_ROWS_PER_SALT)
    top_keys = (
        summary.filter(F.col("members") > MIN_ROWS_PER_SALT)
        .orderBy(F.desc("members"))
        .limit(MAX_HOT_KEYS)
        .select(
            F.xxhash64(*keys),
            F.least(num_salts, F.lit(get_parallelism(df.sparkSession))),
        )
    )
    return salted_join(df, summary, keys, how, hot=dict(top_keys.collect()))


def _salt_count(keys: Sequence[str], hot: HotKeys) -> Column:
    if not hot:
        return F.lit(1)
    key_hash = F.xxhash64(*keys)
    salt_counts = F.expr(
        f"map({', '.join(f'{hot_hash}L, {n}' for hot_hash, n in hot.items())})"
    )
    return F.when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to every row, like a window but without one task per group.

    Each group is pre-aggregated by salt, and only the partial aggregates are combined. Keys must
    not be null.
    """
    salted = df.withColumn("_lane", lane([salt_by], get_parallelism(df.sparkSession)))
    salted_keys = [*keys, "_lane"]
    window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*salted_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return salted.join(group_totals, salted_keys).select(*df.columns, *aggregates)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files so that CPU-heavy work uses every core.

    Inputs with at least one file or one row group's worth of bytes per core are returned unchanged,
    so large inputs aren't shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(files) >= num_cores
        or filesystem.total_bytes(spark, files) >= num_cores * ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(num_cores)
