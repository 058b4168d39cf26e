"""Deduplication to one row per key, selected by a total ordering.

Both operators use aggregates rather than window functions. Map-side partial aggregation means that
even a key with billions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus ``extra_aggs`` over all of the key's rows."""
    return _select_per_key(F.max_by, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus ``extra_aggs`` over all of the key's rows."""
    return _select_per_key(F.min_by, df, keys, order_by, extra_aggs)


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])
