"""Required-field validation. Only nulls count as missing; empty strings are valid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_incomplete_rows(df: DataFrame, *fields: str) -> DataFrame:
    """Drop rows with a null in any of ``fields``, using filters that push down to Parquet."""
    for field in fields:
        df = df.filter(F.col(field).isNotNull())
    return df


def first_missing_field(fields: Sequence[str]) -> Column:
    """Return the name of the first null column in ``fields``, or null if none is missing."""
    return F.coalesce(*(F.when(F.col(field).isNull(), field) for field in fields))
