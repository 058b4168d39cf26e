"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from asklake.runtime import filesystem
from asklake.sources.schemas import TABLES
from asklake.sources.store import Table

# By default, Spark skips new files whose timestamp is over a week older than the latest file's.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 1024**3, "maxFileAge": "36500d"}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in either location that ``read_table`` checks."""
    path = filesystem.join(data_dir, name)
    return filesystem.exists(spark, f"{path}.parquet") or Table(spark, path).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the job output table ``name``, falling back to the ``<name>.parquet`` file or directory.

    This lets one job's output directory serve as the next job's data directory.
    """
    table = Table(spark, filesystem.join(data_dir, name))
    if table.exists():
        return table.read()
    return spark.read.schema(TABLES[name]).parquet(f"{table.path}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with ``read_table``, or return an empty DataFrame if it doesn't exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_literal_table(spark, [], TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with size-limited micro-batches."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    if filesystem.is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        path = filesystem.join(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(TABLES[name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(path)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics whose size is known to the optimizer."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)), schema)
