"""Intermediate tables in the cluster's shared checkpoint folder.

These tables survive executor loss, truncate the lineage of iterative jobs, and give the optimizer
accurate size statistics for choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from asklake.runtime import filesystem
from asklake.runtime.session import by_default

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small Parquet row groups limit reader batch sizes, even when rows contain large arrays.
ROW_GROUP_BYTES = 16 * 1024**2

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to the temp folder."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside this application's subfolder of the shared folder."""
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _app_scratch_folders:
        folder = filesystem.join(parent, f"asklake-{uuid.uuid4().hex}")
        filesystem.make_temporary_folder(spark, folder)
        _app_scratch_folders[cache_key] = folder
    return filesystem.join(_app_scratch_folders[cache_key], uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context when it exits, rather than on application exit."""
    with filesystem.temporary_folder(spark, new_scratch_path(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch storage, partitioned by ``partition_by``, and return a scan of it."""
    return _write_and_reload(df, _new_table_path(df.sparkSession), partition_by)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


def _new_table_path(spark: SparkSession) -> str:
    scope = _scoped_folder.get()
    return (
        filesystem.join(scope, uuid.uuid4().hex) if scope else new_scratch_path(spark)
    )


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with by_default(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            *partition_by
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
