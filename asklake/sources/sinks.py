"""Sinks for downstream systems: file exports and batched writes to a document store."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import ArrayType, StructType

from asklake.runtime import filesystem

# Use RFC 4180 quoting, preserve surrounding whitespace and write microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

BatchWriter = Callable[[str, list[dict]], None]


def _build_writer(
    rows: DataFrame, file_format: str, folders: Sequence[str]
) -> DataFrameWriter:
    writer = rows.write.format(file_format).partitionBy(*folders)
    return writer.options(**CSV_OPTIONS) if file_format == "csv" else writer


def replace_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    folders: Sequence[str] = (),
    **options: object
) -> None:
    """Overwrite the entire export at ``path`` with ``rows``."""
    writer = _build_writer(rows, file_format, folders).mode("overwrite")
    writer.save(path, partitionOverwriteMode="static", **options)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    file_format: str,
    folders: Sequence[str],
    **options: object
) -> None:
    """Partition by the ``folders`` columns and overwrite only the partitions in ``rows``."""
    writer = _build_writer(rows, file_format, folders).mode("overwrite")
    writer.save(path, partitionOverwriteMode="dynamic", **options)


def append_available(stream: DataFrame, path: str, file_format: str) -> None:
    """Append the stream's new records since the last checkpoint for ``path``, exactly once."""
    writer = stream.writeStream.option(
        "checkpointLocation", filesystem.join(path, "_checkpoint")
    )
    writer.trigger(availableNow=True).start(path, file_format).awaitTermination()


def write_once(
    rows: DataFrame, path: str, file_format: str, folders: Sequence[str] = ()
) -> None:
    """Write to a new path. If it already exists, raise ``FileExistsError`` without modifying it."""
    try:
        _build_writer(rows, file_format, folders).mode("errorifexists").save(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise FileExistsError(path) from error
        raise


def repartition_for_write(rows: DataFrame, *folders: str) -> DataFrame:
    """Rebalance rows for a partitioned write to limit small files and split large partitions."""
    return rows.hint("rebalance", *folders)


def batch_documents(rows: DataFrame, batch_size: int) -> DataFrame:
    """Group rows into ``documents`` arrays of at most ``batch_size``, without a shuffle."""

    def split_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            offsets = [*range(0, chunk.num_rows, batch_size), chunk.num_rows]
            documents = pa.ListArray.from_arrays(offsets, chunk.to_struct_array())
            yield pa.record_batch({"documents": documents})

    return rows.mapInArrow(
        split_batches, StructType().add("documents", ArrayType(rows.schema))
    )


def send_batches(batches: DataFrame, collection: str, writer: BatchWriter) -> None:
    """Call ``writer(collection, documents)`` on the executors for each batch.

    A retried task resends its batches, so the writer should upsert by key.
    """
    batches.foreach(
        lambda batch: writer(collection, batch.asDict(recursive=True)["documents"])
    )
