"""Job output tables, stored as plain Parquet directories that any reader can open by path.

A table is either fully overwritten or appended to, with one ``batch=<id>`` partition per write.
Each batch ID is written once, so replays are idempotent. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.runtime import filesystem
from asklake.runtime.scratch import materialize, new_scratch_path, scratch_scope
from asklake.sources import sinks

log = logging.getLogger(__name__)

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class SchemaMismatchError(ValueError):
    """Raised when a write is rejected because its schema differs from the table's."""


class Table:
    """A Parquet table. With ``keys`` (non-null), it holds one row per key and supports upserts.

    Key conflicts resolve to the row with the highest ``version`` columns, with ties going to the
    latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.version = list(version)
        self._staging = self.side_folder("_staged")

    def side_folder(self, purpose: str) -> str:
        """Return a path for the table's auxiliary files, outside its data directory."""
        lake_root, _, table_name = self.path.rpartition("/")
        return filesystem.join(lake_root, purpose, table_name)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has(self.path, "_SUCCESS") or filesystem.has_glob_matches(
            self.spark, filesystem.join(self._folder("*"), "_SUCCESS")
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the append for ``batch_id`` has been committed."""
        return self._has(self._folder(batch_id), "_SUCCESS")

    def read(self, without_batch: str | None = None) -> DataFrame:
        """Read the current rows, optionally excluding one batch."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        self._finish_upsert()
        df = self.spark.read.parquet(self.path)
        if without_batch:
            df = df.filter(F.col("batch") != without_batch)
        return df.drop("batch")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``."""
        return self.read().join(keys_df, self.keys, "left_semi")

    def overwrite(self, df: DataFrame, *, replace_schema: bool = False) -> DataFrame:
        """Overwrite the table and read it back. Schema changes require ``replace_schema``."""
        if not replace_schema:
            self._check_schema(df)
        table_dir = (
            filesystem.qualify_path(self.spark, self.path).partition(":")[2] + "/"
        )
        if any(table_dir in unquote(file) for file in df.inputFiles()):
            df = materialize(df)
        return self._write(df, self.path)

    def append(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and read the batch back."""
        if batch_id and self.has_batch(batch_id):
            return self.spark.read.parquet(self._folder(batch_id))
        self._check_schema(df)
        return self._write(df, self._folder(batch_id or _generate_batch_id()))

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and read the table back.

        New keys go to a new partition, and only partitions with changed rows are rewritten. Changes
        are staged first, so an interrupted merge either leaves the table unchanged or is completed
        on the next access. Replaying the last ``batch_id`` is a no-op.
        """
        if not self.keys:
            raise ValueError(
                f"{self.path} must be opened with its keys to take upserts"
            )
        if not self.exists():
            return self.append(df, batch_id or "first")
        self._check_schema(df)
        batch_id = batch_id or _generate_batch_id()
        is_staged = all(
            self._has(self._staging, name)
            for name in ("_SUCCESS", f"upsert={batch_id}")
        )
        if not is_staged and not self.has_batch(batch_id):
            with scratch_scope(self.spark):
                staged = self._changed_partitions(df, batch_id).withColumn(
                    "upsert", F.lit(batch_id)
                )
                self._write(staged, self._staging, ["upsert"])
        return self.read()

    def _changed_partitions(self, df: DataFrame, batch_id: str) -> DataFrame:
        def get_stored_values(columns: Sequence[str]) -> Column:
            return F.struct(*(F.col("stored")[name].alias(name) for name in columns))

        stored = self.spark.read.parquet(self.path)
        should_update = F.struct(*df.columns) != get_stored_values(df.columns)
        if self.version:
            should_update &= F.struct(*self.version) >= get_stored_values(self.version)
        changes = materialize(
            df.join(
                stored.select(*self.keys, F.struct("*").alias("stored")),
                self.keys,
                "left",
            )
            .filter(F.col("stored").isNull() | should_update)
            .select(
                *stored.drop("batch").columns,
                F.coalesce("stored.batch", F.lit(batch_id)),
            )
            .toDF(*stored.columns)
        )
        affected = [row.batch for row in changes.select("batch").distinct().collect()]
        unchanged = stored.filter(F.col("batch").isin(affected)).join(
            changes, self.keys, "left_anti"
        )
        return changes.unionByName(unchanged)

    def _finish_upsert(self) -> None:
        if not self._has(self._staging, "_SUCCESS") or self._has(
            self._staging, "_APPLIED"
        ):
            return
        # Overwritten partitions lose their _SUCCESS markers, so write one at the table root.
        filesystem.write_text(self.spark, filesystem.join(self.path, "_SUCCESS"), "")
        if filesystem.has_glob_matches(
            self.spark, filesystem.join(self._staging, "upsert=*")
        ):
            staged = self.spark.read.parquet(self._staging).drop("upsert")
            sinks.overwrite_partitions(staged, self.path, "parquet", ["batch"])
        filesystem.write_text(
            self.spark, filesystem.join(self._staging, "_APPLIED"), ""
        )

    def _check_schema(self, df: DataFrame) -> None:
        if not self.exists():
            return
        expected = set(self.read().dtypes)
        actual = set(df.dtypes)
        if expected != actual:
            raise SchemaMismatchError(
                f"Write to {self.path} refused: it lacks {sorted(expected - actual)} "
                f"and brings {sorted(actual - expected)}"
            )

    def _write(
        self, df: DataFrame, path: str, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        sinks.replace_files(df, path, "parquet", partition_cols, **MARK_SUCCESS)
        return self.spark.read.schema(df.schema).parquet(path)

    def _folder(self, batch_id: str) -> str:
        return filesystem.join(self.path, f"batch={batch_id}")

    def _has(self, directory: str, name: str) -> bool:
        return filesystem.exists(self.spark, filesystem.join(directory, name))


def _generate_batch_id() -> str:
    return f"run-{uuid.uuid4().hex}"


class Lake:
    """A job's output directory. Without ``root``, it uses application-scoped scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_lasting = bool(root)
        self.root = str(root) if root else new_scratch_path(spark)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return filesystem.join(self.root, *parts)

    def table(
        self, name: str, keys: Sequence[str] = (), version: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path(name), keys, version)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table shared with downstream systems, and read it back.

        The table is registered in the Spark catalog and backed by the ``<name>.parquet`` export, so
        one write produces both. Temporary output is not registered in the catalog.
        """
        path = filesystem.qualify_path(self.spark, self.path(f"{name}.parquet"))
        writer = df.write.format("parquet").mode("overwrite")
        if self.is_lasting:
            writer.saveAsTable(name, path=path)
        else:
            writer.save(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, job: str, **metrics: object) -> None:
        """Log a run's metrics and write them to ``reports/<job>.json``."""
        text = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", job, text)
        filesystem.write_text(
            self.spark, self.path("reports", f"{job}.json"), text + "\n"
        )
