"""Run a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from asklake.runtime.scratch import scratch_scope
from asklake.sources.store import Table
from asklake.sources.tables import create_literal_table


def process_available_batches(
    stream: DataFrame, target: Table, process_batch: Callable[[DataFrame, str], object]
) -> DataFrame:
    """Write each available micro-batch to ``target`` via ``process_batch``, then read the table.

    ``process_batch`` also receives a batch ID. After a crash, Spark replays the last batch with
    the same rows and ID, so passing the ID to table writes gives exactly-once semantics.
    """

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch{batch_number}")

    query = (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", target.side_folder("_checkpoints"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        process_batch(
            create_literal_table(stream.sparkSession, [], stream.schema), "empty"
        )
    return target.read()
