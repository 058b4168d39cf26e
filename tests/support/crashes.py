"""Fault injection helpers that simulate application crashes and executor loss."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Event, Thread

import pytest

from asklake.sources.store import Table


@contextmanager
def crash_writing(table_name: str, after_writes: int = 0, committed: bool = False):
    """Inject and expect a crash once a write's data files exist, before or after its commit."""
    original_write = Table._write
    write_counter = count()

    def crashing_write(table, df, path, *partition_cols):
        result = original_write(table, df, path, *partition_cols)
        if Path(table.path).name == table_name and next(write_counter) == after_writes:
            if not committed:
                Path(path, "_SUCCESS").unlink()
            raise RuntimeError("planned crash")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Table, "_write", crashing_write)
        yield


@contextmanager
def losing_executors(spark, every_seconds: float):
    """Simulate the loss of all executors by periodically dropping all shuffle output.

    Output is dropped at most three times to stay within Spark's stage retry limit.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(3):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_thread = Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
