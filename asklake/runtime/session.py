"""SparkSession defaults for the CLI and tests. Jobs accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Settings that must be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let streaming and iterative jobs reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that cluster and spark-submit settings override.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_lock = Lock()
_active_session_contexts: list[tuple[SparkSession, str]] = []


def build_session(
    app_name: str = "asklake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set config ``key`` to ``value`` if it is unset, until the last thread exits the context."""
    setting = (spark, key)
    with _lock:
        use_default = (
            setting in _active_session_contexts or spark.conf.get(key, None) is None
        )
        if use_default:
            _active_session_contexts.append(setting)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            if use_default:
                _active_session_contexts.remove(setting)
                if setting not in _active_session_contexts:
                    spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for CPU-intensive work on small inputs."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
