"""Streaming job for daily profile exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.dedup import last_per_key
from asklake.plans.users.exports import chosen_favorites, user_rows
from asklake.runtime.scratch import materialize
from asklake.sources.schemas import FAVORITES
from asklake.sources.store import Lake
from asklake.sources.tables import stream_table
from asklake.streaming.runner import process_available_batches

_VERSION_COLUMNS = ["export_date", "row_no"]
_FAVORITE_KEY = ["field", "value"]


def stream_favorite_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the user count per favorite in ``favorite_counts``.

    ``user_favorites`` stores each user's latest favorites. Each batch subtracts its users' stored
    favorites from the counts and adds their latest ones, so only those users are recounted.
    """
    lake = Lake(spark, output_dir)
    users = lake.table("user_favorites", keys=["user_id"], version=_VERSION_COLUMNS)
    counts = lake.table("favorite_counts", keys=_FAVORITE_KEY)

    def process_batch(exports: DataFrame, batch_id: str) -> None:
        incoming = materialize(last_per_key(exports, ["user_id"], _VERSION_COLUMNS))
        changes = _sum_favorite_counts(_get_favorite_deltas(incoming, 1))
        if users.exists():
            before = materialize(users.lookup(incoming))
            after = last_per_key(
                before.unionByName(incoming), ["user_id"], _VERSION_COLUMNS
            )
            changes = _sum_favorite_counts(
                _get_favorite_deltas(after, 1).union(_get_favorite_deltas(before, -1))
            ).filter(F.col("users") != 0)
            changes = _sum_favorite_counts(changes.unionByName(counts.lookup(changes)))
        # Write the counts first: until they are committed, a replay needs the previous favorites.
        counts.upsert(changes, batch_id)
        users.upsert(incoming, batch_id)

    exports = user_rows(stream_table(spark, data_dir, "user_exports"), *FAVORITES)
    return process_available_batches(exports, counts, process_batch).filter(
        F.col("users") > 0
    )


def _get_favorite_deltas(profiles: DataFrame, weight: int) -> DataFrame:
    return chosen_favorites(profiles).withColumn("users", F.lit(weight))


def _sum_favorite_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FAVORITE_KEY).agg(F.sum("users").alias("users"))
