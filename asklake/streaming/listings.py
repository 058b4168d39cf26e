"""Streaming jobs for fetched listings, which contain duplicate and out-of-order posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions.times import from_epoch, utc_day
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.reddit.posts import REQUIRED_FIELDS, newest_copies
from asklake.runtime.scratch import materialize
from asklake.sources.lookups import Lookups
from asklake.sources.store import Lake
from asklake.sources.tables import stream_table
from asklake.streaming.runner import process_available_batches


def stream_complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts that have all required fields, adding topic and creation time."""
    posts = drop_incomplete_rows(
        stream_table(spark, data_dir, "reddit_posts"), *REQUIRED_FIELDS
    )
    lookups = Lookups(spark, data_dir)
    return lookups.with_topic(posts, "reddit", "subreddit").select(
        "id",
        "listing_no",
        "subreddit",
        "topic",
        "author",
        "title",
        F.col("score").alias("upvotes"),
        "num_comments",
        from_epoch(F.col("created_utc")).alias("created_utc_ts"),
        utc_day(F.col("created_utc")).alias("day"),
    )


def stream_posts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest complete version of each post into ``current_posts``.

    The table is versioned by ``listing_no``, so a late-arriving record never replaces a newer one.
    """
    target = Lake(spark, output_dir).table(
        "current_posts", keys=["id"], version=["listing_no"]
    )

    def process_batch(posts: DataFrame, batch_id: str) -> None:
        target.upsert(newest_copies(posts), batch_id)

    return process_available_batches(
        stream_complete_posts(spark, data_dir).drop("day"), target, process_batch
    )


def stream_topic_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the post count and top score per creation day and topic in ``topic_daily_counts``.

    Posts are deduplicated in Spark's state store, so refetched posts are not double-counted and
    earlier batches are never reread. The state grows with the number of posts: on a cluster, use
    the RocksDB state store, as ``build_session`` does.
    """
    group_keys = ["day", "topic"]
    counts = Lake(spark, output_dir).table("topic_daily_counts", keys=group_keys)

    def aggregate_metrics(metrics: DataFrame) -> DataFrame:
        aggregations = [
            F.sum("posts").alias("posts"),
            F.max("top_score").alias("top_score"),
        ]
        return metrics.groupBy(*group_keys).agg(*aggregations)

    def process_batch(posts: DataFrame, batch_id: str) -> None:
        # Materializing also advances the state store when a replayed batch's upsert is skipped.
        changes = materialize(aggregate_metrics(posts))
        if counts.exists():
            changes = aggregate_metrics(changes.unionByName(counts.lookup(changes)))
        counts.upsert(changes, batch_id)

    valid_posts = drop_incomplete_rows(stream_complete_posts(spark, data_dir), "day")
    scores = valid_posts.select(
        *group_keys, F.lit(0).alias("posts"), F.col("upvotes").alias("top_score")
    )
    new_posts = (
        valid_posts.select(*group_keys, "id")
        .dropDuplicates()
        .select(*group_keys, F.lit(1).alias("posts"))
    )
    return process_available_batches(
        scores.unionByName(new_posts, allowMissingColumns=True), counts, process_batch
    )
