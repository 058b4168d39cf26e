"""Batch processing of the daily Reddit post files."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions.parsing import json_value, parse_json
from asklake.functions.times import from_epoch, leading_date_folder
from asklake.operators.dedup import last_per_key
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.questions import read_question_rows
from asklake.plans.reddit.posts import REQUIRED_FIELDS
from asklake.runtime.scratch import materialize
from asklake.sources import schemas, sinks
from asklake.sources.lookups import Lookups
from asklake.sources.store import Lake
from asklake.sources.tables import read_table

DAILY_PREFIX = "reddit/daily_top_posts/"
DAILY_SUFFIX = ".json"
POST_KEY = ("file_name", "subreddit", "position")

_MERGED_COLUMNS = (
    "original_topic",
    "topic",
    "author",
    "title",
    "keywords",
    "upvotes",
    "num_comments",
    "created_utc_ts",
)
_REFRESHED_COLUMNS = ("upvotes", "num_comments")


def is_daily_file(name: Column) -> Column:
    """Check whether an object name has the prefix and suffix of a daily post file."""
    return name.startswith(DAILY_PREFIX) & name.endswith(DAILY_SUFFIX)


def strip_daily_prefix(name: Column) -> Column:
    """Strip ``DAILY_PREFIX`` from a daily file's name so that it starts with the date folder."""
    return F.substr(name, F.lit(len(DAILY_PREFIX) + 1))


def read_latest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_files``, keeping only the latest version of each file by name."""
    files = read_table(spark, data_dir, "landing_files")
    reuploaded = materialize(
        files.groupBy("name")
        .agg(F.min("landed_at").alias("oldest"), F.max("landed_at").alias("newest"))
        .filter(F.col("oldest") < F.col("newest"))
    )
    is_latest = F.col("newest").isNull() | (F.col("landed_at") == F.col("newest"))
    return (
        files.join(reuploaded, "name", "left").filter(is_latest).select(*files.columns)
    )


def parse_daily_posts(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the daily files in ``files`` into one row per post, skipping invalid JSON.

    The ``passthrough_cols`` of each file are copied to its posts.
    """
    file_cols = ["name", *passthrough_cols]
    return (
        files.filter(is_daily_file(F.col("name")))
        .select(
            *file_cols,
            parse_json(F.col("content"), schemas.POST_LISTINGS).alias("parsed"),
        )
        .select(
            *file_cols,
            F.explode(json_value(F.col("parsed"))).alias("subreddit", "children"),
        )
        .select(
            *file_cols, "subreddit", F.posexplode("children").alias("index", "child")
        )
        .select(
            F.col("name").alias("file_name"),
            *passthrough_cols,
            "subreddit",
            (F.col("index") + 1).alias("position"),
            "child.data.*",
            from_epoch(F.col("child.data.created_utc")).alias("created_utc_ts"),
        )
    )


def reddit_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Backfill the daily posts from all landed files, or only from those for ``run_date``.

    Files are processed whether or not a notification was received. ``reddit_daily_posts`` is
    partitioned by ingest date, and only the partitions for the dates read are overwritten.
    """

    def parse_ingest_date(name_col: str) -> Column:
        return leading_date_folder(strip_daily_prefix(F.col(name_col)))

    files = read_latest_landing_files(spark, data_dir)
    if run_date:
        files = files.filter(F.col("name").startswith(f"{DAILY_PREFIX}{run_date}/"))
    lookups = Lookups(spark, data_dir)
    posts = lookups.with_topic(parse_daily_posts(files), "reddit", "subreddit").select(
        *POST_KEY,
        parse_ingest_date("file_name").alias("ingest_date"),
        "topic",
        "id",
        "author",
        "title",
        "selftext",
        "score",
        "num_comments",
        "upvote_ratio",
        "created_utc_ts",
    )
    path = Lake(spark, output_dir).path("reddit_daily_posts")
    sinks.overwrite_partitions(
        sinks.repartition_for_write(posts, "ingest_date"),
        path,
        "parquet",
        ["ingest_date"],
    )
    return spark.read.schema(posts.schema).parquet(path).select(*posts.columns)


def reddit_daily_merge_trusted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily posts into ``trusted_reddit_current``.

    New posts are inserted; existing posts have only their upvote and comment counts updated.
    The table is seeded from the trusted Reddit questions, and each merge is atomic.
    Returns the full table with an ``action`` column showing how this run affected each row.
    """
    table = Lake(spark, output_dir).table("trusted_reddit_current", keys=["id"])
    if not table.exists():
        trusted = read_question_rows(spark, data_dir).filter(
            F.col("source") == "reddit"
        )
        trusted = trusted.select("id", "row_no", *_MERGED_COLUMNS)
        table.upsert(last_per_key(trusted, ["id"], ["row_no"]).drop("row_no"))

    files = read_latest_landing_files(spark, data_dir)
    incoming = materialize(
        _latest_posts_as_questions(parse_daily_posts(files), Lookups(spark, data_dir))
    )
    changes = materialize(_build_upsert_rows(incoming, table.lookup(incoming)))
    merged = table.upsert(changes.drop("action")).join(
        changes.select("id", "action"), "id", "left"
    )
    return merged.fillna({"action": "kept"}).select("id", "action", *_MERGED_COLUMNS)


def _latest_posts_as_questions(posts: DataFrame, lookups: Lookups) -> DataFrame:
    latest_posts = last_per_key(
        drop_incomplete_rows(posts, *REQUIRED_FIELDS).drop("selftext"), ["id"], POST_KEY
    )
    return (
        lookups.with_topic(latest_posts, "reddit", "subreddit")
        .withColumnsRenamed({"subreddit": "original_topic", "score": "upvotes"})
        .withColumn("keywords", F.lit(None).cast("array<string>"))
        .select("id", *_MERGED_COLUMNS)
    )


def _build_upsert_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each incoming post's existing row with updated counts, or the post itself if new."""

    def pack_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*_MERGED_COLUMNS).alias(name))

    updated_row = F.col("stored")
    for name in _REFRESHED_COLUMNS:
        updated_row = updated_row.withField(name, F.col("arrived")[name])
    return (
        pack_struct(incoming, "arrived")
        .join(pack_struct(existing, "stored"), "id", "left")
        .withColumn(
            "action", F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        )
        .withColumn("merged", F.coalesce(updated_row, "arrived"))
        .select("id", "action", "merged.*")
    )
