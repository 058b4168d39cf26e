"""Streaming jobs for daily forum post files and their landing notifications."""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asklake.functions.parsing import json_value, parse_json
from asklake.functions.text import filter_keywords, words
from asklake.functions.times import leading_date_folder
from asklake.operators.tfidf import with_rarest_grams
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.reddit import daily
from asklake.plans.reddit.keywords import (
    KEYWORDS_PER_POST,
    VOCABULARY_TABLE,
    reddit_vocabulary,
)
from asklake.plans.reddit.notices import get_daily_file_notifications
from asklake.plans.reddit.posts import REQUIRED_FIELDS, with_clean_text
from asklake.runtime.scratch import materialize
from asklake.runtime.session import get_parallelism
from asklake.sources import schemas, sinks
from asklake.sources.lookups import Lookups
from asklake.sources.store import Lake, Table
from asklake.sources.tables import stream_table
from asklake.streaming.runner import process_available_batches

FILE_KEY = ["bucket", "name"]
ROWS_PER_CSV_PART = 1_000_000
# Leaves room for the digest within the 255-byte file name limit.
ESCAPED_NAME_LENGTH = 200


def reddit_daily_stream_to_trusted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream notifications and load each referenced daily file into the trusted zone exactly once.

    Posts are appended to ``trusted_daily_posts`` and exported to ``trusted_daily_csv``, one
    partition per file. Per-file row counts go to ``trusted_daily_files``. Notifications that arrive
    before their file are tracked in ``awaited_daily_files`` and retried at the start of each run.
    """
    lake = Lake(spark, output_dir)
    lookups = Lookups(spark, data_dir)
    trusted = lake.table("trusted_daily_posts")
    written_files = lake.table("trusted_daily_files")
    pending = lake.table("awaited_daily_files", keys=FILE_KEY)
    landed = daily.read_latest_landing_files(spark, data_dir)

    def load_files(file_keys: DataFrame, batch: str) -> None:
        in_range = _build_name_range_filter(file_keys, "name")
        if trusted.exists():
            loaded = trusted.read(without_batch=batch).select(
                F.col("file_name").alias("name")
            )
            file_keys = file_keys.join(
                loaded.filter(in_range).distinct(), "name", "left_anti"
            )
        files = landed.filter(in_range).join(file_keys, FILE_KEY, "left_semi")
        posts = trusted.append(
            _to_trusted(daily.parse_daily_posts(files), lookups), batch
        )
        _export_csv(posts, lake.path("trusted_daily_csv"))
        written_files.append(
            posts.groupBy("file_name").agg(F.count("*").alias("rows")), batch
        )

    def process_batch(notifications: DataFrame, batch: str) -> None:
        file_keys = materialize(
            get_daily_file_notifications(notifications).select(*FILE_KEY).distinct()
        )
        load_files(file_keys, batch)
        pending.upsert(
            file_keys.join(landed, FILE_KEY, "left_anti").withColumn(
                "missing", F.lit(True)
            )
        )

    if pending.exists():
        late_files = materialize(
            pending.read().filter("missing").join(landed, FILE_KEY, "left_semi")
        )
        if not late_files.isEmpty():
            # An interrupted load reuses its batch ID, so the retry completes it.
            batch_number = next(
                n for n in count() if not written_files.has_batch(f"late{n}")
            )
            load_files(late_files, f"late{batch_number}")
            pending.upsert(late_files.withColumn("missing", F.lit(False)))
    return process_available_batches(
        stream_table(spark, data_dir, "landing_notices"), trusted, process_batch
    )


def _build_name_range_filter(rows: DataFrame, name: str) -> Column:
    """Build a min/max filter on file names, whose date prefix lets scans skip most of a table."""
    return F.col(name).between(*rows.agg(F.min(name), F.max(name)).first())


def _append_new_files(table: Table, name: str, rows: DataFrame, batch: str) -> None:
    """Append rows from the latest version of each file that is not yet in ``table``."""
    latest_landed_at = F.max("landed_at").over(Window.partitionBy(name))
    rows = rows.withColumn(
        "is_current", F.col("landed_at").eqNullSafe(latest_landed_at)
    )
    rows = rows.filter("is_current").drop("is_current", "landed_at")
    if table.exists():
        rows = materialize(rows)
        loaded = (
            table.read(without_batch=batch)
            .filter(_build_name_range_filter(rows, name))
            .select(name)
        )
        rows = rows.join(loaded.distinct(), name, "left_anti")
    table.append(rows, batch)


def _to_trusted(posts: DataFrame, lookups: Lookups) -> DataFrame:
    return lookups.with_topic(posts, "reddit", "subreddit").select(
        *daily.POST_KEY,
        F.lit("reddit").alias("source"),
        "topic",
        "id",
        "author",
        "title",
        F.col("score").alias("upvotes"),
        "num_comments",
        "created_utc_ts",
    )


def _export_csv(posts: DataFrame, path: str) -> None:
    """Write each file's posts to ``day=<date>/file=<escaped name>.<digest>.csv``.

    The name is stripped of the daily prefix and URL-encoded, with ``~`` replacing ``%``. The digest
    prevents collisions between truncated names, and every row retains its full ``file_name``.
    """
    name = daily.strip_daily_prefix(F.col("file_name"))
    escaped = F.translate(F.url_encode(name), "%", "~").substr(1, ESCAPED_NAME_LENGTH)
    file_partition = F.concat_ws(".", escaped, F.md5("file_name"), F.lit("csv"))
    part_number = F.floor(F.col("position") / ROWS_PER_CSV_PART)
    export_df = (
        posts.withColumns({"day": leading_date_folder(name), "file": file_partition})
        .repartition(get_parallelism(posts.sparkSession), "file", part_number)
        .sortWithinPartitions("day", "file", "subreddit", "position")
        .drop("position")
    )
    sinks.overwrite_partitions(export_df, path, "csv", ["day", "file"])


def file_outcomes(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the daily load ``status``, row count and output name for each landed file.

    Only ``name`` and ``passthrough_cols`` are retained from the input columns.
    """
    is_daily = daily.is_daily_file(F.col("name"))
    parsed = F.when(is_daily, parse_json(F.col("content"), schemas.POST_LISTINGS))
    post_count = F.aggregate(
        F.map_values(json_value(F.col("parsed"))),
        F.lit(0).cast("long"),
        lambda acc, listing: acc + F.coalesce(F.array_size(listing), F.lit(0)),
    )
    has_rows = F.col("children") > 0
    status = (
        F.when(~is_daily, "ignored")
        .when(F.col("parsed.whole").isNull(), "invalid")
        .when(has_rows, "written")
        .otherwise("empty")
    )
    relative_name = F.replace("name", F.lit(daily.DAILY_PREFIX))
    out_name = F.replace(relative_name, F.lit(daily.DAILY_SUFFIX), F.lit(".csv"))
    return (
        files.withColumn("parsed", parsed)
        .withColumn("children", post_count)
        .select(
            "name",
            *passthrough_cols,
            status.alias("status"),
            F.zeroifnull("children").alias("row_count"),
            F.when(has_rows, out_name).alias("out_name"),
        )
    )


def stream_file_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the load status of every landed file, including invalid ones, in ``file_outcomes``.

    Each file name is recorded once, even if the file is redelivered.
    """
    outcomes = Lake(spark, output_dir).table("file_outcomes")
    files = stream_table(spark, data_dir, "landing_files")
    append_batch = partial(_append_new_files, outcomes, "name")
    return process_available_batches(
        file_outcomes(files, "landed_at"), outcomes, append_batch
    )


def stream_daily_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract keywords from incoming posts and append them to ``daily_post_keywords``.

    Uses the stored vocabulary of historical posts, fitting it first if it doesn't exist. New posts
    never update it, so their keywords stay comparable with earlier ones. Redelivered files are
    skipped if their posts are already stored.
    """
    lake = Lake(spark, output_dir)
    vocab_table = lake.table(VOCABULARY_TABLE)
    target = lake.table("daily_post_keywords")
    vocabulary = (
        vocab_table.read()
        if vocab_table.exists()
        else reddit_vocabulary(spark, data_dir, lake.root)
    )

    posts = daily.parse_daily_posts(
        stream_table(spark, data_dir, "landing_files"), "landed_at"
    )
    tokens = words("text", Lookups(spark, data_dir).stop_words).alias("tokens")
    posts = with_clean_text(drop_incomplete_rows(posts, *REQUIRED_FIELDS))
    posts = posts.select(*daily.POST_KEY, "id", "landed_at", tokens)
    posts = with_rarest_grams(posts, vocabulary, KEYWORDS_PER_POST)
    posts = posts.withColumn("keywords", filter_keywords("keywords"))
    return process_available_batches(
        posts, target, partial(_append_new_files, target, "file_name")
    )
