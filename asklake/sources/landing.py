"""Readers that load raw files from a landing bucket into the input table schemas.

Collectors write one JSON document per file. This library's landing jobs write a folder of the same
name containing splittable ``part-*`` JSON Lines files. The readers support both layouts and take
the bucket and a glob pattern relative to it.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asklake.functions.evaluation import evaluate_once
from asklake.functions.parsing import parse_json
from asklake.functions.times import from_epoch
from asklake.operators.ranking import number_rows
from asklake.runtime import filesystem
from asklake.sources import schemas
from asklake.sources.tables import FILE_STREAM_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_objects(spark: SparkSession, bucket_dir: str, pattern: str) -> DataFrame:
    """Stream one ``landing_files`` row per new file, named by its bucket-relative path.

    Daily documents that Spark wrote to a ``day=<date>/document=<name>`` partition are named
    ``<date>/<name>`` to match the collector's naming.
    """
    root = filesystem.qualify_path(spark, bucket_dir).rstrip("/")
    name = F.regexp_replace("path", f"^{re.escape(root)}/", "")
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).options(**FILE_STREAM_OPTIONS)
    files = reader.load(
        filesystem.join(root, pattern), "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        F.regexp_replace(
            name, r"/day=([\d-]+)/document=([^/]+)/[^/]+\z", "/$1/$2"
        ).alias("name"),
        F.lit(root.rpartition("/")[2]).alias("bucket"),
        from_epoch(F.col("modificationTime").cast("double")).alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def parse_csv_lines(files: DataFrame, folder: str, columns: Sequence[str]) -> DataFrame:
    """Parse the CSV objects in ``folder`` into ``columns``, skipping headers.

    Each row includes its ``file_name`` and zero-based ``position``. Fields are kept as strings,
    and empty fields become null. Multiline fields are not supported.
    """
    schema = ", ".join(f"{column} string" for column in columns)
    body = F.filter(
        F.split("content", "\r?\n"), lambda line, index: (index > 0) & (line != "")
    )
    return (
        files.filter(F.col("name").startswith(folder) & F.col("name").endswith(".csv"))
        .select(
            F.col("name").alias("file_name"),
            F.posexplode(body).alias("position", "line"),
        )
        .withColumn(
            "fields", evaluate_once(F.from_csv("line", schema, {"escape": '"'}))
        )
        .select("file_name", "position", "fields.*")
    )


def read_post_listings(spark: SparkSession, bucket_dir: str, pattern: str) -> DataFrame:
    """Read ``reddit_posts`` from JSON documents keyed by arbitrary subreddit names."""

    def read(whole_files: bool) -> DataFrame:
        path = filesystem.join(bucket_dir, pattern)
        return spark.read.text(path, wholetext=whole_files, recursiveFileLookup=True)

    parse_error = F.raise_error(F.concat(F.lit("Not valid JSON: "), "file"))
    listings = F.when(F.col("parsed.whole"), F.col("parsed.value")).otherwise(
        parse_error
    )
    posts = (
        _read_json_and_jsonl(read)
        .withColumn("parsed", parse_json(F.col("value"), schemas.POST_LISTINGS))
        .select("file", "split", F.explode(listings).alias("subreddit", "children"))
        .select("file", "split", "subreddit", F.inline("children.data"))
        .withColumn("place", F.monotonically_increasing_id())
    )
    return _to_numbered_table(posts, "reddit_posts")


def read_stack_snapshots(
    spark: SparkSession, bucket_dir: str, pattern: str
) -> DataFrame:
    """Read ``stack_snapshots`` from timestamped lists of site records."""
    name = F.regexp_extract("file", r"[^/]+/stackexchange_raw_[^/]*", 0)
    records = _read_json(spark, bucket_dir, pattern, schemas.STACK_RECORD)
    return _to_numbered_table(records.withColumn("file_name", name), "stack_snapshots")


def read_trivia_batches(
    spark: SparkSession, bucket_dir: str, pattern: str
) -> DataFrame:
    """Read ``trivia_batches`` from trivia API responses."""
    responses = _read_json(spark, bucket_dir, pattern, schemas.TRIVIA_RESPONSE)
    return _to_numbered_table(responses, "trivia_batches")


def read_wiki_pages(spark: SparkSession, bucket_dir: str, pattern: str) -> DataFrame:
    """Read ``wiki_pages`` from ``<category>_pages.json`` or ``category=<category>`` partitions."""
    category = F.regexp_extract(
        "file", r"[a-z]+(?=_pages\.json)|(?<=/category=)[^/]+", 0
    )
    pages = _read_json(spark, bucket_dir, pattern, f"{schemas.WIKI_PAGE}, reply string")
    return _to_numbered_table(pages.withColumn("category", category), "wiki_pages")


def read_wiki_articles(spark: SparkSession, bucket_dir: str, pattern: str) -> DataFrame:
    """Read ``wiki_qa`` from lists of generated articles containing previews or full content."""
    articles = _read_json(spark, bucket_dir, pattern, schemas.WIKI_ARTICLE)
    return _to_numbered_table(drop_superseded_previews(articles), "wiki_qa")


def drop_superseded_previews(articles: DataFrame) -> DataFrame:
    """Drop articles in ``<file>.json`` whose title also appears in ``<file>_full_content.json``."""
    full_articles = articles.filter(F.col("file").contains("_full_content.json"))
    stem = F.regexp_replace("file", r"\.json(/[^/]+)?\z", "")
    restored = full_articles.select(
        stem.alias("restored_in"), "article_title"
    ).distinct()
    previews = articles.withColumn(
        "restored_in", F.concat(stem, F.lit("_full_content"))
    )
    return previews.join(restored, restored.columns, "left_anti").select(
        *articles.columns
    )


def _read_json(
    spark: SparkSession, bucket_dir: str, pattern: str, schema: str
) -> DataFrame:
    def read(whole_files: bool) -> DataFrame:
        reader = spark.read.options(mode="FAILFAST", recursiveFileLookup=True)
        return reader.json(
            filesystem.join(bucket_dir, pattern), schema, multiLine=whole_files
        )

    return _read_json_and_jsonl(read)


def _read_json_and_jsonl(read: Callable[[bool], DataFrame]) -> DataFrame:
    """Union whole-file JSON and JSON Lines records, adding ``file, split, place`` for ordering."""
    metadata = F.col("_metadata")
    is_part_file = metadata["file_name"].startswith("part-")
    source_cols = [
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("split"),
    ]
    documents = read(True).filter(~is_part_file)
    lines = read(False).filter(is_part_file)
    records = documents.select("*", *source_cols).union(lines.select("*", *source_cols))
    return records.withColumn("place", F.monotonically_increasing_id())


def _to_numbered_table(records: DataFrame, table: str) -> DataFrame:
    """Select the table's columns, filling the first with a row number by file and position."""
    columns = StructType.fromDDL(schemas.TABLES[table]).names
    return number_rows(records, ["file", "split", "place"], columns[0]).select(*columns)
