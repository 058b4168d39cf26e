"""Parse the collector files stored in ``raw_documents`` into the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asklake.functions.evaluation import evaluate_once
from asklake.functions.parsing import json_value, parse_json
from asklake.operators.ranking import number_rows
from asklake.operators.validation import drop_incomplete_rows
from asklake.runtime.scratch import materialize
from asklake.sources import schemas, sinks
from asklake.sources.landing import drop_superseded_previews
from asklake.sources.store import Lake
from asklake.sources.tables import read_table


def parse_documents(raw: DataFrame, name_pattern: str, schema: str) -> DataFrame:
    """Return ``file, document`` for each valid JSON file whose full name matches the pattern."""
    files = raw.filter(F.col("name").rlike(rf"^{name_pattern}\z")).select(
        F.col("name").alias("file"),
        evaluate_once(parse_json(F.col("content"), schema)).alias("parsed"),
    )
    return drop_incomplete_rows(
        files.select("file", json_value(F.col("parsed")).alias("document")), "document"
    )


def _parse_record_lists(
    raw: DataFrame, name_pattern: str, record_schema: str
) -> DataFrame:
    documents = parse_documents(raw, name_pattern, f"array<struct<{record_schema}>>")
    records = documents.select(
        "file", F.posexplode("document").alias("place", "record")
    )
    return records.select("file", "place", "record.*")


def _parse_posts(raw: DataFrame) -> DataFrame:
    return (
        parse_documents(raw, r"reddit/[^/]+/reddit_posts\.json", schemas.POST_LISTINGS)
        .select(
            "file", F.posexplode("document").alias("listing", "subreddit", "children")
        )
        .select(
            "file",
            "listing",
            "subreddit",
            F.posexplode("children.data").alias("at", "data"),
        )
        .select("file", F.array("listing", "at").alias("place"), "subreddit", "data.*")
    )


def _parse_snapshots(raw: DataFrame) -> DataFrame:
    pattern = r"stack_exchange/stackexchange_raw_\d{8}_\d{6}\.json"
    return _parse_record_lists(raw, pattern, schemas.STACK_RECORD).withColumn(
        "file_name", F.col("file")
    )


def _parse_trivia_batches(raw: DataFrame) -> DataFrame:
    pattern = r"trivia_questions/[^/]+/trivia_questions\.json"
    responses = parse_documents(raw, pattern, f"struct<{schemas.TRIVIA_RESPONSE}>")
    return responses.select("file", F.lit(0).alias("place"), "document.*")


def _parse_pages(raw: DataFrame) -> DataFrame:
    pattern = r"wikipedia/[^/]+/([a-z]+)_pages\.json"
    pages = _parse_record_lists(raw, pattern, f"{schemas.WIKI_PAGE}, reply string")
    return pages.withColumn("category", F.regexp_extract("file", pattern, 1))


def _parse_articles(raw: DataFrame) -> DataFrame:
    pattern = r"generated/[^/]+/wikipedia_qa_pairs(_full_content)?\.json"
    return drop_superseded_previews(
        _parse_record_lists(raw, pattern, schemas.WIKI_ARTICLE)
    )


PARSERS_BY_TABLE = {
    "reddit_posts": _parse_posts,
    "stack_snapshots": _parse_snapshots,
    "trivia_batches": _parse_trivia_batches,
    "wiki_pages": _parse_pages,
    "wiki_qa": _parse_articles,
}


def landing_raw_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw documents of all collector runs into input tables.

    Overwrites the five tables in ``parsed``, which downstream jobs use as their data directory.
    Records are numbered by file name and position. Unrecognized and invalid files are skipped, and
    an article's full content supersedes its preview. Returns every record serialized as JSON.
    """
    raw = read_table(spark, data_dir, "raw_documents")
    lake = Lake(spark, output_dir)
    result_dfs = []
    for table, parse in PARSERS_BY_TABLE.items():
        seq_col, *fields = StructType.fromDDL(schemas.TABLES[table]).names
        records = materialize(
            number_rows(materialize(parse(raw)), ["file", "place"], seq_col)
        )
        path = lake.path("parsed", f"{table}.parquet")
        sinks.replace_files(records.select(seq_col, *fields), path, "parquet")
        result_dfs.append(
            records.select(F.lit(table), seq_col, "file", F.to_json(F.struct(*fields)))
        )
    return reduce(DataFrame.union, result_dfs).toDF(
        "table_name", "record_no", "file_name", "record"
    )
