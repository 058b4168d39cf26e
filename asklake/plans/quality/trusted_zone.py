"""Verification jobs and data quality reports for the trusted zone."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.ranking import number_rows
from asklake.runtime.scratch import materialize
from asklake.sources.store import Lake, SchemaMismatchError, Table
from asklake.sources.tables import read_table


def reddit_trusted_readback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank topics by trusted Reddit question count, and report the schema and sample rows."""
    questions = _read_source_questions(spark, data_dir, "reddit")
    Lake(spark, output_dir).report(
        "reddit_trusted_readback",
        schema=dict(questions.dtypes),
        samples=_collect_samples(questions, 10),
    )
    topic_counts = questions.groupBy("topic").agg(F.count("*").alias("questions"))
    ranked = number_rows(
        topic_counts, [F.desc("questions"), F.asc_nulls_last("topic")], "rank"
    )
    total = questions.agg(F.count("*")).scalar()
    return ranked.select(
        F.col("rank").cast("int"), "topic", "questions", total.alias("total")
    )


def stack_trusted_verify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count trusted Stack Exchange questions per topic and site, in total and with keywords.

    Also writes a report with the schema and sample rows.
    """
    questions = _read_source_questions(spark, data_dir, "stack_exchange")
    has_keywords = F.array_size("keywords") > 0
    Lake(spark, output_dir).report(
        "stack_trusted_verify",
        schema=dict(questions.dtypes),
        samples=_collect_samples(questions, 3),
        samples_with_keywords=_collect_samples(questions.filter(has_keywords), 3),
    )
    site_counts = questions.groupBy("topic", "original_topic").agg(
        F.count("*").alias("questions"), F.count_if(has_keywords).alias("with_keywords")
    )
    order_by = [F.desc("questions"), F.asc_nulls_last("original_topic")]
    ranked = number_rows(site_counts, order_by, "rank", within=["topic"])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def trusted_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, null counts, keyword coverage and time range per source.

    The ``ALL`` row holds the same metrics across all sources.
    """
    questions = read_table(spark, data_dir, "trusted_questions")
    metrics = [
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("topic").alias("distinct_topics"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("topic").isNull()).alias("null_topics"),
        F.count_if(F.array_size("keywords") > 0).alias("with_keywords"),
        F.zeroifnull(F.sum(F.array_size("keywords"))).alias("keyword_entries"),
        F.min("created_utc_ts").alias("first_created"),
        F.max("created_utc_ts").alias("last_created"),
    ]
    overall = questions.agg(F.lit("ALL").alias("source"), *metrics)
    return questions.groupBy("source").agg(*metrics).union(overall)


class OverwriteRequest(NamedTuple):
    """A request to overwrite a table's data, and also its schema if ``replace_schema`` is set."""

    rows: DataFrame
    replace_schema: bool = False


def apply_overwrites(table: Table, requests: Iterable[OverwriteRequest]) -> DataFrame:
    """Apply one or more overwrites in order, skipping any rejected for a schema mismatch.

    Returns an audit trail with whether each was accepted and the table's state immediately after.
    """
    audit_dfs = []
    for attempt, request in enumerate(requests, start=1):
        try:
            table.overwrite(request.rows, replace_schema=request.replace_schema)
            accepted = True
        except SchemaMismatchError:
            accepted = False
        current_df = table.read()
        audit_df = current_df.agg(
            F.lit(attempt).alias("attempt"),
            F.lit(accepted).alias("accepted"),
            F.count("*").alias("row_count"),
            F.lit(len(current_df.columns)).alias("column_count"),
            F.min("source").alias("stored_source"),
        )
        audit_dfs.append(materialize(audit_df))
    return reduce(DataFrame.union, audit_dfs)


def _read_source_questions(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    return read_table(spark, data_dir, "trusted_questions").filter(
        F.col("source") == source
    )


def _collect_samples(questions: DataFrame, limit: int) -> list[dict]:
    projected = questions.select("id", "original_topic", "topic", "title", "keywords")
    return [row.asDict() for row in projected.take(limit)]
