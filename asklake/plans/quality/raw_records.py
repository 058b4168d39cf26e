"""Union and validate the raw records from the question sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.operators.validation import first_missing_field, drop_incomplete_rows
from asklake.plans.questions import conform_to_schema
from asklake.plans.reddit import posts
from asklake.plans.stack import snapshots
from asklake.plans.trivia import batches
from asklake.plans.wiki.articles import generated_pairs
from asklake.sources.lookups import Lookups
from asklake.sources.store import Lake
from asklake.sources.tables import read_table

RAW_QUESTION_SCHEMA = (
    "source string, original_topic string, topic string, id string, author string, title string, "
    "correct_answer string"
)


def questions_conform_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the raw questions from all sources to one schema and write ``raw_questions``.

    Identical rows are deduplicated and counted in ``copies``. To avoid ID collisions, Stack
    Exchange IDs are prefixed with the site, and sources without IDs use the SHA-256 of the title.
    """
    lookups = Lookups(spark, data_dir)

    def read_input(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def add_topics(df: DataFrame, source: str, origin_col: str) -> DataFrame:
        df = lookups.with_topic(df, source, origin_col)
        return df.withColumnRenamed(origin_col, "original_topic")

    def add_hash_id(df: DataFrame) -> DataFrame:
        return df.withColumn("id", F.sha2("title", 256))

    stack_items = snapshots.snapshot_items(read_input("stack_snapshots")).withColumns(
        {
            "id": F.concat("site", F.lit(":"), "question_id"),
            "author": F.col("owner.display_name"),
        }
    )
    trivia = batches.trivia_results(read_input("trivia_batches"))
    trivia = trivia.withColumnsRenamed({"category": "topic", "question": "title"})
    sources = {
        "reddit": add_topics(read_input("reddit_posts"), "reddit", "subreddit"),
        "stack_exchange": add_topics(stack_items, "stack_exchange", "site"),
        "trivia": add_hash_id(trivia),
        "wikipedia": add_hash_id(generated_pairs(read_input("wiki_qa"))),
    }
    conformed_dfs = (
        conform_to_schema(df.withColumn("source", F.lit(name)), RAW_QUESTION_SCHEMA)
        for name, df in sources.items()
    )
    records = drop_incomplete_rows(
        reduce(DataFrame.union, conformed_dfs), "id", "title"
    )
    deduplicated = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    return Lake(spark, output_dir).table("raw_questions").overwrite(deduplicated)


def landing_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all records by source and outcome: kept, duplicate or missing a required field.

    Records missing a required field are written in full, as JSON, to the ``quarantine`` table.
    """

    def read_input(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    stack_items = snapshots.snapshot_items(read_input("stack_snapshots"))
    sources = [
        ("reddit", read_input("reddit_posts"), posts.REQUIRED_FIELDS),
        ("stack_exchange", stack_items, snapshots.REQUIRED_FIELDS),
        (
            "trivia",
            batches.trivia_results(read_input("trivia_batches")),
            batches.REQUIRED_FIELDS,
        ),
    ]
    rejected_dfs, valid_dfs = [], []
    for name, records, required_fields in sources:
        source = F.lit(name).alias("source")
        outcome = F.concat(
            F.lit("missing_"), first_missing_field(required_fields)
        ).alias("outcome")
        record_json = F.to_json(F.struct(*records.columns)).alias("record")
        rejected_dfs.append(
            drop_incomplete_rows(
                records.select(source, outcome, record_json), "outcome"
            )
        )
        key = F.col(required_fields[0]).cast("string").alias("key")
        valid_dfs.append(
            drop_incomplete_rows(records, *required_fields).select(source, key)
        )

    quarantine = Lake(spark, output_dir).table("quarantine")
    grouped_rejects = quarantine.overwrite(
        reduce(DataFrame.union, rejected_dfs)
    ).groupBy("source", "outcome")
    return (
        reduce(DataFrame.union, valid_dfs)
        .groupBy("source", "key")
        .count()
        .groupBy("source")
        .agg(F.count("*").alias("kept"), F.sum(F.col("count") - 1).alias("duplicate"))
        .unpivot("source", ["kept", "duplicate"], "outcome", "records")
        .filter(F.col("records") > 0)
        .union(grouped_rejects.count())
    )
