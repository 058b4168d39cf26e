"""Schema, keyword and source precedence helpers shared by the question sources."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asklake.functions.text import clean_text, words
from asklake.operators.dedup import last_per_key
from asklake.operators.textrank import textrank
from asklake.operators.validation import drop_incomplete_rows
from asklake.sources.tables import read_table

# Sources in load order. For duplicate IDs, the later source takes precedence.
LOAD_ORDER = ("trivia", "wikipedia", "stack_exchange", "reddit")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in existing_columns else F.lit(None)

    fields = StructType.fromDDL(schema)
    return df.select(
        *(col_or_null(f.name).cast(f.dataType).alias(f.name) for f in fields)
    )


def rank_keywords(text: Column | str, stop_words: Collection[str]) -> Column:
    """Extract TextRank keywords and their scores from raw text, highest score first."""
    return textrank(words(clean_text(text), stop_words))


def load_order_columns() -> list[Column]:
    """Return the sort keys that order trusted rows by source load order, then write order."""
    source_order = F.array_position(F.lit(list(LOAD_ORDER)), F.col("source"))
    return [source_order.alias("turn"), F.col("row_no")]


def read_question_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trusted rows with a non-null ID. Rows sharing an ID belong to the same question."""
    return drop_incomplete_rows(read_table(spark, data_dir, "trusted_questions"), "id")


def latest_question_properties(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` from each question's last row in load order."""
    required_columns = dict.fromkeys(["id", "source", "row_no", *columns])
    return last_per_key(
        df.select(*required_columns), ["id"], load_order_columns()
    ).select("id", *columns)


def explode_keywords(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``keyword`` along with ``columns``, keeping duplicates."""
    return drop_incomplete_rows(
        df.select(*columns, F.explode("keywords").alias("keyword")), "keyword"
    )
