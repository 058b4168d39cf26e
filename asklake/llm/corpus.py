"""Readers for the training corpus tables, and text conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.runtime import filesystem

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# In Java regexes, whitespace is the space plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        filesystem.join(data_dir, "documents.parquet")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``, preserving its stored precision."""
    return spark.read.parquet(filesystem.join(data_dir, "embeddings.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def uniform_draw(seed: int) -> Column:
    """Hash ``doc_id``, or ``text`` if the id is null, to a uniform value in (0, 1) exclusive."""
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52


def sample_texts(docs: DataFrame, max_docs: int, seed: int = 0) -> DataFrame:
    """Deterministically sample the ``text`` of up to ``max_docs`` documents for model fitting."""
    # Pre-filter so that each task does not send its own ``max_docs`` texts to the global limit.
    fraction = 2 * max_docs / max(docs.count(), 1)
    df = docs.select(uniform_draw(seed).alias("draw"), text_or_empty().alias("text"))
    return (
        df.filter(F.col("draw") < fraction)
        .orderBy("draw", "text")
        .limit(max_docs)
        .select("text")
    )
