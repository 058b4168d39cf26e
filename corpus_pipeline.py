"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
materialized as Parquet in the cluster's shared storage, so earlier stages are never recomputed,
even after executor loss. All stages except the last preserve their input columns.
Every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.llm.corpus import read_documents
from asklake.llm.minhash_dedup import Likeness, drop_near_duplicates
from asklake.llm.mixing import mix_sources
from asklake.llm.packing import pack_documents
from asklake.llm.pii import fit_pii_model, redact_pii
from asklake.llm.pii_examples import generate_synthetic_examples
from asklake.llm.quality import drop_low_quality
from asklake.llm.queries import PACKING_TOKENIZER
from asklake.llm.tokenizing import tokenizer_path
from asklake.operators.skew import repartition_small_input
from asklake.runtime.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with a null ID."""
    return drop_near_duplicates(docs, Likeness(threshold=0.8, shingle_words=5))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped, and null text stays null."""
    return redact_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times, with source weights cycling 1, 2, 3 (null source last)."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates and empty texts, into segments of 2,048-token windows."""
    segments = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = repartition_small_input(read_documents(spark, sf_dir))
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
