"""Queries that run each operator on a full table in a data directory and report per-row counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.llm.corpus import read_documents, read_embeddings
from asklake.llm.embedding_dedup import group_similar_vectors
from asklake.llm.license_scan import build_license_index, find_licenses
from asklake.llm.minhash_dedup import Likeness, group_near_duplicates
from asklake.llm.mixing import plan_mix
from asklake.llm.packing import pack_documents
from asklake.llm.pii import find_pii, fit_pii_model
from asklake.llm.pii_candidates import STANDARD_KINDS
from asklake.llm.pii_examples import generate_synthetic_examples
from asklake.llm.quality import BASE_RULES, judge_quality
from asklake.llm.secret_scan import (
    FORMAT_KINDS,
    find_secrets,
    fit_randomness_model,
    generate_labelled_samples,
)
from asklake.llm.substring_dedup import remove_repeated_passages
from asklake.llm.token_counts import count_tokens
from asklake.llm.tokenizing import tokenizer_path
from asklake.operators.skew import repartition_small_input

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PASSAGE_WORDS = 51


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix with source weights 1, 2, 3."""
    mix_plan = plan_mix(read_documents(spark, data_dir))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with match counts for the standard formats."""
    docs = read_documents(spark, data_dir)
    scanned = find_pii(
        docs.select("doc_id", "text"), fit_pii_model(generate_synthetic_examples(docs))
    )
    standard_spans = F.filter("pii", lambda span: span["standard"])
    return scanned.select(
        "doc_id", *_span_report_columns(F.col("pii"), standard_spans, STANDARD_KINDS)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return group_similar_vectors(read_embeddings(spark, data_dir), min_cosine=0.95)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a shingle similarity of at least 0.85."""
    return group_near_duplicates(
        read_documents(spark, data_dir), Likeness(threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether it passes the quality rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return judge_quality(
        repartition_small_input(read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all duplicate 400-byte substrings.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, passage_words=PASSAGE_WORDS)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with match counts for the known formats."""
    docs = read_documents(spark, data_dir)
    scanned = find_secrets(
        repartition_small_input(docs),
        fit_randomness_model(generate_labelled_samples(docs)),
    )
    format_spans = F.filter("secrets", lambda span: span["kind"].isin(*FORMAT_KINDS))
    return scanned.select(
        "doc_id", *_span_report_columns(F.col("secrets"), format_spans, FORMAT_KINDS)
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families mentioned in each document and the licence notices it contains."""
    docs = repartition_small_input(read_documents(spark, data_dir))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return find_licenses(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.ifnull(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = repartition_small_input(read_documents(spark, data_dir))
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _span_report_columns(
    all_spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
    ]
