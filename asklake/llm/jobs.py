"""Registry of corpus jobs: pipeline steps that write a new corpus, and the ``queries`` reports.

Each step writes a ``documents`` table to its output directory, which becomes the data directory of
the next step. The write fails if the table already exists, so a step never overwrites a corpus.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.llm import queries
from asklake.llm.corpus import read_documents
from asklake.llm.minhash_dedup import Likeness, drop_near_duplicates
from asklake.llm.mixing import cycling_weights, mix_sources, weights_by_source
from asklake.llm.packing import Windows, assemble_sequences, pack_documents
from asklake.llm.pii import fit_pii_model, redact_pii
from asklake.llm.pii_examples import generate_synthetic_examples
from asklake.llm.quality import drop_low_quality
from asklake.llm.substring_dedup import remove_repeated_passages
from asklake.llm.tokenizing import tokenizer_path
from asklake.operators.skew import repartition_small_input
from asklake.sources import sinks
from asklake.sources.store import Lake


def filter_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return _write(
        drop_low_quality(repartition_small_input(read_documents(spark, data_dir))),
        output_dir,
    )


def deduplicate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = Likeness.threshold,
    shingle_words: int = Likeness.shingle_words,
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    config = Likeness(threshold, shingle_words)
    return _write(
        drop_near_duplicates(read_documents(spark, data_dir), config), output_dir
    )


def cut_repeats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_bytes: int = 400,
) -> DataFrame:
    """Remove every passage of at least ``min_bytes`` bytes that occurs more than once.

    If a removal splits a multi-byte character, the leftover bytes become U+FFFD. Null text stays null.
    """
    docs = read_documents(spark, data_dir)
    cleaned_text = F.when(
        F.size("removed") > 0, F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    updated_columns = {
        "text": F.coalesce(cleaned_text, "text"),
        "n_chars": F.coalesce(F.length(cleaned_text), "n_chars"),
    }
    cleaned = remove_repeated_passages(docs, min_bytes).withColumns(updated_columns)
    return _write(cleaned.select(*docs.columns), output_dir)


def redact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    examples: str | None = None,
) -> DataFrame:
    """Replace each PII span with its entity type.

    ``examples`` is a Parquet table of ``text, spans`` to train on instead of synthetic examples.
    """
    docs = read_documents(spark, data_dir)
    model = fit_pii_model(
        spark.read.parquet(examples) if examples else generate_synthetic_examples(docs)
    )
    return _write(redact_pii(repartition_small_input(docs), model), output_dir)


def mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: str | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source weights, targeting ``share`` of the total word count.

    ``weights`` is a JSON object mapping sources to weights; unlisted sources are excluded. By
    default, the source weights cycle through 1, 2, 3.
    """
    mixed = mix_sources(
        read_documents(spark, data_dir),
        weights=weights_by_source(json.loads(weights)) if weights else cycling_weights,
        share=share,
        max_copies=max_copies,
        seed=seed,
    )
    return _write(mixed, output_dir)


def pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
    window_size: int = Windows.size,
    end_id: int = Windows.end_id,
) -> DataFrame:
    """Pack the documents into padded training windows and write them to the ``sequences`` table."""
    config = Windows(window_size, end_id)
    tokenizer = tokenizer_file or tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer, config)
    return _write(assemble_sequences(pieces, config), output_dir, "sequences")


def _write(
    df: DataFrame, output_dir: str | None, table: str = "documents"
) -> DataFrame:
    path = Lake(df.sparkSession, output_dir).path(f"{table}.parquet")
    sinks.write_once(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


JOBS = {
    job.__name__: job
    for job in (
        filter_quality,
        deduplicate,
        cut_repeats,
        redact,
        mix,
        pack,
        queries.quality_verdicts,
        queries.near_duplicates,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.personal_data,
        queries.secrets,
        queries.licenses,
        queries.token_counts,
        queries.source_mix,
        queries.packed_pieces,
    )
}
