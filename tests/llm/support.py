"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asklake.llm.corpus import DOCUMENTS_SCHEMA

SYLLABLES = "ba ko mi ter lan sor vé ñu rük pe sta dol".split()
FUNCTION_WORDS = "the of and to in that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "ÉTÉ été İstanbul K 😀 字字 字 é \x00 \x1c   end",
    "a\n\na\r\n a\na",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text that passes quality checks and shares no long passage across seeds."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=3))

    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(
    spark: SparkSession, texts: list, ids: list = (), sources: list = ()
) -> DataFrame:
    """Build a DataFrame with one document per text, numbered from 0 unless ``ids`` is given."""
    records = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    rows = [
        (id_, text, None, source, len(text) if text else None)
        for id_, text, source in records
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def write_data_folder(df: DataFrame, data_dir, table_name: str = "documents") -> str:
    df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def run_query_on_texts(spark: SparkSession, query, texts: list, data_dir) -> list:
    """Write ``texts`` as a documents table, run ``query`` and return its rows sorted by id."""
    return sorted(
        query(spark, write_data_folder(documents(spark, texts), data_dir)).collect()
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with operators' output and intermediate columns."""
    column_names = (
        "row result id key size draw given rank label bucket weight members root kept copies "
        "target start offset bytes run place n_words n_bytes secrets pii notices _lane odd.name"
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in column_names.split())
    )
