"""Token counting with an Arrow UDF that encodes in batches and returns only the counts to Spark."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklake.llm.corpus import text_or_empty
from asklake.llm.expressions import with_struct_fields
from asklake.llm.tokenizing import distribute_encoder


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add the UTF-8 length (``n_bytes``) and exact token count (``n_tokens``) of ``text``.

    No special tokens are added, and there is no truncation or padding. Special-token strings in the
    text get the tokenizer's default handling. Batches are balanced by byte size and long texts are
    split; see ``tokenizing``.

    Each row is counted independently and in full, regardless of its id, so duplicate rows get equal
    counts. Null text is treated as empty and counts as 0. Existing columns with the output names
    are overwritten.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().count(texts))

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return with_struct_fields(
        docs, F.struct(n_bytes, token_count(text_or_empty()).alias("n_tokens"))
    )
