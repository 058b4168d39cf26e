"""Tests for the corpus pipeline. The email address in the test documents is synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from asklake.llm.queries import PACKING_TOKENIZER
from asklake.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support.crashes import losing_executors


def test_pipeline_applies_all_stages_despite_executor_loss(spark, tmp_path):
    texts = [generate_prose(seed, 100) for seed in range(40)]
    texts[1] = f"{generate_prose(1, 99)} jane@example.org"
    low_quality_text, near_duplicate = (
        texts[5].replace(" ", "### "),
        texts[3] + " postscript",
    )
    docs_df = documents(
        spark,
        [*texts, low_quality_text, near_duplicate, None],
        sources=["a", "b"] * 20 + ["b"] * 3,
    )
    with losing_executors(spark, every_seconds=2):
        pieces = corpus_pipeline.run(spark, write_data_folder(docs_df, tmp_path))
    pieces = pieces.orderBy("sequence_id", "offset").collect()

    copy_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert max(copy_counts) < 40
    assert [
        sum(n for doc_id, n in copy_counts.items() if doc_id % 2 == parity)
        for parity in (0, 1)
    ] == [13, 27]

    texts[1] = texts[1].replace("jane@example.org", "[EMAIL]")
    tokenizer = Tokenizer.from_file(str(tokenizer_path(PACKING_TOKENIZER)))
    expected = [
        [*tokenizer.encode(texts[doc_id]).ids, 1]
        for doc_id in sorted(copy_counts.elements())
    ]
    stream = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert stream.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 4),
        ("near_dedup", 8),
        ("pii", 10),
        ("source_mix", 10),
        ("packing", 10),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, name, rows
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 80),
        generate_prose(1, 80),
        generate_prose(2, 80),
    ]
    docs_df = documents(spark, texts, [None, 1, 2, 3, 3, 4, 5, 6, 6, None], [None] * 10)
    docs_df = with_clashing_columns(docs_df)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    result_rows = result_df.collect()
    assert len(result_rows) == rows
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and set(result_rows) <= set(
            docs_df.collect()
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
