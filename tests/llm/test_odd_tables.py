"""Test every document operator with empty input, nulls, duplicates and column name collisions."""

from collections import Counter

import pytest

from asklake.llm.license_scan import build_license_index, find_licenses
from asklake.llm.minhash_dedup import group_near_duplicates
from asklake.llm.mixing import plan_mix
from asklake.llm.packing import pack_documents
from asklake.llm.pii import find_pii, fit_pii_model
from asklake.llm.pii_examples import generate_synthetic_examples
from asklake.llm.quality import judge_quality
from asklake.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_labelled_samples,
)
from asklake.llm.substring_dedup import remove_repeated_passages
from asklake.llm.token_counts import count_tokens
from asklake.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

OPERATORS = {
    "mixing": plan_mix,
    "pii": lambda df: find_pii(df, fit_pii_model(generate_synthetic_examples(df))),
    "packing": lambda df: pack_documents(df, tokenizer_path("word_bpe_49k.json")),
    "near_duplicates": group_near_duplicates,
    "quality": judge_quality,
    "repeated_passages": remove_repeated_passages,
    "secrets": lambda df: find_secrets(
        df, fit_randomness_model(generate_labelled_samples(df))
    ),
    "licenses": lambda df: find_licenses(df, build_license_index(df)),
    "token_counts": lambda df: count_tokens(df, tokenizer_path("piece_bpe_32k.model")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_each_edge_case_row_has_result_unaffected_by_column_collisions(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 80), generate_prose(1, 80)]
    docs_df = documents(
        spark, texts, [None, 1, 2, 3, 3, None, 4, 5, 6], [None, "a", ""] * 3
    )
    baseline_df = OPERATORS[name](docs_df)
    result_df = OPERATORS[name](with_clashing_columns(docs_df)).select(
        *baseline_df.columns
    )
    expected = Counter(map(repr, baseline_df.collect()))
    assert expected.total() == len(texts)
    assert Counter(map(repr, result_df.collect())) == expected
