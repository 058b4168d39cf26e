import base64
import hashlib
import hmac
import html

import pytest
from pyspark.sql import functions as F

from asklake.functions import dialogue, hashing, parsing, text


@pytest.fixture
def apply(spark):
    def apply_expression(expression, values, value_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {value_type}"
        )
        return [
            row[0]
            for row in df.coalesce(1).select(expression(F.col("value"))).collect()
        ]

    return apply_expression


def test_clean_text_drops_accented_characters_and_preserves_whitespace(apply):
    raw = [
        "Café don't_ X9",
        " a\t\x0bb\N{NO-BREAK SPACE}c ",
        "\N{KELVIN SIGN}",
        "",
        None,
    ]
    cleaned = ["caf dont x9", " a\t\x0bbc ", "", "", None]
    assert apply(text.clean_text, raw) == cleaned
    assert apply(text.clean_text, cleaned) == cleaned


def test_ngrams_span_removed_stop_words(apply):
    ngrams = apply(
        lambda value: text.grams(text.words(value, ["the"])),
        [" a the\nb c ", "a", None],
    )
    assert ngrams == [["a", "b", "c", "a b", "b c", "a b c"], ["a"], []]


def test_filter_keywords_drops_uninformative_terms_and_preserves_order(apply):
    keywords = [["zebra", "abc", "1234", "12 3", "one way", "stone"]]
    filtered = apply(
        lambda value: text.filter_keywords(value, ["one"]), keywords, "array<string>"
    )
    assert filtered == [["zebra", "12 3", "stone"]]


@pytest.mark.parametrize("key", ["", "sält", "k" * 64, "k" * 65])
def test_hmac_matches_standard_library(apply, key):
    # Dummy passwords for testing.
    passwords = ["", "pässword", "x" * 200]
    expected = [
        hmac.new(key.encode(), p.encode(), hashlib.sha256).hexdigest()
        for p in passwords
    ]
    hashed = apply(lambda value: hashing.hmac_sha256(value, key), [*passwords, None])
    assert hashed == [*expected, None]


def test_parse_json_requires_exactly_one_value(apply):
    # All inputs except the first are intentionally malformed.
    texts = [
        ' {"a": 1} ',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1',
        "{'a': 1}",
        "",
        None,
    ]
    texts += [
        '{"a": 1},"b": [2]',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '{"a": 1}],"b":[',
    ]
    texts += [
        '{"a": 1}],"value":[{"a": 2}',
        '{"a": 1}],"b":[]}',
        '{"a": 1}],"b":7,"c":[',
    ]
    parsed = apply(
        lambda raw: parsing.json_value(parsing.parse_json(raw, "struct<a int>")), texts
    )
    assert parsed == [(1,), *[None] * (len(texts) - 1)]


def test_base64_text_requires_standard_encoding_and_valid_utf8(apply):
    texts = [base64.b64encode(raw).decode() for raw in ("é".encode(), b"\xff")] + [
        "w6k",
        "w6 k=",
    ]
    assert apply(parsing.base64_text, texts) == ["é", None, None, None]


def test_extract_qa_pairs_keeps_only_first_answer_per_question(apply):
    # Synthetic model response.
    reply = "A0: early\n Q1: why?\r\nchatter\nA1: so: it is\nA2: spare\nQ2: open?\nQ3:\nA3: lost"
    pairs = apply(
        lambda value: dialogue.extract_qa_pairs(dialogue.parse_qa_lines(value)), [reply]
    )
    assert pairs == [[("why?", "so: it is")]]
