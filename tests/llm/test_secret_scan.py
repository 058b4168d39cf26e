"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest

from asklake.llm import queries
from asklake.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_labelled_samples,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_query_on_texts,
    table,
)
from tests.support.plans import get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def format_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(FORMATS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(spark, [generate_prose(seed, 80) for seed in range(100)])
    return fit_randomness_model(generate_labelled_samples(corpus_df))


def test_known_format_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "Q7" * 3,
        "0af3" * 4,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefghij",
        "é passwd='longenough' " * 5_000,
        "a" * 10**5,
    ]
    rows = run_query_on_texts(spark, queries.secrets, texts, tmp_path)
    for row, expected_spans in zip(rows, map(format_spans, texts), strict=True):
        kinds = [span.partition(":")[0] for span in expected_spans]
        assert row[1:4] == tuple(kinds.count(kind) for kind, *_ in FORMATS)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == expected_spans


def test_flags_unseen_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=32))
        for alphabet in alphabets * 50
    ]
    identifiers = [
        "AbstractSingletonProxyFactoryBean",
        "maximum_number_of_retries_allowed",
        "ENABLE_EXPERIMENTAL_FEATURES",
        "src/main/resources/templates",
        "internationalization-guide",
        "convertUtf8ToBase64String",
        "123e4567-e89b-42d3-a456-426614174000",
        "12345678901234567890123",
    ]
    texts = [f"😀 see {token}." for token in keys + identifiers]
    detections = [
        row.secrets
        for row in sorted(find_secrets(documents(spark, texts), model).collect())
    ]
    assert sum(
        spans == [("random", 6, 38)] for spans in detections[: len(keys)]
    ) >= 0.97 * len(keys)
    assert not any(detections[len(keys) :])


def test_token_inside_known_format_is_reported_once(spark, model):
    (row,) = find_secrets(
        documents(spark, ["token=Zk83hQp1Xv7LmW2cYt9RbN4s"]), model
    ).collect()
    assert row.secrets == [("assign", 0, 30)]


def test_training_samples_exclude_overlong_words(spark):
    samples_df = generate_labelled_samples(documents(spark, ["short " + "a" * 10**6]))
    assert samples_df.filter("length(value) > 200").isEmpty()


def test_training_labels_determine_detected_secrets(spark):
    samples = [
        ("ab" * 50, True),
        ("cd" * 50, False),
        (None, True),
        ("", False),
        ("x", None),
    ]
    model = fit_randomness_model(
        table(spark, samples, "value string, is_secret boolean")
    )
    rows = sorted(
        find_secrets(documents(spark, ["ab" * 10, "cd" * 10]), model).collect()
    )
    assert [len(row.secrets) for row in rows] == [1, 0]


def test_plan_has_no_python_udf_or_shuffle(spark, model, larger_data_dir):
    docs_df = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    plan = get_physical_plan(find_secrets(docs_df, model))
    assert "Python" not in plan and "Exchange" not in plan
