"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from asklake.llm import queries
from asklake.llm.boosting import fit_boosted_trees
from asklake.llm.pii import PiiModel, find_pii, fit_pii_model, redact_pii
from asklake.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_query_on_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(extract_digits(str(2 * digit))) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


FORMATS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
]


def standard_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in FORMATS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            documents(spark, [generate_prose(seed, 60) for seed in range(50)])
        )
    )


def redacted(spark, model, texts: list) -> list:
    return [
        row.text for row in sorted(redact_pii(documents(spark, texts), model).collect())
    ]


def test_standard_format_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a_@.+- (😀٣",
        "b.c",
        "1.2",
        ".0025",
        "256",
        "+1 ",
        "4111 1111 ",
        "1111 1111",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(3_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "é 10.0.0.1 and 555-0100, " * 5_000,
    ]
    rows = run_query_on_texts(spark, queries.personal_data, texts, tmp_path)
    for row, expected_spans in zip(rows, map(standard_spans, texts), strict=True):
        kinds = [span.partition(":")[0] for span in expected_spans]
        assert row[1:5] == tuple(kinds.count(kind) for kind, *_ in FORMATS)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert all(sum(row[column] for row in rows) > 5 for column in range(1, 5))


def test_model_detects_pii_in_nonstandard_formats(spark, model):
    cases = {
        "Reach me on (415) 555-0132 tonight.": "Reach me on [PHONE] tonight.",
        "Her phone: 4155550132": "Her phone: [PHONE]",
        "Ask jane.doe [at] example [dot] org first": "Ask [EMAIL] first",
        "It reads 078-05-1120, sadly": "It reads [SSN], sadly",
        "Pay with 3782 822463 10005 now": "Pay with [CARD] now",
        "Send it to DE89 3704 0044 0532 0130 00 today": "Send it to [IBAN] today",
        "Seen from 2001:db8:85a3::8a2e:370:7334 twice": "Seen from [IP] twice",
    }
    assert redacted(spark, model, list(cases)) == list(cases.values())


def test_does_not_redact_pii_lookalikes_or_clean_text(spark, model):
    texts = [
        "Released on 2021-03-14 at 10:45:30 sharp.",
        "Your order 4155550132 has shipped.",
        "The years 1914-1918 cost 12.500.000 marks.",
        "See ISBN 978-3-16-148410-0 and pi, 3.14159265.",
        "Batch 4111111111111112 failed; look at this.",
        *EDGE_CASE_TEXTS,
        generate_prose(99, 500),
    ]
    assert redacted(spark, model, texts) == texts


def test_thresholds_control_which_spans_are_redacted(spark, model):
    strict_model = PiiModel(model.trees, model.thresholds | {"phone": 1.0})
    text = "(415) 555-0132 or +1 415 555 0132 or 078-05-1120"
    assert all(0.5 <= threshold < 1 for threshold in model.thresholds.values())
    assert redacted(spark, strict_model, [text]) == [
        "(415) 555-0132 or [PHONE] or [SSN]"
    ]


def test_redaction_merges_overlapping_spans_and_updates_n_chars(spark, model):
    (row,) = redact_pii(documents(spark, ["😀 root@10.0.0.1!"]), model).collect()
    assert (row.text, row.n_chars) == ("😀 [EMAIL]!", 10)


def test_scans_long_repetitive_text_in_linear_time(spark, model):
    texts = [
        "a" * 10**6 + " @",
        "7" * 10**6,
        "0" * 10**5 + ".1.1.1",
        "1." * 10**5 + "@",
    ]
    rows = sorted(find_pii(documents(spark, texts), model).collect())
    assert [sum(span.standard for span in row.pii) for row in rows] == [0, 0, 1, 25_000]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(3_000, 4)).astype(float)
    labels = (features[:, 0] > 2) != (features[:, 3] > 6)
    trees = fit_boosted_trees(features[:2_000], labels[:2_000], trees=20, depth=3)
    assert ((trees.probabilities(features[2_000:]) > 0.5) == labels[2_000:]).all()
