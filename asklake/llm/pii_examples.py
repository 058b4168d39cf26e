"""Synthetic training examples for the PII model, for use when no hand-labelled data exists.

Synthetic PII values and hard negatives are inserted between words sampled from the corpus, with and
without a preceding context keyword.
"""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from asklake.llm.corpus import sample_texts
from asklake.llm.pii_candidates import (
    COMMON_DOMAINS,
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

SAMPLE_DOCUMENTS = 500
NUM_EXAMPLES = 8_000
SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
EXAMPLE_ARROW_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(SPAN_ARROW_TYPE)}
)

# In a template, # is a digit, % a digit from 2 to 9, ~ a hex digit, * a word and ^ a top-level domain.
PII_TEMPLATES = {
    "email": (
        "* [at] * [dot] ^|*.*(at)*(dot)^|* at * dot ^|*## AT * DOT ^|*[at]*.^|*.* @ *.^|"
        "*é@*.^|*.*@*.*.^"
    ),
    "ip": (
        "2###:~~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~|2###:~~~::~~~~:~~|fe80::~~~~:~~~~:~~~~:~~~~|"
        "2001:~~~::#|1##[.]##[.]#[.]1##|%# dot 1## dot ## dot #"
    ),
    "card": (
        "4###############|4### #### #### ####|5###-####-####-####|6###.####.####.####|"
        "37#############|34## ###### #####|36## ###### ####|4###.####.####.####"
    ),
    "phone": (
        "(%##) %##-####|%##-%##-####|%##.%##.####|%## %## ####|0%# #### ####|0%## ######|"
        "0% ## ## ## ##|0%#/#######|(0%#) #### ####"
    ),
    "ssn": "1##-##-####|%##-##-####|0##-##-####|%## ## ####",
    "iban": (
        "DE00 #### #### #### #### ##|DE00##################|GB00 BANK #### #### #### ##|"
        "FR00 #### #### #### #### #### ###|ES00####################|NL00BANK##########"
    ),
}
# These formats count as PII only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {"phone": "%#########|%##-####|0##########", "ssn": "#########"}
NON_PII_TEMPLATES = (
    "20##-0%-1#|1#/0%/19##|2#.0%.20##|19##-20##|20##-0%-2# 1#:3#:4#|1#:2#:5#|#:0#:1#|"
    "978-#-###-#####-#|978##########|1#########|1############|#######|########|#########|"
    "%#########|############|################|#### #### #### ####|##.######|###.#######|"
    "##.###.###|###.###.###|### ### ###|## ### ###|#####-####|%##-####|10.#.#####.###|"
    "19## 19## 20## 20##|%# %# %# %# %#|~~:~~:~~:~~:~~:~~|AB## #### ####|XK##############|"
    "~~~~~~~~-####-4###-####-############|* at *.*|* at *.^|* at #.##|*@#.#.#|* @ ##.##"
)
PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": COMMON_DOMAINS,
}
FALLBACK_WORDS = "the new note was sent to them for review and is kept on file".split()
WORDS_PER_DOCUMENT = 20


def generate_synthetic_examples(
    docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate ``NUM_EXAMPLES`` rows of ``text, spans`` using words from up to ``sample_size`` texts."""

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng, vocabulary = Random(0), list(FALLBACK_WORDS)
        for batch in batches:
            for text in batch["text"]:
                words = [
                    word
                    for word in text.as_py().split()
                    if word.isalpha() and len(word) < 20
                ]
                vocabulary += rng.sample(words, min(len(words), WORDS_PER_DOCUMENT))
        examples = [_generate_example(rng, vocabulary) for _ in range(NUM_EXAMPLES)]
        yield pa.RecordBatch.from_pylist(examples, EXAMPLE_ARROW_SCHEMA)

    # Add a dummy row so the task runs even when the corpus is empty.
    sample = sample_texts(docs, sample_size).union(docs.sparkSession.sql("SELECT ''"))
    sorted_sample = sample.repartition(1).sortWithinPartitions("text")
    return sorted_sample.mapInArrow(
        generate_examples, from_arrow_schema(EXAMPLE_ARROW_SCHEMA)
    )


def _generate_example(rng: Random, vocabulary: list[str]) -> dict:
    kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.45 else None
    has_keyword = rng.random() < 0.5
    templates = PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)
    if has_keyword and kind in AMBIGUOUS_TEMPLATES:
        templates += "|" + AMBIGUOUS_TEMPLATES[kind]
    substitutions = {**PLACEHOLDERS, "*": vocabulary}
    template = rng.choice(templates.split("|"))
    value = _with_valid_checksum(
        kind, "".join(rng.choice(substitutions.get(c, c)) for c in template)
    )

    prefix = "".join(f"{word} " for word in rng.choices(vocabulary, k=rng.randrange(5)))
    if has_keyword:
        keyword = rng.choice(CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS).split())
        prefix += keyword + rng.choice([" ", ": ", " number ", " is ", " no. "])
    elif kind is None:
        prefix += rng.choice(["", "", "", "#", "$", "/", "="])
    suffix = rng.choice(
        [" ", " ", ". ", ", ", "\n", " 12/30 " if kind == "card" else " "]
    )
    suffix += " ".join(rng.choices(vocabulary, k=rng.randrange(5)))
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _with_valid_checksum(kind: str | None, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in PLACEHOLDERS["#"])
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
