"""Secret scanning using known credential formats and a character-level randomness model.

Two first-order Markov chains are fitted, one on random strings and one on ordinary identifiers. A
long token is flagged as a secret if it is much more likely under the first. Fitting is one small
aggregation and scanning is one projection, both using only built-in functions.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions.evaluation import bind
from asklake.llm.corpus import sample_texts, text_or_empty
from asklake.llm.expressions import (
    typed_literal,
    find_match_spans,
    regex_char_class,
    with_struct_fields,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}+"
HEX_KEY_PATTERN = regex_char_class("0123456789abcdef") + "{32,}+"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_PATTERN = regex_char_class(ALPHABET) + "{20,}+"
# Numbers and UUIDs look random but are identifiers, not credentials.
NON_SECRET_TOKEN_PATTERN = (
    r"^(?:[^A-Za-z]++|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})$"
)

FORMAT_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

SMOOTHING = 0.5
SAMPLE_DOCUMENTS = 1_000
IDENTIFIERS_PER_DOCUMENT = 40
NUM_RANDOM_STRINGS = 4_000
PLAIN_WORD_PATTERN = r"(?<![\w+/])[A-Z]?[a-z]{2,40}+(?![\w+/])"

# Words common in source code identifiers, regardless of the corpus language.
CODE_WORDS = """
    get set add remove update create delete read write open close load save parse format build make
    find check handle process convert validate user name value key index count size length type list
    map item node file path folder string number object array buffer stream request response client
    server service manager factory handler provider controller context config default option message
    error exception event query table column window button image project module package source test
    public static abstract application connection transaction authentication configuration max min
    json xml http url sql api utils base main view model token password timeout version job queue
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string over identifier) for each character transition.

    Rows and columns are indexed by 1-based position in ``ALPHABET``; index 0 is any other character.
    """

    ratios: list[list[float]]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of the whole token, in nats."""
        ratios = typed_literal(self.ratios, "array<array<double>>")
        return F.aggregate(
            _char_transitions(token),
            F.lit(0.0),
            lambda acc, pair: acc + ratios[pair["from"]][pair["to"]],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``value, is_secret`` rows, skipping rows where either is null.

    Only the transition counts are collected to the driver, at most 2 x 67 x 67 rows.
    """
    transitions = samples.dropna(subset=["value", "is_secret"]).select(
        "is_secret", F.inline(_char_transitions(F.col("value")))
    )
    transition_counts = Counter()
    source_counts = Counter()
    for is_secret, source, target, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        transition_counts[is_secret, source, target] = count
        source_counts[is_secret, source] += count
    codes = range(len(ALPHABET) + 1)

    def log_prob(is_secret: bool, source: int, target: int) -> float:
        smoothed_count = transition_counts[is_secret, source, target] + SMOOTHING
        return math.log(
            smoothed_count / (source_counts[is_secret, source] + SMOOTHING * len(codes))
        )

    return RandomnessModel(
        [
            [round(log_prob(True, a, b) - log_prob(False, a, b), 2) for b in codes]
            for a in codes
        ]
    )


def generate_labelled_samples(
    docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate ``value, is_secret`` training rows for use when no hand-labelled data exists.

    Positives are random strings in common encodings. Negatives are identifiers built from
    ``CODE_WORDS`` and from the words of up to ``sample_size`` documents, so that long words in the
    corpus's own languages are not scored as random.
    """
    spark = docs.sparkSession
    code_vocab = spark.range(max(sample_size // 5, 1), numPartitions=1).select(
        typed_literal(CODE_WORDS, "array<string>").alias("words"),
        F.col("id").alias("seed"),
    )
    corpus_vocab = sample_texts(docs, sample_size).select(
        F.regexp_extract_all("text", F.lit(PLAIN_WORD_PATTERN), 0), F.xxhash64("text")
    )
    identifiers = _generate_identifiers(
        code_vocab.union(corpus_vocab).filter(F.size("words") > 0)
    )
    return identifiers.withColumn("is_secret", F.lit(False)).union(
        _generate_random_strings(spark).withColumn("is_secret", F.lit(True))
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """Add a ``secrets`` column of ``kind, start, end`` spans in ``text``, sorted by start and kind.

    Offsets are in code points, with an exclusive end. ``FORMAT_KINDS`` matches are always reported
    and may overlap across kinds. A token of 20 or more characters is reported as ``random`` if its
    log-likelihood ratio is at least ``min_log_ratio``, unless the preceding span contains it.

    Each row is scanned independently and in full, so duplicate rows get identical results regardless
    of id. A null or empty text has no secrets. An existing ``secrets`` column is replaced.
    """
    text = text_or_empty()

    def is_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random(match: Column) -> Column:
        token = match["value"]
        return ~token.rlike(NON_SECRET_TOKEN_PATTERN) & (
            model.evidence(token) >= min_log_ratio
        )

    format_spans = F.concat(
        _matches_to_spans(
            "assign",
            F.filter(find_match_spans(text, ASSIGNMENT_PATTERN), is_long_value),
        ),
        _matches_to_spans("access", find_match_spans(text, ACCESS_KEY_PATTERN)),
        _matches_to_spans("hex", find_match_spans(text, HEX_KEY_PATTERN)),
    )
    token_spans = _matches_to_spans(
        MODEL_KIND, F.filter(find_match_spans(text, TOKEN_PATTERN), is_random)
    )
    spans = bind(F.sort_array(F.concat(format_spans, token_spans)), _drop_nested_tokens)
    secrets = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def _matches_to_spans(kind: str, matches: Column) -> Column:
    rank = F.lit((*FORMAT_KINDS, MODEL_KIND).index(kind))
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            rank.alias("rank"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _drop_nested_tokens(ordered: Column) -> Column:
    """Drop ``random`` spans that are contained in the immediately preceding span."""

    def should_keep(span: Column, i: Column) -> Column:
        prev_end = F.ifnull(F.get(ordered, i - 1)["end"], F.lit(0))
        return (span["kind"] != MODEL_KIND) | (span["end"] > prev_end)

    return F.filter(ordered, should_keep)


def _char_transitions(token: Column) -> Column:
    """Return the ``from, to`` codes for each pair of adjacent characters."""

    def to_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(
            next_codes,
            lambda code, i: F.struct(codes[i].alias("from"), code.alias("to")),
        )

    codes = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return bind(codes, to_bigrams)


def _generate_identifiers(vocabularies: DataFrame) -> DataFrame:
    """Generate identifiers of up to three words in common naming styles from ``words, seed`` rows."""

    def random_int(sample_id: Column, salt: int, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("seed", sample_id, F.lit(salt)), upper_bound).cast(
            "int"
        )

    def build_identifier(sample_id: Column) -> Column:
        parts = [
            F.lower(F.get("words", random_int(sample_id, salt, F.size("words"))))
            for salt in range(3)
        ]
        width = random_int(sample_id, 3, 65)
        year = random_int(sample_id, 4, 2100)
        styles = [
            F.concat(*parts),
            F.concat(parts[0], *map(F.initcap, parts[1:])),
            F.concat(*map(F.initcap, parts)),
            F.concat(F.upper(parts[0]), *map(F.initcap, parts[1:])),
            F.upper(F.concat_ws("_", *parts)),
            *(F.concat_ws(separator, *parts) for separator in "_-/"),
            F.format_string("%s%d_%s-%d", parts[0], width, parts[1], year),
            F.format_string("%s/%s_%s", parts[0], *map(F.initcap, parts[1:])),
        ]
        return F.elt(random_int(sample_id, 5, len(styles)) + 1, *styles)

    sample_ids = F.sequence(F.lit(1), F.lit(IDENTIFIERS_PER_DOCUMENT))
    return vocabularies.select(
        F.explode(F.transform(sample_ids, build_identifier)).alias("value")
    )


def _generate_random_strings(spark: SparkSession) -> DataFrame:
    digest = F.sha2(F.col("id").cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    encodings = F.array(
        F.substring(digest, 1, 24),
        F.upper(F.substring(digest, 1, 12)),
        base64,
        F.translate(base64, "+/", "-_"),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
    )
    return spark.range(NUM_RANDOM_STRINGS, numPartitions=1).select(
        F.explode(encodings).alias("value")
    )
