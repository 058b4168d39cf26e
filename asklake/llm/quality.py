"""Quality filtering: threshold rules compiled into a single projection of built-in functions.

The metrics follow the filters published for MassiveText (Rae et al., 2021). No shuffle is needed,
and the cost per text is bounded by the cost of sorting its words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklake.functions.evaluation import bind
from asklake.llm.corpus import WORD_PATTERN, text_or_empty
from asklake.llm.expressions import with_struct_fields

WINDOW_WORDS = 5

# The most common function words in each language supported by the stop-word rule.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "es": "de la que el en y a los del se las por un para con no una su al lo es como",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec il ne",
}

# Metrics that count regex matches in the text.
COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_lettered_words": r"\p{L}\S*",
    "n_capital_runs": r"\p{Lu}{2,}+",
    "n_bullet_lines": r"(?md)^[ \t]*+[-*•‣◦][ \t]",
    "n_ellipsis_lines": r"(?md)(?:\.\.\.|…)[ \t\r]*+$",
}
METRICS = (
    "n_words",
    "word_chars",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *COUNTED_PATTERNS,
)


@dataclass(frozen=True)
class QualityRule:
    """Requires the metric ``measure``, divided by the metric ``per`` if set, to be in ``[low, high]``.

    Ratios over a few words or lines are noisy, so the rule applies only when ``per`` is at least
    ``given``.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    given: int = 1

    def is_broken(self, metrics: Column) -> Column:
        """Check for a violation using integer arithmetic, so a ratio exactly at a threshold passes."""
        divisor = metrics[self.per] if self.per else F.lit(1)

        def scaled_difference(threshold: float) -> Column:
            fraction = Fraction(str(threshold))
            return (
                metrics[self.measure] * fraction.denominator
                - divisor * fraction.numerator
            )

        too_low = F.lit(False) if self.low is None else scaled_difference(self.low) < 0
        too_high = (
            F.lit(False) if self.high is None else scaled_difference(self.high) > 0
        )
        return (divisor >= self.given) & (too_low | too_high)


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=15),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_letters", "n_lettered_words", per="n_words", low=0.6),
    QualityRule("shouting", "n_capital_runs", per="n_words", high=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.02, given=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5, given=4),
    QualityRule("bullet_list", "n_bullet_lines", per="n_lines", high=0.9, given=4),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3, given=4),
)


def judge_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Evaluate the rules on ``text``, adding the ``METRICS``, ``failed_rules`` and ``kept`` columns.

    Each row is evaluated independently and in full, so duplicate rows get identical results
    regardless of id. A null text is treated as empty and fails as too short. If ``lang`` names a
    language not in ``STOP_WORDS``, ``n_stop_words`` is null and its rule passes. Existing columns
    with the same names as the output columns are replaced.
    """
    is_supported = F.lit(True)
    if "lang" in docs.columns:
        is_supported = F.col("lang").isNull() | F.col("lang").isin(*STOP_WORDS)

    def evaluate_rules(metrics: Column) -> Column:
        violations = (F.when(rule.is_broken(metrics), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(
            *(metrics[name].alias(name) for name in METRICS),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(
        docs, bind(_compute_metrics(text_or_empty(), is_supported), evaluate_rules)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all columns unchanged."""
    input_columns = [name for name in ("text", "lang") if name in docs.columns]
    packed = docs.select(*input_columns, F.struct("*").alias("row"))
    return judge_quality(packed, rules).filter("kept").select("row.*")


def _compute_metrics(text: Column, is_supported_lang: Column) -> Column:
    stop_word_text = " ".join(STOP_WORDS.values())
    stop_words = sorted({*stop_word_text.split(), *stop_word_text.title().split()})

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_stop_words": F.when(
                is_supported_lang,
                F.size(F.filter(words, lambda word: word.isin(stop_words))),
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        }
        for name, pattern in COUNTED_PATTERNS.items():
            counts[name] = F.regexp_count(text, F.lit(pattern))
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-gram windows, comparing windows by 64-bit hash."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        n_covered = bind(
            bind(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_covered
        ).otherwise(0)

    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - WINDOW_WORDS)
        offsets = range(WINDOW_WORDS)
        return F.transform(
            starts,
            lambda i: F.xxhash64(*(word_hashes[i + offset] for offset in offsets)),
        )

    window_hashes = bind(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(window_hashes, count_repeated_words)
    ).otherwise(0)
