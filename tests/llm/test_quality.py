import random
import re
from collections import Counter

from pyspark.sql import functions as F

from asklake.llm import queries
from asklake.llm.quality import QualityRule, drop_low_quality, judge_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_query_on_texts,
    words_of,
)
from tests.support.plans import get_physical_plan


def measured(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\n", "é| ", "\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        generate_prose(1, 60_000) + " " + generate_prose(1, 9_000),
    ]
    rows = run_query_on_texts(spark, queries.quality_verdicts, texts, tmp_path)
    assert [row[1:7] for row in rows] == list(map(measured, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_low_quality_text_fails_expected_rule(spark):
    words = generate_prose(2, 120).split()
    lines = [" ".join(words[pos : pos + 10]) for pos in range(0, 120, 10)]
    failing_texts = {
        "too_short": "the end of it",
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(word * 4 for word in words),
        "symbols": "### ".join(words),
        "few_letters": " 17 ".join(words),
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 5),
        "repeated_lines": "\n".join(["menu"] * 4 + [" ".join(words)]),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    docs_df = documents(spark, [generate_prose(2, 120), *failing_texts.values()])
    clean_row, *failing_rows = sorted(judge_quality(docs_df).collect())
    assert clean_row.kept and not clean_row.failed_rules
    assert all(
        rule in row.failed_rules and not row.kept
        for rule, row in zip(failing_texts, failing_rows)
    )


def test_ratio_threshold_is_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", high=0.3)]
    docs_df = documents(spark, ["a " * 9 + "###", "a " * 9 + "####"])
    assert [row.doc_id for row in drop_low_quality(docs_df, rules).collect()] == [0]


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    text = " ".join(word for word in generate_prose(3, 200).split() if len(word) > 5)
    docs_df = documents(spark, [text]).withColumn(
        "lang", F.explode(F.lit(["en", "fi"]))
    )
    assert [row.lang for row in drop_low_quality(docs_df).collect()] == ["fi"]


def test_verdicts_match_quality_labels(spark, larger_data_dir):
    labels_df = spark.read.parquet(f"{larger_data_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, larger_data_dir).join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        verdicts_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_plan_has_no_python_udf_or_shuffle(spark, larger_data_dir):
    plan = get_physical_plan(
        judge_quality(spark.read.parquet(f"{larger_data_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
