import random
import re

from asklake.llm import queries
from asklake.llm.license_scan import build_license_index, find_licenses
from asklake.llm.license_templates import FAMILY_PHRASES, TEMPLATES, LicenseTemplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_prose,
    run_query_on_texts,
)
from tests.support.plans import get_physical_plan


def mentioned(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    label_by_position = {
        pos: label
        for phrase, label in FAMILY_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    bounds = min(label_by_position, default=None), max(label_by_position, default=None)
    return (
        len(words),
        len(label_by_position),
        *bounds,
        ",".join(sorted(set(label_by_position.values()))),
    )


def notices(spark, texts: list[str], templates=TEMPLATES) -> list[list]:
    docs_df = documents(spark, texts + [generate_prose(seed, 50) for seed in range(50)])
    rows = sorted(
        find_licenses(docs_df, build_license_index(docs_df, templates)).collect()
    )
    assert not any(row.notices for row in rows[len(texts) :])
    return [row.notices for row in rows[: len(texts)]]


def test_license_mentions_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU general-",
        "public_",
        "License",
        " ",
        "\n",
        "CC ",
        "by",
        "mit/",
        "Apache ",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "GNU General\nPublic LICENSE",
        "MİT license",
        "the MIT license. " * 5_000,
    ]
    rows = run_query_on_texts(spark, queries.licenses, texts, tmp_path)
    assert [row[1:6] for row in rows] == list(map(mentioned, texts))
    for row in rows:
        assert 0 <= row.score <= 1
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_detects_each_template_with_correct_label_and_position(spark):
    texts = [
        f"{generate_prose(i, 30)} {t.text.upper()}\n{generate_prose(i, 9)}"
        for i, t in enumerate(TEMPLATES)
    ]
    for template, matches in zip(TEMPLATES, notices(spark, texts), strict=True):
        assert {notice.label for notice in matches} == {template.label}
        assert (template.label, 30, 1.0) in matches


def test_reworded_notice_scores_lower_and_requires_key_phrases(spark):
    reworded = (
        "Redistribution and use in source and binary forms, with or entirely without any changes, "
        "are permitted provided that the following conditions are met"
    )
    matches, negated_matches = notices(
        spark, [reworded, reworded.replace("are permitted", "are forbidden")]
    )
    assert {notice.label for notice in matches} == {"bsd"} and 0.6 < matches[
        0
    ].score < 1
    assert not negated_matches


def test_index_excludes_frequent_corpus_words(spark):
    template = LicenseTemplate(
        "own", "the use of the [walrus crest] and that motto is granted to members"
    )
    docs_df = documents(spark, [generate_prose(seed, 200) for seed in range(20)])
    postings = build_license_index(docs_df, [template]).postings()
    assert postings["walrus"] == [{"template": 0, "position": 4}]
    assert not {"the", "of", "and", "that", "to"} & set(postings)


def test_plan_has_no_python_udf_or_shuffle(spark, larger_data_dir):
    docs_df = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    plan = get_physical_plan(find_licenses(docs_df, build_license_index(docs_df)))
    assert "Python" not in plan and "Exchange" not in plan
