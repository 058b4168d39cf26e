"""Tests for the wiki jobs. The pages and model replies built here are synthetic."""

import json
from collections import Counter
from itertools import count
from pathlib import Path

import pytest

from asklake.plans.wiki import generation, sql
from asklake.plans.wiki.pages import wiki_pages_landing
from asklake.sources import language_model
from asklake.sources.store import Table
from tests.support.odd_rows import add_row_numbers, make_page
from tests.support.tables import (
    add_rows,
    assert_same_rows,
    read_json_lines,
    run_duckdb_query,
    report,
    read_table_rows,
)


def mock_model(monkeypatch, answer: str, call_log: Path) -> dict:
    """Mock the model to log each call to a file and reply with one Q&A pair; return job options."""

    def fake_model(request):
        with call_log.open("a") as log_file:
            log_file.write(".")
        return f"Q1: {request['title'] in request['prompt']}\nA1: {answer}"

    monkeypatch.setattr(language_model, "ChatEndpoint", lambda url, name: fake_model)
    return {
        "model_url": "http://model.invalid/chat",
        "model_name": "small",
        "titles_per_save": 6,
    }


def test_prompts_contain_expected_fields_verbatim(spark, data_dir):
    prompts = {
        row.page_no: row for row in generation.wiki_prompts(spark, data_dir).collect()
    }
    for page in read_table_rows(data_dir, "wiki_pages"):
        row, content = prompts.pop(page["page_no"]), page["content"]
        assert row[1:4] == (f"r/Ask{page['category'].title()}", content[:3_000], 2)
        expected_parts = [
            page["category"],
            f'"{page["title"]}"',
            *row[1:3],
            "2",
            "\nQ1:",
            "\nA1:",
        ]
        assert all(part in row.prompt for part in expected_parts)
        assert len(content) <= 3_000 or content[:3_001] not in row.prompt
    assert not prompts


def test_model_answers_replay_recorded_replies_and_faults(spark, data_dir):
    answers_df = generation.wiki_qa_model_answers(spark, data_dir)
    expected_sql = f"""
        SELECT page_no, if(lucky IS NULL, 'no_reply', parsed.outcome) AS outcome,
            if(lucky IS NULL OR parsed.outcome = 'no_reply', 5, lucky) AS attempts
        FROM ({sql.PARSED_REPLIES}) AS parsed
        LEFT JOIN (
            SELECT page_no, min(attempt) AS lucky
            FROM (SELECT page_no, title, unnest(range(1, 6)) AS attempt FROM wiki_pages)
            ANTI JOIN model_faults USING (title, attempt)
            GROUP BY page_no
        ) USING (page_no)
    """
    assert_same_rows(
        answers_df.select("page_no", "outcome", "attempts"),
        run_duckdb_query(data_dir, expected_sql),
    )


def test_restart_reprocesses_at_most_one_batch(spark, inbox, output_dir, monkeypatch):
    pages = add_row_numbers(
        "page_no", [make_page(f"Page {n}", None) for n in range(20)]
    )
    data_dir = add_rows(inbox, wiki_pages=pages)
    call_log = inbox / "calls"
    original_append = Table.append
    append_counter = count()

    def fail_on_third_append(table, rows):
        if next(append_counter) == 2:
            rows.collect()
            raise InterruptedError
        return original_append(table, rows)

    def run_generation(answer: str):
        options = mock_model(monkeypatch, answer, call_log)
        generation.wiki_qa_generation(spark, data_dir, output_dir, **options)

    monkeypatch.setattr(Table, "append", fail_on_third_append)
    with pytest.raises(InterruptedError):
        run_generation("old")
    run_generation("new")
    exported = read_json_lines(Path(output_dir, "wikipedia"))
    pair_counts = Counter(
        tuple(article["qa_pairs"][0].values()) for article in exported
    )
    assert (
        pair_counts == {("True", "old"): 12, ("True", "new"): 8}
        and len(call_log.read_text()) == 20 + 6
    )
    assert report(output_dir, "wiki_qa_generation") == {"articles": 20, "pairs": 20}


def test_quota_counts_previous_and_failed_attempts(spark, inbox, output_dir):
    pages = [
        make_page(f"{category} {n}", "no pairs", category)
        for category in ("film", "tech")
        for n in range(9)
    ]
    existing_qa = {
        "article_title": "film 0",
        "category": "film",
        "qa_pairs": [{"q": "q", "a": "a"}],
    }
    data_dir = add_rows(
        inbox, wiki_pages=add_row_numbers("page_no", pages), wiki_qa=[existing_qa]
    )
    for _ in range(2):
        attempts = generation.wiki_qa_generation(
            spark, data_dir, output_dir, quota=3
        ).collect()
        counts = Counter((row.category, row.status) for row in attempts)
        assert counts == {("film", "failed"): 2, ("tech", "failed"): 3}
    assert read_json_lines(Path(output_dir, "wikipedia")) == [existing_qa]


def test_landed_pages_are_never_overwritten(spark, inbox, output_dir):
    wiki_pages_landing(
        spark, add_rows(inbox, wiki_pages=[make_page("First", None)]), output_dir
    )
    wiki_pages_landing(
        spark, add_rows(inbox, wiki_pages=[make_page("Second", None)]), output_dir
    )
    assert read_json_lines(Path(output_dir, "wikipedia")) == [
        {"title": "First", "content": "Some text"}
    ]
    assert report(output_dir, "wiki_pages_landing") == {"newly_landed": False}


@pytest.mark.parametrize(("seconds_per_save", "saves"), [(1, 3), (600, 7)])
def test_batch_size_grows_only_while_batches_finish_quickly(
    spark, inbox, output_dir, monkeypatch, seconds_per_save, saves
):
    monkeypatch.setattr(generation, "TITLES_PER_CORE", 1)
    monkeypatch.setattr(
        generation, "monotonic", count(0, seconds_per_save).__next__, raising=False
    )
    titles = [f"Title {n}" for n in range(7 * spark.sparkContext.defaultParallelism)]
    pages = [
        {"page_no": n, "category": "film", "title": title, "content": "Text"}
        for n, title in enumerate(titles)
    ]
    attempts_df = generation.wiki_qa_generation(
        spark, add_rows(inbox, wiki_pages=pages), output_dir
    )
    assert sorted(row.article_title for row in attempts_df.collect()) == sorted(titles)
    assert (
        len(list(Path(output_dir, generation.ATTEMPTS_TABLE).glob("batch=*"))) == saves
    )
