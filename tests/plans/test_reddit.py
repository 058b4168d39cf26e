from datetime import date
from pathlib import Path

import pytest

from asklake.plans.reddit import sql
from asklake.plans.reddit.daily import reddit_daily_backfill, reddit_daily_merge_trusted
from asklake.sources.store import Lake
from tests.support.crashes import crash_writing
from tests.support.odd_rows import (
    DAILY_PREFIX,
    child,
    make_landing_file,
    add_row_numbers,
    question,
)
from tests.support.tables import add_rows, assert_same_rows, collect_rows


def test_backfill_overwrites_only_the_requested_date(spark, inbox, output_dir):
    def make_daily_files(name):
        return [
            make_landing_file(
                f"{DAILY_PREFIX}2025-05-0{d}/{name}.json", {"odd": [child(name)]}
            )
            for d in (1, 2)
        ]

    data_dir = add_rows(inbox, landing_files=make_daily_files("early"), lookup_lists=[])
    reddit_daily_backfill(spark, data_dir, output_dir)
    add_rows(inbox, landing_files=make_daily_files("late"))
    posts = reddit_daily_backfill(
        spark, data_dir, output_dir, run_date=date(2025, 5, 2)
    ).collect()
    actual = sorted((row.ingest_date.day, row.id) for row in posts)
    assert actual == [(1, "early"), (2, "early"), (2, "late")]


def test_merge_is_atomic_and_idempotent(spark, inbox, output_dir):
    data_dir = add_rows(
        inbox,
        trusted_questions=add_row_numbers(
            "row_no", [question("known", ["red"], upvotes=1)]
        ),
        landing_files=[
            make_landing_file(
                f"{DAILY_PREFIX}a.json",
                {"odd": [child("known", score=7), child("new")]},
            )
        ],
        lookup_lists=[],
    )
    table = Lake(spark, output_dir).table("trusted_reddit_current", keys=["id"])
    with crash_writing("trusted_reddit_current", after_writes=1):
        reddit_daily_merge_trusted(spark, data_dir, output_dir)
    assert table.read().select("id", "upvotes").collect() == [("known", 1)]

    reddit_daily_merge_trusted(spark, data_dir, output_dir)
    merged = collect_rows(table.read())
    assert {row["id"]: row["upvotes"] for row in merged} == {"known": 7, "new": None}
    reddit_daily_merge_trusted(spark, data_dir, output_dir)
    assert_same_rows(table.read(), merged)
