import json
import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote_plus

import pytest

from asklake.jobs import JOBS
from asklake.sources.schemas import TABLES
from asklake.sources.store import Lake
from asklake.streaming import sql
from asklake.streaming.daily_files import (
    reddit_daily_stream_to_trusted,
    stream_daily_keywords,
)
from tests.support.crashes import crash_writing
from tests.support.odd_rows import (
    DAILY_PREFIX,
    make_notification,
    child,
    encode_payload,
    make_landing_file,
    notice,
    add_row_numbers,
    make_post,
)
from tests.support.tables import (
    add_rows,
    assert_same_rows,
    read_csv_rows,
    run_duckdb_query,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("job", "followed", "crashing"),
    [
        ("reddit_daily_stream_to_trusted", "landing_notices", "trusted_daily_files"),
        ("reddit_daily_stream_to_trusted", "landing_notices", "trusted_daily_posts"),
        ("stream_file_outcomes", "landing_files", "file_outcomes"),
        ("stream_daily_keywords", "landing_files", "daily_post_keywords"),
        ("stream_posts_upsert", "reddit_posts", "current_posts"),
        ("stream_topic_daily_counts", "reddit_posts", "topic_daily_counts"),
        ("stream_favorite_counts", "user_exports", "user_favorites"),
    ],
)
def test_results_are_unaffected_by_crashes_and_out_of_order_data(
    spark, data_dir, inbox, output_dir, job, followed, crashing
):
    tables = {name: read_table_rows(data_dir, name) for name in TABLES}
    stream_rows = tables.pop(followed)
    random.Random(0).shuffle(stream_rows)
    input_dir = add_rows(inbox, **tables, **{followed: stream_rows[0::3]})
    JOBS[job](spark, input_dir, output_dir)

    add_rows(inbox, **{followed: stream_rows[1::3]})
    for committed in (False, True):
        with crash_writing(crashing, committed=committed):
            JOBS[job](spark, input_dir, output_dir)

    add_rows(inbox, **{followed: stream_rows[2::3]})
    result_df = JOBS[job](spark, input_dir, output_dir)
    assert_same_rows(result_df, run_duckdb_query(data_dir, getattr(sql, job.upper())))


def test_exports_one_csv_per_notified_file_with_posts(spark, inbox, output_dir):
    posts = [child("a", title='Two\nlines, "quoted" ', created_utc=0.5), child("b")]
    files = [
        make_landing_file(f"{DAILY_PREFIX}2025-05-01/é ~.json", {"odd": posts}),
        make_landing_file(f"{DAILY_PREFIX}no.json", {}),
    ]
    notifications = [notice(make_notification(file["name"])) for file in files] * 2
    add_rows(inbox, landing_files=files, lookup_lists=[])
    for _ in range(2):
        reddit_daily_stream_to_trusted(
            spark, add_rows(inbox, landing_notices=notifications), output_dir
        )

    (csv_path,) = Path(output_dir, "trusted_daily_csv").rglob("part-*")
    first, second = read_csv_rows(csv_path.parent)
    assert csv_path.parent.parent.name == "day=2025-05-01"
    escaped = csv_path.parent.name.removeprefix("file=").rsplit(".", 2)[0]
    assert (
        DAILY_PREFIX + unquote_plus(escaped.replace("~", "%"))
        == first["file_name"]
        == files[0]["name"]
    )
    assert (first["title"], second["id"]) == (posts[0]["data"]["title"], "b")
    assert first["created_utc_ts"] == "1970-01-01 00:00:00.500000"
    file_log_df = Lake(spark, output_dir).table("trusted_daily_files").read()
    assert file_log_df.collect() == [(files[0]["name"], 2)]


def test_file_arriving_after_its_notification_is_ingested_exactly_once(
    spark, inbox, output_dir
):
    file = make_landing_file(
        f"{DAILY_PREFIX}2025-05-01/{'long ' * 80}.json", {"odd": [child("a")]}
    )
    notifications = [notice(make_notification(file["name"]))]
    data_dir = add_rows(
        inbox, landing_notices=notifications, landing_files=[], lookup_lists=[]
    )
    assert reddit_daily_stream_to_trusted(spark, data_dir, output_dir).count() == 0

    add_rows(inbox, landing_files=[file])
    with crash_writing("trusted_daily_posts"):
        reddit_daily_stream_to_trusted(spark, data_dir, output_dir)
    for _ in range(2):
        assert reddit_daily_stream_to_trusted(spark, data_dir, output_dir).count() == 1
        add_rows(inbox, landing_notices=notifications)
    (exported,) = read_csv_rows(Path(output_dir, "trusted_daily_csv"))
    assert exported["file_name"] == file["name"]


def test_rejects_files_and_notifications_with_unbalanced_json_braces(spark, inbox):
    # The JSON is intentionally malformed.
    file = make_landing_file(
        f"{DAILY_PREFIX}stray.json",
        '{"a":[{"data":{"id":"x"}}]},"b":[{"data":{"id":"y"}}]',
    )
    payload = json.dumps({"bucket": "landing", "name": file["name"]}) + ',"x":1'
    bodies = [json.dumps(make_notification(file["name"])) + ',"x":1']
    bodies.append({"message": {"data": encode_payload(payload.encode())}})
    notifications = add_row_numbers("message_id", [notice(body) for body in bodies])
    data_dir = add_rows(inbox, landing_files=[file], landing_notices=notifications)
    (outcome,) = JOBS["stream_file_outcomes"](spark, data_dir).collect()
    assert outcome == (file["name"], "invalid", 0, None)
    decoded = sorted(JOBS["landing_notice_decode"](spark, data_dir).collect())
    assert [row.status for row in decoded] == ["bad_envelope", "bad_payload"]


def test_vocabulary_is_fitted_only_once(spark, inbox, output_dir):
    add_rows(inbox, lookup_lists=[])
    for run_index, word in enumerate(["walrus", "tango"]):
        historical_posts = [
            make_post(f"{word}{n}", title=word if n else "") for n in range(4)
        ]
        new_file = make_landing_file(
            f"{DAILY_PREFIX}{word}.json", {"odd": [child(word, title="walrus tango")]}
        )
        historical_posts = add_row_numbers(
            "listing_no", historical_posts, start=10 * run_index
        )
        data_dir = add_rows(
            inbox, reddit_posts=historical_posts, landing_files=[new_file]
        )
        keywords_df = stream_daily_keywords(spark, data_dir, output_dir)
    assert Counter(tuple(row.keywords) for row in keywords_df.collect()) == {
        ("walrus",): 2
    }


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("stream_file_outcomes", "row_count", [2, 1]),
        ("stream_daily_keywords", "id", ["d", "e", "g"]),
    ],
)
def test_deduplicates_landing_files_by_name(
    spark, inbox, output_dir, job, column, expected
):
    def make_daily_file(name: str, day: int, ids: str) -> dict:
        file = make_landing_file(
            f"{DAILY_PREFIX}2025-05-01/{name}.json",
            {"odd": [child(id_) for id_ in ids]},
        )
        return file | {"landed_at": datetime(2025, 5, day)}

    add_rows(inbox, lookup_lists=[], reddit_posts=[])
    for files in (
        [make_daily_file("one", 2, "de"), make_daily_file("one", 1, "abc")],
        [make_daily_file("one", 3, "f"), make_daily_file("two", 3, "g")],
    ):
        result_df = JOBS[job](spark, add_rows(inbox, landing_files=files), output_dir)
    assert [row[column] for row in sorted(result_df.collect())] == expected


def test_file_with_old_modification_time_is_not_skipped(spark, inbox, output_dir):
    data_dir = add_rows(inbox, landing_files=[make_landing_file("fresh", "")])
    JOBS["stream_file_outcomes"](spark, data_dir, output_dir)
    add_rows(inbox, landing_files=[make_landing_file("restored", "")])
    os.utime(inbox / "landing_files.parquet" / "part-1.parquet", (10**9, 10**9))
    assert JOBS["stream_file_outcomes"](spark, data_dir, output_dir).count() == 2


def test_stream_without_input_files_returns_empty_table(spark, inbox):
    (inbox / "user_exports.parquet").mkdir(parents=True)
    result_df = JOBS["stream_favorite_counts"](spark, str(inbox))
    assert (result_df.columns, result_df.count()) == (["field", "value", "users"], 0)
