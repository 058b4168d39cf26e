import json
from collections import Counter
from pathlib import Path

from asklake.plans.quality import catalog, trusted_zone
from asklake.plans.quality.raw_records import landing_rejects
from asklake.plans.quality.trusted_zone import OverwriteRequest
from asklake.sources.store import Lake
from tests.support.tables import (
    assert_same_rows,
    read_json_lines,
    report,
    collect_rows,
    read_table_rows,
)


def test_quarantine_preserves_full_rejected_records(spark, data_dir, output_dir):
    counts = landing_rejects(spark, data_dir, output_dir).collect()
    quarantined = Lake(spark, output_dir).table("quarantine").read().collect()
    missing_counts = {
        row[:2]: row.records for row in counts if row.outcome.startswith("missing_")
    }
    assert Counter(row[:2] for row in quarantined) == missing_counts
    records = [
        json.loads(row.record) for row in quarantined if row.outcome == "missing_author"
    ]
    assert any(
        record.get("selftext") == "An incomplete later copy" for record in records
    )


def test_readback_reports_include_schema_and_samples(spark, data_dir, output_dir):
    trusted_zone.reddit_trusted_readback(spark, data_dir, output_dir)
    trusted_zone.stack_trusted_verify(spark, data_dir, output_dir)
    reddit_report = report(output_dir, "reddit_trusted_readback")
    stack_report = report(output_dir, "stack_trusted_verify")
    assert (
        reddit_report["schema"]["keywords"]
        == stack_report["schema"]["keywords"]
        == "array<string>"
    )
    assert (len(reddit_report["samples"]), len(stack_report["samples"])) == (10, 3)
    assert [
        bool(sample["keywords"]) for sample in stack_report["samples_with_keywords"]
    ] == [True] * 3


def test_audit_trail_records_table_state_after_each_overwrite(spark, output_dir):
    narrow_df = spark.range(2).selectExpr("'a' AS source")
    wide_df = spark.range(3).selectExpr("'b' AS source", "id")
    requests = [
        OverwriteRequest(narrow_df),
        OverwriteRequest(wide_df),
        OverwriteRequest(wide_df, replace_schema=True),
    ]
    audit_df = trusted_zone.apply_overwrites(
        Lake(spark, output_dir).table("guarded"), requests
    )
    assert sorted(audit_df.collect()) == [
        (1, True, 2, 1, "a"),
        (2, False, 2, 1, "a"),
        (3, True, 3, 2, "b"),
    ]


def test_catalog_counts_rows_per_dataset_and_aggregates_by_zone(
    spark, data_dir, output_dir
):
    entries = collect_rows(catalog.metadata_catalog(spark, data_dir, output_dir))
    assert_same_rows(read_json_lines(Path(output_dir, "catalog")), entries)
    row_counts = {
        (entry["zone"], entry["source"]): entry["row_count"] for entry in entries
    }
    source_counts = Counter(
        row["source"] for row in read_table_rows(data_dir, "trusted_questions")
    )
    category_counts = Counter(
        row["category"] for row in read_table_rows(data_dir, "wiki_pages")
    )
    assert len(row_counts) == 13 and all(row_counts.values())
    assert row_counts["trusted", "wiki_questions"] == source_counts["wikipedia"]
    assert row_counts["landing", "wiki_films"] == category_counts["film"]
    assert row_counts["landing", "users"] == len(
        read_table_rows(data_dir, "user_exports")
    )

    zones = {
        row.zone: row for row in catalog.catalog_by_zone(spark, data_dir).collect()
    }
    trusted_row_count = source_counts.total() + len(
        read_table_rows(data_dir, "user_interests")
    )
    assert zones["trusted"][1:6] == ("data_engineering", 5, trusted_row_count, 87.0, 80)
    assert zones["exploitation"].tags == [
        "all_elements_together",
        "graph",
        "user_links",
    ]
