from pathlib import Path

import pytest

from asklake.sources.store import Lake, SchemaMismatchError
from asklake.sources.tables import create_literal_table
from tests.support.crashes import crash_writing


@pytest.fixture
def lake(spark, output_dir):
    return Lake(spark, output_dir)


@pytest.fixture
def rows(spark):
    def make_df(**versions):
        records = [
            {"key": key, "version": version} for key, version in versions.items()
        ]
        return create_literal_table(spark, records, "key string, version int")

    return make_df


def content(table) -> list[tuple]:
    return sorted(table.read().collect())


def test_table_exists_only_after_first_write(lake, rows):
    table = lake.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(rows())
    assert table.exists() and lake.table("t").read().columns == ["key", "version"]


def test_overwrite_rejects_schema_mismatch_unless_replace_schema_is_set(lake, rows):
    table = lake.table("t")
    table.overwrite(rows(a=1))
    string_version_df = rows(b=2).selectExpr("key", "string(version) AS version")
    for mismatched_df in (string_version_df, rows(b=2).drop("version")):
        with pytest.raises(SchemaMismatchError):
            table.overwrite(mismatched_df)
    assert content(table) == [("a", 1)]
    table.overwrite(string_version_df, replace_schema=True)
    assert content(table) == [("b", "2")]


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_upsert_is_atomic(lake, rows, committed):
    table = lake.table("t", ["key"])
    table.upsert(rows(a=1, b=1))
    with crash_writing("t", committed=committed):
        table.upsert(rows(b=2, c=2))
    assert dict(content(table)) == (
        {"a": 1, "b": 2, "c": 2} if committed else {"a": 1, "b": 1}
    )


@pytest.mark.parametrize("write", ["overwrite", "upsert"])
def test_direct_parquet_read_returns_only_current_rows(spark, lake, rows, write):
    table = lake.table("t", ["key"])
    for version in range(3):
        getattr(table, write)(rows(a=version, b=0))
    assert sorted(spark.read.parquet(table.path).drop("batch").collect()) == [
        ("a", 2),
        ("b", 0),
    ]


def test_table_can_be_overwritten_with_rows_read_from_itself(lake, rows):
    table = lake.table("t")
    table.overwrite(rows(a=1))
    table.overwrite(table.read().union(rows(c=3)))
    assert content(table) == [("a", 1), ("c", 3)]


def test_append_is_idempotent_per_batch_name(lake, rows):
    table = lake.table("t")
    table.append(rows(a=1), "first")
    assert table.append(rows(ignored=0), "first").collect() == [("a", 1)]
    table.append(rows(a=1), "second")
    assert content(table) == [("a", 1), ("a", 1)]


def test_upsert_keeps_highest_version_or_latest_write_if_unversioned(lake, rows):
    versioned = lake.table("v", ["key"], ["version"])
    unversioned = lake.table("p", ["key"])
    for table in (versioned, unversioned):
        table.upsert(rows(a=5, b=5, c=5))
        table.upsert(rows(a=1, b=9, d=1))
    assert content(versioned) == [("a", 5), ("b", 9), ("c", 5), ("d", 1)]
    assert content(unversioned) == [("a", 1), ("b", 9), ("c", 5), ("d", 1)]
    assert sorted(versioned.lookup(rows(a=0, d=0, z=0)).collect()) == [
        ("a", 5),
        ("d", 1),
    ]


def test_upsert_rewrites_only_changed_partitions(lake, rows):
    table = lake.table("t", ["key"])
    table.upsert(rows(a=1, b=None), "old")
    table.upsert(rows(c=1), "recent")
    original_files = set(Path(table.path, "batch=old").iterdir())
    table.upsert(rows(a=1, b=None, c=2, d=2))
    assert content(table) == [("a", 1), ("b", None), ("c", 2), ("d", 2)]
    assert set(Path(table.path, "batch=old").iterdir()) == original_files


def test_replaying_last_upsert_is_a_noop(lake, rows):
    table = lake.table("t", ["key"])
    for version in range(3):
        table.upsert(rows(a=version), f"batch{version}")
        table.upsert(rows(a=9), f"batch{version}")
        assert content(table) == [("a", version)]
