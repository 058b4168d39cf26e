"""Helpers for writing small input tables and comparing results with DuckDB."""

import csv
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asklake.sources.schemas import TABLES


def add_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Missing fields are null."""
    for table_name, rows in tables.items():
        table_path = data_dir / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
        part_file = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def report(output_dir: str, job_name: str) -> dict:
    """Read the metrics reported by a job's most recent run."""
    return json.loads(
        Path(output_dir, "reports", f"{job_name}.json").read_text(encoding="utf-8")
    )


def read_json_lines(directory: Path) -> list:
    """Read the records from all JSON Lines part files under a directory."""
    part_files = sorted(directory.rglob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_csv_rows(directory: Path) -> list[dict]:
    """Read all CSV part files under a directory, adding partition values from their paths."""
    rows = []
    for part_file in sorted(directory.rglob("part-*")):
        path_segments = part_file.parent.relative_to(directory).parts
        partition_values = dict(
            segment.split("=") for segment in path_segments if "=" in segment
        )
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += [row | partition_values for row in csv.DictReader(csv_file)]
    return rows


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and their counts match, ignoring order and rounding floats to 9 decimals."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalize_value(value[key])) for key in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
