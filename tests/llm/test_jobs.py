from pathlib import Path

import pyarrow.parquet as pq
import pytest

from asklake import cli
from asklake.llm.jobs import JOBS
from tests.llm.support import write_data_folder, documents, generate_prose


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def run(job: str, data_dir: Path, output_dir: Path, *options: str) -> Path:
    dir_args = ["--data-dir", str(data_dir), "--output-dir", str(output_dir)]
    cli.main([job, *dir_args, "--show", "0", *options], JOBS)
    return output_dir


def written(
    output_dir: Path, table_name: str = "documents", sort_column: str = "doc_id"
) -> dict[str, list]:
    return (
        pq.read_table(output_dir / f"{table_name}.parquet")
        .sort_by(sort_column)
        .to_pydict()
    )


def test_each_job_reads_previous_job_output(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [
        generate_prose(1, 60),
        f"{generate_prose(1, 60)} more",
        "short",
        f"{generate_prose(2, 60)} ann@example.org",
    ]
    write_data_folder(
        documents(spark, [*texts, generate_prose(3, 60)], sources=[*"aaaa", "b"]),
        tmp_path,
    )
    output_dir = run("filter_quality", tmp_path, tmp_path / "good")
    output_dir = run(
        "deduplicate", output_dir, tmp_path / "unique", "--threshold", "0.9"
    )
    output_dir = run("redact", output_dir, tmp_path / "redacted")
    assert written(output_dir)["text"] == [
        generate_prose(1, 60),
        f"{generate_prose(2, 60)} [EMAIL]",
        generate_prose(3, 60),
    ]

    options = ["--weights", '{"a": 1}', "--share", "2", "--max-copies", "2"]
    output_dir = run("mix", output_dir, tmp_path / "mixed", *options)
    output_dir = run("pack", output_dir, tmp_path / "packed", "--window-size", "4096")
    sequences = written(output_dir, "sequences", "sequence_id")
    assert (
        sequences["doc_ids"] == [[0, 0, 3, 3]] and len(sequences["ids"][0]) == 4 * 4096
    )


def test_cut_repeats_writes_valid_utf8_and_updates_n_chars(spark, tmp_path):
    passage = "the very same passage, twice "
    write_data_folder(
        documents(spark, [f"a{passage}é", f"b{passage}ü", "alone", None]), tmp_path
    )
    cleaned = written(
        run("cut_repeats", tmp_path, tmp_path / "cut", "--min-bytes", "20")
    )
    assert cleaned["text"] == ["a\ufffd", "b\ufffd", "alone", None]
    assert cleaned["n_chars"] == [2, 2, 5, None]


def test_jobs_can_write_reports_to_data_dir_but_not_overwrite_corpus(spark, tmp_path):
    write_data_folder(documents(spark, ["too short"]), tmp_path)
    assert written(run("token_counts", tmp_path, tmp_path), "token_counts")[
        "n_tokens"
    ] == [2]
    with pytest.raises(FileExistsError):
        run("filter_quality", tmp_path, tmp_path)
    assert written(tmp_path)["text"] == ["too short"]
