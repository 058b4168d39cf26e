from pathlib import Path

import pytest

from asklake import cli
from asklake.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_every_job_has_help_and_docs(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    job_docs = Path(__file__).parent.parent.joinpath("docs", "jobs.md").read_text()
    for job_name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert job_name in help_text and f"`{job_name}`" in job_docs
        assert "--data-dir" in capsys.readouterr().out


def test_spark_conf_values_may_contain_equals_signs():
    argv = ["topic_frequency", "--data-dir=in", "--conf", "a=b=c", "--conf", "d="]
    assert cli.build_parser().parse_args(argv).conf == [("a", "b=c"), ("d", "")]


def test_rejects_malformed_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["reddit_daily_backfill", "--data-dir=in", "--run-date=2025-5-1"])
    assert "2025-5-1" in capsys.readouterr().err
