"""End-to-end job tests against reference SQL: baseline, key skew, empty tables, executor loss."""

import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from asklake.jobs import JOBS
from asklake.sources.schemas import TABLES
from tests.support.crashes import losing_executors
from tests.support.plans import LARGE_DATA_SETTINGS, settings
from tests.support.tables import assert_same_rows, run_duckdb_query, collect_rows


def get_job_sql(name: str) -> str | None:
    """Return the query named after the job from its sibling ``sql`` module, if there is one."""
    package = JOBS[name].__module__.rpartition(".")[0]
    module = importlib.util.find_spec(f"{package}.sql") and importlib.import_module(
        ".sql", package
    )
    return getattr(module, name.upper(), None)


@pytest.fixture(scope="class")
def run_ahead(request, spark):
    """Run the jobs for a class's selected tests concurrently, since each leaves most cores idle."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]

    @cache
    def run_all_jobs(data_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_job, name, data_dir) for name in job_names}

    def run_job(name: str, data_dir: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, data_dir))

    return lambda name, data_dir: run_all_jobs(data_dir)[name].result()


class TestAgainstSql:
    @pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
    def test_rows_and_columns_match(self, run_ahead, data_dir, name):
        actual = run_ahead(name, data_dir)
        expected = run_duckdb_query(data_dir, get_job_sql(name))
        assert_same_rows(actual, expected)
        assert list(actual[0]) == list(expected[0])


@pytest.mark.parametrize("name", ["accounts_from_names"])
def test_executor_loss_does_not_affect_results(spark, data_dir, name):
    with settings(spark, LARGE_DATA_SETTINGS), losing_executors(
        spark, every_seconds=0.5
    ):
        actual = collect_rows(JOBS[name](spark, data_dir))
    assert_same_rows(actual, run_duckdb_query(data_dir, get_job_sql(name)))
