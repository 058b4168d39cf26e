import os
from pathlib import Path

import pytest

from asklake.runtime.session import build_session
from asklake.sources.schemas import TABLES
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import add_rows, read_table_rows


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The tests run thousands of tiny queries, dominated by compilation and plan formatting.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("asklake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_data() -> Path:
    """Return the directory containing the generated tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, generated_data, tmp_path_factory) -> str:
    """Build a data directory from the smallest generated dataset plus the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    add_rows(
        tables_dir,
        **{name: read_table_rows(generated_data / "sf0.001", name) for name in TABLES}
    )
    return add_rows(tables_dir, **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def larger_data_dir(generated_data) -> str:
    """Return a data directory with enough rows to evaluate estimates and models."""
    return str(generated_data / "sf0.01")


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Return a fresh data directory path to populate with ``add_rows``."""
    return tmp_path / "inbox"


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "lake")
