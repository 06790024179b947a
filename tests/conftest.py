import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fairline.plans.catalog import get_queries
from fairline.sources.schemas import SCHEMAS
from fairline.sources.warehouse import Warehouse
from tests.builders import make_arrow_table


@pytest.fixture(scope="session")
def spark():
    """Create a session without the recommended settings, in a time zone that exposes UTC assumptions."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture
def run_query(spark, tmp_path):
    """Run a named query against the given source table rows; all other tables are empty."""

    def run(name: str, **tables: list):
        for table in SCHEMAS:
            pq.write_table(
                make_arrow_table(table, tables.pop(table, [])),
                tmp_path / f"{table}.parquet",
            )
        assert not tables
        return get_queries()[name](spark, str(tmp_path))

    return run


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
