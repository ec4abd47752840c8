"""Fixtures shared by all tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from dealwright import build_session
from dealwright.operators import skew
from tests.support import INPUT_TABLES, get_executed_plan, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a daylight saving time zone to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        # Tests plan many queries over few rows, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.driver.memory": "2g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample warehouse with 1,000 deals."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    """Return the path to the sample warehouse with 10,000 deals, for statistics that need more data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def make_folder(tmp_path_factory) -> Callable[..., str]:
    """``make_folder(deals=[{...}], ...)`` writes tables to a new folder; omitted input tables are empty."""

    def write_tables(**tables: list[dict]) -> str:
        folder = tmp_path_factory.mktemp("tables")
        for name in {*INPUT_TABLES, *tables}:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return str(folder)

    return write_tables


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable automatic broadcast joins and lower the hot-key salting threshold to 20 rows."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in the test, which includes every step of a job."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
