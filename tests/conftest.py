"""Fixtures shared by the tests."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward_data
from tests.support import TINY_LIMITS, configured, get_physical_plan, write_tables

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flickfactor tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # The tests run thousands of tiny plans, so DataFrame debugging and codegen overhead dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing the edge-case tables from :mod:`tests.awkward_data`."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scalable_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if it writes or collects any DataFrame, intermediate or final, with an unscalable physical plan."""

    def check_plan(df: DataFrame) -> DataFrame:
        plan = get_physical_plan(df)
        assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan
        return df

    dataframe_cls = type(spark.range(0))
    write = dataframe_cls.write.fget
    to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: write(check_plan(df)))
    )
    monkeypatch.setattr(dataframe_cls, "toArrow", lambda df: to_arrow(check_plan(df)))


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small inputs exercise the large-data code paths."""
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tiny limits"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-data and the large-data code paths."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
