"""Fixtures shared by all tests.

``TEST_DATA_DIR`` is the directory containing the test datasets. Queries are validated against
``sf0.01`` by default, or against the comma-separated datasets in ``TEST_DATA_SETS``.
"""

import os

import pytest

from fieldlake.session import build_session
from tests.support import TableSet, sum_shuffle_metric


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fieldlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def tables(spark, request):
    return TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def out(tmp_path):
    """Return an output directory whose name requires URI escaping."""
    return str(tmp_path / "job output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function summing a shuffle metric (rows by default) over materialized DataFrames."""
    df_class, executions = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        executions.append(df._jdf.queryExecution())
        return original_checkpoint(df)

    def sum_metric(metric="shuffleRecordsWritten"):
        return sum(
            sum_shuffle_metric(execution.executedPlan(), metric)
            for execution in executions
        )

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return sum_metric
