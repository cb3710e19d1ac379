"""Shared fixtures: one local Spark session and the sample table folders.

TEST_DATA_DIR names the folder that holds the sample scales (sf0.001, sf0.01,
sf0.1) and the `odd` sample with NULLs and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskloom-tests-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    s = builder.getOrCreate()
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def target(spark) -> str:
    """A new folder for a stored warehouse, below the session's checkpoint dir."""
    from riskloom.sources.files import fresh_folder

    return fresh_folder(spark, "test")


@pytest.fixture(scope="session")
def exchanges():
    """A function that runs a plan and gives (rows written, columns) of each of its shuffles."""

    def run(df) -> list[tuple[int, int]]:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        found, plans = [], [execution.executedPlan()]
        while plans:
            plan = plans.pop()
            kind = plan.getClass().getSimpleName()
            if kind == "AdaptiveSparkPlanExec":
                plans.append(plan.executedPlan())
            elif kind.endswith("QueryStageExec"):
                plans.append(plan.plan())
            elif kind == "ShuffleExchangeExec":
                found.append((plan.metrics().apply("shuffleRecordsWritten").value(), plan.output().size()))
            children = plan.children()
            plans += [children.apply(i) for i in range(children.size())]
        return found

    return run
