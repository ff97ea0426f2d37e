import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tallyvault.operators.skew import HOT_KEY_ROWS_SETTING
from tallyvault.schemas import TABLE_SCHEMAS
from tallyvault.sources.scratch import ScratchSpace
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark", max_examples=10, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, so startup overhead dominates the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def as_if_large(spark):
    """Force large-input query plans: lower the hot key threshold and disable auto-broadcast and partition coalescing."""
    large_input_conf = {
        HOT_KEY_ROWS_SETTING: "25",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(params=["small", "odd", "empty"])
def any_dir(request) -> str:
    """Parametrize over the small, edge-case and empty datasets. The edge-case dataset uses large-input query plans."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
