from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from cohortscore.model.learners import BoostedTrees
from cohortscore.model.propensity import train_model
from cohortscore.session import MAX_BROADCAST_BYTES, SMALL_TABLE_MAX_ROWS, build_session
from cohortscore.sources.tables import load_table
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cohortscore-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_out(spark) -> SparkSession:
    """Create a session that forces large-data plans: no partition coalescing, broadcasts or small-table fast paths.

    Its time zone has a daylight-saving gap, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_BYTES.setting, "-1")
    session.conf.set(SMALL_TABLE_MAX_ROWS.setting, "0")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), rows=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="session")
def tiny_trees() -> BoostedTrees:
    return BoostedTrees(trees=3, learning_rate=0.3, max_depth=3, min_leaf_rows=5)


@pytest.fixture(scope="session")
def awkward_model(spark, awkward_dir, tiny_trees):
    return train_model(load_table(spark, awkward_dir, "train_cohort"), tiny_trees)


@pytest.fixture(scope="session")
def awkward_model_path(spark, awkward_model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("models") / "awkward")
    awkward_model.save(spark, path)
    return path
