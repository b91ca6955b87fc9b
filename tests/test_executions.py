"""Check that no query stage, before or after a checkpoint, shuffles all its rows to a single partition.

A query plan only shows what follows the last checkpoint, so the queries run in a separate process
whose event log records every execution.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortscore.queries import catalog
from cohortscore.queries.common import load_stored_scores
from cohortscore.schema import SCORE
from cohortscore.session import build_session
from cohortscore.sources.storage import checkpoint

RANKING_QUERIES = (
    "score_deciles",
    "top_percent",
    "roc_auc",
    "stratified_split",
    "impute_median",
    "percentile_distribution",
    "threshold_sweep",
)

# Fixed-size summaries may be shuffled to a single partition. The input tables have thousands of rows.
SUMMARY_ROWS = 150


def one_task_ranking(spark, data_dir):
    return checkpoint(
        load_stored_scores(spark, data_dir).select(
            F.row_number().over(Window.orderBy(SCORE))
        )
    )


def run_logged(data_dir: str, log_dir: str) -> None:
    log_options = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    settings = {f"spark.eventLog.{name}": value for name, value in log_options.items()}
    spark = build_session(
        "executions", "local[4]", {**settings, "spark.sql.shuffle.partitions": "4"}
    )
    for query in (one_task_ranking, *map(catalog().get, RANKING_QUERIES)):
        spark.sparkContext.setJobDescription(query.__name__)
        query(spark, data_dir).write.format("noop").mode("append").save()
    spark.stop()


def find_single_partition_accumulators(node: dict) -> Iterator[int]:
    if node["simpleString"].startswith("Exchange SinglePartition"):
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "shuffle records written"
        )
    for child in node["children"]:
        yield from find_single_partition_accumulators(child)


@pytest.fixture(scope="module")
def funnelled_rows(data_dir, tmp_path_factory) -> Counter:
    """Return the row count of each query's largest single-partition shuffle."""
    log_dir: Path = tmp_path_factory.mktemp("events")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_logged, data_dir, str(log_dir)).result()
    query_by_execution, query_by_acc, row_counts = {}, {}, Counter()
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if "sparkPlanInfo" in event:
            query = query_by_execution.setdefault(
                event["executionId"], event.get("description")
            )
            query_by_acc |= dict.fromkeys(
                find_single_partition_accumulators(event["sparkPlanInfo"]), query
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            row_counts.update(
                {
                    acc["ID"]: int(acc["Update"])
                    for acc in event["Task Info"]["Accumulables"]
                    if acc["ID"] in query_by_acc
                }
            )
    return Counter(
        {
            query_by_acc[acc_id]: count
            for acc_id, count in reversed(row_counts.most_common())
        }
    )


def test_detects_unpartitioned_window_before_checkpoint(funnelled_rows):
    assert funnelled_rows["one_task_ranking"] > SUMMARY_ROWS


@pytest.mark.parametrize("name", RANKING_QUERIES)
def test_single_partition_shuffles_are_limited_to_summaries(funnelled_rows, name):
    assert funnelled_rows[name] <= SUMMARY_ROWS
