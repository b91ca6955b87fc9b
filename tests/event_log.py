"""Helpers for capturing the Spark event log during one test step and extracting its metrics."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def run_with_event_log(
    spark: SparkSession, log_dir: Path, func: Callable
) -> tuple[object, list[dict]]:
    """Return the result of ``func`` and all events logged while it ran. Its job description is ``log_dir.name``."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    spark.sparkContext.setJobDescription(log_dir.name)
    try:
        result = func()
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        spark.sparkContext.setJobDescription(None)
        context.removeSparkListener(listener)
        listener.stop()
    return result, [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]


def task_metrics(events: list[dict], description: str) -> list[dict]:
    """Return the task metrics for all jobs with the given description."""
    jobs = (event for event in events if event["Event"] == "SparkListenerJobStart")
    matching_jobs = (
        job
        for job in jobs
        if job["Properties"].get("spark.job.description") == description
    )
    stage_ids = {stage_id for job in matching_jobs for stage_id in job["Stage IDs"]}
    return [
        event["Task Metrics"]
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stage_ids
    ]


def count_join_output_rows(events: list[dict], description: str) -> Counter[str]:
    """Sum join output rows per column used in a join condition, across executions with the given description."""
    execution_ids = {
        event["executionId"]
        for event in events
        if event.get("description") == description
    }
    plans = (
        event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event and event["executionId"] in execution_ids
    )
    columns_by_accumulator = dict(
        entry for plan in plans for entry in _find_join_accumulators(plan)
    )
    row_counts = Counter()
    for task in (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ):
        for metric in task["Accumulables"]:
            row_counts.update(
                {
                    name: int(metric["Update"])
                    for name in columns_by_accumulator.get(metric["ID"], ())
                }
            )
    return row_counts


def _find_join_accumulators(node: dict) -> Iterator[tuple[int, set[str]]]:
    for metric in node["metrics"]:
        if "Join" in node["nodeName"] and metric["name"] == "number of output rows":
            yield metric["accumulatorId"], set(
                re.findall(r"(\w+)#\d", node["simpleString"])
            )
    for child in node["children"]:
        yield from _find_join_accumulators(child)
