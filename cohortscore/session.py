"""Spark session creation, default configuration and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so the library also runs in any platform-managed session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, which would make reading a wide cohort five times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """A limit that the session config can override. It affects plan selection or memory use, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.cohortscore.broadcastBytes", 64 * 1024 * 1024
)

# Up to this row count, shuffling a table is cheaper than the extra passes needed to avoid the shuffle.
SMALL_TABLE_MAX_ROWS = ConfigurableLimit("spark.cohortscore.smallTableRows", 2_000_000)

# Maximum number of independent actions that one job submits concurrently.
MAX_CONCURRENT_STEPS = ConfigurableLimit("spark.cohortscore.concurrentSteps", 6)


def build_session(
    app_name: str = "cohortscore",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: float = math.inf,
) -> list[Result]:
    """Run independent Spark actions concurrently to improve executor utilisation."""
    with ThreadPoolExecutor(min(MAX_CONCURRENT_STEPS.of(spark), max_workers)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
