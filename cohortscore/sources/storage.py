"""Shared working directory, checkpointing and Hadoop FileSystem utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# File name prefixes left in an output directory by a completed or interrupted Spark write.
OUTPUT_PREFIXES = ("part-", "_", "spark-staging-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on storage that the whole cluster shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortscore-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Ensure Spark writes its checkpoints under the shared directory."""
    shared_dir = get_shared_dir(spark)
    current_dir = spark.sparkContext.getCheckpointDir()
    if current_dir is None or not urlparse(current_dir).path.startswith(
        urlparse(shared_dir).path
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Unlike ``checkpoint``, this loses the partitioning, but later scans benefit from column pruning
    and predicate pushdown.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, path: str) -> list[int]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return [status.getLen() for status in fs.listStatus(hadoop_path)]


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def require_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_prefixes: tuple[str, ...] = OUTPUT_PREFIXES
) -> None:
    """Raise ``ValueError`` if ``path`` contains non-output files, since overwriting would delete them."""
    unexpected = [
        name
        for name in list_dir(spark, path)
        if not name.lstrip(".").startswith(allowed_prefixes)
    ]
    if unexpected:
        raise ValueError(
            f"will not replace {path}: it holds {unexpected[0]!r}, which is not part of a Spark output"
        )


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a Parquet directory, overwriting any previous output."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks job progress with empty, numbered marker files, so a crash cannot leave a partially written value."""

    spark: SparkSession
    folder: str

    def latest(self, default: int) -> int:
        return max(
            (int(name) for name in list_dir(self.spark, self.folder) if name.isdigit()),
            default=default,
        )

    def reach(self, position: int) -> None:
        write_text(self.spark, f"{self.folder}/{position}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory and delete it if the block succeeds.

    The directory is kept on failure because recovery may need its contents.
    """
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
