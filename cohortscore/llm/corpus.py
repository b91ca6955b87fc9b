"""Column expressions and DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.operators.joins import join_lookup
from cohortscore.sources.storage import new_work_dir

_OVERSAMPLING_FACTOR = 1.25


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(text_col).cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared checkpoint directory and read it back."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("parquet.block.size", 32 * 2**20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_texts(labelled_df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` distinct ``(label, text)`` rows per label, numbered from 1 in ``draw``.

    Sampling uses a hash of the text, so it is independent of partitioning and duplicates
    count once. Rows are pre-filtered so that little more than the sample is shuffled.
    """
    hashed_df = labelled_df.select("label", "text", F.xxhash64("text").alias("hash"))
    counts_df = hashed_df.groupBy("label").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    hash_fraction = F.pmod("hash", F.lit(2**52)) / 2**52
    sampled_df = join_lookup(hashed_df, counts_df, ["label"]).filter(
        hash_fraction * F.col("texts") < _OVERSAMPLING_FACTOR * max_per_label
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("hash", "text")
    )
    return (
        sampled_df.distinct()
        .select("label", "text", row_number.alias("draw"))
        .filter(F.col("draw") <= max_per_label)
    )
