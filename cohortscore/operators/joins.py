"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortscore.functions.values import column, constant_array
from cohortscore.session import MAX_BROADCAST_BYTES
from cohortscore.sources.storage import checkpoint

_FIELD_BYTES = 16
_SAMPLED_KEYS_PER_TASK = 1000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup is checkpointed and, if its estimated size is within the limit, broadcast to avoid shuffling
    ``df``. Otherwise both sides are shuffled with the hot keys salted. ``how`` is inner, left, left_semi
    or left_anti. Pass the row count of ``df`` as ``size`` to skip counting it. Pass a cheap-to-scan
    ``superset`` of the lookup's rows to estimate the size from it instead and skip the checkpoint.
    """
    if superset is None:
        superset = lookup_df = checkpoint(lookup_df)
    if fits_broadcast(superset):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, size)


def prefilter_by_keys(
    tables: Sequence[DataFrame], keys_df: DataFrame, is_cached: bool = False
) -> list[DataFrame]:
    """Filter each table with a broadcast semi join on ``keys_df`` to drop unmatched rows before any shuffle.

    If the keys are too large to broadcast, the tables are returned unfiltered, so use this only where
    unmatched rows would be dropped downstream anyway. With ``is_cached``, the keys are not checkpointed:
    their size is estimated including duplicates, and they are deduplicated (a shuffle) only if they fit.
    """
    distinct_keys_df = (
        keys_df.distinct() if is_cached else checkpoint(keys_df.distinct())
    )
    if not fits_broadcast(keys_df if is_cached else distinct_keys_df):
        return list(tables)
    return [
        table.join(F.broadcast(distinct_keys_df), keys_df.columns, "left_semi")
        for table in tables
    ]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``spark.cohortscore.broadcastBytes``."""
    row_bytes = sum(
        _estimate_value_bytes(column(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES.of(
        df.sparkSession
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = F.lit(_FIELD_BYTES)
    if isinstance(data_type, (StringType, BinaryType)):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
    return base_bytes


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` to spread it across several tasks.

    The salt is derived from the input partition ID, so it also spreads exact duplicates and is
    stable across task retries. Only lookup rows with hot keys are replicated. Falls back to a
    plain join if there are no hot keys.
    """
    key_hash = F.xxhash64(*map(column, on))
    hot_keys = _find_hot_keys(df.select(key_hash.alias("_key_hash")), size)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    num_salt_buckets = _salt_bucket_count(key_hash, hot_keys)
    salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salt_buckets))
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1))
    )
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def _salt_bucket_count(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return a key's salt bucket count (1 unless it is hot), using a literal hash table to avoid a join."""
    hash_buckets: list[list[int]] = [[] for _ in hot_keys]
    for key in sorted(hot_keys):
        hash_buckets[key % len(hash_buckets)].append(key)
    salt_counts = constant_array(
        ([1, *(hot_keys[key] for key in keys)] for keys in hash_buckets), "array<int>"
    )
    bucket_index = F.pmod(key_hash, F.lit(len(hash_buckets)))
    return salt_counts[bucket_index][
        F.array_position(
            constant_array(hash_buckets, "array<bigint>")[bucket_index], key_hash
        )
    ]


def _find_hot_keys(keys_df: DataFrame, size: int | None = None) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if its row count exceeds a quarter of the average per shuffle partition, which bounds
    the result at four keys per partition. Counts come from a sample; sampling error affects only
    partitioning, never the join result.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = max(keys_df.count() if size is None else size, 1)
    fraction = min(1.0, _SAMPLED_KEYS_PER_TASK * num_partitions / total_rows)
    rows_per_bucket = max(1.0, total_rows * fraction / (4 * num_partitions))
    hot_keys_df = (
        keys_df.sample(fraction, seed=0)
        .groupBy("_key_hash")
        .count()
        .filter(F.col("count") > rows_per_bucket)
    )
    return dict(
        hot_keys_df.select(
            "_key_hash", F.ceil(F.col("count") / rows_per_bucket)
        ).collect()
    )
