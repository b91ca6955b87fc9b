"""Helpers for running Python functions over Arrow batches, and shared array utilities."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]


def map_texts(
    text: Column,
    func_factory: Callable[[], Callable[[bytes], object]],
    return_type: str,
) -> Column:
    """Apply a function to the UTF-8 bytes of each text. ``func_factory`` creates that function once per task."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(data) for data in iter_values(texts)], arrow_type)
        _release_free_memory()

    return F.arrow_udf(process_texts, spark_type)(text.cast("binary"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call ``func(batches)`` for each partition, then release unused memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def _release_free_memory() -> None:
    """Return unused Arrow and libc memory to the OS so that reused Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys``, which must be non-null integer columns, and call ``func(key, batches)`` for each group.

    Each group is streamed, sorted by ``order``, so ``func`` controls how much of it is held in memory.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(*key_arrays)), len(batch)]
            ):
                yield tuple(int(values[start]) for values in key_arrays), batch.slice(
                    start, end - start
                )

    def process_groups(batches: Batches) -> Batches:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def iter_values(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """Yield the values of an Arrow column as Python objects without materialising them all at once."""
    for start in range(0, len(values), 64):
        yield from values.slice(start, 64).to_pylist()


def chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split non-null texts into consecutive chunks, each smaller than ``max_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        is_run_start((np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for values in columns:
        start_mask[1:] |= values[1:] != values[:-1]
    return start_mask


def is_in_duplicate_run(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a run of two or more rows."""
    return ~(start_mask & np.append(start_mask[1:], True))


def run_start_indices(start_mask: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.maximum.accumulate(np.where(start_mask, np.arange(len(start_mask)), 0))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_items(items: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values. The multiplier is 2^64 divided by the golden ratio."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
