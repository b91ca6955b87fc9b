"""Find the hash keys shared by multiple documents when the vast majority of keys are unique.

Nearly all signatures or anchors in a corpus are unique, and as rows they would be several times the
size of the text. Each task therefore shuffles them as compressed blocks, one per shard of the hash
space. The shard count grows with the input, which keeps shard size and hash collision rate constant
at any scale. Callers verify the candidates, so collisions affect only performance.

A task sends only the first few entries for a key to its shard. That is enough to detect that the key is
shared and to find its first occurrence. The remaining entries bypass the shard, so hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.llm.corpus import stored
from cohortscore.llm.tasks import (
    Batches,
    iter_values,
    is_in_duplicate_run,
    run_start_indices,
    map_batches,
    map_groups,
    is_run_start,
)
from cohortscore.operators.joins import join_lookup

# Parallel arrays of unsigned 64-bit hashes, document ids and caller-defined integer tags.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_SHARD_ENTRIES = 2**18
_BUFFERED_ENTRIES = 2**20
_HOLDERS_PER_BUFFER = 4
_COLUMNS = "key bigint, doc_id bigint, tag bigint, first_id bigint, first_tag bigint, leads_crowd boolean"


def shared_keys(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    expected: int,
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``tag`` for entries with a hash shared across documents, plus a few false positives.

    ``expected`` is the estimated entry count. It sets the shard count, and a poor estimate never drops a match.
    """
    shards = 1 + expected // _SHARD_ENTRIES

    def encode_partition(batches: Batches) -> Batches:
        to_blocks = partial(
            _build_shard_blocks,
            shards=shards,
            bypass=-1 - TaskContext.get().partitionId(),
        )
        return map(
            to_blocks,
            _buffer_entries(chain.from_iterable(map(extract_entries, batches))),
        )

    # Row order determines which entries bypass a shard, so sort to make task retries deterministic.
    blocks = map_batches(
        rows.sortWithinPartitions(*rows.columns),
        encode_partition,
        "shard bigint, block binary",
    )
    return stored(
        map_groups(blocks, ["shard"], _find_shared_keys_in_shard, _COLUMNS),
        "shared-keys",
    )


def with_first_occurrence(entries: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``tag`` and the key's ``first_id`` and ``first_tag`` for each row of ``shared_keys``."""
    entry_cols = ["doc_id", "tag"]
    first_cols = ["first_id", "first_tag"]
    bypassed = entries.filter(F.isnull("first_id")).select("key", *entry_cols)
    enriched = join_lookup(
        bypassed, entries.filter("leads_crowd").select("key", *first_cols), ["key"]
    )
    return (
        entries.filter(F.isnotnull("first_id"))
        .select(*entry_cols, *first_cols)
        .union(enriched.select(*entry_cols, *first_cols))
    )


def _buffer_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Rebatch entries through one fixed-size buffer. Each yielded batch is overwritten by the next."""
    buffer, size = (
        tuple(
            np.empty(_BUFFERED_ENTRIES, dtype)
            for dtype in (np.uint64, np.int64, np.int64)
        ),
        0,
    )
    for chunk in chunks:
        offset = 0
        while n_to_copy := min(len(chunk[0]) - offset, _BUFFERED_ENTRIES - size):
            for column, values in zip(buffer, chunk):
                column[size : size + n_to_copy] = values[offset : offset + n_to_copy]
            offset, size = offset + n_to_copy, (size + n_to_copy) % _BUFFERED_ENTRIES
            if size == 0:
                yield buffer
    if size:
        yield tuple(column[:size] for column in buffer)


def _build_shard_blocks(entries: Entries, shards: int, bypass: int) -> pa.RecordBatch:
    hashes, ids, tags = entries
    keys = (hashes % np.uint64(shards << 32)).view(np.int64)
    entry_shards = (keys >> 32).astype(np.min_scalar_type(shards))
    entry_shards[_find_excess_entries(keys, ids)] = shards
    order = np.argsort(entry_shards, kind="stable")
    starts = np.flatnonzero(is_run_start(entry_shards[order]))
    blocks = [
        _compress(keys[indices], ids[indices], tags[indices])
        for indices in np.split(order, starts[1:])
    ]
    block_shards = entry_shards[order[starts]].astype(np.int64)
    return pa.record_batch(
        {
            "shard": np.where(block_shards == shards, bypass, block_shards),
            "block": blocks,
        }
    )


def _find_excess_entries(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the indices of entries beyond the first ``_HOLDERS_PER_BUFFER`` per key, ranked by document id."""
    order = np.argsort(keys)
    duplicate_rows = order[is_in_duplicate_run(is_run_start(keys[order]))]
    key_counts = np.diff(
        np.flatnonzero(is_run_start(keys[duplicate_rows])), append=len(duplicate_rows)
    )
    hot_rows = duplicate_rows[np.repeat(key_counts > _HOLDERS_PER_BUFFER, key_counts)]
    hot_rows = hot_rows[np.lexsort((ids[hot_rows], keys[hot_rows]))]
    return hot_rows[
        np.arange(len(hot_rows)) - run_start_indices(is_run_start(keys[hot_rows]))
        >= _HOLDERS_PER_BUFFER
    ]


def _compress(keys: np.ndarray, ids: np.ndarray, tags: np.ndarray) -> bytes:
    """Compress entries, delta-encoding ids and splitting all values into byte planes so unused bytes compress well."""
    table = np.stack([keys, np.diff(ids, prepend=0), tags], dtype="<i8")
    planes = table.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _decompress(block: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(3, 8, -1)
    table = planes.transpose(0, 2, 1).copy().view("<i8").reshape(3, -1)
    np.cumsum(table[1], out=table[1])
    return table


def _find_shared_keys_in_shard(key: tuple, batches: Batches) -> Batches:
    tables = (
        _decompress(block) for batch in batches for block in iter_values(batch["block"])
    )
    column_names = [field.split()[0] for field in _COLUMNS.split(",")]
    if key[0] < 0:
        for keys, ids, tags in tables:
            nulls = pa.nulls(len(keys), pa.int64())
            yield pa.record_batch(
                [keys, ids, tags, nulls, nulls, np.zeros(len(keys), bool)], column_names
            )
        return
    table = np.concatenate(list(tables), axis=1)
    order = np.argsort(table[0])
    start_mask = is_run_start(table[0][order])
    duplicates = table[:, order[is_in_duplicate_run(start_mask)]]
    keys, ids, tags = duplicates[:, np.lexsort(duplicates[::-1])]
    start_mask = is_run_start(keys)
    first_rows = run_start_indices(start_mask)
    key_counts = np.bincount(first_rows)[first_rows]
    is_hot_key = key_counts >= _HOLDERS_PER_BUFFER
    shared_rows = np.flatnonzero(
        is_hot_key | (ids[first_rows + key_counts - 1] != ids[first_rows])
    )
    shared_rows = shared_rows[np.argsort(ids[shared_rows])]
    yield pa.record_batch(
        [
            values[shared_rows]
            for values in (
                keys,
                ids,
                tags,
                ids[first_rows],
                tags[first_rows],
                start_mask & is_hot_key,
            )
        ],
        column_names,
    )
