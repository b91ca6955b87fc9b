"""Exact substring deduplication: remove bytes covered by a long substring that occurs in an earlier document.

A *window* is a substring of the minimum match length. The corpus is partitioned across many small
run-length indexes so that identical windows are always routed to the same index:

1. A window's *anchor* is its minimizer, the half-length substring with the smallest hash. Windows whose
   anchor occurs in no other document are unique, which filters out most of a corpus.
2. The remaining windows are grouped into a *family*, keyed by the first document with their anchor.
   Adjacent windows usually share a family, so they are shuffled as long passages, and each family is
   highly repetitive.
3. The first document's passages are indexed and all others are queried against them. A matching window
   is marked and excluded from later rounds, since an earlier copy represents it. The few windows shared
   only among later documents are found by divide and conquer: each round indexes the earlier half of a
   group of documents and queries it with the later half.
4. A family that is too large for one task is partitioned by document, with the first document replicated
   to every partition. Windows left unmatched there restart at step 1, with whole windows as anchors.

Hashes are used only for routing. Every match is found on the raw bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.llm.corpus import stored, text_or_empty
from cohortscore.llm.run_length_index import (
    SECTION_END,
    SEPARATOR,
    RunLengthIndex,
    sliding_64bit_view,
)
from cohortscore.llm.shared_keys import Entries, shared_keys, with_first_occurrence
from cohortscore.llm.tasks import (
    Batches,
    iter_values,
    is_in_duplicate_run,
    run_start_indices,
    map_groups,
    concat_ranges,
    is_run_start,
    mix_uint64,
)
from cohortscore.operators.joins import join_lookup

INDEX_BYTES = 2**21

# A run of windows is packed into one integer: start offset * 2^32 + window count.
_RUN_SHIFT = 32
_ROUTE_DTYPE = np.dtype([("family", "<i8"), ("begin", "<i4"), ("end", "<i4")])
_PASSAGE_SCHEMA = (
    "family bigint, doc_id bigint, version bigint, start bigint, text binary"
)
_MATCH_RESULT_SCHEMA = "doc_id bigint, version bigint, run bigint, survivor binary"
_HASHED_BYTES_PER_STEP = 2**16
_RUNS_PER_SHARD = 2**18
_MIN_DOCUMENTS_PER_PARTITION = 8


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    index_bytes: int = INDEX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it is covered by a substring of ``min_bytes`` that also occurs in a document
    with a smaller id. Spans are end-exclusive byte offsets and may split a character. Null text is treated
    as empty. Rows with the same id are not matched against each other, and rows with a null id are left
    intact. ``index_bytes`` is roughly how much text a task indexes at a time and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    text = text_or_empty(text_col).cast("binary")
    versioned_docs = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )

    texts = versioned_docs.filter(F.isnotnull("doc_id"))
    matches = []
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    for iteration in count():
        anchor_bytes = min_bytes if iteration else max(8, min_bytes // 2 // 8 * 8)
        passages = _find_candidate_passages(
            texts, n_bytes, min_bytes, anchor_bytes, seed=iteration
        )
        match_results = stored(
            _match_families(passages, min_bytes, index_bytes, seed=iteration),
            "repeat-verdicts",
        )
        matches.append(match_results.filter(F.isnull("survivor")))
        n_bytes = match_results.agg(
            F.sum(F.length("survivor") - min_bytes + 1)
        ).first()[0]
        if not n_bytes:
            break
        texts = _build_unresolved_texts(match_results)

    runs = (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "version")
        .agg(F.collect_set("run").alias("runs"))
    )
    docs_with_runs = join_lookup(
        versioned_docs, runs, ["doc_id", "version"], "left"
    ).select("doc_id", "text", "runs")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return docs_with_runs.mapInArrow(partial(_remove_matched_runs, min_bytes), schema)


def _find_candidate_passages(
    texts: DataFrame, n_windows: int, min_bytes: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Return the passages whose windows have shared anchors, each labelled with its family."""
    extract_anchors = partial(_extract_anchors, min_bytes, anchor_bytes, seed)
    shared_anchors = shared_keys(
        texts.select("doc_id", "text"),
        extract_anchors,
        2 * n_windows // (min_bytes - anchor_bytes + 2),
    )
    # Each 64 KiB chunk of a long document gets its own family key.
    family = F.col("first_id").bitwiseXOR(
        F.shiftleft(F.shiftright("first_tag", _RUN_SHIFT + 16), 48)
    )
    shard = F.pmod(
        F.xxhash64("doc_id"), F.lit(1 + shared_anchors.count() // _RUNS_PER_SHARD)
    )
    runs = with_first_occurrence(shared_anchors).select(
        shard.alias("shard"), "doc_id", family.alias("family"), "tag"
    )
    routes = map_groups(runs, ["shard"], _merge_routes, "doc_id bigint, routes binary")
    routed_texts = join_lookup(texts, routes, ["doc_id"])
    return stored(
        routed_texts.mapInArrow(partial(_extract_passages, min_bytes), _PASSAGE_SCHEMA),
        "shared-passages",
    )


def _concat_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts with a separator after each, and return the byte array and their start offsets."""
    data, offsets = bytearray(), []
    for text in iter_values(texts):
        offsets.append(len(data))
        data += text
        data.append(SEPARATOR)
    return np.frombuffer(data, np.uint8), np.array(offsets, np.int64)


def _sliding_reduce(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _valid_window_mask(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the positions whose window contains no separator."""
    return _sliding_reduce(np.maximum, data, min_bytes) < SECTION_END


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _hash_substrings(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position."""
    words = sliding_64bit_view(data)
    hashes = np.full(len(data) - length + 1, seed, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix_uint64(hashes ^ words[offset : offset + len(hashes)])
    return hashes


def _extract_anchors(
    min_bytes: int, anchor_bytes: int, seed: int, batch: pa.RecordBatch
) -> Iterator[Entries]:
    """Yield one entry for each run of windows with the same anchor."""
    (data, offsets), ids = _concat_texts(batch["text"]), batch["doc_id"].to_numpy()
    for chunk_start in range(0, len(data) - min_bytes + 1, _HASHED_BYTES_PER_STEP):
        chunk = data[chunk_start : chunk_start + _HASHED_BYTES_PER_STEP + min_bytes - 1]
        hashes = _hash_substrings(chunk, anchor_bytes, seed)
        anchors = _sliding_reduce(np.minimum, hashes, min_bytes - anchor_bytes + 1)
        is_valid = _valid_window_mask(chunk, min_bytes)
        run_starts = np.flatnonzero(is_run_start(anchors, is_valid))
        run_starts, lengths = (
            run_starts[is_valid[run_starts]],
            np.diff(run_starts, append=len(anchors))[is_valid[run_starts]],
        )
        row = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        yield mix_uint64(anchors[run_starts]), ids[row], (
            chunk_start + run_starts - offsets[row]
        ) << _RUN_SHIFT | lengths


def _merge_routes(key: tuple, batches: Batches) -> Batches:
    """Merge each document's overlapping or adjacent window runs that belong to the same family."""
    runs = pa.Table.from_batches(list(batches)).sort_by(
        [(name, "ascending") for name in ("doc_id", "family", "tag")]
    )
    ids, families, tags = (
        runs[name].to_numpy() for name in ("doc_id", "family", "tag")
    )
    starts, lengths = np.divmod(tags, 1 << _RUN_SHIFT)
    # Offset each (document, family) group into a disjoint range so that one running maximum covers all groups.
    group_offsets = np.cumsum(is_run_start(ids, families)) << _RUN_SHIFT
    max_ends = np.maximum.accumulate(group_offsets + starts + lengths)
    route_starts = np.flatnonzero(
        np.append(True, (group_offsets + starts)[1:] > max_ends[:-1])
    )
    routes = np.empty(len(route_starts), _ROUTE_DTYPE)
    routes["family"], routes["begin"] = families[route_starts], starts[route_starts]
    routes["end"] = (max_ends - group_offsets)[
        np.append(route_starts[1:], len(ids)) - 1
    ]
    doc_starts = np.flatnonzero(is_run_start(ids[route_starts]))
    packed_routes = [
        routes[start:end].tobytes()
        for start, end in pairwise([*doc_starts, len(route_starts)])
    ]
    yield pa.record_batch(
        {"doc_id": ids[route_starts[doc_starts]], "routes": packed_routes}
    )


def _extract_passages(min_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        routes = [
            np.frombuffer(packed_routes, _ROUTE_DTYPE)
            for packed_routes in batch["routes"].to_pylist()
        ]
        passages = [
            text[start : end + min_bytes - 1]
            for text, doc_routes in zip(iter_values(batch["text"]), routes)
            for _, start, end in doc_routes.tolist()
        ]
        row = np.repeat(
            np.arange(len(batch)), [len(doc_routes) for doc_routes in routes]
        )
        flat_routes = np.concatenate(routes)
        yield pa.record_batch(
            {
                "family": flat_routes["family"],
                "doc_id": batch["doc_id"].take(row),
                "version": batch["version"].take(row),
                "start": flat_routes["begin"].astype(np.int64),
                "text": pa.array(passages, pa.binary()),
            }
        )


def _match_families(
    passages: DataFrame, min_bytes: int, index_bytes: int, seed: int
) -> DataFrame:
    """Return matched window runs, plus runs left unresolved by partitioning, which carry their text in ``survivor``."""
    n_shards = (
        1 + (passages.agg(F.sum(F.length("text"))).first()[0] or 0) // index_bytes
    )
    parts_by_size = F.ceil(F.sum(F.length("text")) / index_bytes)
    parts_by_doc_count = F.floor(
        F.count_distinct("doc_id") / _MIN_DOCUMENTS_PER_PARTITION
    )
    families = passages.groupBy("family").agg(
        F.least(parts_by_size, parts_by_doc_count).alias("parts"),
        F.min("doc_id").alias("founder"),
    )
    part_ids = F.when(
        F.col("doc_id") == F.col("founder"), F.sequence(F.lit(1).cast("long"), "parts")
    ).otherwise(
        F.array(
            F.coalesce(
                1 + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("parts")), F.lit(0)
            )
        )
    )
    salted = join_lookup(
        passages, families.filter("parts > 1"), ["family"], "left"
    ).withColumn("part", F.explode(part_ids))
    sharded = salted.select(
        *passages.columns,
        "part",
        F.pmod(F.xxhash64("family", "part"), F.lit(n_shards)).alias("shard"),
    )
    return map_groups(
        sharded,
        ["shard"],
        partial(_match_shard, min_bytes),
        _MATCH_RESULT_SCHEMA,
        ["family", "part", "doc_id"],
    )


def _match_shard(min_bytes: int, key: tuple, batches: Batches) -> Batches:
    shard = pa.Table.from_batches(list(batches))
    family, part, ids, versions, passage_starts = (
        shard[name].to_numpy()
        for name in ("family", "part", "doc_id", "version", "start")
    )
    data, offsets = _concat_texts(shard["text"])
    doc_numbers = np.cumsum(is_run_start(family, part, ids))
    group_starts = run_start_indices(is_run_start(family, part))
    doc_ranks = doc_numbers - doc_numbers[group_starts]
    is_valid = _valid_window_mask(data, min_bytes)
    unmatched = _eliminate_duplicate_windows(
        data, offsets, is_valid.copy(), group_starts, doc_ranks, min_bytes
    )

    for mask, emit_unresolved in ((is_valid & ~unmatched, False), (unmatched, True)):
        starts, ends = _find_true_runs(mask)
        row = np.searchsorted(offsets, starts, "right") - 1
        if emit_unresolved:
            is_unresolved = (part[row] > 0) & (doc_ranks[row] > 0)
            starts, ends, row = (
                starts[is_unresolved],
                ends[is_unresolved],
                row[is_unresolved],
            )
        texts = [
            data[start : end + min_bytes - 1].tobytes() if emit_unresolved else None
            for start, end in zip(starts, ends)
        ]
        run = (
            passage_starts[row] + starts - offsets[row]
        ) << _RUN_SHIFT | ends - starts
        yield pa.record_batch(
            {
                "doc_id": ids[row],
                "version": versions[row],
                "run": run,
                "survivor": pa.array(texts, pa.binary()),
            }
        )


def _eliminate_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    unmatched: np.ndarray,
    family: np.ndarray,
    doc_ranks: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Clear ``unmatched`` in place for windows that also occur in a lower-ranked document of the same ``family``."""

    def match_round(
        group_keys: np.ndarray, is_later: np.ndarray, is_active: np.ndarray
    ) -> None:
        starts, ends = _find_true_runs(is_active)
        row = np.searchsorted(offsets, starts, "right") - 1
        group_ids = np.cumsum(is_run_start(family[row], group_keys[row])) - 1
        is_query = is_later[row]
        has_both_sides = (
            (np.bincount(group_ids, is_query) > 0)
            & (np.bincount(group_ids, ~is_query) > 0)
        )[group_ids]
        is_indexed = has_both_sides & ~is_query
        is_query = has_both_sides & is_query
        if is_indexed.any():
            index = RunLengthIndex(
                data,
                starts[is_indexed],
                ends[is_indexed] + min_bytes - 1,
                group_ids[is_indexed],
            )
            queries = _split_runs(
                starts[is_query], ends[is_query], group_ids[is_query], min_bytes
            )
            for positions, match_lengths in index.matching_statistics(
                data, *queries, cap=min_bytes
            ):
                unmatched[positions[match_lengths == min_bytes]] = False

    match_round(family, doc_ranks > 0, unmatched)
    is_candidate = _filter_recurring_windows(data, unmatched, min_bytes)
    for level in range(int(doc_ranks.max()).bit_length()):
        match_round(
            doc_ranks >> level + 1,
            (doc_ranks >> level & 1).astype(bool),
            is_candidate & unmatched,
        )
    return unmatched


def _filter_recurring_windows(
    data: np.ndarray, mask: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Narrow ``mask`` to windows with a duplicate hash. The rest cannot match, so later rounds can skip them."""
    is_duplicate = np.zeros_like(mask)
    positions = np.flatnonzero(mask)
    step = _HASHED_BYTES_PER_STEP
    if len(positions):
        hashes = np.concatenate(
            [
                _hash_substrings(
                    data[start : start + step + min_bytes - 1], min_bytes, 0
                )[mask[start : start + step]]
                for start in range(0, len(mask), step)
            ]
        )
        order = np.argsort(hashes)
        start_mask = is_run_start(hashes[order])
        is_duplicate[positions[order[is_in_duplicate_run(start_mask)]]] = True
    return is_duplicate


def _split_runs(
    starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split window runs into short overlapping queries, because the longest query determines the iteration count."""
    max_windows = 4 * min_bytes
    n_chunks = -((starts - ends) // max_windows)
    run = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_starts = starts[run] + max_windows * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return (
        chunk_starts,
        np.minimum(chunk_starts + max_windows, ends[run]) + min_bytes - 1,
        sections[run],
    )


def _build_unresolved_texts(match_results: DataFrame) -> DataFrame:
    """Rebuild each document from its unresolved passages at their original offsets, padding gaps with separators."""

    @F.arrow_udf("binary")
    def assemble_texts(passages_by_doc: pa.Array) -> pa.Array:
        texts = []
        for passages in iter_values(passages_by_doc):
            texts.append(text := bytearray())
            for start, passage in map(dict.values, passages):
                text += bytes([SEPARATOR]) * (start - len(text))
                text[start : start + len(passage)] = passage
        return pa.array(texts, pa.binary())

    passage = F.struct(F.shiftright("run", _RUN_SHIFT).alias("start"), "survivor")
    by_doc = match_results.filter(F.isnotnull("survivor")).groupBy("doc_id", "version")
    return stored(
        by_doc.agg(assemble_texts(F.sort_array(F.collect_list(passage))).alias("text")),
        "undecided-passages",
    )


def _remove_matched_runs(min_bytes: int, batches: Batches) -> Batches:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for start in range(0, len(batch), 1024):
            chunk = batch.slice(start, 1024)
            texts = chunk["text"].to_pylist()
            spans = [
                _runs_to_spans(runs or [], min_bytes)
                for runs in chunk["runs"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(spans, span_type),
                    "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
                }
            )


def _runs_to_spans(runs: list[int], min_bytes: int) -> list[tuple[int, int]]:
    spans = []
    for run in sorted(runs):
        start, n_windows = divmod(run, 1 << _RUN_SHIFT)
        end = start + n_windows + min_bytes - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(
        text[prev_end:start]
        for (_, prev_end), (start, _) in pairwise(
            [(0, 0), *spans, (len(text), len(text))]
        )
    )
