"""Exact Jaccard self-join on word shingles, producing near-duplicate groups or per-document link counts.

1. Documents with identical shingle sets are linked directly, and only the smallest id is processed further.
2. PartEnum signatures assign the remaining documents to buckets. A similar pair shares at least a known
   number k of signatures, so each document can skip its k - 1 largest buckets without missing a link.
3. Documents that share buckets are packed into blocks of bounded size. A *tile* holds the documents of
   two blocks that are in their common buckets. Each document is joined to a tile once, regardless of the
   number of common buckets. Each tile is verified exactly and returns only a spanning forest.
4. The first pass compares each block only with the bucket's first (hub) block, which resolves a dense group
   of any size in linear time. A second pass compares the other blocks of buckets that still span several groups.

Counting links cannot use the hub optimisation: all block pairs in a bucket are compared, and each tile returns
one count per document. Document pairs are never materialised as a list. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortscore.functions.values import column, zero_if_null
from cohortscore.llm.components import connected_components
from cohortscore.llm.corpus import stored, text_or_empty
from cohortscore.llm.partenum import JaccardSimilarity, signatures
from cohortscore.llm.shared_keys import Entries, shared_keys
from cohortscore.llm.tasks import (
    Batches,
    iter_values,
    is_in_duplicate_run,
    map_groups,
    map_texts,
    is_run_start,
)
from cohortscore.operators.joins import join_lookup, salted_join

BLOCK_SHINGLES = 2**18
_DOCUMENTS_PER_BLOCK = 512
_SHINGLES_PER_PRODUCT = 4096


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    Null, empty and blank texts have no links. Rows that share an id are treated as one document with
    the links of all their texts. Rows with a null id are excluded from matching and get a null component.
    ``block_shingles`` bounds memory per task and does not affect the result.
    """
    texts = _texts(docs, id_col, text_col)
    shingle_sets = stored(
        _summarise_shingle_sets(texts, similarity).drop("text"), "shingle-sets"
    )
    components = _find_components(
        texts.filter(F.isnotnull("doc_id")), shingle_sets, similarity, block_shingles
    )
    labelled = shingle_sets.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Among rows that share an id, keep the one whose text sorts first in byte order. Rows with a null id are all kept.
    """
    groups = near_duplicate_groups(docs, similarity, id_col=id_col, text_col=text_col)
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") < F.col("doc_id")).alias("goes"),
        F.count("*").alias("rows"),
    )
    duplicates = stored(
        id_stats.filter(F.col("goes") | (F.col("rows") > 1)), "near-duplicate-verdicts"
    )
    flagged_ids = duplicates.select("doc_id")
    repeated_ids = duplicates.filter(~F.col("goes")).select("doc_id")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), column(id_col).cast("long").alias("doc_id")
    )
    unique_docs = join_lookup(
        keyed_docs, flagged_ids, ["doc_id"], "left_anti", superset=flagged_ids
    ).select("row.*")
    if repeated_ids.count() == 0:
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row")[text_col].asc_nulls_last())
    )
    repeated_docs = join_lookup(
        keyed_docs, repeated_ids, ["doc_id"], "left_semi", superset=repeated_ids
    )
    return unique_docs.union(
        repeated_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def count_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the exact number of other similar rows, for each row.

    Rows are counted individually, even if their id is null or duplicated. Null, empty and blank texts have
    no links. Identical shingle sets are compared once, but distinct, mutually similar sets take quadratic
    work, distributed across tiles. Prefer ``near_duplicate_groups`` if only the groups are needed.
    """
    summaries = stored(
        _summarise_shingle_sets(_texts(docs, id_col, text_col), similarity),
        "described-texts",
    )
    by_digest = summaries.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "parts", "must_share"
    )
    distinct_sets = by_digest.agg(
        F.min("text").alias("text"), F.count("*").alias("copies")
    )
    distinct_sets = stored(
        distinct_sets.withColumn("doc_id", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    with_counts = distinct_sets.join(
        _count_similar_documents(distinct_sets, similarity, block_shingles),
        "doc_id",
        "left",
    )
    link_counts = with_counts.select(
        "digest",
        (F.col("copies") - 1 + zero_if_null(F.col("partners"))).alias("n_links"),
    )
    joined = join_lookup(
        summaries.select("doc_id", "digest"), link_counts, ["digest"], "left"
    )
    return joined.select("doc_id", zero_if_null(F.col("n_links")).alias("n_links"))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )


def _summarise_shingle_sets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def summarise_text(data: bytes) -> tuple:
        shingles = similarity.shingles(data)
        schemes = list(similarity.signings(len(shingles)))
        n_parts = sum(scheme.parts for scheme in schemes)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            n_parts,
            [scheme.must_share for scheme in schemes],
        )

    summary = map_texts(
        F.col("text"),
        lambda: summarise_text,
        "n_shingles bigint, digest binary, parts bigint, must_share array<bigint>",
    )
    return texts.withColumn("set", summary).select("doc_id", "text", "set.*")


def _find_components(
    texts: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
) -> DataFrame:
    shingle_sets = shingle_sets.filter(
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    )
    exact_links, redundant_ids = _link_identical_sets(shingle_sets)
    representatives = join_lookup(texts, redundant_ids, ["doc_id"], "left_anti")
    members = stored(
        _assign_buckets(representatives, shingle_sets, similarity), "buckets"
    )
    candidate_ids = members.select("doc_id")
    candidates = join_lookup(
        texts, candidate_ids, ["doc_id"], "left_semi", superset=candidate_ids
    )
    verify = partial(
        _verify_candidates,
        stored(candidates.distinct(), "near-duplicate-suspects"),
        similarity,
    )

    blocks = _assign_blocks(members, block_shingles)
    bucket_blocks = _explode_buckets(blocks).groupBy("bucket", "block").count()
    hubs = bucket_blocks.groupBy("bucket").agg(
        F.min("block").alias("hub"),
        F.count("*").alias("blocks"),
        F.sum("count").alias("members"),
    )
    hubs = stored(hubs.filter("members > 1"), "bucket-hubs")
    components = connected_components(
        exact_links.union(verify(blocks, _pair_blocks_with_hub(bucket_blocks, hubs)))
    )

    unresolved = _find_unresolved_members(
        members, hubs.filter("blocks > 2").select("bucket"), components, block_shingles
    )
    if unresolved is None:
        return components
    return connected_components(
        components.union(verify(unresolved, _pair_blocks_across_groups(unresolved)))
    )


def _link_identical_sets(shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return links to the smallest id with the same shingle set, and the ids whose sets are all such duplicates."""
    id_ranges = shingle_sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with_first_id = join_lookup(
        shingle_sets, id_ranges.filter("first < last").drop("last"), ["digest"], "left"
    )
    is_duplicate = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    redundant = (
        with_first_id.groupBy("doc_id")
        .agg(F.bool_and(is_duplicate).alias("redundant"))
        .filter("redundant")
    )
    return with_first_id.filter(is_duplicate).select(
        "doc_id", "first"
    ), redundant.select("doc_id")


def _assign_buckets(
    texts: DataFrame, shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``n_shingles``, the retained ``buckets`` and ``home`` (the smallest id in any of them) per ``doc_id``.

    Signatures shared by exactly the same documents are merged into one bucket.
    """

    def generate_signatures(batch: pa.RecordBatch) -> Iterator[Entries]:
        for doc_id, data in zip(
            batch["doc_id"].to_pylist(), iter_values(batch["text"])
        ):
            shingles = similarity.shingles(data)
            for scheme_index, scheme in enumerate(similarity.signings(len(shingles))):
                hashes = signatures(shingles, scheme)
                yield hashes, np.full(len(hashes), doc_id), np.full(
                    len(hashes), scheme_index
                )

    shared_signatures = shared_keys(
        texts,
        generate_signatures,
        expected=3 * (shingle_sets.agg(F.sum("parts")).first()[0] or 0),
    )
    bucket_id = F.xxhash64(
        F.count("*"), F.min("doc_id"), F.bit_xor(F.xxhash64("doc_id"))
    ).alias("bucket")
    buckets = stored(
        shared_signatures.groupBy("key").agg(
            bucket_id, F.count("*").alias("holders"), F.min("doc_id").alias("leader")
        ),
        "signatures",
    )
    signature_counts = (
        salted_join(shared_signatures, buckets, ["key"])
        .groupBy("doc_id", "tag", "bucket", "holders", "leader")
        .count()
    )

    schemes = shingle_sets.select(
        "doc_id", "n_shingles", F.posexplode("must_share").alias("tag", "must_share")
    )
    thresholds = schemes.groupBy("doc_id", "tag").agg(
        F.min("must_share").alias("must_share"), F.max("n_shingles").alias("n_shingles")
    )
    largest_first = Window.partitionBy("doc_id", "tag").orderBy(
        F.desc("holders"), "bucket"
    )
    running_counts = signature_counts.join(thresholds, ["doc_id", "tag"]).withColumn(
        "so_far", F.sum("count").over(largest_first)
    )
    return _group_buckets_by_document(running_counts.filter("so_far >= must_share"))


def _group_buckets_by_document(entries: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Collect each document's buckets. There is at most one per signature, so the array is about the size of the text."""
    return entries.groupBy("doc_id", *extra_group_cols).agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min("leader").alias("home"),
        F.collect_set("bucket").alias("buckets"),
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _block_fraction(block_shingles: int) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return F.greatest(
        F.col("n_shingles") / block_shingles, F.lit(1 / _DOCUMENTS_PER_BLOCK)
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a ``block`` by its ``home`` key, salting keys that exceed one block's capacity."""
    oversized_keys = (
        members.groupBy("home")
        .agg(F.ceil(F.sum(_block_fraction(block_shingles))).alias("slices"))
        .filter("slices > 1")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
    return (
        join_lookup(members, oversized_keys, ["home"], "left")
        .withColumn("block", block_id)
        .drop("slices")
    )


def _pair_blocks_with_hub(bucket_blocks: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair each block with its bucket's hub in both directions, returning ``bucket``, ``block`` and ``other``."""
    hub_pairs = bucket_blocks.join(hubs, "bucket").filter("block != hub or blocks = 1")
    return hub_pairs.select(
        "bucket",
        F.stack(F.lit(2), "block", "hub", "hub", "block").alias("block", "other"),
    )


def _find_unresolved_members(
    members: DataFrame,
    large_buckets: DataFrame,
    components: DataFrame,
    block_shingles: int,
) -> DataFrame | None:
    """Return the members of ``large_buckets`` that span several groups, in new blocks, or None if there are none.

    Large groups get dedicated blocks. Other documents are consolidated under the smallest ``home`` in
    their buckets, because every small block would need a copy of each block it is compared with.
    """
    labelled = members.join(components, "doc_id", "left")
    entries = _explode_buckets(
        labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    bucket_stats = entries.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
        F.min("home").alias("leader"),
    )
    mixed_buckets = (
        bucket_stats.filter("is_mixed")
        .join(large_buckets, "bucket", "left_semi")
        .select("bucket", "leader")
    )
    unresolved = stored(
        _group_buckets_by_document(
            join_lookup(entries, mixed_buckets, ["bucket"]), "component_id"
        ),
        "mixed-buckets",
    )
    if unresolved.isEmpty():
        return None
    large_components = (
        unresolved.groupBy("component_id")
        .agg(F.sum(_block_fraction(block_shingles)).alias("weight"))
        .filter("weight > 0.5")
    )
    blocking_key = F.when(F.isnull("weight"), F.col("home")).otherwise(
        F.xxhash64("component_id")
    )
    return _assign_blocks(
        join_lookup(unresolved, large_components, ["component_id"], "left").withColumn(
            "home", blocking_key
        ),
        block_shingles,
    )


def _pair_blocks_across_groups(blocks: DataFrame) -> DataFrame:
    """Pair the blocks within each bucket, skipping pairs whose documents all belong to the same group."""
    is_single_component = F.min("component_id") == F.max("component_id")
    component_label = F.struct(
        is_single_component.alias("is_pure"),
        F.when(is_single_component, F.min("component_id")).alias("component_id"),
    )
    bucket_blocks = stored(
        _explode_buckets(blocks)
        .groupBy("bucket", "block")
        .agg(component_label.alias("camp")),
        "bucket-blocks",
    )
    other_blocks = bucket_blocks.select(
        "bucket", F.col("camp").alias("other_camp"), F.col("block").alias("other")
    )
    cross_component = bucket_blocks.join(
        other_blocks.drop("other").distinct(), "bucket"
    ).filter("camp != other_camp or not camp.is_pure")
    return cross_component.join(other_blocks, ["bucket", "other_camp"]).select(
        "bucket", "block", "other"
    )


def _assign_tiles(
    texts: DataFrame, blocks: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Return each text with its ``block``, once per tile (``low``, ``high``) whose blocks are paired in one of its buckets.

    Near duplicates share dozens of buckets, so the block pairs in ``meetings`` are aggregated before joining documents.
    A hub block appears in as many tiles as its bucket has blocks, so both joins that replicate it are salted.
    """
    tiles = stored(
        meetings.groupBy("block", "other").agg(F.collect_set("bucket").alias("common")),
        "tiles",
    )
    assignments = salted_join(tiles, blocks, ["block"]).filter(
        F.arrays_overlap("buckets", "common")
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return salted_join(
        stored(assignments.select("doc_id", "block", *tile_key), "tile-seats"),
        texts,
        ["doc_id"],
    )


def _verify_candidates(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    blocks: DataFrame,
    meetings: DataFrame,
) -> DataFrame:
    """Return the links of a spanning forest over the similar documents in each tile."""
    tiled_texts = _assign_tiles(texts, blocks, meetings)
    find_links = partial(_find_spanning_links, similarity)
    return map_groups(
        tiled_texts,
        ["low", "high"],
        find_links,
        "doc_id bigint, first bigint",
        ["doc_id"],
    )


def _count_similar_documents(
    distinct_sets: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """For each distinct set, sum the ``copies`` of all other similar sets as ``partners``. Unmatched sets may be omitted."""
    members = stored(
        _assign_buckets(
            distinct_sets.select("doc_id", "text"), distinct_sets, similarity
        ),
        "buckets",
    )
    blocks = _assign_blocks(members, block_shingles)
    bucket_blocks = stored(
        _explode_buckets(blocks).select("bucket", "block").distinct(), "bucket-blocks"
    )
    other_blocks = bucket_blocks.withColumnRenamed("block", "other")
    block_pairs = join_lookup(
        bucket_blocks, other_blocks, ["bucket"], superset=other_blocks
    )
    tiled_texts = _assign_tiles(
        distinct_sets.select("doc_id", "text", "copies"), blocks, block_pairs
    )
    counts = map_groups(
        tiled_texts,
        ["low", "high"],
        partial(_count_links_in_tile, similarity),
        "doc_id bigint, partners bigint",
    )
    return counts.groupBy("doc_id").agg(F.sum("partners").alias("partners"))


def _count_links_in_tile(
    similarity: JaccardSimilarity, key: tuple, batches: Batches
) -> Batches:
    """Count each shingle set's links within a tile, weighted by ``copies``.

    Each set belongs to one block, so a two-block tile counts only cross-block pairs to avoid double counting.
    """
    tile, (low, high) = pa.Table.from_batches(list(batches)), key
    side = np.arange(len(tile)) if low == high else tile["block"].to_numpy()
    adjacency = _build_adjacency_matrix(similarity, tile["text"]) & (
        side[:, None] != side
    )
    yield pa.record_batch(
        {
            "doc_id": tile["doc_id"].to_numpy(),
            "partners": adjacency @ tile["copies"].to_numpy(),
        }
    )


def _build_adjacency_matrix(
    similarity: JaccardSimilarity, texts: pa.ChunkedArray
) -> np.ndarray:
    """Return a boolean matrix marking the similar pairs of texts in a tile. The diagonal is not meaningful."""
    shingle_sets = [similarity.shingles(data) for data in iter_values(texts)]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets)
    return (
        100 * intersections
        >= similarity.percent * (sizes[:, None] + sizes - intersections)
    ) & (intersections > 0)


def _find_spanning_links(
    similarity: JaccardSimilarity, key: tuple, batches: Batches
) -> Batches:
    tile = pa.Table.from_batches(list(batches))
    roots = _find_component_roots(_build_adjacency_matrix(similarity, tile["text"]))
    doc_ids = tile["doc_id"].to_numpy()
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    if len(non_roots):
        yield pa.record_batch(
            {"doc_id": doc_ids[non_roots], "first": doc_ids[roots[non_roots]]}
        )


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Only shingles that occur more than once are included, so only off-diagonal counts are exact.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    run_starts = is_run_start(shingles[order])
    is_shared = is_in_duplicate_run(run_starts)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order[is_shared]]
    shingle_indices = np.cumsum(run_starts[is_shared]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = np.count_nonzero(run_starts & is_shared)
    for offset in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            shingle_indices, [offset, offset + _SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_PRODUCT, n_shared - offset)),
            np.float32,
        )
        incidence[set_indices[start:end], shingle_indices[start:end] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
