"""Approximate nearest neighbour search using shifted space-filling curves.

A range-partitioned sort ranks every distinct vector on each of several Hilbert curves. A query's
candidates are the vectors within a radius of its own rank on any curve. Vectors are partitioned into
fixed-size pages along the first curve; the other curves only identify which pages contain a query's
candidates. The query is routed to those pages, where its windows are merged so that each candidate is
evaluated once. The top results from each page, by exact distance, are then reranked.

The radius is calibrated by running an exhaustive search for a bounded sample of queries and choosing
the smallest radius that achieves the target recall. Clustered vectors give narrow windows.
Unstructured vectors give wide ones, at a cost close to brute force.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.values import column, floor_div
from cohortscore.llm.corpus import stored
from cohortscore.llm.hilbert import HilbertCurves
from cohortscore.llm.tasks import (
    Batches,
    run_start_indices,
    map_groups,
    concat_ranges,
    is_run_start,
)
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.ordering import with_rank

_NEIGHBOUR_SCHEMA = "query bigint, point bigint, ids array<bigint>, distance double"
_MATMUL_BATCH_SIZE = 256
# Below this fraction of a page, computing candidate distances directly is cheaper than a matrix product.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class CurveSearchConfig:
    """Index parameters and size limits for the scaling and calibration samples."""

    curves: int = 16
    axes: int = 15
    recall: float = 0.96
    scaling_vectors: int = 4096
    calibration_queries: int = 256
    page_rows: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id``, Euclidean ``distance`` and
    ``window_radius``, the search radius used on each curve.

    Ties are broken by the smaller id, and rows matching both the query's id and vector are excluded.
    Rows with a null id, or whose vector is null, zero, or contains a null or non-finite value, are
    ignored. Duplicate rows count once. Shorter vectors are zero-padded. The result is empty if there
    are no queries or no vectors.
    """
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col)
    points = stored(
        _deduplicate_vectors(
            _filter_valid_vectors(vectors, id_col, vector_col), valid_queries, k + 1
        ),
        "vectors",
    )
    num_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    candidates = vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA)
    radius = 0
    if num_points:
        ranked = _add_curve_ranks(points, num_points, dimensions, search)
        radius = max(k + 1, _calibrate_radius(ranked, dimensions, k + 1, search))
        candidates = _search_windows(
            ranked, num_points, dimensions, k + 1, radius, search.page_rows
        )

    nearest = _select_top_k(
        candidates.select("query", F.explode("ids").alias("vec_id"), "distance"),
        "vec_id",
        k + 1,
    )
    neighbour_lists = nearest.groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias("nearest")
    )
    query_points = points.filter("asked").select(
        F.col("point").alias("query"), _vector_digest()
    )
    query_ids = valid_queries.select(
        F.col("id").alias("query_id"), _vector_digest()
    ).distinct()
    query_neighbours = join_lookup(
        query_ids, neighbour_lists.join(query_points, "query").drop("query"), ["digest"]
    )
    non_self_matches = F.filter(
        "nearest",
        lambda row: (row["distance"] > 0) | (row["vec_id"] != F.col("query_id")),
    )
    results = query_neighbours.select(
        "query_id", F.posexplode(F.slice(non_self_matches, 1, k))
    )
    rank = F.col("pos") + 1
    window_radius = F.lit(radius).cast("long")
    return results.select(
        "query_id",
        rank.alias("rank"),
        "col.vec_id",
        "col.distance",
        window_radius.alias("window_radius"),
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are shuffled as is and upcast only inside tasks.
    """
    typed = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    if dict(typed.dtypes)["vector"] != "array<float>":
        typed = typed.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return typed.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _hash(*prefix: Column) -> Column:
    """Return a 64-bit hash of the vector that is independent of its storage precision."""
    return F.xxhash64(*prefix, F.col("vector").cast("array<double>"))


def _vector_digest() -> Column:
    """Return a 128-bit digest of the vector for use as a join key."""
    return F.struct(_hash().alias("high"), _hash(F.lit(1)).alias("low")).alias("digest")


def _deduplicate_vectors(
    vectors: DataFrame, queries: DataFrame, wanted: int
) -> DataFrame:
    """Return one row per distinct vector, with a unique ``point`` id.

    Only the ``wanted`` smallest ids per vector are kept, since larger ones always lose the tie-break.
    Ids are selected by digest so that each vector is shuffled only once.
    """
    id_rank = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    smallest_ids = (
        vectors.select(_vector_digest(), "id")
        .distinct()
        .withColumn("place", id_rank)
        .filter(F.col("place") <= wanted)
    )
    ids_by_digest = smallest_ids.groupBy("digest").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    combined = vectors.withColumn("asked", F.lit(False)).union(
        queries.withColumn("asked", F.lit(True))
    )
    distinct = combined.groupBy(_vector_digest()).agg(
        F.any_value("vector").alias("vector"), F.bool_or("asked").alias("asked")
    )
    points = distinct.join(ids_by_digest, "digest", "left").drop("digest")
    return points.withColumns(
        {"ids": F.coalesce("ids", F.array()), "point": F.monotonically_increasing_id()}
    )


def _sample_points(points: DataFrame, sample_size: int) -> pa.Table:
    return (
        points.select("point", "vector").orderBy(_hash()).limit(sample_size).toArrow()
    )


def _add_curve_ranks(
    points: DataFrame, num_points: int, dimensions: int, search: CurveSearchConfig
) -> DataFrame:
    """Add ``ranks``, each point's zero-based rank on every curve. Only the keys are sorted, not the vectors."""
    scaling_sample = _to_vector_matrix(
        _sample_points(points, search.scaling_vectors)["vector"], dimensions
    )
    curves = HilbertCurves.fit(scaling_sample, search.curves, search.axes, search.seed)

    @F.arrow_udf("array<bigint>")
    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(curves.keys(_to_vector_matrix(vectors, dimensions)).T),
            pa.list_(pa.int64()),
        )

    keyed = points.select(
        "point",
        _hash().alias("tie"),
        F.posexplode(compute_curve_keys("vector")).alias("curve", "key"),
    )
    ranked_keys = with_rank(
        keyed, [F.col("curve"), F.col("key"), F.col("tie")], "place"
    )
    ranks = F.transform(
        F.sort_array(F.collect_list("place")),
        lambda global_rank: (global_rank - 1) % num_points,
    )
    return stored(
        points.join(ranked_keys.groupBy("point").agg(ranks.alias("ranks")), "point"),
        "ranked-vectors",
    )


def _calibrate_radius(
    ranked: DataFrame, dimensions: int, wanted: int, search: CurveSearchConfig
) -> int:
    """Return the radius, in ranks, that achieves ``search.recall`` on a sample of queries."""
    sample = _sample_points(ranked.filter("asked"), search.calibration_queries)
    page_rows = search.page_rows

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), page_rows):
                yield from _Page(
                    pa.table(batch.slice(start, page_rows)), dimensions
                ).nearest(sample, wanted)

    candidates = (
        ranked.filter(F.size("ids") > 0)
        .select("point", "ids", "vector")
        .mapInArrow(search_brute_force, _NEIGHBOUR_SCHEMA)
    )
    with_first_id = candidates.select(
        "query", "point", "distance", F.col("ids")[0].alias("vec_id")
    )
    ground_truth = (
        _select_top_k(with_first_id, "vec_id", wanted)
        .filter(F.col("query") != F.col("point"))
        .collect()
    )
    matched_points = ranked.filter(
        F.col("point").isin(
            {row.query for row in ground_truth} | {row.point for row in ground_truth}
        )
    )
    ranks = {
        row.point: np.array(row.ranks)
        for row in matched_points.select("point", "ranks").collect()
    }
    rank_distances = [
        np.abs(ranks[row.query] - ranks[row.point]).min() for row in ground_truth
    ]
    return (
        int(np.quantile(rank_distances, search.recall, method="higher"))
        if rank_distances
        else 0
    )


def _search_windows(
    ranked: DataFrame,
    num_points: int,
    dimensions: int,
    wanted: int,
    radius: int,
    page_rows: int,
) -> DataFrame:
    page = floor_div(F.col("ranks")[0], page_rows)
    index_points = ranked.filter(F.size("ids") > 0).withColumns(
        {"page": page, "asked": F.lit(False)}
    )
    queries = ranked.filter("asked")
    routed_queries = queries.join(
        _find_candidate_pages(
            queries, index_points, num_points, radius, min(radius, page_rows)
        ),
        "point",
    )
    search_page = partial(_search_page, dimensions, wanted, radius)
    return map_groups(
        index_points.unionByName(routed_queries),
        ["page"],
        search_page,
        _NEIGHBOUR_SCHEMA,
        order=["asked"],
    )


def _find_candidate_pages(
    queries: DataFrame,
    index_points: DataFrame,
    num_points: int,
    radius: int,
    segment_rows: int,
) -> DataFrame:
    """Pair each query ``point`` with every ``page`` that has a vector in a curve segment overlapping its windows."""
    curve_ranks = F.posexplode("ranks").alias("curve", "rank")
    rank = F.col("rank")
    segments = index_points.select("page", curve_ranks).groupBy(
        "curve", floor_div(rank, segment_rows).alias("stretch")
    )
    pages_by_segment = segments.agg(F.collect_set("page").alias("pages"))
    min_rank = F.greatest(rank - radius, F.lit(0))
    max_rank = F.least(rank + radius, F.lit(num_points - 1))
    overlapping_segments = F.explode(
        F.sequence(floor_div(min_rank, segment_rows), floor_div(max_rank, segment_rows))
    )
    windows = queries.select("point", curve_ranks).withColumn(
        "stretch", overlapping_segments
    )
    return (
        windows.join(pages_by_segment, ["curve", "stretch"])
        .select("point", F.explode("pages").alias("page"))
        .distinct()
    )


def _search_page(
    dimensions: int, wanted: int, radius: int, key: tuple, batches: Batches
) -> Batches:
    """Buffer a page's indexed vectors, which are sorted first, then stream its query batches against them."""
    index_batches = []
    for batch in batches:
        index_batches.append(batch.filter(pc.invert(batch["asked"])))
        if len(index_batches[-1]) < len(batch):
            page = _Page(pa.Table.from_batches(index_batches), dimensions)
            for query_batch in chain([batch.filter(batch["asked"])], batches):
                yield from page.nearest(pa.table(query_batch), wanted, radius)


class _Page:
    """A bounded set of points that supports exact nearest neighbour search."""

    def __init__(self, points: pa.Table, dimensions: int) -> None:
        self.points = points
        self.vectors = _to_vector_matrix(points["vector"], dimensions)
        self.norms = np.square(self.vectors).sum(axis=1)
        self.first_ids = pc.list_element(points["ids"], 0).to_numpy()

    def nearest(
        self, queries: pa.Table, wanted: int, radius: int | None = None
    ) -> Batches:
        """Yield the ``wanted`` nearest points for each query, optionally limited to those within ``radius`` ranks."""
        for start in range(
            0, len(queries) if len(self.points) else 0, _MATMUL_BATCH_SIZE
        ):
            batch = queries.slice(start, _MATMUL_BATCH_SIZE)
            query_vectors = _to_vector_matrix(batch["vector"], self.vectors.shape[1])
            candidate_mask = (
                True
                if radius is None
                else self._in_windows(_to_rank_matrix(batch), radius)
            )
            query_idx, point_idx = self._shortlist(
                query_vectors, candidate_mask, min(wanted, len(self.points))
            )
            shortlists = np.split(
                point_idx, np.searchsorted(query_idx, np.arange(1, len(batch)))
            )
            distances = np.concatenate(
                [
                    np.linalg.norm(self.vectors[indices] - vector, axis=1)
                    for vector, indices in zip(query_vectors, shortlists)
                ]
            )
            order = np.lexsort((self.first_ids[point_idx], distances, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - run_start_indices(is_run_start(query_idx))
                < wanted
            ]
            neighbours = self.points.select(["point", "ids"]).take(point_idx[top_k])
            columns = [
                batch["point"].take(query_idx[top_k]),
                *neighbours.columns,
                distances[top_k],
            ]
            yield from pa.table(
                columns, ["query", "point", "ids", "distance"]
            ).to_batches()

    @cached_property
    def _along_curves(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The page's point indices in rank order and their sorted ranks, for each curve."""
        return [
            (np.argsort(ranks), np.sort(ranks))
            for ranks in _to_rank_matrix(self.points).T
        ]

    def _in_windows(self, query_ranks: np.ndarray, radius: int) -> np.ndarray:
        """Return a mask of the (query, point) pairs that are within ``radius`` ranks on any curve."""
        mask = np.zeros((len(query_ranks), len(self.points)), bool)
        for (order, ranks), centres in zip(self._along_curves, query_ranks.T):
            starts = np.searchsorted(ranks, centres - radius)
            lengths = np.searchsorted(ranks, centres + radius, "right") - starts
            mask[
                np.repeat(np.arange(len(query_ranks)), lengths),
                order[concat_ranges(starts, lengths)],
            ] = True
        return mask

    def _shortlist(
        self, query_vectors: np.ndarray, candidate_mask: np.ndarray | bool, wanted: int
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, point) indices left after pruning by matrix product, allowing for rounding error."""
        if np.count_nonzero(candidate_mask) < _DENSITY_THRESHOLD * np.size(
            candidate_mask
        ):
            return np.nonzero(candidate_mask)
        sq_norms = np.square(query_vectors).sum(axis=1)[:, None] + self.norms
        approx_sq_dist = np.where(
            candidate_mask, sq_norms - 2 * query_vectors @ self.vectors.T, np.inf
        )
        tolerance = 1e-12 * sq_norms
        cutoff = np.partition(approx_sq_dist + tolerance, wanted - 1, axis=1)[
            :, wanted - 1, None
        ]
        return np.nonzero(candidate_mask & ~(approx_sq_dist - tolerance > cutoff))


def _to_vector_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _to_rank_matrix(points: pa.Table) -> np.ndarray:
    return pc.list_flatten(points["ranks"]).to_numpy().reshape(len(points), -1)


def _select_top_k(candidates: DataFrame, id_col: str, wanted: int) -> DataFrame:
    """Return the ``wanted`` nearest distinct candidates per query. Spark also applies the limit before the shuffle."""
    rank = F.dense_rank().over(Window.partitionBy("query").orderBy("distance", id_col))
    return (
        candidates.withColumn("place", rank).filter(F.col("place") <= wanted).distinct()
    )
