from __future__ import annotations

from itertools import product
from math import inf, nan

import numpy as np
import pytest

from cohortscore.llm.hilbert import hilbert_keys
from cohortscore.llm.neighbours import CurveSearchConfig, nearest_neighbours
from cohortscore.llm.queries import nearest_vectors
from cohortscore.sources.tables import load_table
from tests.llm.brute_force import nearest
from tests.llm.corpora import to_multiset, documents

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_meet_target_recall_beyond_calibration_queries(spark):
    rng = np.random.default_rng(4)
    centroids = rng.standard_normal((60, 24))
    vectors = dict(
        enumerate(
            (
                centroids[rng.integers(60, size=3000)]
                + 0.3 * rng.standard_normal((3000, 24))
            ).tolist()
        )
    )
    vectors_df = documents(spark, vectors.items(), EMBEDDING_SCHEMA)
    search_config = CurveSearchConfig(curves=8, calibration_queries=40, page_rows=100)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 400"), search=search_config
    ).collect()

    ground_truth = nearest(vectors, range(400), 10)
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        product(range(400), range(1, 11))
    )
    assert (
        np.mean(
            [
                row.vec_id in [vec_id for _, vec_id in ground_truth[row.query_id]]
                for row in actual
            ]
        )
        >= 0.9
    )
    assert actual[0].window_radius < 100
    for row in actual:
        assert row.distance == pytest.approx(
            np.linalg.norm(np.subtract(vectors[row.query_id], vectors[row.vec_id]))
        )


def test_results_are_independent_of_page_size(spark):
    vectors_df = documents(
        spark,
        enumerate(np.random.default_rng(5).standard_normal((1500, 6)).tolist()),
        EMBEDDING_SCHEMA,
    )
    single_page_df, multi_page_df = (
        nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id < 50"),
            search=CurveSearchConfig(curves=4, recall=0.7, page_rows=page_size),
        )
        for page_size in (2000, 7)
    )
    assert to_multiset(single_page_df) == to_multiset(multi_page_df)


def test_results_are_independent_of_float_precision_and_join_strategy(
    spark, spread_out
):
    vectors = np.random.default_rng(6).standard_normal((400, 6), np.float32).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 200))
    double_df = documents(spark, rows, EMBEDDING_SCHEMA)
    float_df = documents(spread_out, rows, EMBEDDING_SCHEMA.replace("double", "float"))
    search_config = CurveSearchConfig(curves=4, recall=0.7)
    query_filter = "vec_id % 10 = 0"
    expected = to_multiset(
        nearest_neighbours(
            double_df, double_df.filter(query_filter), search=search_config
        )
    )
    assert expected.total() == 600
    for queries_df in (float_df, documents(spread_out, rows, EMBEDDING_SCHEMA)):
        assert (
            to_multiset(
                nearest_neighbours(
                    float_df, queries_df.filter(query_filter), search=search_config
                )
            )
            == expected
        )


def test_recall_on_standard_embeddings(spark, data_dir):
    vectors = dict(
        load_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in ground_truth.items()
        for _, vec_id in neighbours
    }
    actual = to_multiset(nearest_vectors(spark, data_dir).select("query_id", "vec_id"))
    assert actual.total() == len(expected) and len(
        expected & actual.keys()
    ) >= 0.9 * len(expected)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    duplicate_rows = [(vec_id, [1.0, 1.0]) for vec_id in range(10, 500)]
    invalid_rows = list(
        enumerate([None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]])
    ) + [(None, [1.0, 1.0])]
    tied_rows = [(7, [5.0, 0.0]), (7, [5.0, 0.0]), (8, [6.0]), (9, [4.0, 0.0])]
    vectors_df = documents(
        spark, duplicate_rows + invalid_rows + tied_rows, EMBEDDING_SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 7 or vec_id in (11, 400)"), k=2
    ).drop("window_radius")
    expected = {7: ([8, 9], 1.0), 11: ([10, 12], 0.0), 400: ([10, 11], 0.0)}
    assert to_multiset(result_df) == to_multiset(
        (query_id, n + 1, ids[n], distance)
        for query_id, (ids, distance) in expected.items()
        for n in (0, 1)
    )


@pytest.mark.parametrize(
    "vectors, expected", [([], []), ([(1, [3.0])], [(0, 1, 1, 2.0)])]
)
def test_handles_fewer_than_k_vectors(spark, vectors, expected):
    result_df = nearest_neighbours(
        documents(spark, vectors, EMBEDDING_SCHEMA),
        documents(spark, [(0, [1.0])], EMBEDDING_SCHEMA),
    )
    assert to_multiset(result_df.drop("window_radius")) == to_multiset(expected)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], EMBEDDING_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
