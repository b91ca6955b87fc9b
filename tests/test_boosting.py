from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from cohortscore.model import propensity
from cohortscore.model.binned_rows import add_trees
from cohortscore.model.encoding import FEATURES_COL, FeatureEncoding
from cohortscore.model.importance import split_importance, read_tree_nodes
from cohortscore.model.learners import BoostedTrees
from cohortscore.model.propensity import (
    PropensityModel,
    TrainingSet,
    get_classifier_path,
    fit_concurrently,
    train_model,
)
from cohortscore.model.validation import compute_boosting_loss_curve
from cohortscore.schema import DATASET, SCORE, TARGET, FeatureSet
from tests.comparison import assert_same_rows

LEARNER = BoostedTrees(
    trees=12, learning_rate=0.2, max_depth=3, feature_fraction=0.6, min_leaf_rows=150
)


def make_noisy_cohort(session):
    """Build a cohort with zero, null and mixed-sign numbers, a constant, and common, rare and null categories."""
    random_cols = [
        (F.xxhash64("id", F.lit(seed)) / 2.0**63).alias(name)
        for seed, name in enumerate("abcde")
    ]
    df = session.range(0, 14_000, 1, 3).select("id", *random_cols)
    return df.selectExpr(
        "id as user_id",
        "if(id % 11 = 0, null, a) as balance",
        "greatest(0, round(9 * b)) as sessions",
        "1.0d as constant",
        "if(id % 13 = 0, null, string(int(5 * c * c))) as source",
        "string(int(150 * d)) as town",
        f"int(a * b + c * c + 3 * e > 1) as {TARGET}",
    )


def refuse_to_fit(*_):
    pytest.fail("a large table was fitted row by row")


def refuse_to_assemble(*_):
    pytest.fail("a sparse vector was assembled for each row")


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats every training set as large."""
    session = spark.newSession()
    session.conf.set("spark.cohortscore.smallTrainingRows", "0")
    return session


@pytest.fixture(scope="module")
def by_rows(spark):
    return train_model(make_noisy_cohort(spark), LEARNER)


@pytest.fixture(scope="module")
def by_bins(large):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GBTClassifier, "fit", refuse_to_fit)
        return train_model(make_noisy_cohort(large), LEARNER)


def collect_scores(model, cohort_df) -> list[float]:
    return [row[SCORE] for row in model.score(cohort_df).select(SCORE).collect()]


def test_large_table_loss_curve_uses_bins_and_matches_mllib(spark, large, monkeypatch):
    def collect_loss_curve(session):
        split_df = make_noisy_cohort(session).withColumn(
            DATASET, F.expr("if(user_id % 5 = 0, 'test', 'train')")
        )
        return compute_boosting_loss_curve(
            split_df, replace(LEARNER, trees=3, max_depth=5)
        ).collect()

    expected = collect_loss_curve(spark)
    monkeypatch.setattr(GBTClassifier, "fit", refuse_to_fit)
    assert_same_rows(collect_loss_curve(large), expected)


def test_binned_model_scores_match_mllib(spark, by_rows, by_bins):
    expected = collect_scores(by_rows, make_noisy_cohort(spark))
    assert (
        collect_scores(by_bins, make_noisy_cohort(spark))
        == pytest.approx(expected, abs=1e-10)
        and len(set(expected)) > 100
    )


@pytest.mark.parametrize("feature", ["balance", "constant", "town"])
def test_binned_model_scores_match_mllib_for_single_feature(spark, large, feature):
    learner = replace(
        LEARNER, trees=2, max_depth=2, min_leaf_rows=20, feature_fraction=1
    )
    cohort_dfs = [
        make_noisy_cohort(session).select(feature, TARGET) for session in (spark, large)
    ]
    expected, actual = (
        collect_scores(train_model(cohort_df, learner), cohort_df)
        for cohort_df in cohort_dfs
    )
    assert actual == pytest.approx(expected, abs=1e-10)


def test_save_and_load_preserves_binned_model_scores(spark, by_bins, tmp_path):
    by_bins.save(spark, str(tmp_path))
    restored = PropensityModel.load(spark, str(tmp_path))
    assert collect_scores(restored, make_noisy_cohort(spark)) == collect_scores(
        by_bins, make_noisy_cohort(spark)
    )


def test_binned_model_nodes_and_importances_match_mllib(
    spark, by_rows, by_bins, tmp_path
):
    mllib_path = f"{tmp_path}/rows"
    binned_path = f"{tmp_path}/bins"
    by_rows.save(spark, mllib_path)
    by_bins.save(spark, binned_path)
    node_dfs = [
        read_tree_nodes(spark, path).withColumn("test", F.col("test").cast("string"))
        for path in (binned_path, mllib_path)
    ]
    assert_same_rows(node_dfs[0], node_dfs[1].collect())
    assert_same_rows(
        split_importance(spark, binned_path),
        split_importance(spark, mllib_path).collect(),
    )
    importances = [
        list(model.classifier.featureImportances) for model in (by_bins, by_rows)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-10)


def test_saved_binned_model_impurity_stats_match_mllib(
    spark, by_rows, by_bins, tmp_path
):
    def save_and_read_impurity_stats(model, path):
        model.save(spark, path)
        nodes_df = spark.read.parquet(f"{get_classifier_path(path)}/data").select(
            "treeID", "nodeData.*"
        )
        return nodes_df.selectExpr(
            "treeID", "id", *(f"impurityStats[{n}] / rawCount" for n in range(3))
        )

    assert_same_rows(
        save_and_read_impurity_stats(by_bins, f"{tmp_path}/bins"),
        save_and_read_impurity_stats(by_rows, f"{tmp_path}/rows").collect(),
    )


def test_blocks_are_cached_deserialized_and_each_tree_is_applied_at_most_twice(
    large, monkeypatch
):
    original_map = RDD.map
    calls = []
    cached_rdd_counts = []

    def spy_map(rdd, func, *args):
        if getattr(func, "func", None) is add_trees:
            calls.append((rdd, rdd.getStorageLevel().deserialized, len(func.args[0])))
            cached_rdd_counts.append(
                len(
                    {
                        source_rdd.id()
                        for source_rdd, *_ in calls
                        if source_rdd.is_cached
                    }
                )
            )
        return original_map(rdd, func, *args)

    monkeypatch.setattr(RDD, "map", spy_map)
    train_model(make_noisy_cohort(large), replace(LEARNER, trees=30, max_depth=1))
    source_rdds, deserialized_flags, tree_counts = zip(*calls)
    assert (
        all(deserialized_flags) and len(calls) <= 30 / 3 and sum(tree_counts) <= 2 * 30
    )
    assert max(cached_rdd_counts) == 2 and not any(
        source_rdd.is_cached for source_rdd in source_rdds
    )


def test_short_vectors_use_dense_scoring_with_identical_scores(
    spark, tiny_trees, monkeypatch
):
    model = train_model(make_noisy_cohort(spark).drop("town"), tiny_trees)
    edge_case_exprs = {
        "source": "if(user_id % 7 = 0, 'unseen', source)",
        "balance": "if(user_id % 5 = 0, double('nan'), balance)",
    }
    cohort_df = make_noisy_cohort(spark).withColumns(
        {name: F.expr(expr) for name, expr in edge_case_exprs.items()}
    )
    expected = (
        model.score_encoded(model.encoding.transform(cohort_df)).select(SCORE).collect()
    )
    monkeypatch.setattr(VectorAssembler, "transform", refuse_to_assemble)
    assert collect_scores(model, cohort_df) == [score for (score,) in expected]


@pytest.mark.parametrize(
    "medians, towns",
    [({"balance": 0.5}, 0), ({}, 1), ({}, 40), ({"balance": 0.5}, 300)],
)
def test_scoring_features_match_training_and_long_vectors_stay_sparse(
    spark, medians, towns
):
    cohort_df = (
        make_noisy_cohort(spark).filter("user_id < 500").select("balance", "town")
    )
    categories = {"town": sorted(map(str, range(towns)))} if towns else {}
    encoding = FeatureEncoding(
        FeatureSet.of(cohort_df.schema),
        medians,
        dict.fromkeys(categories, "0"),
        categories,
    )
    actual = encoding.transform_for_scoring(cohort_df).collect()
    expected = encoding.transform(cohort_df).collect()
    assert [list(row[FEATURES_COL].toArray()) for row in actual] == [
        list(row[FEATURES_COL].toArray()) for row in expected
    ]
    assert isinstance(actual[0][FEATURES_COL], SparseVector) == (towns == 300)


def test_binned_fits_share_one_checkpoint_without_assembling_vectors(
    large, by_rows, monkeypatch
):
    monkeypatch.setattr(VectorAssembler, "transform", refuse_to_assemble)
    monkeypatch.setattr(
        propensity, "checkpoint", checkpoint_spy := Mock(wraps=propensity.checkpoint)
    )
    training_set = TrainingSet(make_noisy_cohort(large), by_rows.features, [TARGET])
    models = fit_concurrently(
        large, [lambda: training_set.fit(LEARNER)] * 2, training_set.size
    )
    expected = pytest.approx(list(by_rows.classifier.featureImportances), abs=1e-10)
    assert [list(model.classifier.featureImportances) for model in models] == [
        expected
    ] * 2 and checkpoint_spy.call_count == 1
