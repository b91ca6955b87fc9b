from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace
from functools import cache, partial
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscore.model import encoding, validation
from cohortscore.model.encoding import FEATURES_COL, FeatureEncoding
from cohortscore.model.explanations import explain_scores
from cohortscore.model.importance import (
    permutation_importance,
    split_importance,
    read_tree_nodes,
    add_permuted_column,
)
from cohortscore.model.learners import LogisticRegression, RandomForest
from cohortscore.model.propensity import (
    PropensityModel,
    TrainingSet,
    get_classifier_path,
    train_model,
)
from cohortscore.model.vocabulary import get_nonzero_slots
from cohortscore.operators.splitting import stratified_split
from cohortscore.schema import SCORE, TARGET, FeatureSet
from cohortscore.sources.storage import checkpoint
from cohortscore.sources.tables import load_table, small_table
from tests.brute_force import auc
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    return load_table(spark, awkward_dir, "train_cohort")


@pytest.fixture(scope="module")
def prediction(spark, awkward_dir):
    return load_table(spark, awkward_dir, "predict_cohort")


@pytest.fixture
def too_large_to_cache_twice(spark):
    session = spark.newSession()
    session.conf.set("spark.cohortscore.trainingRowsPerCore", "1")
    df = session.range(0, 2000, 1, 2)
    return df.selectExpr(
        "id as user_id",
        "double(id % 17) as n",
        f"int(id % 17 + id % 5 > 10) as {TARGET}",
    )


@pytest.fixture
def fits_at_once(monkeypatch) -> list[int]:
    """Record the number of concurrent fits as each fit starts, including that fit."""
    original_fit = TrainingSet.fit
    active_fits = []
    concurrency_counts = []

    def tracked_fit(*args):
        active_fits.append(None)
        concurrency_counts.append(len(active_fits))
        model = original_fit(*args)
        active_fits.pop()
        return model

    monkeypatch.setattr(TrainingSet, "fit", tracked_fit)
    return concurrency_counts


def collect_scores(model, cohort_df) -> list[float]:
    return [row[SCORE] for row in model.score(cohort_df).select(SCORE).collect()]


def test_encoding_imputes_missing_values_drops_empty_columns_and_ignores_unseen_categories(
    spark,
):
    schema = "c string, `n.1` double, no_number double, no_category string"
    train_rows = [
        (c, n, None, None)
        for c, n in zip(
            ["b", "a", "b", "a", "c", None], [1.0, 2.0, 3.0, 10.0, None, math.nan]
        )
    ]
    train_df = small_table(spark, train_rows, schema)
    encoder = FeatureEncoding.fit(train_df, FeatureSet.of(train_df.schema))
    assert [slot.name for slot in encoder.slots] == ["n.1", "c_a", "c_b", "c_c"]

    new_df = small_table(
        spark,
        [("b", 7.0, 1.0, "x"), (None, None, None, None), ("z", math.inf, None, None)],
        schema,
    )
    vectors = [list(row[FEATURES_COL]) for row in encoder.transform(new_df).collect()]
    assert vectors == [[7, 0, 1, 0], [2.5, 1, 0, 0], [2.5, 0, 0, 0]]


@pytest.mark.parametrize(
    "limit", [encoding.MAX_CATEGORIES, encoding.MAX_CATEGORY_BYTES]
)
def test_high_cardinality_column_is_rejected_for_models_but_encoded_as_table(
    spark, limit
):
    session = spark.newSession()
    session.conf.set(limit.setting, "5")
    df = session.range(6).withColumn("order_code", F.expr("string(id)"))
    features = FeatureSet({"order_code": "categorical"})
    with pytest.raises(ValueError, match="order_code"):
        FeatureEncoding.fit(df, features)
    assert_same_rows(
        get_nonzero_slots(df, df, features, ["id"]), [(i, i, 1.0) for i in range(6)]
    )


def test_encoding_assigns_unique_slots_to_thousands_of_categories(spark):
    df = spark.range(3000).withColumn("code", F.format_string("%04d", "id"))
    encoded_df = FeatureEncoding.fit(df, FeatureSet({"code": "categorical"})).transform(
        df
    )
    assert [row[FEATURES_COL].indices.tolist() for row in encoded_df.collect()] == [
        [i] for i in range(3000)
    ]


def test_feature_vectors_match_nonzero_slot_table(training, prediction):
    features = FeatureSet.of(training.schema)
    encoded_rows = (
        FeatureEncoding.fit(training, features).transform(prediction).collect()
    )
    nonzero_entries = [
        (row.user_id, *entry)
        for row in encoded_rows
        for entry in enumerate(row[FEATURES_COL].toArray().tolist())
        if entry[1]
    ]
    assert_same_rows(
        get_nonzero_slots(training, prediction, features, ["user_id"]), nonzero_entries
    )


def test_training_is_independent_of_partitioning(spark, tiny_trees):
    seed = F.least("id", F.lit(15_000))
    noise_cols = [
        (F.xxhash64(seed, F.lit(i)) / 2.0**63).alias(name)
        for i, name in enumerate("abc")
    ]
    cohort_df = (
        spark.range(21_000)
        .select(*noise_cols)
        .withColumn(TARGET, F.expr("int(a * b + c > 0)"))
        .drop("c")
    )
    partitioned_dfs = cohort_df.coalesce(1), cohort_df.repartitionByRange(3, "b")
    first_scores, second_scores = (
        collect_scores(train_model(df, tiny_trees), cohort_df) for df in partitioned_dfs
    )
    assert (
        first_scores == pytest.approx(second_scores, abs=1e-9)
        and len(set(first_scores)) > 5
    )


def test_scores_are_probabilities_and_depend_only_on_features(
    awkward_model, prediction
):
    scores = collect_scores(awkward_model, prediction)
    assert (
        len(scores) == prediction.count()
        and all(0 <= score <= 1 for score in scores)
        and len(set(scores)) > 1
    )
    assert (
        collect_scores(
            awkward_model, prediction.select(awkward_model.features.names[::-1])
        )
        == scores
    )
    with pytest.raises(ValueError, match="lacks the columns: country"):
        awkward_model.score(prediction.drop("country"))


def test_loaded_model_matches_original(
    spark, awkward_model, awkward_model_path, prediction
):
    loaded_model = PropensityModel.load(spark, awkward_model_path)
    assert (loaded_model.encoding, loaded_model.learner) == (
        awkward_model.encoding,
        awkward_model.learner,
    )
    assert collect_scores(loaded_model, prediction) == collect_scores(
        awkward_model, prediction
    )


@pytest.mark.parametrize(
    "learner, feature",
    [
        (LogisticRegression(), "sessions_last_7d"),
        (RandomForest(trees=2, max_depth=2), "country"),
    ],
)
def test_save_overwrites_existing_model(
    spark, awkward_model, training, prediction, tmp_path, learner, feature
):
    new_model = train_model(training.select(feature, TARGET), learner)
    awkward_model.save(spark, str(tmp_path))
    new_model.save(spark, str(tmp_path))
    assert collect_scores(
        PropensityModel.load(spark, str(tmp_path)), prediction
    ) == collect_scores(new_model, prediction)


def test_load_rejects_partially_overwritten_model(
    spark, awkward_model, training, tiny_trees, tmp_path
):
    new_model = train_model(
        training.select("sessions_last_7d", TARGET), replace(tiny_trees, trees=1)
    )
    awkward_model.save(spark, str(tmp_path))
    new_model.classifier.write().overwrite().save(get_classifier_path(str(tmp_path)))
    with pytest.raises(ValueError, match="mixes two saves"):
        PropensityModel.load(spark, str(tmp_path))


def test_training_requires_labelled_rows(training):
    with pytest.raises(ValueError, match="no rows"):
        train_model(training.withColumn(TARGET, F.lit(2)))


def test_holdout_rows_do_not_leak_into_encoding(spark, tiny_trees):
    rows = [("train", 1.0, "a", 0), ("train", 3.0, "a", 1)] + [
        ("test", 100.0, "z", 1)
    ] * 5
    split_df = small_table(
        spark, rows, f"dataset string, n double, c string, {TARGET} int"
    )
    encoder = validation.train_on_split(split_df, tiny_trees).encoding
    assert (encoder.medians, encoder.modes, encoder.categories) == (
        {"n": 2.0},
        {"c": "a"},
        {"c": ["a"]},
    )


def test_class_balancing_gives_even_odds_for_uninformative_features(spark, tiny_trees):
    cohort_df = small_table(
        spark, [(1.0, int(i < 10)) for i in range(100)], f"n double, {TARGET} int"
    )
    assert collect_scores(
        train_model(cohort_df, tiny_trees), cohort_df
    ) == pytest.approx([0.5] * 100)


def test_split_importance_matches_debug_string(
    spark, awkward_model, awkward_model_path
):
    split_counts = Counter(
        map(
            int,
            re.findall(r"If \(feature (\d+)", awkward_model.classifier.toDebugString),
        )
    )
    assert (
        2 * split_counts.total() + awkward_model.learner.trees
        == awkward_model.classifier.totalNumNodes
    )
    slots = enumerate(awkward_model.encoding.slots)
    expected = [
        (slot.name, split_counts[i], 100 * split_counts[i] / split_counts.total())
        for i, slot in slots
    ]
    importances = split_importance(spark, awkward_model_path).collect()
    assert_same_rows(importances, expected)
    assert importances[0].importance == max(split_counts.values())


def test_permuted_column_preserves_values_in_random_order(spread_out):
    df = spread_out.range(501).withColumn("x", F.when(F.col("id") > 50, F.col("id")))
    permuted_df = add_permuted_column(df, "x").select("id", F.col("_donor").alias("x"))
    assert_same_rows(permuted_df.select("x"), df.select("x").collect())
    assert_same_rows(permuted_df.select("id"), df.select("id").collect())
    assert abs(permuted_df.dropna().corr("id", "x")) < 0.2


def test_unused_features_have_zero_permutation_importance(
    spark, awkward_model, awkward_model_path, training
):
    slots = awkward_model.encoding.slots
    split_nodes = (
        read_tree_nodes(spark, awkward_model_path).where("left >= 0").collect()
    )
    used_features = {slots[node.slot].source_column for node in split_nodes}
    importance_pdf = (
        permutation_importance(awkward_model, training).toPandas().set_index("feature")
    )
    assert importance_pdf["base_auc"].tolist() == pytest.approx(
        [auc(awkward_model.score(training).toPandas())] * 21
    )
    assert (
        importance_pdf["auc_drop"].drop(list(used_features)) == 0
    ).all() and importance_pdf["auc_drop"].max() > 0


def test_permuting_only_informative_feature_drops_auc_to_chance(spark, tiny_trees):
    rows = [
        (user, float(user % 7), "abc"[user % 3], "xy"[user % 2], int(user % 3 == 2))
        for user in range(600)
    ]
    cohort_df = small_table(
        spark,
        rows,
        f"user_id long, noise double, signal string, other string, {TARGET} int",
    )
    importances = permutation_importance(
        train_model(cohort_df, replace(tiny_trees, feature_fraction=1)), cohort_df
    ).collect()
    assert [row.shuffled_auc for row in importances] == [
        1,
        pytest.approx(0.5, abs=0.08),
        1,
    ]


def test_contributions_match_brute_force_shapley_values(
    spark, awkward_model, awkward_model_path, prediction
):
    names = awkward_model.features.names
    slots = awkward_model.encoding.slots
    nodes = {
        (node.tree, node.node): node
        for node in read_tree_nodes(spark, awkward_model_path).collect()
    }

    def compute_expected_output(node, vector, known_features) -> float:
        if node.left < 0:
            return node.prediction
        children = nodes[node.tree, node.left], nodes[node.tree, node.right]
        if slots[node.slot].source_column in known_features:
            goes_left = (
                vector[node.slot] in node.test
                if node.is_indicator
                else vector[node.slot] <= node.test[0]
            )
            return compute_expected_output(
                children[not goes_left], vector, known_features
            )
        total = sum(
            compute_expected_output(child, vector, known_features) * child.training_rows
            for child in children
        )
        return total / node.training_rows

    def compute_shapley_values(vector) -> list[float]:
        values = dict.fromkeys(names, 0.0)
        for tree, weight in enumerate(awkward_model.classifier.treeWeights):
            split_nodes = [
                node for node in nodes.values() if node.tree == tree and node.left >= 0
            ]
            used_features = {slots[node.slot].source_column for node in split_nodes}
            get_output = cache(partial(compute_expected_output, nodes[tree, 0], vector))
            for order in permutations(used_features):
                for i, name in enumerate(order):
                    marginal_contribution = get_output(
                        frozenset(order[: i + 1])
                    ) - get_output(frozenset(order[:i]))
                    values[name] += (
                        2
                        * weight
                        * marginal_contribution
                        / math.factorial(len(used_features))
                    )
        return list(values.values())

    shap_pdf = explain_scores(spark, awkward_model_path, prediction).toPandas()
    contributions = shap_pdf[[f"{name}_contribution" for name in names]].to_numpy()
    assert shap_pdf[SCORE].tolist() == collect_scores(awkward_model, prediction)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-shap_pdf["base_log_odds"] - contributions.sum(axis=1))),
        shap_pdf[SCORE],
    )
    assert shap_pdf["raised_most_by"].tolist() == [
        names[row.argmax()] if row.max() > 0 else None for row in contributions
    ]
    assert shap_pdf["lowered_most_by"].tolist() == [
        names[row.argmin()] if row.min() < 0 else None for row in contributions
    ]
    for row, actual in zip(
        awkward_model.encoding.transform(prediction).take(12), contributions
    ):
        np.testing.assert_allclose(
            actual, compute_shapley_values(row[FEATURES_COL].toArray()), atol=1e-10
        )


def test_very_deep_trees_can_be_explained(
    spark, training, prediction, tiny_trees, tmp_path
):
    train_model(
        training, replace(tiny_trees, trees=1, max_depth=30, min_leaf_rows=1)
    ).save(spark, str(tmp_path))
    shap_pdf = explain_scores(spark, str(tmp_path), prediction).toPandas()
    log_odds = shap_pdf["base_log_odds"] + shap_pdf.filter(like="_contribution").sum(
        axis=1
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), shap_pdf[SCORE])


def test_boosting_loss_curve_ends_at_full_model_balanced_log_loss(training, tiny_trees):
    split_df = checkpoint(stratified_split(training))
    curve = validation.compute_boosting_loss_curve(split_df, tiny_trees).collect()
    scored_pdf = (
        validation.train_on_split(split_df, tiny_trees).score(split_df).toPandas()
    )
    scored_pdf["loss"] = -np.log(
        np.where(scored_pdf[TARGET] == 1, scored_pdf[SCORE], 1 - scored_pdf[SCORE])
    )
    losses = (
        scored_pdf.groupby(["dataset", TARGET])["loss"].mean().groupby("dataset").mean()
    )
    assert [row.trees for row in curve] == [1, 2, 3]
    assert (curve[-1].train_loss, curve[-1].test_loss) == pytest.approx(
        (losses["train"], losses["test"])
    )


def test_learners_are_fitted_sequentially_on_large_data(
    too_large_to_cache_twice, fits_at_once, tiny_trees
):
    learners = [replace(tiny_trees, max_depth=depth) for depth in (1, 2, 3)]
    comparison = validation.LearnerComparison.run(
        stratified_split(too_large_to_cache_twice), learners
    )
    assert fits_at_once == [1, 1, 1]
    assert [model.learner for model in comparison.models] == learners and min(
        comparison.aucs
    ) > 0.9


def test_large_folds_are_fitted_sequentially_and_match_standalone_fit(
    too_large_to_cache_twice, fits_at_once, tiny_trees
):
    scored_df = validation.score_out_of_fold(
        too_large_to_cache_twice, tiny_trees, folds=2
    )
    assert fits_at_once == [1, 1]
    standalone_model = train_model(
        scored_df.where("fold = 2").drop("fold", SCORE), tiny_trees
    )
    fold_pdf = standalone_model.score(scored_df.where("fold = 1"), "alone").toPandas()
    assert (
        len(fold_pdf) > 900 and fold_pdf[SCORE].tolist() == fold_pdf["alone"].tolist()
    )


def test_backtest_is_empty_without_complete_label_window(training, tiny_trees):
    first_two_weeks_df = training.where("cohort_recharge_date < '2025-10-20'")
    assert (
        validation.run_weekly_backtest(first_two_weeks_df, tiny_trees)
        .select("week_start", SCORE)
        .collect()
        == []
    )
