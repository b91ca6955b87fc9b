"""Split-count and permutation feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.values import column, floor_div, zero_if_null
from cohortscore.model.propensity import (
    PropensityModel,
    get_classifier_path,
    load_encoding,
)
from cohortscore.operators.metrics import AUC, NEGATIVES, POSITIVES, roc_auc
from cohortscore.operators.ordering import GROUP_SIZE, with_rank
from cohortscore.operators.selection import labelled_rows
from cohortscore.operators.splitting import DEFAULT_SEED
from cohortscore.operators.summaries import sort_into_single_partition
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles
from cohortscore.sources.tables import small_table


def read_tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved tree ensemble as one row per node. Leaves have ``left`` = -1."""
    return spark.read.parquet(f"{get_classifier_path(model_path)}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.rawCount").alias("training_rows"),
        F.col("nodeData.split.featureIndex").alias("slot"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("test"),
        (F.col("nodeData.split.numCategories") >= 0).alias("is_indicator"),
    )


def split_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Count a saved model's tree splits per encoded feature, sorted by descending count."""
    splits_df = read_tree_nodes(spark, model_path).filter(F.col("left") >= 0)
    slot_names = (slot.name for slot in load_encoding(spark, model_path).slots)
    slots_df = small_table(spark, enumerate(slot_names), "slot int, feature string")
    importance = zero_if_null("count")
    importance_df = slots_df.join(
        splits_df.groupBy("slot").count(), "slot", "left"
    ).select(
        "feature",
        importance.alias("importance"),
        (importance * 100 / max(splits_df.count(), 1)).alias("importance_pct"),
    )
    return sort_into_single_partition(
        importance_df, F.desc("importance"), F.col("feature")
    )


def add_permuted_column(
    df: DataFrame, col_name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``_donor``, a permutation of ``col_name`` that uses each row's value exactly once.

    Rows are ranked in a seeded random order, and values are shifted cyclically by half the row count.
    """
    # Salt the hash to keep this order independent of a split that uses the same seed.
    sort_key = F.xxhash64(F.lit(f"shuffle {seed}"), *map(column, df.columns))
    ranked_df = with_rank(df, [sort_key], "_seat")
    shifted_rank = (
        F.pmod(F.col("_seat") - 1 + floor_div(F.col(GROUP_SIZE), 2), F.col(GROUP_SIZE))
        + 1
    )
    shifted_df = ranked_df.select(
        shifted_rank.alias("_seat"), column(col_name).alias("_donor")
    )
    return ranked_df.join(shifted_df.hint("shuffle_merge"), "_seat").drop(
        "_seat", GROUP_SIZE
    )


def permutation_importance(
    model: PropensityModel,
    test_df: DataFrame,
    seed: int = DEFAULT_SEED,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute the drop in AUC from permuting each raw feature across the held-out rows.

    Each row is exploded into one variant per feature plus an unchanged baseline, so one
    scoring pass and one grouped AUC cover all features. Raw values are permuted
    before encoding.
    """
    feature_names = model.features.names
    baseline_variant = len(feature_names)
    labelled_df = labelled_rows(test_df, roles).select(
        *map(column, [*roles.keys_in(test_df), roles.target]),
        F.struct(*map(column, feature_names)).alias("_own"),
    )
    variants_df = add_permuted_column(labelled_df, "_own", seed).withColumn(
        "_variant", F.explode(F.sequence(F.lit(0), F.lit(baseline_variant)))
    )
    variant_cols = {
        name: F.when(F.col("_variant") == i, F.col("_donor")[name]).otherwise(
            F.col("_own")[name]
        )
        for i, name in enumerate(feature_names)
    }
    scored_df = model.score(variants_df.withColumns(variant_cols), roles.score)
    metrics = {
        row["_variant"]: row
        for row in roc_auc(scored_df, ["_variant"], roles).collect()
    }
    if not metrics:
        raise ValueError("there are no held-out rows with a 0/1 target")
    baseline = metrics[baseline_variant]
    return small_table(
        test_df.sparkSession,
        [
            (
                name,
                baseline[POSITIVES] + baseline[NEGATIVES],
                baseline[AUC],
                metrics[i][AUC],
            )
            for i, name in enumerate(feature_names)
        ],
        "feature string, test_rows bigint, base_auc double, shuffled_auc double",
    ).withColumn("auc_drop", F.col("base_auc") - F.col("shuffled_auc"))
