"""Training job that reads two cohorts and writes a model, campaign exports and the analysis report."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.values import column, is_binary
from cohortscore.model.importance import split_importance
from cohortscore.model.propensity import PropensityModel, TrainingSet
from cohortscore.operators.selection import filter_by_dataset, select_score_columns
from cohortscore.operators.splitting import Split, split_with_counts
from cohortscore.operators.summaries import round_doubles
from cohortscore.plans.publishing import (
    IMPORTANCE_TABLE,
    METRICS_TABLE,
    export_audiences,
    publish_report,
    get_report_builders,
)
from cohortscore.plans.settings import TrainingSettings
from cohortscore.schema import (
    DATASET,
    PREDICT,
    TEST,
    TRAIN,
    ColumnRoles,
    FeatureSet,
    require_columns,
)
from cohortscore.session import run_concurrently
from cohortscore.sources.cohort_files import is_csv, read_cohort
from cohortscore.sources.storage import (
    checkpoint,
    get_shared_dir,
    materialize_to_parquet,
    staging_folder,
    write_parquet,
)

REPORT_FOLDER = "model_analysis_report"
UNLABELLED_FOLDER = "rows_without_target"

MIN_CLASS_ROWS = 2


def run_training(spark: SparkSession, settings_path: str) -> DataFrame:
    """Run ``train_and_report`` with settings loaded from a YAML or JSON file."""
    return train_and_report(spark, TrainingSettings.load(spark, settings_path))


def train_and_report(spark: SparkSession, settings: TrainingSettings) -> DataFrame:
    """Split, fit, evaluate, score and publish; return the one-row model summary.

    Writes the model to ``settings.model_path``. Under ``output_dir`` it writes the two audience
    exports, the six report tables and the training rows excluded for not having a 0/1 target.
    Inputs are validated before any output is written, and a rerun overwrites all outputs.
    """
    roles = settings.roles
    cohort_df, prediction_df = _read_inputs(spark, settings)
    with staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        if is_csv(spark, settings.train_file):
            # The training data is scanned several times, so materialize it to parse the CSV only once.
            cohort_df = materialize_to_parquet(cohort_df, f"{staging_dir}/cohort")
        labelled_df, unlabelled_df = _separate_labelled(cohort_df, roles)
        split = split_with_counts(labelled_df, settings.test_size, settings.seed, roles)
        require_both_classes(split.class_sizes)
        write_parquet(unlabelled_df, f"{settings.output_dir}/{UNLABELLED_FOLDER}")

        model = _fit(split, settings)
        scored_df, _ = run_concurrently(
            spark,
            [
                lambda: materialize_to_parquet(
                    _score_datasets(model, split.rows, prediction_df, roles),
                    f"{staging_dir}/scored",
                ),
                lambda: model.save(spark, settings.model_path),
            ],
        )
        return _publish(spark, scored_df, settings)


def require_both_classes(class_sizes: Mapping[int, int]) -> None:
    if any(class_sizes.get(label, 0) < MIN_CLASS_ROWS for label in (0, 1)):
        raise ValueError(
            f"each class needs at least {MIN_CLASS_ROWS} rows; the rows per class are {dict(class_sizes)}"
        )


def _fit(split: Split, settings: TrainingSettings) -> PropensityModel:
    """Fit a model on the training split, capped at ``max_training_rows`` by seeded stratified sampling."""
    roles = settings.roles
    train_count = split.train_sizes.total()
    if (
        settings.max_training_rows is not None
        and settings.max_training_rows < train_count
    ):
        excluded_fraction = 1 - Fraction(settings.max_training_rows, train_count)
        split = split_with_counts(
            filter_by_dataset(split.rows, TRAIN).drop(DATASET),
            excluded_fraction,
            settings.seed + 1,
            roles,
        )
    train_df = filter_by_dataset(split.rows, TRAIN).drop(DATASET)
    counts = (split.train_sizes.total(), split.train_sizes[1])
    return TrainingSet(
        train_df, FeatureSet.of(train_df.schema, roles), [roles.target], counts
    ).fit(settings.learner)


def _publish(
    spark: SparkSession, scored_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Write the audiences and the report, and return the model summary."""
    builders = get_report_builders(
        scored_df, settings.learner.name, settings.bands, settings.roles
    )
    metrics_df = checkpoint(round_doubles(builders[METRICS_TABLE]()))
    builders[METRICS_TABLE] = lambda: metrics_df
    builders[IMPORTANCE_TABLE] = lambda: split_importance(spark, settings.model_path)
    prediction_df = filter_by_dataset(scored_df, PREDICT)
    run_concurrently(
        spark,
        [
            lambda: export_audiences(
                prediction_df, settings.output_dir, settings.top_percent, settings.roles
            ),
            lambda: publish_report(
                spark,
                builders,
                f"{settings.output_dir}/{REPORT_FOLDER}",
                settings.report_format,
            ),
        ],
    )
    return metrics_df


def _read_inputs(
    spark: SparkSession, settings: TrainingSettings
) -> tuple[DataFrame, DataFrame]:
    roles = settings.roles
    cohort_df = read_cohort(
        spark, settings.train_file, roles=roles, multiline=settings.multiline
    )
    require_columns(cohort_df, [*roles.keys, roles.target], "the training cohort")
    features = FeatureSet.of(cohort_df.schema, roles)
    reserved_cols = sorted({DATASET, roles.score} & set(features.names))
    if reserved_cols:
        raise ValueError(
            f"the job adds these columns itself, so they cannot be features: {', '.join(reserved_cols)}"
        )

    prediction_df = read_cohort(
        spark, settings.predict_file, features, roles, settings.multiline
    )
    require_columns(
        prediction_df, [*roles.keys, *features.names], "the prediction cohort"
    )
    if is_csv(spark, settings.predict_file):
        # Force a full scan so that malformed values fail the job before training.
        prediction_df.write.format("noop").mode("append").save()
    return cohort_df, prediction_df


def _separate_labelled(
    cohort_df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a 0/1 target (cast to integer) and the remaining rows unchanged."""
    target = column(roles.target)
    target_str = F.lower(target.cast("string"))
    parsed_boolean = F.when(target_str == "true", 1.0).when(target_str == "false", 0.0)
    parsed_df = cohort_df.withColumn(
        "_target", F.coalesce(parsed_boolean, target.try_cast("double"))
    )
    has_valid_target = F.coalesce(is_binary("_target"), F.lit(False))
    labelled_df = (
        parsed_df.filter(has_valid_target)
        .withColumn(roles.target, F.col("_target").cast("int"))
        .drop("_target")
    )
    return labelled_df, parsed_df.filter(~has_valid_target).drop("_target")


def _score_datasets(
    model: PropensityModel,
    split_df: DataFrame,
    prediction_df: DataFrame,
    roles: ColumnRoles,
) -> DataFrame:
    """Score the train, test and prediction sets and union them into the table that all outputs read.

    Features are null outside the test set, because the reports only use test set features.
    """
    unlabelled_df = select_score_columns(
        model.score(prediction_df, roles.score), roles
    ).withColumn(DATASET, F.lit(PREDICT))
    test_features = {
        name: F.when(F.col(DATASET) == TEST, column(name))
        for name in model.features.names
    }
    # Cast to the prediction cohort's key types, since its keys are exported. Train and test keys only break ties.
    key_casts = {
        name: column(name).cast("string").try_cast(unlabelled_df.schema[name].dataType)
        for name in roles.keys
        if split_df.schema[name].dataType != unlabelled_df.schema[name].dataType
    }
    labelled_df = model.score(split_df, roles.score).withColumns(
        {**test_features, **key_casts}
    )
    return labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
