"""Publish a scored table as campaign files and an analysis report."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.scores import DEFAULT_BANDS, ScoreBands
from cohortscore.functions.values import column
from cohortscore.operators import reports
from cohortscore.operators.campaigns import WAVE, WAVE_PERCENTS, assign_campaign_waves
from cohortscore.operators.profiles import feature_bucket_report
from cohortscore.operators.ranking import in_top_percent, rank_scores
from cohortscore.operators.selection import filter_by_dataset, select_score_columns
from cohortscore.operators.summaries import round_doubles
from cohortscore.schema import (
    DECILE,
    DEFAULT_ROLES,
    PREDICT,
    RANK,
    TEST,
    ColumnRoles,
    FeatureSet,
)
from cohortscore.session import run_concurrently
from cohortscore.sources.cohort_files import write_csv, write_partitioned_csv
from cohortscore.sources.storage import (
    exists,
    list_dir,
    read_text,
    write_parquet,
    write_text,
)
from cohortscore.sources.tables import small_table

FULL_EXPORT = "all_predicted_users"
METRICS_TABLE = "Model_Metrics"
IMPORTANCE_TABLE = "Feature_Importance"
DAY_FOLDER = "day"
_LIST_MANIFEST = "_lists"

AUDIENCE_SCHEMA = "user_id bigint, cohort_recharge_date date, propensity_score double, score_decile int"

REPORT_WRITERS = {"parquet": write_parquet, "csv": write_csv}

TableBuilders = dict[str, Callable[[], DataFrame]]


def top_export_name(percent: float) -> str:
    return f"top_{percent:g}pct_users"


def select_audience_columns(
    ranked: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Select the audience file columns: id and date if present, score and decile."""
    return ranked.select(*map(column, [*roles.keys_in(ranked), roles.score]), DECILE)


def export_audiences(
    scored: DataFrame,
    output_dir: str,
    top_percent: float,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> dict[str, str]:
    """Write the full ranking and its top percentage as CSV, by descending score; return their paths by name.

    Both come from one sort, so the top export is a prefix of the full one.
    """
    ranked = rank_scores(select_score_columns(scored, roles), roles=roles)
    exports = {
        FULL_EXPORT: ranked,
        top_export_name(top_percent): ranked.filter(in_top_percent(top_percent)),
    }
    lists = {name: select_audience_columns(df, roles) for name, df in exports.items()}
    return publish_lists(lists, output_dir, like=lists[FULL_EXPORT])


def publish_lists(
    lists: Mapping[str, DataFrame],
    output_dir: str,
    like: DataFrame,
    by: Sequence[str] = (),
) -> dict[str, str]:
    """Write named contact lists as CSV, overwriting those of the previous run; return their paths by name.

    A manifest tracks which lists were written. Any previous list missing from this run is overwritten with
    an empty one with the schema of ``like``, so that no user is contacted based on stale scores.
    """
    spark = like.sparkSession
    manifest_path = f"{output_dir}/{_LIST_MANIFEST}"
    previous_names = (
        read_text(spark, manifest_path).splitlines()
        if exists(spark, manifest_path)
        else []
    )
    outputs = {
        name: like.limit(0)
        for name in previous_names
        if name in list_dir(spark, output_dir)
    } | dict(lists)
    write_text(spark, manifest_path, "\n".join(outputs))
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{output_dir}/{name}", by)
            for name, df in outputs.items()
        ],
    )
    write_text(spark, manifest_path, "\n".join(lists))
    return {name: f"{output_dir}/{name}" for name in lists}


def export_campaign_waves(
    scored: DataFrame,
    output_dir: str,
    wave_percents: Sequence[float] = WAVE_PERCENTS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write each day's waves as CSV under ``day=<date>/wave=<n>``, and return the exported rows.

    Partitions for days not in ``scored`` are left unchanged.
    """
    spark = scored.sparkSession
    waves = assign_campaign_waves(scored, wave_percents, roles)
    output_df = waves.withColumn(DAY_FOLDER, column(roles.cohort_date))
    write_partitioned_csv(
        output_df.sortWithinPartitions(DAY_FOLDER, WAVE, RANK),
        output_dir,
        [DAY_FOLDER, WAVE],
    )

    # Clear stale partitions: a day with fewer rows may no longer have a wave that a previous export wrote.
    for day, wave_numbers in (
        output_df.groupBy(DAY_FOLDER).agg(F.collect_set(WAVE)).collect()
    ):
        day_dir = f"{output_dir}/{DAY_FOLDER}={day}"
        current_partitions = {f"{WAVE}={wave}" for wave in wave_numbers}
        for name in list_dir(spark, day_dir):
            if name.startswith(f"{WAVE}=") and name not in current_partitions:
                write_csv(waves.drop(WAVE).limit(0), f"{day_dir}/{name}")
    return waves


def get_report_builders(
    scored: DataFrame,
    model_name: str,
    bands: ScoreBands = DEFAULT_BANDS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> TableBuilders:
    """Return builders for the report tables that need no model, given any scored table with a dataset column."""
    test = filter_by_dataset(scored, TEST)
    prediction = filter_by_dataset(scored, PREDICT)
    features = FeatureSet.of_scored(scored.schema, roles)
    return {
        METRICS_TABLE: lambda: reports.model_metrics(scored, model_name, roles=roles),
        "Percentile_Distribution": lambda: reports.percentile_distribution(
            scored, roles
        ),
        "Test_Score_Buckets": lambda: reports.bucket_response(test, bands, roles),
        "Predict_Score_Buckets": lambda: reports.bucket_summary(
            prediction, bands, roles
        ),
        "Feature_Level_Buckets": lambda: feature_bucket_report(
            test, features, bands, roles=roles
        ),
    }


def publish_report(
    spark: SparkSession,
    builders: TableBuilders,
    report_dir: str,
    file_format: str = "parquet",
) -> None:
    """Build the tables concurrently and write each, rounded, to its own directory, overwriting the previous report."""

    def publish_table(name: str, build: Callable[[], DataFrame]) -> None:
        REPORT_WRITERS[file_format](round_doubles(build()), f"{report_dir}/{name}")

    if IMPORTANCE_TABLE not in builders and exists(
        spark, f"{report_dir}/{IMPORTANCE_TABLE}"
    ):
        # Clear a previous model's feature importances so they are not mistaken for part of this report.
        build_empty_table = partial(
            small_table,
            spark,
            [],
            "feature string, importance bigint, importance_pct double",
        )
        builders = {**builders, IMPORTANCE_TABLE: build_empty_table}
    run_concurrently(
        spark, [partial(publish_table, name, build) for name, build in builders.items()]
    )
