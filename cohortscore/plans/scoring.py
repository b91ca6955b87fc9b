"""Batch scoring jobs that apply a saved model without any fitting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from cohortscore.functions.values import column
from cohortscore.model.propensity import PropensityModel
from cohortscore.operators.ranking import rank_scores
from cohortscore.operators.selection import select_score_columns
from cohortscore.plans.publishing import DAY_FOLDER, select_audience_columns
from cohortscore.schema import DECILE, DEFAULT_ROLES, RANK, ColumnRoles, require_columns
from cohortscore.sources.cohort_files import (
    CATALOG_PREFIX,
    read_cohort,
    write_csv,
    write_partitioned_csv,
)
from cohortscore.sources.storage import qualify_path, checkpoint, exists, write_text

DAYS_PER_PASS = 31
SUCCESS_MARKER = "_SUCCESS"


def score_cohort(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    roles: ColumnRoles = DEFAULT_ROLES,
    multiline: bool = False,
) -> None:
    """Score a cohort, add deciles and write it as CSV by descending score, overwriting existing output.

    The id and date columns are optional. Deciles are relative to this cohort, not to the training data.
    """
    if qualify_path(spark, output_path) == qualify_path(
        spark, input_path.removeprefix(CATALOG_PREFIX)
    ):
        raise ValueError(
            f"will not replace the cohort at {input_path} by its own scores"
        )
    model = PropensityModel.load(spark, model_path)
    cohort = read_cohort(spark, input_path, model.features, roles, multiline)
    # A sort reads its input twice; checkpoint just the score columns to avoid running the model twice.
    scored = checkpoint(select_score_columns(model.score(cohort, roles.score), roles))
    write_csv(
        select_audience_columns(rank_scores(scored, roles=roles), roles), output_path
    )


def score_pending_days(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_dir: str,
    max_days: int | None = None,
    roles: ColumnRoles = DEFAULT_ROLES,
    multiline: bool = False,
) -> list[date]:
    """Score and rank each cohort day that has no completed ``day=<date>`` partition; return those days.

    Days are processed oldest first, and any beyond ``max_days`` are deferred to a later run. Each input
    scan covers up to a month of days. A partition is complete only once it has a success marker, so an
    interrupted job can safely be rerun.
    """
    model = PropensityModel.load(spark, model_path)
    cohort = read_cohort(spark, input_path, model.features, roles, multiline)
    require_columns(cohort, [roles.cohort_date], "a cohort that is scored by day")
    day_col = column(roles.cohort_date).cast("date")

    def get_marker_path(day: date) -> str:
        return f"{output_dir}/{DAY_FOLDER}={day}/{SUCCESS_MARKER}"

    days = {day for (day,) in cohort.select(day_col).distinct().collect()}
    if None in days:
        raise ValueError(f"every row needs a {roles.cohort_date} to be scored by day")
    pending_days = [
        day for day in sorted(days) if not exists(spark, get_marker_path(day))
    ][:max_days]

    for start in range(0, len(pending_days), DAYS_PER_PASS):
        batch = pending_days[start : start + DAYS_PER_PASS]
        scored = checkpoint(
            select_score_columns(
                model.score(cohort.filter(day_col.isin(batch)), roles.score), roles
            )
        )
        ranked = rank_scores(
            scored.withColumn(DAY_FOLDER, day_col), [DAY_FOLDER], roles
        )
        output_df = ranked.sortWithinPartitions(DAY_FOLDER, RANK).select(
            *map(column, scored.columns), DECILE, DAY_FOLDER
        )
        write_partitioned_csv(output_df, output_dir, [DAY_FOLDER])
        for day in batch:
            write_text(spark, get_marker_path(day))
    return pending_days
