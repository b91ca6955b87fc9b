"""Jobs that start from the raw logs instead of a prepared cohort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.model.learners import PRODUCTION_TREES, Learner
from cohortscore.model.propensity import TrainingSet, fit_concurrently, train_model
from cohortscore.operators.cohorts import (
    DEFAULT_HORIZON,
    HORIZONS,
    label_column_name,
    require_closed_window,
    require_horizon,
)
from cohortscore.operators.log_features import build_cohort, build_day_cohort
from cohortscore.operators.selection import select_score_columns
from cohortscore.plans.publishing import export_audiences
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.schema import COHORT_DATE, COHORT_KEY, STANDARD_FEATURES
from cohortscore.session import run_concurrently
from cohortscore.sources.cohort_files import write_csv
from cohortscore.sources.storage import checkpoint
from cohortscore.sources.tables import RawLogs


def build_training_cohort(
    logs: RawLogs, day: date, observed_through: date, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build one day's labelled cohort. Raise if its target window ends after the last complete day of the logs."""
    require_horizon(horizon)
    require_closed_window(logs.recharges, day, horizon, observed_through)
    return build_day_cohort(logs, day, horizon)


def write_training_file(
    logs: RawLogs,
    day: date,
    observed_through: date,
    path: str,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Write one day's labelled cohort as CSV, overwriting existing output, and return its rows."""
    return _write_cohort(
        build_training_cohort(logs, day, observed_through, horizon), path
    )


def write_prediction_file(logs: RawLogs, day: date, path: str) -> DataFrame:
    """Write one day's unlabelled cohort as CSV, overwriting existing output, and return its rows."""
    return _write_cohort(build_day_cohort(logs, day), path)


def _write_cohort(cohort: DataFrame, path: str) -> DataFrame:
    checkpointed = checkpoint(cohort)
    write_csv(checkpointed, path)
    return checkpointed


def build_audience(
    logs: RawLogs,
    training_day: date,
    scoring_day: date,
    output_dir: str,
    horizon: int = DEFAULT_HORIZON,
    top_percent: float = DEFAULT_TOP_PERCENT,
    learner: Learner = PRODUCTION_TREES,
    observed_through: date | None = None,
) -> dict[str, str]:
    """Train on one day's cohort, then rank and export a later day's cohort; return the export paths by name.

    The model is also saved under ``output_dir``. No data after the scoring day is used. The logs
    are assumed to be complete through that day, unless ``observed_through`` is earlier.
    """
    spark = logs.recharges.sparkSession
    if training_day + timedelta(days=horizon) > scoring_day:
        raise ValueError(
            f"the {horizon}-day outcomes of {training_day} are not yet known on {scoring_day}"
        )
    labelled = build_training_cohort(
        logs, training_day, min(observed_through or scoring_day, scoring_day), horizon
    )
    model, cohort = run_concurrently(
        spark,
        [
            lambda: train_model(checkpoint(labelled), learner),
            lambda: checkpoint(build_day_cohort(logs, scoring_day)),
        ],
    )
    paths, _ = run_concurrently(
        spark,
        [
            lambda: export_audiences(
                checkpoint(select_score_columns(model.score(cohort))),
                output_dir,
                top_percent,
            ),
            lambda: model.save(spark, f"{output_dir}/propensity_model"),
        ],
    )
    return paths


def score_horizons(
    logs: RawLogs,
    train_through: date,
    horizons: Sequence[int] = HORIZONS,
    learner: Learner = PRODUCTION_TREES,
) -> DataFrame:
    """Predict the probability of a repeat payment within each horizon, as ``score_<H>d``, for the latest cohorts.

    Trains one model per horizon on the cohorts up to ``train_through``, then scores the cohorts dated
    after the last training target window. Classes are not reweighted, so the scores are rates that
    are comparable across horizons. Each row's scores are sorted ascending to enforce monotonicity,
    since a longer window cannot make a repeat less likely.
    """
    targets = {label_column_name(horizon): horizon for horizon in sorted(horizons)}
    score_cols = [f"score_{horizon}d" for horizon in targets.values()]
    in_training_period = F.col(COHORT_DATE) <= train_through
    in_scoring_period = F.col(COHORT_DATE) > train_through + timedelta(
        days=max(horizons)
    )
    cohorts = checkpoint(
        build_cohort(logs, targets=targets).filter(
            in_training_period | in_scoring_period
        )
    )

    training = TrainingSet(
        cohorts.filter(in_training_period), STANDARD_FEATURES, list(targets)
    )
    fit_tasks = [
        partial(training.fit, learner, target, balanced=False) for target in targets
    ]
    models = fit_concurrently(cohorts.sparkSession, fit_tasks, training.size)

    scored = training.encoding.transform(cohorts.filter(in_scoring_period))
    for name, model in zip(score_cols, models):
        scored = model.score_encoded(scored, name)
    sorted_scores = scored.select(
        *COHORT_KEY, F.sort_array(F.array(*score_cols)).alias("_scores")
    )
    return sorted_scores.select(
        *COHORT_KEY,
        *(F.col("_scores")[i].alias(name) for i, name in enumerate(score_cols)),
    )
