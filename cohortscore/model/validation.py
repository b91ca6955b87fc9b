"""Out-of-sample model evaluation and model selection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.days import get_week_start
from cohortscore.functions.values import column
from cohortscore.model.learners import BoostedTrees, Learner
from cohortscore.model.propensity import (
    PropensityModel,
    TrainingSet,
    to_training_examples,
    fit_concurrently,
    train_model,
)
from cohortscore.operators.cohorts import DEFAULT_HORIZON
from cohortscore.operators.metrics import AUC, roc_auc
from cohortscore.operators.ranking import in_top_percent, rank_scores
from cohortscore.operators.selection import filter_by_dataset, labelled_rows
from cohortscore.operators.splitting import (
    DEFAULT_SEED,
    FOLD,
    count_classes,
    with_user_folds,
)
from cohortscore.schema import (
    DATASET,
    DEFAULT_ROLES,
    TEST,
    TRAIN,
    ColumnRoles,
    FeatureSet,
)
from cohortscore.session import run_concurrently
from cohortscore.sources.storage import checkpoint
from cohortscore.sources.tables import small_table

_CANDIDATE = "_candidate"


def train_on_split(
    split_df: DataFrame, learner: Learner, roles: ColumnRoles = DEFAULT_ROLES
) -> PropensityModel:
    """Fit a model, including its imputation values, on only the training set from ``stratified_split``."""
    return train_model(
        filter_by_dataset(split_df, TRAIN).drop(DATASET), learner, roles=roles
    )


@dataclass(frozen=True)
class LearnerComparison:
    """Models fitted on the same split and encoding, with their held-out scores and AUCs."""

    models: list[PropensityModel]
    aucs: list[float | None]
    train_rows: int
    test_rows: int
    held_out_scores: DataFrame
    roles: ColumnRoles

    @classmethod
    def run(
        cls,
        split_df: DataFrame,
        learners: Sequence[Learner],
        roles: ColumnRoles = DEFAULT_ROLES,
    ) -> LearnerComparison:
        features = FeatureSet.of(split_df.schema, roles, ignore=[DATASET])
        training_set = TrainingSet(
            filter_by_dataset(split_df, TRAIN), features, [roles.target]
        )
        fits = [partial(training_set.fit, learner) for learner in learners]
        models = fit_concurrently(split_df.sparkSession, fits, training_set.size)

        test_df = training_set.encoding.transform(filter_by_dataset(split_df, TEST))
        score_cols = [f"_score_{i}" for i in range(len(models))]
        for score_col, model in zip(score_cols, models):
            test_df = model.score_encoded(test_df, score_col)
        passthrough_cols = map(column, [*roles.keys_in(split_df), roles.target])
        scores_df = checkpoint(
            test_df.select(
                *passthrough_cols,
                F.posexplode(F.array(*score_cols)).alias(_CANDIDATE, roles.score),
            )
        )
        auc_by_candidate = dict(
            roc_auc(scores_df, [_CANDIDATE], roles).select(_CANDIDATE, AUC).collect()
        )
        aucs = [auc_by_candidate.get(i) for i in range(len(models))]
        return cls(
            models,
            aucs,
            training_set.size,
            scores_df.count() // len(models),
            scores_df,
            roles,
        )

    @property
    def winner(self) -> PropensityModel:
        """The model with the highest held-out AUC. Ties go to the first model."""
        return max(zip(self.models, self.aucs), key=lambda entry: entry[1] or 0.0)[0]

    def top_rates(self, percent: float) -> list[float | None]:
        """Return each model's repeat rate in the top ``percent`` of held-out rows by score."""
        top_df = rank_scores(self.held_out_scores, [_CANDIDATE], self.roles).filter(
            in_top_percent(percent)
        )
        rates = dict(
            top_df.groupBy(_CANDIDATE).agg(F.avg(column(self.roles.target))).collect()
        )
        return [rates.get(i) for i in range(len(self.models))]


def compute_boosting_loss_curve(
    split_df: DataFrame, learner: BoostedTrees, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute the class-balanced logistic loss on the training and test sets after each boosting iteration."""
    model = train_on_split(split_df, learner, roles)

    def compute_losses(dataset: str) -> list[float]:
        df = filter_by_dataset(split_df, dataset)
        examples_df = to_training_examples(
            model.encoding.transform(df), roles.target, count_classes(df, roles)
        )
        # MLlib reports the deviance, which is twice the logistic loss.
        return [
            deviance / 2
            for deviance in model.classifier.evaluateEachIteration(examples_df)
        ]

    train_losses, test_losses, test_count = run_concurrently(
        split_df.sparkSession,
        [
            partial(compute_losses, TRAIN),
            partial(compute_losses, TEST),
            filter_by_dataset(split_df, TEST).count,
        ],
    )
    best_iteration = test_losses.index(min(test_losses))
    return small_table(
        split_df.sparkSession,
        [
            (i + 1, test_count, train_losses[i], test_losses[i], i == best_iteration)
            for i in range(len(test_losses))
        ],
        "trees int, test_rows bigint, train_loss double, test_loss double, is_best boolean",
    )


def score_out_of_fold(
    cohort: DataFrame,
    learner: Learner,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Return labelled rows with their ``fold`` and out-of-fold score. Folds are grouped by user to prevent leakage."""
    folds_df = with_user_folds(labelled_rows(cohort, roles), folds, seed, roles)
    features = FeatureSet.of(folds_df.schema, roles, ignore=[FOLD])
    row_counts, positive_counts = Counter(), Counter()
    for fold, *counts in (
        folds_df.groupBy(FOLD)
        .agg(F.count("*"), F.count_if(column(roles.target) == 1))
        .collect()
    ):
        row_counts[fold], positive_counts[fold] = counts

    def score_fold(fold: int) -> DataFrame:
        counts = (
            row_counts.total() - row_counts[fold],
            positive_counts.total() - positive_counts[fold],
        )
        model = TrainingSet(
            folds_df.filter(F.col(FOLD) != fold).drop(FOLD),
            features,
            [roles.target],
            counts,
        ).fit(learner)
        return model.score(folds_df.filter(F.col(FOLD) == fold), roles.score)

    fold_ids = range(1, folds + 1)
    max_train_count = row_counts.total() - min(row_counts[fold] for fold in fold_ids)
    scored_dfs = fit_concurrently(
        cohort.sparkSession,
        [partial(score_fold, fold) for fold in fold_ids],
        max_train_count,
    )
    return reduce(DataFrame.unionByName, scored_dfs)


@dataclass(frozen=True)
class BacktestWeek:
    """One week's test set and its training set (rows with outcomes known by that Monday), with class counts."""

    monday: date
    known_before: date
    training: DataFrame
    training_classes: Counter[int]
    test: DataFrame
    test_classes: Counter[int]


def iter_trainable_weeks(
    cohort: DataFrame, horizon: int, roles: ColumnRoles
) -> Iterator[BacktestWeek]:
    """Yield, in date order, the weeks whose training rows (target window closed by Monday) contain both classes."""
    labelled_df = labelled_rows(cohort, roles)
    date_col = column(roles.cohort_date)
    # Safe to collect: at most two rows per calendar day.
    daily_class_counts = (
        labelled_df.groupBy(date_col, column(roles.target)).count().collect()
    )

    def count_classes_before(end: date) -> Counter[int]:
        return sum(
            (
                Counter({label: count})
                for cohort_date, label, count in daily_class_counts
                if cohort_date < end
            ),
            Counter(),
        )

    for monday in sorted(
        {get_week_start(cohort_date) for cohort_date, _, _ in daily_class_counts}
    ):
        train_cutoff = monday - timedelta(days=horizon)
        next_monday = monday + timedelta(days=7)
        if len(train_counts := count_classes_before(train_cutoff)) == 2:
            test_df = labelled_df.filter(
                (date_col >= monday) & (date_col < next_monday)
            )
            test_counts = count_classes_before(next_monday) - count_classes_before(
                monday
            )
            yield BacktestWeek(
                monday,
                train_cutoff,
                labelled_df.filter(date_col < train_cutoff),
                train_counts,
                test_df,
                test_counts,
            )


def run_weekly_backtest(
    cohort: DataFrame,
    learner: Learner,
    horizon: int = DEFAULT_HORIZON,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Score each week's labelled rows with a model retrained as of that week's Monday.

    Training uses only rows whose target window had closed by then, and weeks are skipped until
    those rows contain both classes. Adds ``week_start``, ``train_rows`` and the score column.
    """

    def add_backtest_columns(
        scored_df: DataFrame, monday: date | None, train_count: int
    ) -> DataFrame:
        backtest_cols = {
            "week_start": F.lit(monday).cast("date"),
            "train_rows": F.lit(train_count).cast("long"),
        }
        return scored_df.withColumns(backtest_cols)

    def score_week(week: BacktestWeek) -> DataFrame:
        model = train_model(week.training, learner, roles=roles)
        return add_backtest_columns(
            model.score(week.test, roles.score),
            week.monday,
            week.training_classes.total(),
        )

    weeks = list(iter_trainable_weeks(cohort, horizon, roles))
    max_train_count = max((week.training_classes.total() for week in weeks), default=0)
    scored_dfs = fit_concurrently(
        cohort.sparkSession,
        [partial(score_week, week) for week in weeks],
        max_train_count,
    )
    empty_df = add_backtest_columns(
        cohort.limit(0).withColumn(roles.score, F.lit(None).cast("double")), None, 0
    )
    return reduce(DataFrame.unionByName, scored_dfs, empty_df)
