"""Weekly champion/challenger retraining: a new model is promoted only if it outperforms the serving model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortscore.model.learners import PRODUCTION_TREES, Learner
from cohortscore.model.propensity import PropensityModel, train_model
from cohortscore.model.validation import BacktestWeek, iter_trainable_weeks
from cohortscore.operators.cohorts import DEFAULT_HORIZON
from cohortscore.operators.metrics import AUC, roc_auc
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles
from cohortscore.session import run_concurrently
from cohortscore.sources.storage import ProgressTracker, read_text, write_text
from cohortscore.sources.tables import small_table

_HISTORY_COLUMN_TYPES = {
    "model_version": "int",
    "week_start": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "challenger_auc": "double",
    "champion_version": "int",
    "champion_auc": "double",
    "promoted": "boolean",
}


@dataclass(frozen=True)
class ModelStore:
    """A registry of numbered model versions, each with the log of its training run.

    A run is committed only once its model and log are written and it is marked as finished. An
    interrupted run is retried under the same version number, and its uncommitted model is never served.
    """

    spark: SparkSession
    path: str

    def version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version}"

    def runs(self) -> list[dict]:
        """Return the logs of the finished runs, oldest first."""
        versions = range(1, self._finished.latest(default=0) + 1)
        return [
            json.loads(read_text(self.spark, self._log_path(version)))
            for version in versions
        ]

    def serving_path(self) -> str:
        """Return the path of the model that scoring jobs should load."""
        if not (runs := self.runs()):
            raise ValueError(f"no model has been promoted in {self.path}")
        return self.version_path(runs[-1]["serving_version"])

    def history(self) -> DataFrame:
        """Return one row per finished run, with the challenger and champion AUCs and the promotion decision."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _HISTORY_COLUMN_TYPES.items()
        )
        df = small_table(
            self.spark,
            ([run[name] for name in _HISTORY_COLUMN_TYPES] for run in self.runs()),
            schema,
        )
        return df.withColumn("week_start", df["week_start"].cast("date"))

    def retrain(
        self,
        cohort: DataFrame,
        learner: Learner = PRODUCTION_TREES,
        horizon: int = DEFAULT_HORIZON,
        roles: ColumnRoles = DEFAULT_ROLES,
    ) -> None:
        """Retrain for each week after the last logged run, if its training and test sets each contain both classes."""
        runs = self.runs()
        for week in iter_trainable_weeks(cohort, horizon, roles):
            if len(week.test_classes) == 2 and (
                not runs or week.monday.isoformat() > runs[-1]["week_start"]
            ):
                version = len(runs) + 1
                champion = runs[-1]["serving_version"] if runs else None
                runs.append(self._challenge(week, version, champion, learner, roles))
                write_text(
                    self.spark, self._log_path(version), json.dumps(runs[-1], indent=1)
                )
                self._finished.reach(version)

    def _challenge(
        self,
        week: BacktestWeek,
        version: int,
        champion: int | None,
        learner: Learner,
        roles: ColumnRoles,
    ) -> dict:
        def compute_auc(model: PropensityModel) -> float:
            return roc_auc(model.score(week.test, roles.score), roles=roles).first()[
                AUC
            ]

        def fit_challenger() -> float:
            challenger = train_model(week.training, learner, roles=roles)
            challenger.save(self.spark, self.version_path(version))
            return compute_auc(challenger)

        def evaluate_champion() -> float | None:
            return (
                None
                if champion is None
                else compute_auc(
                    PropensityModel.load(self.spark, self.version_path(champion))
                )
            )

        challenger_auc, champion_auc = run_concurrently(
            self.spark, [fit_challenger, evaluate_champion]
        )
        promoted = champion is None or challenger_auc > champion_auc
        return {
            "model_version": version,
            "learner": {"name": learner.name, **asdict(learner)},
            "columns": asdict(roles),
            "trained_through": (week.known_before - timedelta(days=1)).isoformat(),
            "week_start": week.monday.isoformat(),
            "train_rows": week.training_classes.total(),
            "test_rows": week.test_classes.total(),
            "challenger_auc": challenger_auc,
            "champion_version": champion,
            "champion_auc": champion_auc,
            "promoted": promoted,
            "serving_version": version if promoted else champion,
        }

    @property
    def _finished(self) -> ProgressTracker:
        return ProgressTracker(self.spark, f"{self.path}/finished")

    def _log_path(self, version: int) -> str:
        return f"{self.path}/runs/{version}.json"
