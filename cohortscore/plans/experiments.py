"""Plan a daily campaign as an experiment, with a randomised control group and no overlapping trials.

Each day's selection depends on earlier selections, so days are processed in order. The only state a
day passes on is its cutoff, the last rank selected. Scores are ranked once, each row carries its
user's earlier ranks, and replaying those against the cutoffs determines whether the user is in cooldown.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscore.functions.days import expand_days
from cohortscore.functions.frames import preceding_rows_frame
from cohortscore.functions.scores import audience_size
from cohortscore.functions.values import constant_array, floor_div
from cohortscore.operators.cohorts import DEFAULT_HORIZON
from cohortscore.operators.ordering import GROUP_SIZE, with_rank
from cohortscore.operators.ranking import rank_scores
from cohortscore.operators.score_feed import current_scores
from cohortscore.operators.splitting import DEFAULT_SEED
from cohortscore.operators.uplift import IS_CONTROL
from cohortscore.plans.publishing import DAY_FOLDER
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.schema import COHORT_DATE, COHORT_KEY, MODEL_NAME, RANK, SCORE, USER_ID
from cohortscore.sources.cohort_files import write_partitioned_csv
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.storage import (
    ProgressTracker,
    checkpoint,
    get_shared_dir,
    staging_folder,
)

AUDIENCE_RANK = "audience_rank"

_ASSIGNMENTS = f"{COHORT_DATE} date, {USER_ID} bigint, {SCORE} double, {AUDIENCE_RANK} bigint, {IS_CONTROL} boolean"
_PLACING = f"{COHORT_DATE} date, {RANK} bigint"
_HISTORIES = f"{_PLACING}, _earlier array<struct<{_PLACING}>>, _last_chosen date"
_RANK_BLOCKS = 4096


@dataclass(frozen=True)
class Experiment:
    """Select each day's ``top_percent`` by one model's scores, skipping users selected in the last ``horizon`` days."""

    spark: SparkSession
    folder: str
    model_name: str
    top_percent: float = DEFAULT_TOP_PERCENT
    horizon: int = DEFAULT_HORIZON
    control_share: float = 0.2
    seed: int = DEFAULT_SEED

    @property
    def assignments(self) -> PartitionedTable:
        """The table of users selected on each day, including the control group."""
        return PartitionedTable(
            self.spark, f"{self.folder}/assignments", _ASSIGNMENTS, COHORT_DATE
        )

    def plan(self, feed: DataFrame) -> None:
        """Plan the feed's days after the last planned one, and write each day's list under ``send_lists``."""
        progress = ProgressTracker(self.spark, f"{self.folder}/planned_through")
        candidates = self._candidates(feed, progress.latest(default=0))
        daily_quotas = sorted(
            candidates.select(COHORT_DATE, GROUP_SIZE, "_places").distinct().collect()
        )
        if not daily_quotas:
            return
        cutoffs = self._cutoffs(candidates, daily_quotas)
        within_cutoff = F.col(RANK) <= _cutoff_for_day(F.col(COHORT_DATE), cutoffs)
        selected_df = checkpoint(
            self._with_groups(
                candidates.filter(within_cutoff & ~self._is_resting(cutoffs))
            )
        )

        self.assignments.replace(selected_df)
        treatment_df = (
            selected_df.filter(~F.col(IS_CONTROL))
            .drop(IS_CONTROL)
            .withColumn(DAY_FOLDER, F.col(COHORT_DATE))
        )
        write_partitioned_csv(
            treatment_df.orderBy(DAY_FOLDER, AUDIENCE_RANK),
            f"{self.folder}/send_lists",
            [DAY_FOLDER],
        )
        progress.reach(max(cutoffs).toordinal())

    def _candidates(self, feed: DataFrame, planned_through: int) -> DataFrame:
        """Return ranked scores for unplanned days, with each user's earlier ranks and last stored assignment date."""
        scores = feed.filter(F.col(MODEL_NAME) == self.model_name)
        recent_days = set()
        if planned_through:
            recent_days = expand_days(
                [date.fromordinal(planned_through)], before=self.horizon
            )
            scores = scores.filter(F.col(COHORT_DATE) > max(recent_days))
        last_assignments = (
            self.assignments.read(recent_days)
            .groupBy(USER_ID)
            .agg(F.max(COHORT_DATE).alias("_last_chosen"))
        )
        history_window = preceding_rows_frame(
            Window.partitionBy(USER_ID).orderBy(COHORT_DATE)
        )
        rank_history = F.collect_list(F.struct(COHORT_DATE, RANK)).over(history_window)
        ranked_df = rank_scores(current_scores(scores), [COHORT_DATE]).join(
            last_assignments, USER_ID, "left"
        )
        quota = audience_size(F.col(GROUP_SIZE), self.top_percent)
        return checkpoint(
            ranked_df.withColumns({"_earlier": rank_history, "_places": quota})
        )

    def _is_resting(self, cutoffs: dict[date, int]) -> Column:
        """Check whether a row's user is in cooldown by replaying their rank history against the daily cutoffs."""

        def is_in_cooldown(day: Column, last_selected: Column) -> Column:
            return F.coalesce(
                F.datediff(day, last_selected) <= self.horizon, F.lit(False)
            )

        def update_last_selected(last_selected: Column, entry: Column) -> Column:
            day = entry[COHORT_DATE]
            is_selected = (
                entry[RANK] <= _cutoff_for_day(day, cutoffs)
            ) & ~is_in_cooldown(day, last_selected)
            return F.when(is_selected, day).otherwise(last_selected)

        return is_in_cooldown(
            F.col(COHORT_DATE),
            F.aggregate("_earlier", F.col("_last_chosen"), update_last_selected),
        )

    def _cutoffs(
        self, candidates: DataFrame, daily_quotas: list[tuple[date, int, int]]
    ) -> dict[date, int]:
        repeat_candidates = candidates.filter(
            (F.size("_earlier") > 0) | F.isnotnull("_last_chosen")
        )
        cutoffs: dict[date, int] = {}
        with staging_folder(self.spark, get_shared_dir(self.spark)) as staging_dir:
            history_table = PartitionedTable(
                self.spark, staging_dir, _HISTORIES, COHORT_DATE
            )
            history_table.replace(repeat_candidates)
            for day, size, quota in daily_quotas:
                cutoffs[day] = _find_nth_eligible_rank(
                    history_table.read([day]).filter(self._is_resting(cutoffs)),
                    quota,
                    size,
                )
        return cutoffs

    def _with_groups(self, selected_df: DataFrame) -> DataFrame:
        control_fraction = Fraction(self.control_share).limit_denominator(10_000)
        ranked_df = with_rank(
            selected_df.select(*COHORT_KEY, SCORE, RANK),
            [F.col(RANK)],
            AUDIENCE_RANK,
            [COHORT_DATE],
        )
        hash_order = [F.xxhash64(F.lit(self.seed), *COHORT_KEY), F.col(USER_ID)]
        randomised_df = with_rank(
            ranked_df.drop(GROUP_SIZE), hash_order, "_draw", [COHORT_DATE]
        )
        is_control = F.col("_draw") <= floor_div(
            F.col(GROUP_SIZE) * control_fraction.numerator, control_fraction.denominator
        )
        return randomised_df.select(
            COHORT_DATE, USER_ID, SCORE, AUDIENCE_RANK, is_control.alias(IS_CONTROL)
        )


def _cutoff_for_day(day: Column, cutoffs: dict[date, int]) -> Column:
    first_day = min(cutoffs, default=date(1970, 1, 1))
    cutoffs_by_offset = map(
        cutoffs.get,
        sorted(
            expand_days(
                [first_day], after=(max(cutoffs, default=first_day) - first_day).days
            )
        ),
    )
    return F.get(
        constant_array(cutoffs_by_offset, "bigint"), F.datediff(day, F.lit(first_day))
    )


def _find_nth_eligible_rank(ineligible_df: DataFrame, n: int, size: int) -> int:
    """Return the ``n``-th rank from 1 to ``size`` not in ``ineligible_df``, or at least ``size`` if there is none.

    Each pass counts ineligible ranks in a fixed number of blocks and narrows the search to one block.
    """
    offset, span = 0, size
    while span > 1:
        block_size = -(-span // _RANK_BLOCKS)
        in_range_df = ineligible_df.filter(
            F.col(RANK).between(offset + 1, offset + span)
        )
        ineligible_counts = dict(
            in_range_df.groupBy(floor_div(F.col(RANK) - offset - 1, block_size))
            .count()
            .collect()
        )
        for block in range(-(-span // block_size)):
            eligible_count = block_size - ineligible_counts.get(block, 0)
            if eligible_count >= n:
                break
            offset = offset + block_size
            n = n - eligible_count
        span = block_size
    return offset + 1
