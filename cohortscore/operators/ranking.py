"""Ranks, deciles, bands and top-percent selection for a scored cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.scores import (
    DECISION_THRESHOLD,
    DEFAULT_BANDS,
    ScoreBands,
    audience_size,
    decile_of_rank,
    predicted_class,
    percent_to_fraction,
)
from cohortscore.functions.values import column, finite
from cohortscore.operators.distributions import SKETCH_ACCURACY, coalesce_for_sketching
from cohortscore.operators.ordering import GROUP_SIZE, with_rank
from cohortscore.operators.selection import filter_scored_rows
from cohortscore.schema import BUCKET, DECILE, DEFAULT_ROLES, RANK, ColumnRoles


def ranking_order(
    scored: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> list[Column]:
    """Return the sort order shared by ranks, exports and cutoffs: score descending, then ID, date and target."""
    tie_breakers = [
        name for name in (*roles.keys, roles.target) if name in scored.columns
    ]
    return [column(roles.score).desc(), *map(column, tie_breakers)]


def rank_scores(
    scored: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return the rows with a finite score, adding ``score_rank``, ``group_size`` and ``score_decile``.

    Each group is ranked independently. The sort shuffles every column, so drop unneeded columns first.
    """
    ranked = with_rank(
        filter_scored_rows(scored, roles), ranking_order(scored, roles), RANK, by
    )
    return ranked.withColumn(DECILE, decile_of_rank(F.col(RANK), F.col(GROUP_SIZE)))


def in_top_percent(percent: float) -> Column:
    """Return whether a ``rank_scores`` row is in its group's top ``percent``; ties past the cutoff are excluded."""
    return F.col(RANK) <= audience_size(F.col(GROUP_SIZE), percent)


def top_percent(
    scored: DataFrame, percent: float, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return exactly the top ``percent`` of the rows with a finite score, and at least one if any exist.

    A quantile sketch first estimates a safe lower bound for the cutoff score, so only slightly
    more than the selected rows are sorted.
    """
    rows = filter_scored_rows(scored, roles)
    score = column(roles.score)
    lower_quantile = max(
        0.0, 1 - float(percent_to_fraction(percent)) - 10 / SKETCH_ACCURACY
    )
    estimate = F.percentile_approx(score, lower_quantile, SKETCH_ACCURACY)
    row_count, lower_bound = (
        coalesce_for_sketching(rows).agg(F.count("*"), estimate).first()
    )
    if row_count == 0:
        return rows
    ranked = with_rank(
        rows.filter(score >= lower_bound), ranking_order(rows, roles), RANK
    )
    return ranked.filter(
        F.col(RANK) <= audience_size(F.lit(row_count).cast("long"), percent)
    ).drop(RANK, GROUP_SIZE)


def with_band_and_class(
    scored: DataFrame,
    bands: ScoreBands = DEFAULT_BANDS,
    threshold: float = DECISION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Add ``score_bucket`` and ``predicted_class``. Non-finite scores become null."""
    cleaned = scored.withColumn(roles.score, finite(roles.score))
    return cleaned.withColumns(
        {
            BUCKET: bands.label(roles.score),
            "predicted_class": predicted_class(roles.score, threshold),
        }
    )
