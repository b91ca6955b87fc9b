"""Column expressions for score bands, predicted classes, deciles and audience sizes."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscore.functions.values import ceil_div, column, floor_div

DECISION_THRESHOLD = 0.5
DECILES = 10


@dataclass(frozen=True)
class ScoreBands:
    """Contiguous, right-closed probability bands. The lowest band also includes its lower edge."""

    # Default band edges, and the tolerance for assigning scores above the last edge to the top band.
    edges: tuple[float, ...] = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
    overshoot: float = 0.00001

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"band edges must be two or more rising numbers, not {self.edges}"
            )
        if len(set(self.labels)) < len(self.labels):
            raise ValueError(
                f"band edges must differ within two decimal places, not {self.edges}"
            )

    @property
    def labels(self) -> list[str]:
        return [f"{low:.2f}-{high:.2f}" for low, high in pairwise(self.edges)]

    def label(self, score: str | Column) -> Column:
        """Return the score's band label, or null if the score is missing or out of range."""
        score = column(score)
        upper_edges = [*self.edges[1:-1], self.edges[-1] + self.overshoot]
        label = F.when(score < self.edges[0], F.lit(None))
        for edge, name in zip(upper_edges, self.labels):
            label = label.when(score <= edge, name)
        return label


DEFAULT_BANDS = ScoreBands()


def is_probability(score_col: str) -> Column:
    return column(score_col).between(0.0, 1.0)


def predicted_class(
    score: str | Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 for scores at or above ``threshold`` and 0 for scores below it."""
    return (column(score) >= threshold).cast("int")


def decile_of_rank(rank: Column, size: Column) -> Column:
    """Return the decile of ``rank`` among ``size`` rows, where 1 is the top decile.

    The range 1..size is split into ten equal-width, right-closed bins. Unlike ``ntile``, this
    spreads the larger deciles evenly: 15 rows give the sizes 2, 1, 2, 1, 2, 1, 1, 2, 1, 2.
    """
    span = F.greatest(size - 1, F.lit(1))
    return F.greatest(ceil_div((rank - 1) * DECILES, span), F.lit(1)).cast("int")


def percent_to_fraction(percent: float) -> Fraction:
    """Convert a percentage to an exact fraction, so that 29% of 100 rows is 29 rows and not 28."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"the percentage must be above 0 and at most 100, not {percent}"
        )
    return Fraction(percent).limit_denominator(10_000) / 100


def audience_size(size: Column, percent: float) -> Column:
    """Return the row count for the top ``percent`` of ``size`` rows, rounded down with a minimum of one."""
    fraction = percent_to_fraction(percent)
    return F.greatest(
        floor_div(size * fraction.numerator, fraction.denominator), F.lit(1)
    )
