"""Null handling, rate and rounding helpers shared by all reports."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for missing categories and grouped rare categories.
UNKNOWN = "unknown"
OTHER = "Other"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces in column names are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    return F.col(quoted(name)) if isinstance(name, str) else name


def group_key(group_cols: Iterable[str]) -> Column:
    """Combine zero or more grouping columns into a struct that can be used as a null-safe join key."""
    return F.struct(
        F.lit(True).alias("_any"), *(column(name).alias(name) for name in group_cols)
    )


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal. Unlike ``lit``, this sends all elements to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(name: str) -> Column:
    """Check for finite values with a Parquet pushdown filter. Spark orders NaN above infinity, so NaN is excluded."""
    value = column(name)
    return (value > -math.inf) & (value < math.inf)


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    cast_sql = f"double({quoted(name)})"
    return F.expr(f"if(abs({cast_sql}) < double('inf'), {cast_sql}, null)")


def category(name: str) -> Column:
    return column(name).cast("string")


def category_or_unknown(name: str) -> Column:
    return F.coalesce(category(name), F.lit(UNKNOWN))


def is_binary(name: str) -> Column:
    """Check whether a target value is exactly 0 or 1."""
    return column(name).isin(0, 1)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: str | Column) -> Column:
    return F.coalesce(column(value), F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return zero_if_null(F.try_divide(numerator, denominator))


def round_for_report(value: str | Column) -> Column:
    """Round to four decimal places using half-even rounding."""
    return F.rint(column(value) * 10000) / 10000


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative numbers using integer division, which is exact at any row count."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    return floor_div(numerator + denominator - 1, denominator)
