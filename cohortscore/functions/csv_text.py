"""Column expressions for strict CSV parsing.

Spark's casts are permissive: they trim whitespace and accept ``1d`` as a double and ``2025-1`` as a
date. Malformed cohort data should fail visibly, so each value is validated before it is cast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

# Missing-value tokens in cohort files, plus those written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")
EXPORTED_MISSING_TOKENS = (*MISSING_TOKENS, "#N/A", "#NA", "<NA>", "n/a", "nan", "None")

# Common string representations of non-finite numbers.
NON_FINITE_TOKENS = ("inf", "-inf", "Inf", "-Inf", "Infinity", "-Infinity")

# Possessive quantifiers keep matching linear and avoid recursion on very long lines.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER = r"\A[+-]?[0-9]++(?:\.0)?\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_byte_order_mark(line: Column) -> Column:
    return F.when(
        line.startswith("\N{BYTE ORDER MARK}"), F.substr(line, F.lit(2))
    ).otherwise(line)


def strip_carriage_returns(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(
    text: Column, missing_tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~F.array_contains(F.expr(f"array{missing_tokens}"), text), text)


@dataclass(frozen=True)
class Dialect:
    """Parsing rules for the values in a CSV file.

    A ``lenient`` dialect parses booleans case-insensitively, trims spaces around numbers, and
    treats a quote inside an unquoted field as a literal character.
    """

    missing: tuple[str, ...]
    lenient: bool

    def raw_fields(self, line: Column) -> Column:
        """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
        pattern = (
            rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
            if self.lenient
            else rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
        )
        fields = F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({pattern}),"), 1
        )
        return F.when(~line.contains('"'), F.split(line, ",")).when(
            line.rlike(rf"\A{pattern}(?:,{pattern})*+\z"), fields
        )

    def fields(self, line: Column) -> Column:
        """Split a record into unquoted fields. Return null if the quoting is malformed."""
        return F.when(
            line.contains('"'), F.transform(self.raw_fields(line), unquote)
        ).otherwise(F.split(line, ","))

    def reads_as_numeric(self, text: Column) -> Column:
        """Return an aggregate that checks whether the non-null values are all decimal numbers or all booleans."""
        text = self._bare(text)
        is_boolean = F.when(text.isNotNull(), self._truth_digit(text).isNotNull())
        return F.coalesce(
            F.every(text.rlike(DECIMAL_PATTERN)) | F.every(is_boolean), F.lit(True)
        )

    def value(self, text: Column, data_type: DataType) -> Column:
        """Cast ``text`` to ``data_type``, returning null on malformed input or overflow."""
        value = self.castable(text, data_type).try_cast(data_type)
        return (
            F.when(F.abs(value) < math.inf, value)
            if isinstance(data_type, FractionalType)
            else value
        )

    def castable(
        self, text: Column, data_type: DataType, checked: bool = True
    ) -> Column:
        """Normalise ``text`` for casting to ``data_type``. If ``checked``, malformed values become null.

        For numeric types, True and False map to 1 and 0. Integers may end in ``.0``; dates must be yyyy-MM-dd.
        """

        def validate_format(pattern: str, value: Column) -> Column:
            return F.when(text.rlike(pattern), value) if checked else value

        if isinstance(data_type, (StringType, BooleanType)):
            return text
        if isinstance(data_type, DateType):
            return validate_format(ISO_DATE_PATTERN, text)
        text = self._bare(text)
        if isinstance(data_type, FractionalType):
            return self._truth_digit(text).otherwise(
                validate_format(DECIMAL_PATTERN, text)
            )
        if isinstance(data_type, IntegralType):
            digits = F.when(
                text.endswith(".0"), F.left(text, F.length(text) - 2)
            ).otherwise(text)
            return self._truth_digit(text).otherwise(validate_format(INTEGER, digits))
        raise ValueError(
            f"cohort files hold numbers, booleans, dates and text, not {data_type.simpleString()}"
        )

    def _bare(self, text: Column) -> Column:
        return F.trim(text) if self.lenient else text

    def _truth_digit(self, text: Column) -> Column:
        if self.lenient:
            return F.when(F.lower(text) == "true", "1").when(
                F.lower(text) == "false", "0"
            )
        return F.when(text == "True", "1").when(text == "False", "0")


STRICT_DIALECT = Dialect(MISSING_TOKENS, lenient=False)
EXPORTED_DIALECT = Dialect(EXPORTED_MISSING_TOKENS, lenient=True)
