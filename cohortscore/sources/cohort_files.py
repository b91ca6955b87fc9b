"""Read and write cohorts and audiences as CSV with headers, and read cohorts from Parquet or catalog tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from cohortscore.functions.csv_text import (
    EXPORTED_DIALECT,
    NON_FINITE_TOKENS,
    null_if_missing,
    unquote,
)
from cohortscore.functions.values import column, finite
from cohortscore.operators.ordering import GROUP_SIZE, with_presorted_row_numbers
from cohortscore.schema import DEFAULT_ROLES, NUMERIC, ColumnRoles, FeatureSet
from cohortscore.sources.storage import OUTPUT_PREFIXES, require_safe_to_overwrite

CATALOG_PREFIX = "table:"

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sentinel for Spark's separator and null marker options when they should never match the data.
_UNMATCHABLE_SENTINEL = "\x1f\x1e\x1d"


def read_cohort(
    spark: SparkSession,
    source: str,
    features: FeatureSet | None = None,
    roles: ColumnRoles = DEFAULT_ROLES,
    multiline: bool = False,
) -> DataFrame:
    """Read a cohort from ``table:<name>``, from Parquet, or from CSV files with identical headers.

    CSV column types are inferred from the data. Pass a model's ``features`` to use its feature
    types instead, so that categorical values that look numeric remain strings.

    By default each line is one record, and a malformed line fails the job with its file path and
    content. ``multiline`` allows line breaks in quoted values, but limits reads to one task per file.
    """
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    if not is_csv(spark, source):
        return spark.read.parquet(source)
    raw_df = _read_csv_text(
        spark,
        source,
        multiline,
        lambda value: null_if_missing(value, EXPORTED_DIALECT.missing),
    )
    feature_kinds = {} if features is None else features.kinds
    feature_types = {
        name: DoubleType() if kind == NUMERIC else StringType()
        for name, kind in feature_kinds.items()
    }
    cols_to_infer = raw_df.columns if features is None else roles.keys_in(raw_df)
    return _cast_columns(
        raw_df, {**_infer_types(raw_df, cols_to_infer, roles), **feature_types}
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header and cast columns to the types in ``schema``, matching by name.

    Only empty, unquoted fields are read as null, so strings written by ``write_csv`` round-trip unchanged.
    """
    raw_df = _read_csv_text(spark, path, multiline, lambda value: value)
    return _cast_columns(raw_df, {field.name: field.dataType for field in schema})


def is_csv(spark: SparkSession, source: str) -> bool:
    if source.startswith(CATALOG_PREFIX) or source.rstrip("/").endswith(".parquet"):
        return False
    return not any(
        name.endswith(".parquet") for name in spark.read.text(source).inputFiles()
    )


def write_csv(rows: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write CSV part files with headers, overwriting ``path``. Non-finite numbers become empty fields.

    Part files follow DataFrame partition order, so reading them in name order preserves any sorting.
    The output is partitioned into subdirectories by the ``by`` columns.
    """
    require_safe_to_overwrite(
        rows.sparkSession, path, (*OUTPUT_PREFIXES, *(f"{name}=" for name in by))
    )
    cleaned_df = rows.withColumns(
        {name: finite(name) for name, dtype in rows.dtypes if dtype == "double"}
    )
    cleaned_df.write.options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    ).partitionBy(*by).csv(path, mode="overwrite")


def write_partitioned_csv(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write CSV with headers, partitioned by ``by``, overwriting only the partitions present in ``rows``."""
    rows.write.options(**_CSV_OPTIONS, partitionOverwriteMode="dynamic").partitionBy(
        *by
    ).csv(path, mode="overwrite")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv`` or ``write_partitioned_csv``."""
    return spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").csv(path, schema)


def read_csv_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read with ``read_written_csv`` and add ``record_no``, the row number across all files in name order."""
    block_key = F.struct("_metadata.file_name", "_metadata.file_block_start")
    df = read_written_csv(spark, path, schema).withColumn("_block", block_key)
    return with_presorted_row_numbers(df, F.col("_block"), "record_no").drop(
        "_block", GROUP_SIZE
    )


def _read_csv_text(
    spark: SparkSession,
    path: str,
    multiline: bool,
    clean_field: Callable[[Column], Column],
) -> DataFrame:
    col_names, records_df = (
        _parse_multiline_records(spark, path)
        if multiline
        else _parse_single_line_records(spark, path)
    )
    # Cleaning all fields as one array keeps the generated code small. The explode stops predicate
    # pushdown from inlining the whole parsing expression into every filter on a field.
    fields_df = records_df.select(
        F.explode(F.array(F.transform("fields", clean_field))).alias("fields")
    )
    return fields_df.select(
        *(F.get("fields", index).alias(name) for index, name in enumerate(col_names))
    )


def _parse_single_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header's column names and a DataFrame with a ``fields`` array for each line.

    Spark's CSV reader accepts unclosed quotes, so it is only used to read whole lines. Disabling
    ``enforceSchema`` also makes it fail on a part file with a mismatched header.
    """
    lines_df = spark.read.options(
        **_CSV_OPTIONS,
        sep=_UNMATCHABLE_SENTINEL,
        quote="",
        mode="FAILFAST",
        enforceSchema=False,
    ).csv(path)
    header = "".join(lines_df.columns)
    col_names = (
        spark.sql("select 1").select(EXPORTED_DIALECT.fields(F.lit(header))).first()[0]
    )
    if not header or col_names is None:
        raise ValueError(f"{path} has no readable header: {header}")
    lines_df = lines_df.toDF("line")
    line = F.col("line")
    split_df = lines_df.select(
        line,
        F.col("_metadata.file_path").alias("file"),
        EXPORTED_DIALECT.raw_fields(line).alias("raw"),
    )
    error_reason = F.when(F.isnull("raw"), "broken quoting").otherwise(
        "wrong number of fields"
    )
    values = F.transform("raw", lambda field: F.when(field != "", unquote(field)))
    parse_error = F.raise_error(
        F.format_string("%s in %s: %s", error_reason, "file", line)
    )
    fields = F.when(F.array_size("raw") == len(col_names), values).otherwise(
        parse_error
    )
    return [
        name or f"_c{index}" for index, name in enumerate(col_names)
    ], split_df.select(fields.alias("fields"))


def _parse_multiline_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Parse records like ``_parse_single_line_records``, allowing quoted values to span lines.

    An unclosed quote raises an error because it would merge subsequent rows into one field.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    quote_counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count).alias("quotes"))
    )
    if malformed_file := quote_counts_df.filter(F.col("quotes") % 2 == 1).first():
        raise ValueError(
            f"broken quoting in {malformed_file.file_path}: a quote is never closed"
        )
    options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
        "nullValue": _UNMATCHABLE_SENTINEL,
    }
    raw_df = spark.read.options(**_CSV_OPTIONS, **options, multiLine=True).csv(path)
    return raw_df.columns, raw_df.select(
        F.array(*map(column, raw_df.columns)).alias("fields")
    )


def _infer_types(
    raw_df: DataFrame, col_names: Sequence[str], roles: ColumnRoles
) -> dict[str, DataType]:
    """Infer column types in one scan, omitting columns that do not parse as the type expected for their role."""
    key_types = {roles.user_id: LongType(), roles.cohort_date: DateType()}

    def is_castable(name: str) -> Column:
        value = column(name)
        if name in key_types:
            return F.count(EXPORTED_DIALECT.value(value, key_types[name])) == F.count(
                value
            )
        return EXPORTED_DIALECT.reads_as_numeric(
            null_if_missing(value, NON_FINITE_TOKENS)
        )

    castable_flags = (
        raw_df.agg(*map(is_castable, col_names)).first() if col_names else []
    )
    return {
        name: key_types.get(name, DoubleType())
        for name, castable in zip(col_names, castable_flags)
        if castable
    }


def _cast_columns(raw_df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to ``target_types``. Invalid values fail the job regardless of the session's ANSI mode."""

    def cast_or_raise(name: str) -> Column:
        raw_value = column(name)
        data_type = target_types[name]
        error_message = F.concat(
            F.lit(f"not a valid {data_type.simpleString()} in the column {name}: "),
            raw_value,
        )
        cast_value = EXPORTED_DIALECT.castable(
            raw_value, data_type, checked=False
        ).try_cast(data_type)
        return F.when(
            raw_value.isNotNull(), F.coalesce(cast_value, F.raise_error(error_message))
        )

    cols_to_cast = [
        name
        for name in raw_df.columns
        if target_types.get(name, StringType()) != StringType()
    ]
    return raw_df.withColumns({name: cast_or_raise(name) for name in cols_to_cast})
