"""Parse and validate delivered cohort files that may have inconsistent headers or malformed lines.

A delivery is a table of ``file_name``, ``line_no`` and ``line_text``; line 1 of each file is its
header, and no record spans lines. Lines are parsed within their input partitions, so a large file
is processed with one task per block. Only a small amount of header metadata moves between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscore.functions.csv_text import (
    STRICT_DIALECT,
    Dialect,
    null_if_missing,
    strip_byte_order_mark,
    strip_carriage_returns,
)
from cohortscore.functions.values import column, constant_array
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.ordering import with_presorted_row_numbers
from cohortscore.schema import (
    CATEGORICAL,
    COHORT_SCHEMA,
    DEFAULT_ROLES,
    NUMERIC,
    PREDICT,
    TRAIN,
    ColumnRoles,
    FeatureSet,
)

FILE_NAME = "file_name"
LINE_NO = "line_no"
LINE_TEXT = "line_text"
REJECT_REASON = "reason"


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in a directory and number the lines within each file."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias(FILE_NAME),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias(LINE_TEXT),
    )
    return with_presorted_row_numbers(
        lines_df, F.col("_block"), LINE_NO, [FILE_NAME]
    ).select(FILE_NAME, LINE_NO, LINE_TEXT)


def parse_deliveries(
    lines_df: DataFrame,
    schema: StructType = COHORT_SCHEMA,
    roles: ColumnRoles = DEFAULT_ROLES,
    dialect: Dialect = STRICT_DIALECT,
) -> DataFrame:
    """Parse each non-empty data line into typed columns, with a rejection ``reason`` for invalid lines.

    Columns are matched by exact name, using the first occurrence of a duplicate. Missing columns
    are null and extra columns are ignored.
    """
    field_indices = F.transform(
        constant_array(schema.names),
        lambda name: (F.array_position("_names", name) - 1).cast("int"),
    )
    layouts_df = _parse_headers(lines_df).select(
        FILE_NAME, F.size("_names").alias("_width"), field_indices.alias("_places")
    )
    structural_error = (
        F.when(F.col("_width").isNull(), "unreadable_header")
        .when(F.col("_fields").isNull(), "broken_quoting")
        .when(F.size("_fields") != F.col("_width"), "wrong_field_count")
    )
    raw_values = F.transform(
        "_places",
        lambda index: null_if_missing(F.get("_fields", index), dialect.missing),
    )
    records_df = join_lookup(
        _parse_records(lines_df, dialect), layouts_df, [FILE_NAME], "left"
    ).select(
        FILE_NAME,
        LINE_NO,
        LINE_TEXT,
        structural_error.alias("_fault"),
        raw_values.alias("_texts"),
    )

    typed_cols = {
        field.name: dialect.value(F.get("_texts", index), field.dataType)
        for index, field in enumerate(schema)
    }
    # The lambda makes Spark generate code per column for this projection, avoiding one method too large for the JIT.
    typed_df = records_df.withColumns(
        {
            **typed_cols,
            "_given": F.transform("_texts", lambda raw_value: raw_value.isNotNull()),
        }
    )
    null_flags = F.array(*(F.isnull(column(name)) for name in schema.names))
    first_invalid_pos = F.array_position(
        F.zip_with(
            null_flags, "_given", lambda is_null, has_input: is_null & has_input
        ),
        True,
    )
    reason = F.coalesce(
        F.col("_fault"),
        F.get(
            constant_array(f"bad_value:{name}" for name in schema.names),
            (first_invalid_pos - 1).cast("int"),
        ),
        *(F.when(F.isnull(column(name)), f"missing:{name}") for name in roles.keys),
    )
    # The explode stops predicate pushdown from inlining the whole parsing expression into filters on the reason.
    reason_col = F.explode(F.array(reason)).alias(REJECT_REASON)
    return typed_df.select(
        FILE_NAME, LINE_NO, LINE_TEXT, *map(column, schema.names), reason_col
    )


def check_headers(
    lines_df: DataFrame,
    schema: StructType = COHORT_SCHEMA,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Check whether each file's header has the columns required for its dataset type.

    Files named ``train...`` require the user ID, cohort date and target. All others are prediction
    files, which require the user ID, cohort date and every feature, and must not contain the target.
    """
    files_df = (
        lines_df.select(FILE_NAME)
        .distinct()
        .join(_parse_headers(lines_df), FILE_NAME, "left")
    )
    header_names = F.col("_names")
    is_training = F.col(FILE_NAME).startswith(TRAIN)
    required_cols = F.when(is_training, F.lit([*roles.keys, roles.target])).otherwise(
        F.lit(list(roles.keys))
    )
    checks_df = files_df.withColumn(
        "_names", F.coalesce(header_names, F.array())
    ).select(
        FILE_NAME,
        F.when(is_training, TRAIN).otherwise(PREDICT).alias("kind"),
        F.array_join(F.array_except(required_cols, header_names), ",").alias(
            "missing_required"
        ),
        F.size(
            F.array_except(
                constant_array(FeatureSet.of(schema, roles).names), header_names
            )
        ).alias("missing_features"),
        F.size(F.filter(header_names, lambda name: ~name.isin(schema.names))).alias(
            "extra_columns"
        ),
        F.array_contains(header_names, roles.target).alias("has_target"),
    )
    is_valid_for_prediction = (F.col("missing_features") == 0) & ~F.col("has_target")
    return checks_df.withColumn(
        "accepted",
        (F.col("missing_required") == "") & (is_training | is_valid_for_prediction),
    )


def infer_feature_types(
    lines_df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Classify each file's feature columns as numeric or categorical and count their missing values."""
    headers_df = _parse_headers(lines_df)
    field_counts_df = headers_df.select(FILE_NAME, F.size("_names").alias("_width"))
    well_formed_fields = F.when(F.size("_fields") == F.col("_width"), F.col("_fields"))
    column_stats_df = (
        join_lookup(_parse_records(lines_df), field_counts_df, [FILE_NAME])
        .select(FILE_NAME, F.posexplode(well_formed_fields).alias("_index", "_text"))
        .withColumn("_text", null_if_missing(F.col("_text")))
        .groupBy(FILE_NAME, "_index")
        .agg(
            STRICT_DIALECT.reads_as_numeric(F.col("_text")).alias("_numeric"),
            F.count_if(F.isnull("_text")).alias("_missing"),
        )
    )
    features_df = headers_df.select(
        FILE_NAME, F.posexplode("_names").alias("_index", "feature")
    ).filter(~F.col("feature").isin(*roles.keys, roles.target))
    return features_df.join(column_stats_df, [FILE_NAME, "_index"], "left").select(
        FILE_NAME,
        (F.col("_index") + 1).alias("column_no"),
        "feature",
        F.when(~F.col("_numeric"), CATEGORICAL)
        .otherwise(NUMERIC)
        .alias("feature_type"),
        F.coalesce("_missing", F.lit(0)).alias("missing_values"),
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into a ``_names`` array, skipping empty or malformed headers."""
    header_text = strip_carriage_returns(strip_byte_order_mark(F.col(LINE_TEXT)))
    headers_df = lines_df.filter((F.col(LINE_NO) == 1) & (header_text != "")).select(
        FILE_NAME, STRICT_DIALECT.fields(header_text).alias("_names")
    )
    return headers_df.filter(F.col("_names").isNotNull())


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines_df.filter(
        (F.col(LINE_NO) > 1) & (strip_carriage_returns(F.col(LINE_TEXT)) != "")
    )


def _parse_records(lines_df: DataFrame, dialect: Dialect = STRICT_DIALECT) -> DataFrame:
    """Parse each data line into a ``_fields`` array, which is null if the quoting is malformed."""
    return filter_data_lines(lines_df).withColumn(
        "_fields", dialect.fields(strip_carriage_returns(F.col(LINE_TEXT)))
    )
