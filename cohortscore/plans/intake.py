"""Ingestion jobs that load valid rows and quarantine invalid ones with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscore.operators.quality import validate_rows
from cohortscore.schema import COHORT_SCHEMA, DEFAULT_ROLES, ColumnRoles
from cohortscore.session import run_concurrently
from cohortscore.sources.deliveries import (
    FILE_NAME,
    LINE_NO,
    LINE_TEXT,
    REJECT_REASON,
    parse_deliveries,
)
from cohortscore.sources.storage import exists, write_parquet


def load_deliveries(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    schema: StructType = COHORT_SCHEMA,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> None:
    """Append valid delivered lines to a typed Parquet table, and rejected lines to a quarantine table.

    Lines are keyed by file name and line number. Existing keys are skipped, so the job is idempotent
    and can be rerun after an interruption or when new files arrive. For the same reason, a
    corrected file must be delivered under a new name.
    """
    is_rejected = F.col(REJECT_REASON).isNotNull()
    parsed = parse_deliveries(lines, schema, roles)
    # Parsing the lines once per output is cheaper than materializing the intermediate result.
    accepted = parsed.filter(~is_rejected).drop(LINE_TEXT, REJECT_REASON)
    quarantined = parsed.filter(is_rejected).select(
        FILE_NAME, LINE_NO, LINE_TEXT, REJECT_REASON
    )
    # Write sequentially: Spark parses a local table during planning, and two threads would share lambda variables.
    _append_new_lines(accepted, table_path)
    _append_new_lines(quarantined, quarantine_path)


def _append_new_lines(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    if exists(spark, path):
        df = df.join(
            spark.read.schema(df.schema).parquet(path),
            [FILE_NAME, LINE_NO],
            "left_anti",
        )
    df.write.parquet(path, mode="append")


def clean_cohort(
    cohort: DataFrame,
    clean_path: str,
    quarantine_path: str,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write a cohort's clean and quarantined rows, overwriting both outputs; return the violations per day."""
    validation = validate_rows(cohort, roles)
    run_concurrently(
        cohort.sparkSession,
        [
            lambda: write_parquet(validation.clean, clean_path),
            lambda: write_parquet(validation.quarantined, quarantine_path),
        ],
    )
    return validation.summary
