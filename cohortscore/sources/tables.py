"""Helpers for loading Parquet tables by name and creating small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscore import schema

# Log tables have fixed schemas. Cohort tables do not, because their feature columns are user-defined.
LOG_SCHEMAS = {
    "recharges": schema.RECHARGES_SCHEMA,
    "app_events": schema.APP_EVENTS_SCHEMA,
    "consultations": schema.CONSULTATIONS_SCHEMA,
    "user_profiles": schema.USER_PROFILES_SCHEMA,
    "campaigns": schema.CAMPAIGNS_SCHEMA,
    "campaign_contacts": schema.CAMPAIGN_CONTACTS_SCHEMA,
    "score_feed": schema.SCORE_FEED_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    reader = spark.read.schema(LOG_SCHEMAS[name]) if name in LOG_SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame of constants or fitted values. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(columns)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class RawLogs:
    """The event logs and dimension tables used to build cohorts."""

    recharges: DataFrame
    app_events: DataFrame
    consultations: DataFrame
    user_profiles: DataFrame
    campaigns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RawLogs:
        return cls(*(load_table(spark, data_dir, field.name) for field in fields(cls)))
