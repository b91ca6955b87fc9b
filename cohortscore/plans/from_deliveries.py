"""Build one ranked audience per prediction file from delivered CSV files, with line count reconciliation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortscore.functions.csv_text import EXPORTED_DIALECT
from cohortscore.functions.values import column, is_binary
from cohortscore.model.learners import PRODUCTION_TREES, Learner
from cohortscore.model.propensity import TrainingSet
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.ranking import in_top_percent, rank_scores
from cohortscore.operators.selection import filter_by_dataset
from cohortscore.operators.splitting import count_classes
from cohortscore.plans.publishing import FULL_EXPORT, publish_lists, top_export_name
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.plans.training import require_both_classes
from cohortscore.schema import (
    COHORT_SCHEMA,
    DATASET,
    DECILE,
    DEFAULT_ROLES,
    PREDICT,
    RANK,
    STANDARD_FEATURES,
    TRAIN,
    ColumnRoles,
)
from cohortscore.session import run_concurrently
from cohortscore.sources import deliveries
from cohortscore.sources.deliveries import FILE_NAME, LINE_NO, LINE_TEXT, REJECT_REASON
from cohortscore.sources.storage import (
    checkpoint,
    get_shared_dir,
    staging_folder,
    write_parquet,
)

QUARANTINE = "quarantine"
FILE_REPORT = "file_report"


def audiences_from_deliveries(
    lines: DataFrame,
    output_dir: str,
    top_percent: float = DEFAULT_TOP_PERCENT,
    learner: Learner = PRODUCTION_TREES,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Train on the delivery's training files, rank each prediction file separately, and return the ranked rows.

    Values may use spreadsheet export formats. Writes to ``output_dir`` the model, both audience exports
    partitioned by file, a ``quarantine`` of invalid lines with their reject reasons, and a ``file_report``
    with each file's rejection reason, if any, and its counts of lines read, used and quarantined.
    """
    spark = lines.sparkSession
    column_mapping = dict(
        zip([*DEFAULT_ROLES.keys, DEFAULT_ROLES.target], [*roles.keys, roles.target])
    )
    schema = StructType(
        [
            StructField(column_mapping.get(field.name, field.name), field.dataType)
            for field in COHORT_SCHEMA
        ]
    )
    files = checkpoint(_validate_file_headers(lines, schema, roles))
    with staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        classified_lines = _classify_lines(lines, files, schema, roles)
        classified_lines.write.partitionBy(DATASET).parquet(staging_dir, mode="append")
        parsed = spark.read.schema(classified_lines.schema).parquet(staging_dir)
        quarantined = filter_by_dataset(parsed, QUARANTINE).select(
            FILE_NAME, LINE_NO, LINE_TEXT, REJECT_REASON
        )
        class_counts, *_ = run_concurrently(
            spark,
            [
                lambda: count_classes(filter_by_dataset(parsed, TRAIN), roles),
                lambda: write_parquet(quarantined, f"{output_dir}/{QUARANTINE}"),
                lambda: _reconcile_line_counts(
                    lines, files, parsed, f"{output_dir}/{FILE_REPORT}"
                ),
            ],
        )
        require_both_classes(class_counts)
        counts = sum(class_counts.values()), class_counts[1]
        model = TrainingSet(
            filter_by_dataset(parsed, TRAIN), STANDARD_FEATURES, [roles.target], counts
        ).fit(learner)
        model.save(spark, f"{output_dir}/propensity_model")
        output_cols = [
            column(name) for name in (FILE_NAME, LINE_NO, *roles.keys, roles.score)
        ]
        scored = checkpoint(
            model.score(filter_by_dataset(parsed, PREDICT), roles.score).select(
                *output_cols
            )
        )

    # Use the line number in place of the user id as the tiebreaker.
    ranked = checkpoint(
        rank_scores(scored, [FILE_NAME], replace(roles, user_id=LINE_NO))
    )
    exports = {
        FULL_EXPORT: ranked,
        top_export_name(top_percent): ranked.filter(in_top_percent(top_percent)),
    }
    lists = {
        name: df.orderBy(FILE_NAME, RANK).select(*output_cols, DECILE).drop(LINE_NO)
        for name, df in exports.items()
    }
    publish_lists(lists, output_dir, like=lists[FULL_EXPORT], by=[FILE_NAME])
    return ranked.select(*output_cols, DECILE)


def _validate_file_headers(
    lines: DataFrame, schema: StructType, roles: ColumnRoles
) -> DataFrame:
    """Return each file's ``kind`` and, if its header is invalid, the reason in ``refusal``."""
    reject_reason = (
        F.when(F.col("accepted"), None)
        .when(
            F.col("missing_required") != "",
            F.concat(F.lit("lacks "), "missing_required"),
        )
        .when(
            F.col("missing_features") > 0,
            F.format_string("lacks %d of the features", "missing_features"),
        )
        .otherwise("has a target")
    )
    return deliveries.check_headers(lines, schema, roles).select(
        FILE_NAME, "kind", reject_reason.alias("refusal")
    )


def _classify_lines(
    lines: DataFrame, files: DataFrame, schema: StructType, roles: ColumnRoles
) -> DataFrame:
    """Parse each data line into typed columns and assign its ``dataset``: train, predict or quarantine."""
    parsed = join_lookup(
        deliveries.parse_deliveries(lines, schema, roles, EXPORTED_DIALECT),
        files,
        [FILE_NAME],
    )
    lacks_target = (F.col("kind") == TRAIN) & ~F.coalesce(
        is_binary(roles.target), F.lit(False)
    )
    reason = F.coalesce(
        F.when(F.isnotnull("refusal"), "refused_file"),
        REJECT_REASON,
        F.when(lacks_target, "no_target"),
    )
    classification_cols = {
        REJECT_REASON: reason,
        LINE_TEXT: F.when(reason.isNotNull(), F.col(LINE_TEXT)),
        DATASET: F.when(reason.isNull(), F.col("kind")).otherwise(QUARANTINE),
    }
    return parsed.withColumns(classification_cols).drop("kind", "refusal")


def _reconcile_line_counts(
    lines: DataFrame, files: DataFrame, parsed: DataFrame, path: str
) -> None:
    input_counts = (
        deliveries.filter_data_lines(lines)
        .groupBy(FILE_NAME)
        .agg(F.count("*").alias("lines_read"))
    )
    is_used = F.col(DATASET) != QUARANTINE
    output_counts = parsed.groupBy(FILE_NAME).agg(
        F.count_if(is_used).alias("lines_used"),
        F.count_if(~is_used).alias("lines_quarantined"),
    )
    report = checkpoint(
        files.join(input_counts, FILE_NAME, "left")
        .join(output_counts, FILE_NAME, "left")
        .fillna(0)
    )
    write_parquet(report, path)
    if mismatch := report.filter(
        "lines_read != lines_used + lines_quarantined"
    ).first():
        raise ValueError(f"the lines of a file do not add up: {mismatch}")
