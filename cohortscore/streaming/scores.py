"""Streaming jobs that score incoming cohort files and aggregate scores from external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from cohortscore.functions.scores import DEFAULT_BANDS, ScoreBands
from cohortscore.model.propensity import PropensityModel
from cohortscore.operators.score_feed import SCORE_KEY, SCORE_VERSION, is_valid_delivery
from cohortscore.operators.selection import select_score_columns
from cohortscore.schema import (
    BUCKET,
    COHORT_DATE,
    DEFAULT_ROLES,
    MODEL_NAME,
    SCORE,
    SCORE_FEED_SCHEMA,
    UNLABELLED_COHORT_SCHEMA,
    ColumnRoles,
)
from cohortscore.streaming.base import MicroBatchJob, StreamJob
from cohortscore.streaming.ledger import BATCH_ID, Ledger, RunningTotalsTable

_EXACT_DECIMAL_TYPE = "decimal(38,24)"


class BucketVolumeStream(MicroBatchJob):
    """Maintains current user counts per model, cohort date and score band.

    Only users scored in the batch are processed. Each is subtracted from the band of their previous score
    and added to the band of their current score, and empty bands are removed. Scores are summed
    as decimals so that retracting one introduces no rounding error.
    """

    source_schema = SCORE_FEED_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, bands: ScoreBands = DEFAULT_BANDS
    ) -> None:
        super().__init__(spark, folder)
        self.bands = bands
        key_schema = f"{MODEL_NAME} string, {COHORT_DATE} date, {BUCKET} string"
        sum_schema = f"users bigint, score_sum {_EXACT_DECIMAL_TYPE}"
        derived_columns = {
            "avg_score": F.try_divide(F.col("score_sum").cast("double"), "users")
        }
        self.ledger = Ledger(
            spark, f"{folder}/ledger", SCORE_FEED_SCHEMA, COHORT_DATE, ["score_id"]
        )
        self.volumes = RunningTotalsTable(
            spark,
            f"{folder}/volumes",
            key_schema,
            sum_schema,
            COHORT_DATE,
            derived_columns,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_scores, days = self.ledger.admit(
            batch.filter(is_valid_delivery()), batch_id
        )
        version = F.struct(*SCORE_VERSION, SCORE)
        previous_score = F.max(F.when(F.col(BATCH_ID) < batch_id, version))[SCORE]
        current_score = F.max(version)[SCORE]
        scores_by_key = self.ledger.read(days, new_scores.select(*SCORE_KEY)).groupBy(
            *SCORE_KEY
        )
        transitions = scores_by_key.agg(
            F.create_map(F.lit(-1), previous_score, F.lit(1), current_score).alias(
                "moves"
            )
        )
        changelog = transitions.select(
            MODEL_NAME, COHORT_DATE, F.explode("moves").alias("sign", SCORE)
        ).dropna(subset=SCORE)
        agg_exprs = F.sum("sign").alias("users"), F.sum(
            (F.col("sign") * F.col(SCORE)).cast(_EXACT_DECIMAL_TYPE)
        ).alias("score_sum")
        deltas = changelog.groupBy(
            MODEL_NAME, COHORT_DATE, self.bands.label(SCORE).alias(BUCKET)
        ).agg(*agg_exprs)
        self.volumes.add(deltas, days, batch_id)

    def result(self) -> DataFrame:
        return self.volumes.read().drop("score_sum")


class ScoringStream(StreamJob):
    """Scores each cohort row with a saved model and assigns its score band.

    Scoring is stateless, and Spark's file sink commits each batch exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        source_schema: StructType = UNLABELLED_COHORT_SCHEMA,
        bands: ScoreBands = DEFAULT_BANDS,
        roles: ColumnRoles = DEFAULT_ROLES,
    ) -> None:
        super().__init__(spark, folder)
        self.model = PropensityModel.load(spark, model_path)
        self.source_schema = source_schema
        self.bands = bands
        self.roles = roles
        self.scores_path = f"{folder}/scores"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored = select_score_columns(
            self.model.score(stream, self.roles.score), self.roles
        )
        banded = scored.withColumn(BUCKET, self.bands.label(self.roles.score))
        return banded.writeStream.format("parquet").option("path", self.scores_path)

    def result(self) -> DataFrame:
        key_schema = StructType(
            [
                self.source_schema[name]
                for name in self.roles.keys
                if name in self.source_schema.names
            ]
        )
        schema = key_schema.add(self.roles.score, "double").add(BUCKET, "string")
        return self.spark.read.schema(schema).parquet(self.scores_path)
