"""Propensity model training, scoring and persistence."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from threading import Lock

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.values import column, floor_div
from cohortscore.model.boosting import fit_on_bins, should_fit_on_bins
from cohortscore.model.encoding import FEATURES_COL, FeatureEncoding, nominal
from cohortscore.model.learners import LEARNERS, PRODUCTION_TREES, Learner
from cohortscore.operators.selection import labelled_rows
from cohortscore.operators.splitting import CLASS_WEIGHT, balanced_weight
from cohortscore.schema import DEFAULT_ROLES, SCORE, ColumnRoles, FeatureSet
from cohortscore.session import ConfigurableLimit, Result, run_concurrently
from cohortscore.sources.storage import (
    checkpoint,
    read_text,
    require_safe_to_overwrite,
    write_text,
)

LABEL = "_label"

_MANIFEST = "model.json"
_CLASSIFIER = "classifier"
_CLASSIFIER_PARTS = ("data", "metadata", "treesMetadata")
_MARGIN = "_margin"
_PROBABILITY = "_probability"
_CLASS = "_class"

# Training makes hundreds of passes, so partitions should be neither tiny nor too large to cache.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 250_000
_TASKS_OF_A_SMALL_TABLE = 8

# Concurrent fits totalling this many rows per core saturate the cluster; more would only use extra memory.
TRAINING_ROWS_PER_CORE = ConfigurableLimit(
    "spark.cohortscore.trainingRowsPerCore", 3 * _MAX_ROWS_PER_TASK
)


@dataclass(frozen=True)
class PropensityModel:
    """The feature encoding and fitted classifier needed to score a raw cohort."""

    encoding: FeatureEncoding
    learner: Learner
    classifier: ProbabilisticClassificationModel

    @property
    def features(self) -> FeatureSet:
        return self.encoding.features

    def score(self, cohort: DataFrame, name: str = SCORE) -> DataFrame:
        """Add the probability of class 1 to each row. Requires no shuffle and supports streaming DataFrames."""
        return self.score_encoded(
            self.encoding.transform_for_scoring(cohort), name
        ).drop(FEATURES_COL)

    def score_encoded(self, encoded_df: DataFrame, name: str = SCORE) -> DataFrame:
        probability = vector_to_array(F.col(_PROBABILITY))[1]
        return (
            self.classifier.transform(encoded_df)
            .withColumn(name, probability)
            .drop(_MARGIN, _PROBABILITY, _CLASS)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        require_safe_to_overwrite(spark, get_classifier_path(path), _CLASSIFIER_PARTS)
        self.classifier.write().overwrite().save(get_classifier_path(path))
        manifest = {
            "classifier": self.classifier.uid,
            "learner": self.learner.name,
            "settings": asdict(self.learner),
            "features": self.features.kinds,
            "medians": self.encoding.medians,
            "modes": self.encoding.modes,
            "categories": self.encoding.categories,
        }
        write_text(
            spark,
            f"{path}/{_MANIFEST}",
            json.dumps(manifest, ensure_ascii=False, indent=1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropensityModel:
        manifest = _read_manifest(spark, path)
        learner = LEARNERS[manifest["learner"]](**manifest["settings"])
        classifier = learner.fitted_type.load(get_classifier_path(path))
        if classifier.uid != manifest["classifier"]:
            raise ValueError(
                f"the model at {path} mixes two saves, as after an interrupted one; save it again"
            )
        return cls(_encoding_from_manifest(manifest), learner, classifier)


def get_classifier_path(model_path: str) -> str:
    return f"{model_path}/{_CLASSIFIER}"


def load_encoding(spark: SparkSession, model_path: str) -> FeatureEncoding:
    """Load a saved model's encoding without the cost of loading its classifier."""
    return _encoding_from_manifest(_read_manifest(spark, model_path))


def _read_manifest(spark: SparkSession, model_path: str) -> dict:
    return json.loads(read_text(spark, f"{model_path}/{_MANIFEST}"))


def _encoding_from_manifest(manifest: dict) -> FeatureEncoding:
    return FeatureEncoding(
        FeatureSet(manifest["features"]),
        manifest["medians"],
        manifest["modes"],
        manifest["categories"],
    )


class TrainingSet:
    """Training data that is encoded once and checkpointed for reuse across model fits.

    Every column in ``targets`` must be 0 or 1 in every row. ``counts`` optionally supplies the row
    count followed by the positive count per target. Partitioning and ordering depend only on row
    values, so fitted models are independent of the storage layout and cluster size.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        targets: Sequence[str],
        counts: Sequence[int] | None = None,
    ) -> None:
        counts_df = rows.agg(
            F.count("*"), *(F.count_if(column(target) == 1) for target in targets)
        )
        self.size, *positive_counts = counts or counts_df.first()
        if self.size == 0:
            raise ValueError("there are no rows with a 0/1 target to train on")
        if self.size == 1:
            raise ValueError("a single row is too little to train on")
        self.encoding = FeatureEncoding.fit(rows, features, self.size)
        if not self.encoding.slots:
            raise ValueError("no feature has a value in the training rows")
        self._positives = dict(zip(targets, positive_counts))
        num_partitions = max(
            min(math.ceil(self.size / _MIN_ROWS_PER_TASK), _TASKS_OF_A_SMALL_TABLE),
            math.ceil(self.size / _MAX_ROWS_PER_TASK),
        )
        self._rows = _repartition_by_row_hash(
            rows.select(*map(column, [*features.names, *targets])), num_partitions
        )
        self._pinned: dict[bool, DataFrame] = {}
        self._pinning = Lock()

    def _encoded(self, use_bins: bool) -> DataFrame:
        """Return the encoded rows, checkpointing them on first use. Binned training needs no feature vectors."""
        with self._pinning:
            if use_bins not in self._pinned:
                encode = self.encoding.compact if use_bins else self.encoding.transform
                self._pinned[use_bins] = checkpoint(
                    encode(self._rows).select(
                        FEATURES_COL, *map(column, self._positives)
                    )
                )
            return self._pinned[use_bins]

    def fit(
        self, learner: Learner, target: str | None = None, balanced: bool = True
    ) -> PropensityModel:
        """Fit a classifier for ``target``, which defaults to the first target.

        With ``balanced``, both classes have the same total weight. The scores then rank well
        even under heavy class imbalance, but they are not calibrated repeat probabilities.
        """
        target = target or next(iter(self._positives))
        class_counts = {
            0: self.size - self._positives[target],
            1: self._positives[target],
        }
        use_bins = should_fit_on_bins(
            self._rows.sparkSession, learner, self.encoding, self.size
        )
        examples_df = to_training_examples(
            self._encoded(use_bins), target, class_counts if balanced else None
        )
        estimator = (
            learner.estimator()
            .setFeaturesCol(FEATURES_COL)
            .setLabelCol(LABEL)
            .setWeightCol(CLASS_WEIGHT)
        )
        estimator.setRawPredictionCol(_MARGIN).setProbabilityCol(
            _PROBABILITY
        ).setPredictionCol(_CLASS)
        if use_bins:
            return PropensityModel(
                self.encoding,
                learner,
                fit_on_bins(estimator, examples_df, self.encoding, self.size),
            )
        return PropensityModel(self.encoding, learner, estimator.fit(examples_df))


def fit_concurrently(
    spark: SparkSession, fits: Iterable[Callable[[], Result]], size: int
) -> list[Result]:
    """Run fits of up to ``size`` rows each, with just enough concurrency to saturate the cluster.

    MLlib caches a copy of the data for each fit. Copies that spill to disk are reread on every pass.
    """
    row_budget = (
        TRAINING_ROWS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    )
    return run_concurrently(spark, fits, max(1, math.ceil(row_budget / max(size, 1))))


def _repartition_by_row_hash(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort within partitions by row hash, distributing duplicate rows round-robin."""
    cols = [column(name) for name in rows.columns]
    copy_count = F.col("_copies")
    salt = F.col("_turn")
    distinct_df = (
        rows.groupBy(*cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_hash", F.xxhash64(*cols))
    )
    salted_df = distinct_df.withColumn(
        "_turn",
        F.explode(F.sequence(F.lit(1), F.least(copy_count, F.lit(num_partitions)))),
    )
    partition_id = (F.pmod("_hash", F.lit(num_partitions)) + salt) % num_partitions
    partitioned_df = salted_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("_hash", *cols)
    copy_indexes = F.sequence(F.lit(0), floor_div(copy_count - salt, num_partitions))
    return partitioned_df.select(*cols, F.explode(copy_indexes).alias("_copy")).drop(
        "_copy"
    )


def to_training_examples(
    encoded_df: DataFrame, target: str, class_counts: Mapping[int, int] | None
) -> DataFrame:
    """Select the features, label and weight columns. Weights balance the classes if ``class_counts`` is given."""
    label = column(target).cast("double").alias(LABEL, metadata=nominal(2))
    weight = (
        F.lit(1.0)
        if class_counts is None
        else balanced_weight(class_counts, ColumnRoles(target=target))
    )
    return encoded_df.select(FEATURES_COL, label, weight.alias(CLASS_WEIGHT))


def train_model(
    cohort: DataFrame,
    learner: Learner = PRODUCTION_TREES,
    features: FeatureSet | None = None,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> PropensityModel:
    """Fit the feature encoding and a class-balanced classifier on the cohort's labelled rows."""
    features = features or FeatureSet.of(cohort.schema, roles)
    return TrainingSet(labelled_rows(cohort, roles), features, [roles.target]).fit(
        learner
    )
