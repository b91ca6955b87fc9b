"""Gradient-boosted trees for large tables, trained on histograms aggregated over compact row blocks.

MLlib stores one object per row, with four bytes per one-hot indicator, and scans every row at each
tree level. Here a row is cached as one small bin index per raw feature, and only the smaller of two
sibling nodes is aggregated; the other is derived from the parent by histogram subtraction. The driver
collects the histograms, whose size is independent of the row count.

Candidate thresholds, per-node feature subsampling, the loss and split selection all match
``GBTClassifier``, and the result is a ``GBTClassificationModel``. The two can differ only through
floating-point rounding, when breaking ties between splits or deciding whether a node's residuals are all equal.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from cohortscore.model import binned_rows
from cohortscore.model.binned_rows import (
    RESIDUALS,
    ROWS,
    SQUARES,
    WEIGHT,
    Block,
    Tests,
    Tree,
)
from cohortscore.model.encoding import FeatureEncoding
from cohortscore.model.learners import BoostedTrees, Learner
from cohortscore.session import ConfigurableLimit
from cohortscore.sources.storage import get_shared_dir, staging_folder, write_text
from cohortscore.sources.tables import small_table

# Up to this row count, train with MLlib directly, because task startup dominates the cost of a pass.
SMALL_TRAINING_ROWS = ConfigurableLimit("spark.cohortscore.smallTrainingRows", 500_000)

# A level's histograms are aggregated in one pass. Trees too deep or wide for that fall back to MLlib.
_MAX_DEPTH, _MAX_BINS_PER_LEVEL = 8, 2**21

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 4_000_000
_RESULTS_PER_MERGE = 32
_THRESHOLD_SAMPLE_ROWS = 10_000

# Re-caching the blocks costs more than evaluating one or two extra trees on the rows that a pass aggregates.
_TREES_PER_UPDATE = 3

# The JVM stores blocks as bytes either way. A serialised storage level would also decompress them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Relative tolerance for comparing sums, so that summation order does not affect the tree structure.
_ROUNDING_TOLERANCE = 1e-10

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def should_fit_on_bins(
    spark: SparkSession, learner: Learner, encoding: FeatureEncoding, num_rows: int
) -> bool:
    """Return whether ``fit_on_bins`` is preferable to MLlib for fitting ``learner`` on ``num_rows`` rows."""
    if not isinstance(learner, BoostedTrees) or num_rows <= SMALL_TRAINING_ROWS.of(
        spark
    ):
        return False
    bins = len(encoding.medians) * learner.max_bins + sum(
        map(len, encoding.categories.values())
    )
    return (
        learner.trees > 0
        and learner.max_depth <= _MAX_DEPTH
        and bins * 2**learner.max_depth <= _MAX_BINS_PER_LEVEL
    )


def fit_on_bins(
    estimator: GBTClassifier,
    train_df: DataFrame,
    encoding: FeatureEncoding,
    num_rows: int,
) -> GBTClassificationModel:
    """Fit the equivalent of ``estimator.fit(train_df)`` on the ``num_rows`` rows used to fit ``encoding``.

    Features must be in the ``FeatureEncoding.compact`` format. All rows of a class must have the same
    weight, and the weights must sum to ``num_rows``.
    """
    spark = train_df.sparkSession
    df = train_df.select(
        f"{estimator.getFeaturesCol()}.*",
        estimator.getLabelCol(),
        estimator.getWeightCol(),
    )
    df = df.toDF("numbers", "places", "label", "weight")
    # Copying transfers the params to the JVM, where MLlib rejects out-of-range values.
    estimator = estimator.copy()
    thresholds = _find_split_thresholds(
        df.select("numbers", "weight"), len(encoding.medians), num_rows, estimator
    )
    splits = _CandidateSplits(
        thresholds, [len(values) for values in encoding.categories.values()]
    )
    fitted = []
    trees = []
    cached = [_build_binned_blocks(df, splits, num_rows).persist(_STORAGE_LEVEL)]
    stride = _TREES_PER_UPDATE * max(
        1, math.isqrt(estimator.getMaxIter() // _TREES_PER_UPDATE)
    )
    try:
        for tree_id in range(estimator.getMaxIter()):
            num_applied = tree_id - tree_id % _TREES_PER_UPDATE
            if 0 < num_applied == tree_id:
                # Reapply each full stride of trees in one map to shorten the RDD lineage sent with every task.
                blocks, num_pending = (
                    (cached[-1], _TREES_PER_UPDATE)
                    if num_applied % stride
                    else (cached[0], stride)
                )
                cached.append(
                    blocks.map(
                        partial(binned_rows.add_trees, trees[-num_pending:])
                    ).persist(_STORAGE_LEVEL)
                )
            histogram_fn = partial(
                _compute_histograms,
                cached[-1],
                splits.widths,
                trees[num_applied:],
                tree_id == 0,
            )
            feature_subsets = _sample_feature_subsets(
                spark, splits.slots, estimator, tree_id
            )
            fitted.append(_grow_tree(histogram_fn, splits, feature_subsets, estimator))
            trees.append(
                fitted[-1].outputs(estimator.getStepSize() if tree_id else 1.0)
            )
            # Unpersist all but the latest RDD and the one from the start of the current stride.
            while len(cached) > (2 if num_applied % stride else 1):
                cached.pop(-2).unpersist()
        sum_sq = _total(cached[0], partial(binned_rows.sum_leaf_squares, trees))
        for sums, total in zip(
            (tree.sums[leaf] for tree in fitted for leaf in tree.leaves),
            sum_sq,
            strict=True,
        ):
            sums[SQUARES] = total
    finally:
        for blocks in cached:
            blocks.unpersist()
    return _to_mllib_model(spark, estimator, fitted, splits.slots)


def _create_rng(spark: SparkSession, seed: int):
    """Create the random number generator that MLlib uses for seeded sampling."""
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def _find_split_thresholds(
    df: DataFrame, num_numeric: int, num_rows: int, estimator: GBTClassifier
) -> list[np.ndarray]:
    """Find candidate thresholds for each numeric feature, using the same bounded sample as MLlib."""
    if not num_numeric:
        return []
    spark = df.sparkSession
    num_bins = min(estimator.getMaxBins(), num_rows)
    fraction = min(1.0, max(num_bins * num_bins, _THRESHOLD_SAMPLE_ROWS) / num_rows)
    if fraction < 1:
        sampled_rdd = df._jdf.javaRDD().sample(
            False, fraction, _create_rng(spark, estimator.getSeed()).nextInt()
        )
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    features, weights = map(np.array, zip(*df.collect()))
    return [
        _compute_quantile_cuts(values, weights, fraction * num_rows, num_bins)
        for values in features.T
    ]


def _compute_quantile_cuts(
    sample: np.ndarray, weights: np.ndarray, total_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into bins of roughly equal weight.

    Any part of ``total_weight`` not covered by nonzero values is assigned to the value zero.
    """
    values, inverse = np.unique(sample[sample != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[sample != 0], len(values))
    if (
        zero_weight := total_weight - value_weights.sum()
    ) > _ROUNDING_TOLERANCE * total_weight:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cuts = []
    cumulative_weights = np.cumsum(value_weights)
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target = (len(cuts) + 1) * total_weight / num_bins
        if abs(current_weight - target) < abs(next_weight - target):
            cuts.append(midpoint)
    return np.array(cuts)


def _sample_feature_subsets(
    spark: SparkSession, num_slots: int, estimator: GBTClassifier, tree_id: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate feature slots for each successive node of a tree."""
    size = math.ceil(float(estimator.getFeatureSubsetStrategy()) * num_slots)
    seed_rng = spark._jvm.java.util.Random(estimator.getSeed() + tree_id)
    to_string = spark._jvm.java.util.Arrays.toString
    rng = _create_rng(spark, 0)
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(size))
        for slot, random_value in enumerate(
            json.loads(to_string(rng.doubles(num_slots - size).toArray())), size
        ):
            if (replace_idx := int(random_value * (slot + 1))) < size:
                reservoir[replace_idx] = slot
        yield reservoir


def _build_binned_blocks(df: DataFrame, splits: _CandidateSplits, num_rows: int) -> RDD:
    """Build an RDD of binned row blocks, using few partitions because every pass incurs task startup overhead."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        math.ceil(num_rows / _MIN_ROWS_PER_TASK),
        cores * math.ceil(num_rows / _MAX_ROWS_PER_TASK / cores),
    )
    to_bins = partial(binned_rows.bin_rows, splits.thresholds, splits.widths)
    binned_df = df.mapInArrow(to_bins, binned_rows.BLOCK_SCHEMA)
    return binned_df.repartition(num_tasks).rdd.mapPartitions(
        partial(binned_rows.gather_blocks, splits.widths)
    )


def _compute_histograms(
    blocks: RDD,
    widths: list[int],
    newer: list[Tree],
    is_first_tree: bool,
    tests: Tests,
    nodes: list[int],
) -> np.ndarray:
    return _total(
        blocks,
        partial(binned_rows.sum_residuals, widths, newer, tests, nodes, is_first_tree),
    )


def _total(
    blocks: RDD, aggregate_partition: Callable[[Iterable[Block]], Iterator[np.ndarray]]
) -> np.ndarray:
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _RESULTS_PER_MERGE)))
    return blocks.mapPartitions(aggregate_partition).treeReduce(np.add, depth)


class _CandidateSplits:
    """All candidate splits: threshold splits for numeric features and one-vs-rest splits for categorical ones."""

    def __init__(self, thresholds: list[np.ndarray], categories: list[int]) -> None:
        self.thresholds = thresholds
        self.slots = len(thresholds) + sum(categories)
        self.widths = [len(cuts) + 1 for cuts in thresholds] + categories
        self._feature = np.repeat(np.arange(len(self.widths)), self.widths)
        self._bin = np.concatenate([np.arange(width) for width in self.widths])
        self._slot = (
            np.cumsum((self._bin == 0) | (self._feature >= len(thresholds))) - 1
        )

    def _sides(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside, outside = [], []
        for feature, sums in enumerate(
            np.split(histogram, np.cumsum(self.widths)[:-1])
        ):
            cumulative_sums = sums.cumsum(axis=0)
            inside.append(cumulative_sums if feature < len(self.thresholds) else sums)
            outside.append(cumulative_sums[-1] - inside[-1])
        return np.concatenate(inside), np.concatenate(outside)

    def apply_best(
        self,
        tree: _FittedTree,
        node: int,
        histogram: np.ndarray,
        subset: list[int],
        min_rows: int,
    ) -> bool:
        """Apply the split with the largest variance reduction, if any, and return whether ``node`` was split.

        Ties go to the feature slot that appears first in ``subset``.
        """
        slot_ranks = np.full(self.slots, -1)
        slot_ranks[subset] = np.arange(len(subset))
        ranks, (inside, outside) = slot_ranks[self._slot], self._sides(histogram)
        candidates = np.flatnonzero(
            (ranks >= 0) & (np.minimum(inside[:, ROWS], outside[:, ROWS]) >= min_rows)
        )
        in_sums = inside[candidates].T
        out_sums = outside[candidates].T
        node_sums = tree.sums[node]
        gains = (
            in_sums[WEIGHT]
            * out_sums[WEIGHT]
            * ((_mean(in_sums) - _mean(out_sums)) / node_sums[WEIGHT]) ** 2
        )
        if (
            gains.max(initial=0)
            <= _ROUNDING_TOLERANCE**2 * node_sums[SQUARES] / node_sums[WEIGHT]
        ):
            return False
        best = min(
            candidates[gains >= (1 - _ROUNDING_TOLERANCE) * gains.max()],
            key=ranks.__getitem__,
        )
        feature = int(self._feature[best])
        slot = int(self._slot[best])
        split_bin = int(self._bin[best])
        child_sums = inside[best].copy(), outside[best].copy()
        if feature < len(self.thresholds):
            tree.tests[node] = feature, 0, split_bin, True
            tree.splits[node] = gains.max(), (
                slot,
                [self.thresholds[feature][split_bin]],
                -1,
            )
        else:
            goes_left = bool(_mean(child_sums[0]) < _mean(child_sums[1]))
            tree.tests[node] = feature, split_bin, split_bin, goes_left
            tree.splits[node] = gains.max(), (slot, [float(goes_left)], 2)
            child_sums = child_sums if goes_left else child_sums[::-1]
        tree.sums[2 * node], tree.sums[2 * node + 1] = child_sums
        return True


def _mean(sums: np.ndarray) -> np.ndarray:
    return sums[RESIDUALS] / sums[WEIGHT]


def _variance(sums: np.ndarray) -> float:
    mean_square = sums[SQUARES] / sums[WEIGHT]
    variance = mean_square - _mean(sums) ** 2
    return variance if variance > _ROUNDING_TOLERANCE * mean_square else 0.0


@dataclass
class _FittedTree:
    """A tree's per-node statistics, plus the binned split condition, gain and MLlib split of each internal node."""

    sums: dict[int, np.ndarray] = field(default_factory=dict)
    tests: Tests = field(default_factory=dict)
    splits: dict[int, tuple[float, tuple]] = field(default_factory=dict)

    @property
    def leaves(self) -> list[int]:
        return [node for node in self.sums if node not in self.tests]

    def outputs(self, weight: float) -> Tree:
        return self.tests, {
            node: weight * float(_mean(self.sums[node])) for node in self.leaves
        }

    def saved_nodes(self) -> Iterator[tuple]:
        """Yield the nodes in MLlib's saved model format, numbered in depth-first order."""
        ids = {node: node_id for node_id, node in enumerate(sorted(self.sums, key=bin))}
        for node, node_id in ids.items():
            sums, (gain, split) = self.sums[node], self.splits.get(
                node, (-1.0, (-1, [], -1))
            )
            children = ids.get(2 * node, -1), ids.get(2 * node + 1, -1)
            yield node_id, _mean(sums), _variance(sums), sums[:ROWS].tolist(), int(
                sums[ROWS]
            ), gain, *children, split


def _grow_tree(
    histogram_fn: Callable[[Tests, list[int]], np.ndarray],
    splits: _CandidateSplits,
    feature_subsets: Iterator[list[int]],
    estimator: GBTClassifier,
) -> _FittedTree:
    """Grow a single tree, making one pass over the data per level."""
    tree = _FittedTree()
    max_depth = estimator.getMaxDepth()
    min_rows = estimator.getMinInstancesPerNode()
    level_histograms = {1: histogram_fn(tree.tests, [1])[0]}
    tree.sums[1] = level_histograms[1][: splits.widths[0]].sum(axis=0)
    for remaining_depth in reversed(range(max_depth)):
        children = []
        for node, histogram in level_histograms.items():
            tree.sums[node] = histogram[: splits.widths[0]].sum(axis=0)
            if _variance(tree.sums[node]) and splits.apply_best(
                tree, node, histogram, next(feature_subsets), min_rows
            ):
                children.append((2 * node, 2 * node + 1))
        if not children or not remaining_depth:
            break
        smaller_children = [
            min(pair, key=lambda child: tree.sums[child][ROWS]) for pair in children
        ]
        child_histograms = dict(
            zip(smaller_children, histogram_fn(tree.tests, smaller_children))
        )
        for child in smaller_children:
            sibling_histogram = level_histograms[child // 2] - child_histograms[child]
            child_histograms[child ^ 1] = np.where(
                sibling_histogram[:, [ROWS]] > 0, sibling_histogram, 0
            )
        # The most recently created node samples its feature subset first.
        level_histograms = {
            child: child_histograms[child]
            for pair in reversed(children)
            for child in reversed(pair)
        }
    return tree


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[_FittedTree],
    num_slots: int,
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model by writing them in its saved model format and loading the result."""

    def build_metadata(class_name: str, uid: str, **extra) -> str:
        base = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps({**base, "paramMap": {}, "defaultParamMap": {}, **extra})

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_fields = {
        "paramMap": params,
        "numFeatures": num_slots,
        "numTrees": len(trees),
    }
    weights = [1.0] + [estimator.getStepSize()] * (len(trees) - 1)
    tree_rows = [
        (n, build_metadata("regression.DecisionTreeRegressionModel", f"dtr_{n}"), w)
        for n, w in enumerate(weights)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in tree.saved_nodes()
    ]
    tables = {
        "treesMetadata": (tree_rows, "treeID int, metadata string, weights double"),
        "data": (node_rows, _NODE_SCHEMA),
    }
    with staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        model_metadata = build_metadata(
            "classification.GBTClassificationModel", estimator.uid, **model_fields
        )
        write_text(spark, f"{staging_dir}/metadata/part-00000", model_metadata)
        for name, table in tables.items():
            small_table(spark, *table).coalesce(1).write.parquet(
                f"{staging_dir}/{name}"
            )
        return GBTClassificationModel.load(staging_dir)
