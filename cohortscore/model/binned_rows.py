"""Executor-side operations on blocks of binned training rows: tree traversal and residual aggregation."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a single class: (label sign, row weight, bins indexed by feature and row, current margin per row).
Block = tuple[float, float, np.ndarray, np.ndarray]

# Split conditions by internal node, parents first. The root is node 1, and node n has children 2n and 2n + 1.
# Each condition is (feature, low bin, high bin, whether rows inside that range go left).
Tests = dict[int, tuple[int, int, int, bool]]

# A tree's split conditions and each leaf's contribution to the margin.
Tree = tuple[Tests, dict[int, float]]

BLOCK_SCHEMA = "sign double, weight double, rows int, bins binary"

# Indices of the per-bin histogram statistics, in the order in which MLlib saves node statistics.
WEIGHT, RESIDUALS, SQUARES, ROWS = range(4)

# A block and its aggregation table should fit in a core's CPU cache.
_BLOCK_ROWS = 2**15
_TABLE_CELLS = 2**13


def bin_rows(
    thresholds: Sequence[np.ndarray],
    widths: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map imputed numeric values and category indices to one bin per raw feature. A category's bin is its index."""
    cardinalities = np.array(widths[len(thresholds) :], int)
    for batch in batches:
        values, indices = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("numbers", "places")
        )
        by_feature = [
            *map(np.searchsorted, thresholds, values.T),
            *np.where(indices < cardinalities, indices, 0).T,
        ]
        bins = np.array(by_feature, _get_bin_dtype(widths))
        labels = batch["label"].to_numpy()
        for label, first, count in zip(
            *np.unique(labels, return_index=True, return_counts=True)
        ):
            block = (
                2 * label - 1,
                batch["weight"][first].as_py(),
                np.int32(count),
                bins[:, labels == label].tobytes(),
            )
            yield pa.record_batch(
                [pa.array([value]) for value in block],
                ["sign", "weight", "rows", "bins"],
            )


def _get_bin_dtype(widths: Sequence[int]) -> np.dtype:
    return np.min_scalar_type(max(widths) - 1)


def gather_blocks(widths: Sequence[int], pieces: Iterable[tuple]) -> Iterator[Block]:
    """Merge the output of ``bin_rows`` into blocks of bounded size, with margins initialised to zero."""
    buffers: dict[tuple[float, float], list[np.ndarray]] = {}

    def flush(key: tuple[float, float]) -> Block:
        bins = np.concatenate(buffers.pop(key), axis=1)
        return *key, bins, np.zeros(bins.shape[1])

    for sign, weight, num_rows, data in pieces:
        chunks = buffers.setdefault((sign, weight), [])
        chunks.append(
            np.frombuffer(data, _get_bin_dtype(widths)).reshape(len(widths), num_rows)
        )
        if sum(chunk.shape[1] for chunk in chunks) >= _BLOCK_ROWS:
            yield flush((sign, weight))
    yield from map(flush, list(buffers))


def _is_in_bin_range(bins: np.ndarray, low: int, high: int) -> np.ndarray:
    return (bins >= low) & (bins <= high) if low else bins <= high


def _compute_leaf_masks(tests: Tests, bins: np.ndarray) -> dict[int, np.ndarray]:
    """Return a boolean mask of the rows assigned to each leaf."""
    masks = {1: np.ones(bins.shape[1], bool)}
    for node, (feature, low, high, inside_goes_left) in tests.items():
        node_mask = masks.pop(node)
        inside = node_mask & _is_in_bin_range(bins[feature], low, high)
        masks[2 * node + (not inside_goes_left)], masks[2 * node + inside_goes_left] = (
            inside,
            node_mask ^ inside,
        )
    return masks


def _compute_leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return each row's index into the tree's leaf values."""
    tests, leaf_values = tree
    indices = dict(
        zip(
            leaf_values,
            np.arange(len(leaf_values), dtype=np.min_scalar_type(len(leaf_values))),
        )
    )
    for node, (feature, low, high, inside_goes_left) in reversed(tests.items()):
        inside = indices.pop(2 * node + (not inside_goes_left))
        outside = indices.pop(2 * node + inside_goes_left)
        # Branchless equivalent of ``np.where``.
        indices[node] = outside ^ (
            (inside ^ outside)
            * _is_in_bin_range(bins[feature], low, high).view(np.uint8)
        )
    return np.full(bins.shape[1], indices[1], np.intp)


def _get_leaf_values(tree: Tree) -> np.ndarray:
    return np.array(list(tree[1].values()))


def _compute_residuals(
    sign: float, margins: np.ndarray, is_first_tree: bool
) -> np.ndarray:
    """Return the pseudo-residuals: label signs for the first tree, the negative loss gradient for later trees."""
    return (
        np.full(len(margins), sign)
        if is_first_tree
        else 4 * sign / (1 + np.exp(2 * sign * margins))
    )


def add_trees(trees: Sequence[Tree], block: Block) -> Block:
    """Return the block with the predictions of ``trees`` added to its margins."""
    sign, weight, bins, margins = block
    for tree in trees:
        margins = margins + _get_leaf_values(tree).take(
            _compute_leaf_indices(tree, bins)
        )
    return sign, weight, bins, margins


def sum_leaf_squares(
    trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Compute the weighted sum of squared pseudo-residuals for every leaf of the full ensemble, in order."""
    totals = [np.zeros(len(leaf_values)) for _, leaf_values in trees]
    for sign, weight, bins, _ in blocks:
        margins = np.zeros(bins.shape[1])
        for tree_id, (tree, total) in enumerate(zip(trees, totals)):
            indices = _compute_leaf_indices(tree, bins)
            total += weight * np.bincount(
                indices,
                _compute_residuals(sign, margins, tree_id == 0) ** 2,
                len(total),
            )
            margins += _get_leaf_values(tree).take(indices)
    yield np.concatenate(totals)


def sum_residuals(
    widths: Sequence[int],
    newer: Sequence[Tree],
    tests: Tests,
    nodes: Sequence[int],
    is_first_tree: bool,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Build one histogram per node over all feature bins. ``newer`` holds the trees not yet added to the margins.

    ``SQUARES`` is populated only for the first feature's bins, as split selection needs just the node total.
    """
    bundles = _bundle_features(widths, _TABLE_CELLS // len(nodes))
    tables = [
        np.zeros((4, math.prod(bundle.values()) * len(nodes))) for bundle in bundles
    ]
    sum_sq = np.zeros(widths[0] * len(nodes))
    for sign, weight, bins, margins in blocks:
        node_idx = np.zeros(len(margins), np.uint16)
        if tests:
            leaf_masks = _compute_leaf_masks(tests, bins)
            rows_by_node = [np.flatnonzero(leaf_masks[node]) for node in nodes]
            node_idx = np.repeat(
                np.arange(len(nodes), dtype=np.uint16), list(map(len, rows_by_node))
            )
            row_idx = np.concatenate(rows_by_node)
            bins = bins.take(row_idx, axis=1)
            margins = margins.take(row_idx)
        *_, margins = add_trees(newer, (sign, weight, bins, margins))
        residuals = _compute_residuals(sign, margins, is_first_tree)
        sum_sq += weight * np.bincount(
            _cells({0: widths[0]}, bins, node_idx, len(sum_sq)),
            residuals**2,
            len(sum_sq),
        )
        for bundle, sums in zip(bundles, tables):
            num_cells = sums.shape[1]
            cell_idx = _cells(bundle, bins, node_idx, num_cells)
            counts = np.bincount(cell_idx, minlength=num_cells).astype(float)
            sums[WEIGHT] += weight * counts
            sums[RESIDUALS] += weight * np.bincount(cell_idx, residuals, num_cells)
            sums[ROWS] += counts
    by_feature = {}
    for bundle, table in zip(bundles, tables):
        for feature, width in bundle.items():
            joint_histogram = table.reshape(4, len(nodes), width, -1)
            by_feature[feature], table = joint_histogram.sum(
                axis=3
            ), joint_histogram.sum(axis=2)
    by_feature[0][SQUARES] = sum_sq.reshape(len(nodes), -1)
    yield np.concatenate(
        [by_feature[feature] for feature in range(len(widths))], axis=2
    ).transpose(1, 2, 0)


def _bundle_features(
    widths: Sequence[int], max_joint_bins: int
) -> list[dict[int, int]]:
    """Group features into ``{feature: width}`` bundles small enough to share one joint histogram."""
    bundles: list[dict[int, int]] = []
    for feature, width in sorted(enumerate(widths), key=lambda entry: -entry[1]):
        for bundle in bundles:
            if math.prod(bundle.values()) * width <= max_joint_bins:
                bundle[feature] = width
                break
        else:
            bundles.append({feature: width})
    return bundles


def _cells(
    bundle: dict[int, int], bins: np.ndarray, node_idx: np.ndarray, num_cells: int
) -> np.ndarray:
    """Return each row's flat index into a table of ``num_cells`` cells, ordered by node and then by bins."""
    cell_idx = node_idx.astype(np.min_scalar_type(num_cells))
    for feature, width in bundle.items():
        cell_idx *= width
        cell_idx += bins[feature]
    return cell_idx.astype(np.intp)
