"""Gradient-boosted trees for training sets with millions of distinct rows.

``GBTClassifier`` builds and caches several objects per row and tree. This module instead caches rows as array blocks,
with one byte per feature. Each job aggregates residuals into histograms by node and bin pair, which is enough to grow
two tree levels at once. Only the histograms are collected to the driver. Candidate splits, loss, gains and tree weights
match MLlib's, so the trees are identical except where two splits tie.
"""

import gc
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col

from loanprism import scratch
from loanprism.functions.risk import from_log_odds

# Sized so that a block's arrays and the joint histogram of two feature groups fit in the CPU cache, and a cell index
# fits in one byte.
_BLOCK_ROWS = 65_536
_GROUP_CELLS = 256

# Maximum number of pair histogram entries a task may return. Above this, a job grows one level instead of two.
_MAX_PAIR_SUMS = 1 << 16

# With more tasks than this, histograms are partially aggregated on the executors first.
_MERGED_TASKS = 64

# Blocks are already serialized. Any other storage level would compress them and then decompress them on every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Until this many trees are pending, reapplying them on every pass is cheaper than caching updated margins.
_PENDING_TREES = 7

# Recompute margins from the base blocks after this many trees to keep the lineage short without checkpointing.
_CHAINED_TREES = 15 * _PENDING_TREES

_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


@dataclass
class _Node:
    """A tree node. Rows whose ``feature`` bin is at most ``last_bin`` go to node ``left``, the rest to ``left + 1``."""

    weight: float
    value: float
    gain: float = -1.0
    feature: int = -1
    last_bin: int = -1
    left: int = -1


_Tree = list[_Node]
_Ensemble = list[tuple[_Tree, float]]


@dataclass
class _RootHistogram:
    """The root node's latest pair histogram, cached because its weights are the same for every tree."""

    sums: np.ndarray | None = None


class _Block(NamedTuple):
    """A block of training rows stored as arrays.

    ``bins`` has shape (features, rows). Signs are 1 for a default and -1 otherwise. Margins are half the log-odds.
    """

    bins: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    margins: np.ndarray | None = None

    def residuals(self) -> np.ndarray:
        """Return the next tree's targets: the signs for the first tree, then the negative gradient of the log loss."""
        if self.margins is None:
            return self.signs
        return 4 * self.signs / (1 + np.exp(2 * self.signs * self.margins))


class _HistogramLayout:
    """Histogram offsets and feature groups for features with ``sizes`` bins.

    A cell is one combination of bins across a group's features. Histograms concatenate the bins of all features.
    Entries are complex so that one addition updates both statistics: the real part is the weight and the imaginary
    part is the weighted residual.
    """

    def __init__(self, sizes: Sequence[int]):
        self.sizes = list(sizes)
        self.starts = np.cumsum([0, *sizes])
        self.groups = _feature_groups(sizes)
        self.cells = [
            math.prod(sizes[feature] for feature in group) for group in self.groups
        ]

    def cells_of(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's cell index in each feature group, with shape (groups, rows)."""
        cells = bins[[first_feature for first_feature, *_ in self.groups]]
        for group_cells, (_, *other_features) in zip(cells, self.groups):
            for feature in other_features:
                group_cells *= self.sizes[feature]
                group_cells += bins[feature]
        return cells

    def members(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each group, the histogram indices of its bins and a (bins, cells) indicator matrix."""
        for group in self.groups:
            shape = [self.sizes[feature] for feature in group]
            bin_indices = np.concatenate(
                [np.arange(*self.starts[feature : feature + 2]) for feature in group]
            )
            indicators = [
                np.arange(size)[:, None] == bins.ravel()
                for size, bins in zip(shape, np.indices(shape))
            ]
            yield bin_indices, np.concatenate(indicators, dtype=np.float64)

    def pairs(self) -> np.ndarray:
        """Return an upper-triangular mask of the bin pairs a row can have. The diagonal represents single bins."""
        features = np.repeat(range(len(self.sizes)), self.sizes)
        return (features[:, None] < features) | np.eye(len(features), dtype=bool)

    def has_room_for_pairs(self, nodes: int) -> bool:
        num_entries = nodes * sum(map(math.prod, combinations(self.sizes, 2)))
        return 0 < num_entries <= _MAX_PAIR_SUMS and max(self.sizes) <= _GROUP_CELLS


class BlockModel(GBTClassificationModel):
    """An MLlib model that also keeps its trees in Python for vectorized scoring. It is saved as a plain MLlib model."""

    ensemble: _Ensemble
    cuts: Sequence[Sequence[float]]

    @classmethod
    def of(
        cls,
        model: GBTClassificationModel,
        ensemble: _Ensemble,
        thresholds: Sequence[Sequence[float]],
    ) -> Self:
        # Copy the Java object: a model releases it when garbage-collected, so it cannot be shared.
        block_model = cls(model._java_obj.copy(model._empty_java_param_map()))
        block_model.ensemble, block_model.cuts = ensemble, thresholds
        return model._copyValues(block_model)

    def probability(self, columns: Sequence[str]) -> Column:
        """Return the probability of default, matching ``transform`` on a vector of ``columns``. Nulls are an error."""
        ensemble, thresholds = self.ensemble, self.cuts

        @arrow_udf("double")
        def margin(*features: pa.Array) -> pa.Array:
            bins = _bin_features(thresholds, [column.to_numpy() for column in features])
            return pa.array(_accumulate_margins(ensemble, bins))

        return from_log_odds(
            2 * margin(*[col(name).cast("double") for name in columns])
        )


def fit_in_blocks(
    estimator: GBTClassifier, rows: DataFrame, columns: Sequence[str]
) -> BlockModel:
    """Fit the equivalent of ``estimator.fit(rows)``, assuming integer weights and no subsampling.

    ``columns`` lists the columns of the feature vector, which are all treated as ordered features.
    """
    thresholds = _candidate_splits(estimator, rows)
    layout = _HistogramLayout([len(edges) + 1 for edges in thresholds])
    tree_weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    ensemble: _Ensemble = []
    pending: _Ensemble = []
    root = _RootHistogram()
    training_df = rows.select(
        estimator.getLabelCol(), estimator.getWeightCol(), *columns
    )
    base_blocks = previous_blocks = blocks = _build_blocks(
        training_df, thresholds
    ).persist(_STORAGE)
    try:
        for tree_weight in tree_weights:
            if len(pending) == _PENDING_TREES:
                source_blocks, trees_to_apply = (
                    (blocks, pending)
                    if len(ensemble) % _CHAINED_TREES
                    else (base_blocks, ensemble[:])
                )
                previous_blocks, pending = blocks, []
                blocks = source_blocks.mapPartitions(
                    partial(_update_partition_margins, trees_to_apply)
                ).persist(_STORAGE)
            pending.append(
                (
                    _grow(blocks, pending, layout, estimator.getMaxDepth(), root),
                    tree_weight,
                )
            )
            ensemble.append(pending[-1])
            if previous_blocks is not base_blocks and previous_blocks.is_cached:
                previous_blocks.unpersist()
    finally:
        for cached_rdd in (base_blocks, previous_blocks, blocks):
            cached_rdd.unpersist()
    return BlockModel.of(
        _to_mllib_model(rows.sparkSession, estimator, ensemble, thresholds),
        ensemble,
        thresholds,
    )


def _candidate_splits(estimator: GBTClassifier, rows: DataFrame) -> list[list[float]]:
    """Return the split thresholds ``estimator`` would consider for each feature. MLlib exposes them only in the JVM."""
    jvm = rows.sparkSession._jvm
    dataset_utils, tree_metadata, random_forest = (
        getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")
        for name in (
            "util.DatasetUtils",
            "tree.impl.DecisionTreeMetadata",
            "tree.impl.RandomForest",
        )
    )
    estimator._transfer_params_to_java()
    instances = dataset_utils.extractInstances(
        estimator._java_obj, rows._jdf, jvm.scala.Option.empty()
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    splits = random_forest.findSplits(
        instances, tree_metadata.buildMetadata(instances, strategy), estimator.getSeed()
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def _bin_dtype(thresholds: Sequence[Sequence[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _bin_features(
    thresholds: Sequence[Sequence[float]], features: Sequence[np.ndarray]
) -> np.ndarray:
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(thresholds, features, strict=True)
    ]
    return np.array(bins, _bin_dtype(thresholds))


def _build_blocks(training_df: DataFrame, thresholds: Sequence[Sequence[float]]) -> RDD:
    """Pack rows of ``(label, weight, *features)`` into blocks without a shuffle."""
    bin_dtype = _bin_dtype(thresholds)

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_arrays = []
        for batch in batches:
            labels, weights, *features = (column.to_numpy() for column in batch.columns)
            bins = _bin_features(thresholds, features)
            batch_arrays.append(
                (bins, (2 * labels - 1).astype(np.int8), weights.astype(np.float64))
            )
        if not batch_arrays:
            return
        arrays = [np.concatenate(chunks, axis=-1) for chunks in zip(*batch_arrays)]
        for start in range(0, arrays[0].shape[-1], _BLOCK_ROWS):
            block = [
                [array[..., start : start + _BLOCK_ROWS].tobytes()] for array in arrays
            ]
            yield pa.record_batch(block, names=["bins", "signs", "weights"])

    def deserialize_block(row: Row) -> _Block:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(len(thresholds), -1)
        return _Block(
            bins,
            np.frombuffer(row.signs, np.int8),
            np.frombuffer(row.weights, np.float64),
        )

    serialized_df = training_df.mapInArrow(
        serialize_blocks, "bins binary, signs binary, weights binary"
    )
    return serialized_df.rdd.mapPartitions(
        lambda rows: [deserialize_block(row) for row in rows]
    )


def _leaf_indices(tree: _Tree, bins: np.ndarray, node_index: int = 0) -> np.ndarray:
    """Return the index of the leaf each row reaches when traversing ``tree`` from ``node_index``."""
    node = tree[node_index]
    index_dtype = np.min_scalar_type(len(tree))
    if node.left < 0:
        return np.full(bins.shape[1], node_index, index_dtype)
    goes_right = (bins[node.feature] > node.last_bin).view(np.uint8)
    if tree[node.left].left < 0 and tree[node.left + 1].left < 0:
        return np.add(goes_right, index_dtype.type(node.left), dtype=index_dtype)
    left = _leaf_indices(tree, bins, node.left)
    right = _leaf_indices(tree, bins, node.left + 1)
    # Branchless equivalent of np.where(goes_right, right, left).
    right ^= left
    right *= goes_right
    left ^= right
    return left


def _accumulate_margins(
    ensemble: _Ensemble, bins: np.ndarray, margins: np.ndarray | None = None
) -> np.ndarray | None:
    for tree, tree_weight in ensemble:
        updates = np.array([tree_weight * node.value for node in tree]).take(
            _leaf_indices(tree, bins)
        )
        margins = updates if margins is None else margins + updates
    return margins


def _with_updated_margins(ensemble: _Ensemble, block: _Block) -> _Block:
    return block._replace(
        margins=_accumulate_margins(ensemble, block.bins, block.margins)
    )


def _update_partition_margins(
    ensemble: _Ensemble, blocks: Iterable[_Block]
) -> list[_Block]:
    """Add the ensemble's predictions to each block's margins.

    All input is read before any output is written, so the worker's socket never blocks in both directions.
    """
    return [_with_updated_margins(ensemble, block) for block in blocks]


def _feature_groups(sizes: Sequence[int]) -> list[list[int]]:
    """Pack features into a few balanced groups, each with few enough bin combinations to share one histogram."""

    def count_cells(group: Sequence[int]) -> int:
        return math.prod(sizes[feature] for feature in group)

    for num_groups in range(2, len(sizes)):
        groups = [[] for _ in range(num_groups)]
        for feature in sorted(range(len(sizes)), key=lambda feature: -sizes[feature]):
            min(groups, key=lambda group: (count_cells(group), len(group))).append(
                feature
            )
        if all(
            len(group) == 1 or count_cells(group) <= _GROUP_CELLS for group in groups
        ):
            return groups
    return [[feature] for feature in range(len(sizes))]


@cache
def _freeze_imports() -> None:
    """Exclude imported modules from the worker's per-task GC, as scanning them takes as long as a short task."""
    gc.freeze()


def _group_rows_by_node(
    pending: _Ensemble,
    tree: _Tree,
    nodes: Sequence[int],
    block: _Block,
    codes: np.ndarray,
    with_weights: bool = True,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ``codes`` (bin or cell indices) and histogram statistics of the block's rows in each node."""
    residuals = _with_updated_margins(pending, block).residuals()
    if with_weights:
        row_stats = block.weights.astype(np.complex128)
        np.multiply(block.weights, residuals, out=row_stats.imag)
    else:
        # A plain product would inherit the block's unpickled dtype, which makes np.add.at many times slower.
        row_stats = np.multiply(block.weights, residuals, out=np.empty(len(residuals)))
    if len(tree) == 1:
        return [(codes, row_stats)]
    leaves = _leaf_indices(tree, block.bins)
    rows_by_node = (np.flatnonzero(leaves == node_index) for node_index in nodes)
    return [(codes.take(rows, axis=1), row_stats.take(rows)) for rows in rows_by_node]


def _bin_histograms(
    pending: _Ensemble,
    tree: _Tree,
    nodes: range,
    layout: _HistogramLayout,
    blocks: Iterable[_Block],
) -> Iterator[np.ndarray]:
    """Yield a partition's histograms as a single array indexed by node and bin."""
    hists = np.zeros((len(nodes), layout.starts[-1]), np.complex128)
    for block in blocks:
        for node_hist, (bins, row_stats) in zip(
            hists, _group_rows_by_node(pending, tree, nodes, block, block.bins)
        ):
            for start, feature_bins in zip(layout.starts, bins):
                np.add.at(node_hist[start:], feature_bins.astype(np.intp), row_stats)
    yield hists


def _pair_histograms(
    pending: _Ensemble,
    tree: _Tree,
    nodes: Sequence[int],
    layout: _HistogramLayout,
    with_weights: bool,
    blocks: Iterable[_Block],
) -> Iterator[np.ndarray]:
    """Yield a partition's histograms as a single array indexed by node and bin pair.

    Each row is accumulated once per pair of feature groups. If ``with_weights`` is false, the histograms are
    real-valued and contain only the weighted residuals.
    """
    _freeze_imports()
    bin_indices, indicators = zip(*layout.members())
    hists = np.zeros(
        (len(nodes), layout.starts[-1], layout.starts[-1]),
        np.complex128 if with_weights else np.float64,
    )
    stats_by_block = [
        _group_rows_by_node(
            pending, tree, nodes, block, layout.cells_of(block.bins), with_weights
        )
        for block in blocks
    ]
    for node_hist, node_stats in zip(hists, zip(*stats_by_block)):
        marginals = {}
        for col_group, row_group in combinations(range(len(layout.groups)), 2):
            cell_hist = np.zeros(
                (layout.cells[row_group], layout.cells[col_group]), hists.dtype
            )
            for cells, row_stats in node_stats:
                flat_indices = (
                    cells[row_group].astype(np.uint16) * layout.cells[col_group]
                    + cells[col_group]
                )
                np.add.at(cell_hist.ravel(), flat_indices.astype(np.intp), row_stats)
            rows, columns = np.ix_(bin_indices[row_group], bin_indices[col_group])
            # Viewing complex values as pairs of floats halves the number of multiplications.
            bin_cell_hist = (indicators[row_group] @ cell_hist.view(np.float64)).view(
                hists.dtype
            )
            node_hist[rows, columns] = node_hist[columns, rows] = (
                bin_cell_hist @ indicators[col_group].T
            )
            marginals[row_group], marginals[col_group] = cell_hist.sum(
                axis=1
            ), cell_hist.sum(axis=0)
        for group, (group_bins, indicator) in enumerate(zip(bin_indices, indicators)):
            node_hist[np.ix_(group_bins, group_bins)] = (
                indicator * marginals[group]
            ) @ indicator.T
    yield hists[:, layout.pairs()]


def _sum_partitions(
    blocks: RDD, aggregate_partition: Callable[[Iterable[_Block]], Iterator[np.ndarray]]
) -> np.ndarray:
    reduce_depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), _MERGED_TASKS))
    return blocks.mapPartitions(aggregate_partition).treeReduce(np.add, reduce_depth)


def _aggregate_pair_histograms(
    blocks: RDD,
    pending: _Ensemble,
    tree: _Tree,
    nodes: range,
    layout: _HistogramLayout,
    root: _RootHistogram,
) -> np.ndarray:
    """Compute each node's pair histogram in one job, aggregating only what cannot be derived from ``root``."""

    def aggregate(node_indices: Sequence[int], with_weights: bool = True) -> np.ndarray:
        return _sum_partitions(
            blocks,
            partial(
                _pair_histograms, pending, tree, node_indices, layout, with_weights
            ),
        )

    if len(tree) == 1:
        root.sums = (
            aggregate(nodes)
            if root.sums is None
            else root.sums.real + 1j * aggregate(nodes, with_weights=False)
        )
        return root.sums
    weights = [tree[node_index].weight for node_index in nodes]
    if sum(weights) < tree[0].weight:
        return aggregate(nodes)
    # These nodes cover every row, so derive the largest node's histogram by subtracting the others from the root's.
    # Zero its empty bins to discard floating-point error.
    largest = int(np.argmax(weights))
    other_hists = aggregate([*nodes[:largest], *nodes[largest + 1 :]])
    largest_hist = root.sums[0] - other_hists.sum(axis=0)
    return np.insert(
        other_hists, largest, np.where(largest_hist.real > 0, largest_hist, 0), axis=0
    )


def _grow(
    blocks: RDD,
    pending: _Ensemble,
    layout: _HistogramLayout,
    depth: int,
    root: _RootHistogram,
) -> _Tree:
    """Fit a regression tree to the residuals after the ``pending`` trees, growing two levels per job when possible."""
    tree = [_Node(0.0, 0.0)]
    nodes = range(1)
    level = 0
    while nodes and level < max(depth, 1):
        use_pairs = depth - level > 1 and layout.has_room_for_pairs(len(nodes))
        if use_pairs:
            hists = _aggregate_pair_histograms(
                blocks, pending, tree, nodes, layout, root
            )
            pair_hists = np.zeros(
                (len(nodes), layout.starts[-1], layout.starts[-1]), np.complex128
            )
            pair_hists[:, layout.pairs()] = pair_hists.swapaxes(1, 2)[
                :, layout.pairs()
            ] = hists
            hists = pair_hists.diagonal(axis1=1, axis2=2)
        else:
            hists = _sum_partitions(
                blocks, partial(_bin_histograms, pending, tree, nodes, layout)
            )
        if level == 0:
            total = complex(hists[0, : layout.sizes[0]].sum())
            tree[0] = _Node(total.real, total.imag / total.real)
        if level < depth:
            parents, nodes = nodes, _split_nodes(tree, nodes, layout, hists)
        if use_pairs:
            child_hists = [
                hist
                for parent, pairs in zip(parents, pair_hists)
                for hist in _child_histograms(tree[parent], layout, pairs)
            ]
            nodes = _split_nodes(tree, nodes, layout, child_hists)
        level += 2 if use_pairs else 1
    return tree


def _child_histograms(
    node: _Node, layout: _HistogramLayout, pairs: np.ndarray
) -> list[np.ndarray]:
    """Derive the bin histograms of a node's children from its pair histogram. Return an empty list for a leaf."""
    if node.left < 0:
        return []
    feature_hist = pairs[layout.starts[node.feature] : layout.starts[node.feature + 1]]
    return [
        child_pairs.sum(axis=0)
        for child_pairs in np.split(feature_hist, [node.last_bin + 1])
    ]


def _split_nodes(
    tree: _Tree, nodes: range, layout: _HistogramLayout, hists: Iterable[np.ndarray]
) -> range:
    """Split ``nodes`` using their bin histograms and return the indices of their children."""
    first_child = len(tree)
    for node_index, node_hist in zip(nodes, hists, strict=True):
        _split_node(tree, tree[node_index], layout, node_hist)
    return range(first_child, len(tree))


def _split_node(
    tree: _Tree, node: _Node, layout: _HistogramLayout, hist: np.ndarray
) -> None:
    """Split ``node`` to maximize variance reduction, breaking ties by lowest feature index, then lowest bin."""
    left_stats = np.concatenate(
        [feature_hist.cumsum() for feature_hist in np.split(hist, layout.starts[1:-1])]
    )
    child_stats = np.array(
        [
            left_stats,
            left_stats[layout.starts[1:] - 1].repeat(layout.sizes) - left_stats,
        ]
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        weights = child_stats.real
        means = child_stats.imag / child_stats.real
        balance = weights[0] * weights[1] / node.weight**2
        gains = np.where(balance > 0, balance * (means[0] - means[1]) ** 2, 0.0)
    best = int(gains.argmax())
    if gains[best] > 0:
        node.feature = int(np.searchsorted(layout.starts, best, "right")) - 1
        node.gain, node.last_bin, node.left = (
            float(gains[best]),
            best - int(layout.starts[node.feature]),
            len(tree),
        )
        tree.extend(map(_Node, weights[:, best].tolist(), means[:, best].tolist()))


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    ensemble: _Ensemble,
    thresholds: Sequence[Sequence[float]],
) -> GBTClassificationModel:
    """Convert the ensemble to an MLlib model by writing it in MLlib's persistence format and loading it back.

    Variances do not affect predictions and are stored as NaN.
    """

    def build_metadata(
        class_name: str, params: dict[str, object], **extra_fields: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    def serialize_node(node_index: int, node: _Node) -> tuple:
        impurity_stats = [node.weight, node.weight * node.value, math.nan]
        right, threshold = (
            (node.left + 1, [thresholds[node.feature][node.last_bin]])
            if node.left > 0
            else (-1, [])
        )
        split = (node.feature, threshold, -1)
        return (
            node_index,
            node.value,
            math.nan,
            impurity_stats,
            round(node.weight),
            node.gain,
            node.left,
            right,
            split,
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    extra_fields = {"numFeatures": len(thresholds), "numTrees": len(ensemble)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **extra_fields
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    trees = [
        (tree_id, tree_metadata, tree_weight)
        for tree_id, (_, tree_weight) in enumerate(ensemble)
    ]
    nodes = [
        (tree_id, serialize_node(*node))
        for tree_id, (tree, _) in enumerate(ensemble)
        for node in enumerate(tree)
    ]

    folder = scratch.create_folder(spark, "trees")
    spark.createDataFrame([(model_metadata,)], "value string").repartition(
        1
    ).write.text(f"{folder}/metadata")
    spark.createDataFrame(
        trees, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(nodes, _NODE_SCHEMA).write.parquet(f"{folder}/data")
    return GBTClassificationModel.load(folder)
