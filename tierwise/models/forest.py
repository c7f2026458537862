"""A histogram-based random forest for large datasets, grown level by level.

Each level takes one scan and one shuffle. Each task counts its rows by tree, node, candidate
feature, class and bin. These histograms are summed per tree and used to select the best splits.
Only the trees are collected to the driver, and their size is bounded by their depth.

No state is stored per (row, tree) pair: a row's bootstrap count is derived from a hash of its id,
and its node is found by traversing the tree. Counts are integers, so the forest is independent of
row order and the number of partitions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.models.binning import BINS, Binning
from tierwise.models.preparation import ModellingSet, feature_entries
from tierwise.operators.frames import project
from tierwise.rules import TrainingRules
from tierwise.shipping import ship_library
from tierwise.sources import storage
from tierwise.sources.sinks import publish_table, read_document, write_document

# Keep tasks large, since each shuffles histograms for every node regardless of its row count.
# A task uses about 100 bytes of memory per row.
ROWS_PER_TASK = 600_000

# Histograms are built this many rows at a time so the working set fits in the CPU cache.
ROWS_PER_BLOCK = 50_000

# ``place`` is the split feature index (-1 for a leaf); a row goes right if its bin exceeds ``cut``.
# The bits of ``path`` encode the branches from the root. Nodes are ordered by depth and path.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("depth", "path", "place", "cut")]
    + [("share", "f8"), ("gain", "f8")]
)

# Maps a 16-bit hash to the row's bootstrap sample count, distributed as Poisson(1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Hashed ids, labels, bin codes and split bitmaps (:meth:`Binning.sides`) for a block of rows.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedForest:
    """Trees stored as :data:`NODE_DTYPE` arrays, with the binning their split thresholds use."""

    binning: Binning
    trees: list[np.ndarray]

    @classmethod
    def fit(
        cls, training: DataFrame, data: ModellingSet, rules: TrainingRules
    ) -> "BinnedForest":
        """Fit a class-balanced forest on all of the modelling set's training rows."""
        ship_library(training.sparkSession)
        binning = Binning.learn(training, data, rules)
        blocks = _encode_blocks(training, data, binning, rules.seed)
        forest = cls(
            binning, [np.array([(0, 0, -1, 0, 0.5, 0)], NODE_DTYPE)] * rules.trees
        )
        for depth in range(rules.max_depth):
            forest = _grow_level(forest, blocks, depth, data.class_sizes, rules)
        return forest

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, the leaf's positive-class probability averaged over all trees."""
        ship_library(rows.sparkSession)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def predict_proba(indices: pa.Array, values: pa.Array) -> pa.Array:
            binning = broadcast_model.value.binning
            trees = broadcast_model.value.trees
            codes = binning.codes(indices, values)
            split_masks = binning.sides(codes)
            row_indices = np.arange(len(codes))
            probabilities = (
                tree["share"].take(
                    _assign_leaves(tree, binning, split_masks, row_indices)
                )
                for tree in trees
            )
            return pa.array(sum(probabilities) / len(trees))

        vector = feature_entries(rows)
        return rows.withColumn(
            "prediction", predict_proba(vector["indices"], vector["values"])
        )

    def importances(self) -> np.ndarray:
        """Return each feature's impurity decrease, normalised per tree and averaged over trees."""
        importances = np.zeros(len(self.binning.columns))
        for tree in self.trees:
            splits = tree[tree["place"] >= 0]
            np.add.at(
                importances, splits["place"], splits["gain"] / splits["gain"].sum()
            )
        return importances / (importances.sum() or 1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest as a table with one row per tree, plus the binning metadata."""
        fields = {
            name: [tree[name].copy() for tree in self.trees]
            for name in NODE_DTYPE.names
        }
        trees_df = spark.createDataFrame(
            pa.table({"tree": np.arange(len(self.trees)), **fields})
        )
        publish_table(trees_df, f"{path}/data")
        edges = [feature_edges.tolist() for feature_edges in self.binning.edges]
        bins = {"edges": edges, "columns": self.binning.columns.tolist()}
        write_document(spark, bins, f"{path}/bins")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForest":
        """Load a forest written by :meth:`save`."""
        bins = read_document(spark, f"{path}/bins")
        tree_rows = (
            spark.read.parquet(f"{path}/data").toArrow().sort_by("tree").to_pylist()
        )
        trees = [
            np.array(list(zip(*map(tree.get, NODE_DTYPE.names))), NODE_DTYPE)
            for tree in tree_rows
        ]
        return cls(
            Binning(list(map(np.array, bins["edges"])), np.array(bins["columns"])),
            trees,
        )


def _encode_blocks(
    rows: DataFrame, data: ModellingSet, binning: Binning, seed: int
) -> DataFrame:
    """Pack hashed ids, labels and bin codes into binary blocks across a few large partitions."""
    num_rows = sum(data.class_sizes)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores * math.ceil(num_rows / ROWS_PER_TASK / num_cores),
        math.ceil(num_rows / ROWS_PER_BLOCK),
    )

    @F.arrow_udf("binary")
    def encode_features(indices: pa.Array, values: pa.Array) -> pa.Array:
        codes = binning.codes(indices, values)
        row_type = pa.binary(codes.shape[1] * codes.itemsize)
        packed = pa.Array.from_buffers(
            row_type, len(codes), [None, pa.py_buffer(codes)]
        )
        return packed.cast(pa.binary())

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_arrays = [
            [column.to_numpy(zero_copy_only=False) for column in b.columns]
            for b in batches
        ]
        if not batch_arrays:
            return
        columns = [np.concatenate(column) for column in zip(*batch_arrays)]
        num_blocks = math.ceil(len(columns[0]) / ROWS_PER_BLOCK)
        for keys, labels, codes in zip(
            *(np.array_split(column, num_blocks) for column in columns)
        ):
            block = keys.tobytes(), labels.tobytes(), b"".join(codes)
            yield pa.record_batch(
                [[buffer] for buffer in block], ["keys", "labels", "codes"]
            )

    # Encode before the shuffle, since bin codes are much smaller than feature vectors.
    vector = feature_entries(rows)
    encoded_df = project(
        rows.withColumn("codes", encode_features(vector["indices"], vector["values"])),
        f"xxhash64(numero_id, {seed}, 'draws') AS key",
        f"tinyint({data.label}) AS label",
        "codes",
    )
    partitioned_df = encoded_df.repartition(num_partitions, "key")
    return storage.checkpoint(
        partitioned_df.mapInArrow(
            pack_blocks, "keys binary, labels binary, codes binary"
        )
    )


def _unpack_block(block: dict[str, bytes], binning: Binning) -> _Block:
    keys = np.frombuffer(block["keys"], np.uint64)
    codes = np.frombuffer(block["codes"], binning.code_type).reshape(len(keys), -1)
    return keys, np.frombuffer(block["labels"], np.int8), codes, binning.sides(codes)


def _grow_level(
    forest: BinnedForest,
    blocks: DataFrame,
    depth: int,
    class_sizes: tuple[int, int],
    rules: TrainingRules,
) -> BinnedForest:
    """Grow the forest one level, splitting nodes at ``depth`` where a split has positive gain."""
    active_trees = {
        tree_id: (
            tree,
            _sample_candidate_features(
                tree, forest.binning, [abs(rules.seed), tree_id, depth + 1]
            ),
        )
        for tree_id, tree in enumerate(forest.trees)
        if tree["depth"][-1] == depth
    }
    if not active_trees:
        return forest
    broadcast_state = blocks.sparkSession.sparkContext.broadcast(
        (forest.binning, active_trees)
    )

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        binning, trees = broadcast_state.value
        partition_blocks = [
            _unpack_block(block, binning)
            for batch in batches
            for block in batch.to_pylist()
        ]
        for tree_id, (tree, candidates) in trees.items():
            histogram = _build_histograms(
                tree, candidates, binning, partition_blocks, [abs(rules.seed), tree_id]
            ).ravel()
            row = tree_id, *_pack_counts(histogram)
            yield pa.record_batch(
                [[value] for value in row], ["tree", "filled", "counts"]
            )

    def merge_and_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        binning, trees = broadcast_state.value
        tree, candidates = trees[tree_id := key[0].as_py()]
        counts = np.zeros((*candidates.shape, 2, BINS), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            _add_counts(counts.ravel(), row["filled"], row["counts"])
        updated_tree = _split_nodes(
            tree, candidates, counts, binning, class_sizes, rules.min_leaf_rows
        )
        yield pa.record_batch([[tree_id], [updated_tree.tobytes()]], ["tree", "nodes"])

    histograms_df = blocks.mapInArrow(
        build_partial_histograms, "tree long, filled binary, counts binary"
    )
    tree_rows = (
        histograms_df.groupBy("tree")
        .applyInArrow(merge_and_split, "tree long, nodes binary")
        .collect()
    )
    broadcast_state.unpersist()
    updated_trees = {
        tree_id: np.frombuffer(nodes, NODE_DTYPE) for tree_id, nodes in tree_rows
    }
    return BinnedForest(
        forest.binning, [updated_trees.get(*entry) for entry in enumerate(forest.trees)]
    )


def _pack_counts(histogram: np.ndarray) -> tuple[bytes, bytes]:
    """Encode a histogram as a bitmap of its nonzero cells and their packed counts.

    Most counts are small, so each takes one byte. Counts of 255 or more are appended as uint32.
    """
    is_nonzero = histogram > 0
    counts = histogram[is_nonzero].astype(np.uint32)
    clipped = np.minimum(counts, 255).astype(np.uint8)
    return (
        np.packbits(is_nonzero).tobytes(),
        clipped.tobytes() + counts[clipped == 255].tobytes(),
    )


def _add_counts(histogram: np.ndarray, bitmap: bytes, packed: bytes) -> None:
    """Decode the output of :func:`_pack_counts` and add it to ``histogram`` in place."""
    indices = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)) > 0)
    counts = np.frombuffer(packed[: len(indices)], np.uint8).astype(np.uint32)
    counts[counts == 255] = np.frombuffer(packed[len(indices) :], np.uint32)
    histogram[indices] += counts


def _sample_candidate_features(
    tree: np.ndarray, binning: Binning, seed: list[int]
) -> np.ndarray:
    """Sample sqrt(num_features) features for each of the deepest nodes, one column per node.

    Sampled features that can never split are dropped, and shorter columns are padded with -1.
    """
    rng = np.random.default_rng(seed)
    num_features = len(binning.columns)
    num_nodes = np.count_nonzero(tree["depth"] == tree["depth"][-1])
    sampled = np.empty((math.ceil(math.sqrt(num_features)), num_nodes), np.int32)
    # Floyd's sampling without replacement, vectorised across nodes.
    for step, max_index in enumerate(range(num_features - len(sampled), num_features)):
        indices = rng.integers(max_index + 1, size=num_nodes)
        sampled[step] = np.where(
            (sampled[:step] == indices).any(axis=0), max_index, indices
        )
    candidates = np.sort(np.where(binning.columns[sampled] >= 0, sampled, -1), axis=0)
    return candidates[-max(1, (candidates >= 0).sum(axis=0).max()) :]


def _assign_leaves(
    tree: np.ndarray, binning: Binning, split_masks: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each of ``rows``, using node bitmaps to route 64 rows at a time."""
    tree_depth = int(tree["depth"][-1])
    split_indices = binning.first_cuts[tree["place"]] + tree["cut"]
    node_masks = ~np.zeros((1, split_masks.shape[1]), np.uint64)
    paths = np.zeros(64 * split_masks.shape[1], np.min_scalar_type(1 << tree_depth))
    for depth in range(tree_depth):
        at_depth = tree["depth"] == depth
        is_split = tree["place"][at_depth] >= 0
        node_masks = node_masks[is_split]
        right_masks = split_masks[split_indices[at_depth][is_split]]
        right_masks &= node_masks
        paths += paths + np.unpackbits(np.bitwise_or.reduce(right_masks).view(np.uint8))
        if depth + 1 < tree_depth:
            node_masks ^= right_masks
            node_masks = np.hstack([node_masks, right_masks]).reshape(
                -1, split_masks.shape[1]
            )
    leaves = tree[tree["place"] < 0]
    leaf_by_path = np.zeros(1 << tree_depth, np.intp)
    leaf_by_path[leaves["path"] << (tree_depth - leaves["depth"])] = np.flatnonzero(
        tree["place"] < 0
    )
    return leaf_by_path.take(paths.take(rows))


def _build_histograms(
    tree: np.ndarray,
    candidates: np.ndarray,
    binning: Binning,
    blocks: list[_Block],
    seed: list[int],
) -> np.ndarray:
    """Count the tree's bootstrap samples by candidate feature, deepest node, class and bin."""
    multiplier = np.random.default_rng(seed).integers(
        1 << 64, dtype=np.uint64
    ) | np.uint64(1)
    counts = np.zeros((len(candidates), candidates.shape[1] * 2 * BINS))
    frontier_start = len(tree) - candidates.shape[1]
    for keys, labels, codes, split_masks in blocks:
        bootstrap_counts = _POISSON_LOOKUP.take(
            (keys * multiplier >> np.uint64(48)).view(np.int64)
        )
        rows = np.flatnonzero(bootstrap_counts > 0)
        nodes = _assign_leaves(tree, binning, split_masks, rows) - frontier_start
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        row_offsets = rows * codes.shape[1]
        weights = bootstrap_counts.take(rows).astype(float)
        bin_offsets = (nodes * 2 + labels.take(rows)) * BINS
        last_bin = np.full(len(rows), BINS - 1, codes.dtype)
        for histogram, columns, code_offsets in zip(
            counts, *binning.lookup(candidates)
        ):
            bins = codes.take(row_offsets + columns.take(nodes)) - code_offsets.take(
                nodes
            )
            histogram += np.bincount(
                bin_offsets + np.minimum(bins, last_bin), weights, len(histogram)
            )
    return counts


def _split_nodes(
    tree: np.ndarray,
    candidates: np.ndarray,
    counts: np.ndarray,
    binning: Binning,
    class_sizes: tuple[int, int],
    min_leaf_rows: int,
) -> np.ndarray:
    """Return the tree with its deepest nodes split to maximise the decrease in Gini impurity."""
    left_counts = np.moveaxis(counts, 2, 0).cumsum(axis=-1)
    right_counts = left_counts[..., -1:] - left_counts
    is_valid = np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0)) >= max(
        min_leaf_rows, 1
    )
    is_valid[candidates < 0] = False
    is_valid[candidates >= len(binning.edges), 1:] = False

    class_weights = sum(class_sizes) / (2 * np.array(class_sizes)[:, None])
    weighted_counts = (
        np.stack([left_counts[:, is_valid], right_counts[:, is_valid]]) * class_weights
    )
    child_weights = weighted_counts.sum(axis=1)
    rate_diffs = (
        weighted_counts[0, 1] / child_weights[0]
        - weighted_counts[1, 1] / child_weights[1]
    )
    gains = np.zeros(is_valid.shape)
    gains[is_valid] = (
        child_weights.prod(axis=0) / child_weights.sum(axis=0) * rate_diffs**2
    )

    gains_by_node = gains.swapaxes(0, 1).reshape(candidates.shape[1], -1)
    nodes = np.flatnonzero(gains_by_node.max(axis=1) > 0)
    candidate_idx, split_bins = np.divmod(gains_by_node.argmax(axis=1)[nodes], BINS)
    child_counts = np.stack(
        [
            left_counts[:, candidate_idx, nodes, split_bins],
            right_counts[:, candidate_idx, nodes, split_bins],
        ],
        axis=-1,
    )
    child_counts = child_counts.reshape(2, -1) * class_weights

    parents = len(tree) - candidates.shape[1] + nodes
    children = np.zeros(2 * len(nodes), NODE_DTYPE)
    children["depth"], children["place"] = tree["depth"][-1] + 1, -1
    children["path"] = (2 * tree["path"][parents, None] + [0, 1]).ravel()
    children["share"] = child_counts[1] / child_counts.sum(axis=0)
    updated_tree = np.concatenate([tree, children])
    updated_tree["place"][parents], updated_tree["cut"][parents] = (
        candidates[candidate_idx, nodes],
        split_bins,
    )
    updated_tree["gain"][parents] = gains[candidate_idx, nodes, split_bins]
    return updated_tree
