"""Encode feature vectors as one small integer per feature, regardless of category cardinality."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.models.preparation import ModellingSet, feature_entries
from tierwise.operators.frames import project
from tierwise.rules import TrainingRules

BINS = 32

# Approximate sample size for computing bin edges. All rows are then counted in those bins.
EDGE_SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Binning:
    """Encodes a numeric feature as its bin, and a categorical as 1 plus its one-hot index, or 0.

    Attributes:
        edges: the ascending upper bin edges of each numeric feature.
        columns: for each vector index, the column of its feature in the code matrix. It is -1
            for a level with too few rows to fill a leaf, which can never split a node.
    """

    edges: list[np.ndarray]
    columns: np.ndarray

    @classmethod
    def learn(
        cls, train_df: DataFrame, data: ModellingSet, rules: TrainingRules
    ) -> "Binning":
        """Fit bins of roughly equal total ``weight`` on training rows sampled by id hash."""
        n_numeric = len(data.preparation.spreads)
        stride = max(1, sum(data.class_sizes) // EDGE_SAMPLE_ROWS)
        sample_df = train_df.filter(
            f"xxhash64(numero_id, {rules.seed}, 'edges') % {stride} = 0"
        )
        values = F.slice(feature_entries(train_df)["values"], 1, n_numeric).alias(
            "values"
        )
        table = (
            sample_df.select("numero_id", "weight", values)
            .toArrow()
            .sort_by("numero_id")
        )
        matrix = (
            table["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), n_numeric)
        )

        columns = np.full(data.preparation.size, -1)
        columns[:n_numeric] = range(n_numeric)
        frequent_levels = data.preparation.levels.filter(
            f"frequency >= {rules.min_leaf_rows}"
        )
        for position, category in project(
            frequent_levels, "position", "category"
        ).collect():
            columns[n_numeric + position] = n_numeric + category
        return cls(
            [_edges(column, table["weight"].to_numpy()) for column in matrix.T], columns
        )

    @property
    def code_type(self) -> np.dtype:
        """The smallest unsigned dtype whose maximum value is not a valid code."""
        return np.min_scalar_type(len(self.columns) + BINS)

    def codes(self, indices: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Encode each prepared sparse vector as one row of codes."""
        n_numeric = len(self.edges)
        lengths = indices.value_lengths().to_numpy()
        flat_idx = indices.flatten().to_numpy()
        codes = np.zeros(
            (len(lengths), self.columns.max(initial=0) + 1), self.code_type
        )
        numeric = (
            values.flatten()
            .to_numpy()[flat_idx < n_numeric]
            .reshape(len(lengths), n_numeric)
        )
        for column, edges in enumerate(self.edges):
            codes[:, column] = np.searchsorted(edges, numeric[:, column])
        is_level = self.columns[flat_idx] >= n_numeric
        rows = np.repeat(np.arange(len(lengths)), lengths)[is_level]
        levels = flat_idx[is_level]
        codes[rows, self.columns[levels]] = levels + 1
        return codes

    def lookup(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector index's column and the offset to subtract from its code to get a bin.

        The unsigned subtraction wraps around, so an indicator is in bin 0 exactly when it is set.
        """
        offsets = np.where(indices < len(self.edges), 0, indices + 1).astype(
            self.code_type
        )
        return np.maximum(self.columns[indices], 0), offsets

    @cached_property
    def first_cuts(self) -> np.ndarray:
        """The offset of each vector index's first candidate split, then the total split count."""
        split_counts = (self.columns >= 0).astype(int)
        split_counts[: len(self.edges)] = list(map(len, self.edges))
        return np.concatenate([[0], split_counts.cumsum()])

    def sides(self, codes: np.ndarray) -> np.ndarray:
        """Return a bitmap per candidate split, marking the rows whose bin exceeds its threshold."""
        bitmaps = np.zeros((self.first_cuts[-1], -(-len(codes) // 64) * 8), np.uint8)
        indices = np.flatnonzero(self.columns >= 0)
        for index, column, offset in zip(indices, *self.lookup(indices)):
            start, stop = self.first_cuts[index : index + 2]
            thresholds = np.arange(stop - start, dtype=codes.dtype)[:, None]
            above = np.packbits(codes[:, column] - offset > thresholds, axis=1)
            bitmaps[start:stop, : above.shape[1]] = above
        return bitmaps.view(np.uint64)


def _edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Choose bin edges from the midpoints between distinct values.

    Each value's weight is capped so that a very frequent value, such as 0, takes up few bins.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    cum_weights = np.minimum(
        np.bincount(inverse, weights), weights.sum() / BINS
    ).cumsum()
    edge_indices = np.searchsorted(
        cum_weights, cum_weights[-1] * np.arange(1, BINS) / BINS
    )
    return midpoints[np.unique(np.minimum(edge_indices, len(midpoints) - 1))]
