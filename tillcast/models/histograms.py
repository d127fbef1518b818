"""Primitives for growing one level of a regression tree: feature binning, histogram aggregation and split finding.

Each histogram cell is a complex number, with the row count as its real part and the residual sum as its imaginary
part, so a single addition updates both.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

N_CODES = 256
# Relative differences below this are floating-point error, which depends on row order.
ROUNDING_TOLERANCE = 1e-9
# Up to this many bin edges, a linear search is faster than a grid lookup.
MAX_LINEAR_SEARCH_EDGES = 16
GRID_CELLS = 1 << 14
# Up to this depth, evaluating every split on all rows is faster than looking up each row's split.
MAX_COMPARED_LEVELS = 5
# The same holds deeper on paths to leaves with over this fraction of the rows. All path indices must fit in a byte.
COMPARED_SHARE = 0.02
MOST_COMPARED_SPLITS = N_CODES - 2**MAX_COMPARED_LEVELS
# Two bytes are aggregated together as long as their joint histogram fits in the CPU cache.
MAX_PAIRED_CELLS = 1 << 16


class Binning:
    """Bins features and bit-packs them into bytes. Features with few bins, such as indicators, share a byte."""

    def __init__(self, edges: Sequence[np.ndarray]):
        self.edges = edges
        self.sizes = np.array([len(feature_edges) + 1 for feature_edges in edges])
        self._spans = np.array(
            [1 << len(feature_edges).bit_length() for feature_edges in edges]
        )
        self.bytes, self.strides = np.zeros((2, len(edges)), int)
        widths = [1]
        for feature in np.argsort(self.sizes, kind="stable"):
            if widths[-1] * self._spans[feature] > N_CODES:
                widths.append(1)
            self.bytes[feature], self.strides[feature] = len(widths) - 1, widths[-1]
            widths[-1] *= int(self._spans[feature])
        self.widths, self.masks = widths, (self._spans - 1) * self.strides

    def encode(self, columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
        """Encode feature columns as codes of shape (bytes, rows). A value equal to an edge falls in the lower bin."""
        codes = np.zeros((len(self.widths), n_rows), np.uint8)
        for values, edges, byte, stride in zip(
            columns, self.edges, self.bytes, self.strides.tolist(), strict=True
        ):
            codes[byte] += stride * _assign_bins(
                np.ascontiguousarray(values, float), edges
            )
        return codes

    def by_byte(self, histogram: np.ndarray) -> list[np.ndarray]:
        """Split a flat histogram into one view per byte, each of shape (nodes, codes)."""
        n_nodes = len(histogram) // sum(self.widths)
        return [
            part.reshape(n_nodes, -1)
            for part in np.split(histogram, n_nodes * np.cumsum(self.widths)[:-1])
        ]

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate split's feature and last left bin. The final candidate sends all rows left."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes), np.concatenate(
            [np.arange(n) for n in self.sizes]
        )

    def left_sums(self, histogram: np.ndarray) -> np.ndarray:
        """Return the left child's histogram cell for each node and each candidate split in `cuts`."""
        parts, sums = self.by_byte(histogram), []
        for byte, size, span, stride in zip(
            self.bytes, self.sizes, self._spans, self.strides
        ):
            part = parts[byte]
            sums.append(
                np.einsum("nhbl->nb", part.reshape(len(part), -1, span, stride))[
                    :, :size
                ].cumsum(axis=1)
            )
        return np.hstack(sums)


class HistogramAccumulator:
    """Builds a histogram incrementally. With few nodes, bytes are paired so one addition per row updates both."""

    def __init__(self, binning: Binning, n_nodes: int):
        self._binning = binning
        self._n_nodes = n_nodes
        self._groups = []
        widths = np.array(binning.widths)
        ungrouped = np.argsort(widths).tolist()
        while ungrouped:
            group = [ungrouped.pop()]
            if (
                ungrouped
                and n_nodes * widths[group[0]] * widths[ungrouped[0]]
                <= MAX_PAIRED_CELLS
            ):
                group.append(ungrouped.pop(0))
            self._groups.append((group, np.zeros((n_nodes, *widths[group]), complex)))

    def add(
        self,
        codes: np.ndarray,
        residuals: np.ndarray,
        row_indices: np.ndarray,
        node_slots: np.ndarray,
    ) -> None:
        """Add the selected rows to the node histograms given by `node_slots`. `row_indices` must be ascending."""
        select_rows = (
            np.asarray
            if len(row_indices) == len(residuals)
            else partial(looked_up, places=row_indices)
        )
        cells = np.ones(len(row_indices), complex)
        flat_indices = np.empty_like(row_indices)
        cells.imag = select_rows(residuals)
        offsets = {
            width: node_slots * width
            for width in {table[0].size for _, table in self._groups}
        }
        for (first, *second), table in self._groups:
            code = codes[first]
            for byte in second:
                code = code * np.uint16(table.shape[2]) + codes[byte]
            np.add.at(
                table.ravel(),
                np.add(offsets[table[0].size], select_rows(code), out=flat_indices),
                cells,
            )

    def histogram(self) -> np.ndarray:
        histogram = np.zeros(self._n_nodes * sum(self._binning.widths), complex)
        parts = self._binning.by_byte(histogram)
        for (first, *second), table in self._groups:
            parts[first][:] = table.sum(axis=2) if second else table
            for byte in second:
                parts[byte][:] = table.sum(axis=1)
        return histogram


class RowBlock(NamedTuple):
    """A block of a few thousand rows, all training or all validation. `labels` is kept only for evaluated rows."""

    key: tuple[int, int]
    on_train: bool
    codes: np.ndarray
    residuals: np.ndarray | None
    labels: np.ndarray | None = None
    squared_errors: np.ndarray | None = None


@dataclass
class Tree:
    """Nodes in level order. A split's children are `left` and `left + 1`; a leaf has feature -1 and points to itself."""

    cells: np.ndarray
    features: np.ndarray
    last_bins: np.ndarray
    left: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_leaves(cls, cells: np.ndarray, offset: int = 0) -> "Tree":
        n = len(cells)
        return cls(
            cells,
            np.full(n, -1),
            np.full(n, N_CODES - 1),
            offset + np.arange(n),
            np.full(n, -1.0),
        )

    @property
    def values(self) -> np.ndarray:
        return _mean(self.cells)

    def split(self, nodes, features, last_bins, gains, left_cells) -> np.ndarray:
        """Split each node into two leaves and return their indices as (left, right) pairs."""
        offset = len(self.cells)
        leaves = Tree.of_leaves(
            np.column_stack([left_cells, self.cells[nodes] - left_cells]).ravel(),
            offset,
        )
        self.features[nodes], self.last_bins[nodes], self.gains[nodes] = (
            features,
            last_bins,
            gains,
        )
        self.left[nodes] = leaves.left[::2]
        for name, new_values in vars(leaves).items():
            setattr(self, name, np.concatenate([getattr(self, name), new_values]))
        return leaves.left.reshape(-1, 2)


class TreeRouter:
    """Routes rows to leaves. A row goes right if the split feature's masked, unshifted bits exceed the threshold."""

    def __init__(self, tree: Tree, binning: Binning):
        is_split = tree.features >= 0
        thresholds = np.where(
            is_split, tree.last_bins * binning.strides[tree.features], N_CODES - 1
        )
        self._bytes = binning.bytes[tree.features]
        self._masks = binning.masks[tree.features].astype(np.uint8)
        # A value above the threshold carries into the left child's index, incrementing it to the right child's.
        self._jumps = tree.left * N_CODES + (N_CODES - 1 - thresholds)
        levels, level = [], np.array([0])
        while len(splits := level[is_split[level]]):
            levels.append(splits)
            level = np.concatenate([tree.left[splits], tree.left[splits] + 1])
        on_hot_path = ~is_split & (
            tree.cells.real > COMPARED_SHARE * tree.cells[0].real
        )
        # Filtering out rows that have already reached a leaf only pays off when there are enough of them.
        self._is_open = (
            is_split
            if tree.cells.real[on_hot_path].sum() > tree.cells[0].real / 3
            else None
        )
        for splits in reversed(levels):
            on_hot_path[splits] = (
                on_hot_path[tree.left[splits]] | on_hot_path[tree.left[splits] + 1]
            )
        hot_splits = (
            set()
            if self._is_open is None
            else set(np.flatnonzero(on_hot_path & is_split)[:MOST_COMPARED_SPLITS])
        )
        self._depth = len(levels)
        end_nodes: list[int] = []

        def build_subtree(node: int, depth: int) -> _Fork | None:
            if not is_split[node] or (
                depth >= MAX_COMPARED_LEVELS and node not in hot_splits
            ):
                end_nodes.append(node)
                return None
            n_before = len(end_nodes)
            left = build_subtree(tree.left[node], depth + 1)
            n_left = np.uint8(len(end_nodes) - n_before)
            right = build_subtree(tree.left[node] + 1, depth + 1)
            return _Fork(
                (int(self._bytes[node]), int(self._masks[node])),
                np.uint8(thresholds[node]),
                n_left,
                left,
                right,
            )

        self._top = build_subtree(0, 0)
        self._ends = np.array(end_nodes)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        if self._top is None:
            return np.zeros(codes.shape[1], np.intp)
        nodes = looked_up(self._ends, self._top.ranks(codes, {}))
        if self._depth <= MAX_COMPARED_LEVELS:
            return nodes
        if self._is_open is None:
            return self._descend(codes, np.arange(codes.shape[1]), nodes)
        row_indices = np.flatnonzero(looked_up(self._is_open, nodes))
        nodes[row_indices] = self._descend(
            codes, row_indices, looked_up(nodes, row_indices)
        )
        return nodes

    def _descend(
        self, codes: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        offsets = self._bytes * codes.shape[1]
        for _ in range(MAX_COMPARED_LEVELS, self._depth):
            flat_indices = looked_up(offsets, nodes)
            flat_indices += row_indices
            bits = looked_up(codes, flat_indices) & looked_up(self._masks, nodes)
            nodes = looked_up(self._jumps, nodes)
            nodes += bits
            nodes >>= 8
        return nodes


class _Fork(NamedTuple):
    """A split node evaluated on all rows. `field` is its feature's (byte, mask); `n_left` counts left-subtree paths."""

    field: tuple[int, int]
    limit: np.uint8
    n_left: np.uint8
    left: "_Fork | None"
    right: "_Fork | None"

    def ranks(self, codes: np.ndarray, fields: dict) -> np.ndarray:
        """Return each row's path index, numbered left to right. `fields` caches the masked feature values."""
        if self.field not in fields:
            fields[self.field] = codes[self.field[0]] & self.field[1]
        path_ids = (fields[self.field] > self.limit).view(np.uint8)
        if self.left or self.right:
            path_ids *= (
                self.right.ranks(codes, fields) + self.n_left
                if self.right
                else self.n_left
            )
        return (
            np.maximum(path_ids, self.left.ranks(codes, fields), out=path_ids)
            if self.left
            else path_ids
        )


def looked_up(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values by flat index. Indices must be in bounds; wrap mode is used as it is cheaper than bounds checks."""
    return table.take(places, mode="wrap")


def find_best_splits(
    left_sums: np.ndarray, is_allowed: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split by variance reduction (first on ties) and its gain, which is 0 if none helps."""
    totals = left_sums[:, -1:]
    right_sums = totals - left_sums
    mean_diff = _mean(left_sums) - _mean(right_sums)
    is_valid = is_allowed & (
        np.minimum(left_sums.real, right_sums.real) >= min_leaf_rows
    )
    is_valid &= np.abs(mean_diff) > ROUNDING_TOLERANCE * np.abs(_mean(totals))
    gains = (
        is_valid
        * left_sums.real
        * right_sums.real
        * (mean_diff / np.maximum(totals.real, 1)) ** 2
    )
    max_gains = gains.max(axis=1)
    return (gains >= (1 - ROUNDING_TOLERANCE) * max_gains[:, None]).argmax(
        axis=1
    ), max_gains


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    if len(edges) > MAX_LINEAR_SEARCH_EDGES:
        return _assign_bins_by_grid(values, edges)
    bins = np.full(len(values), len(edges), np.uint8)
    for edge in edges:
        bins -= (values <= edge).view(np.uint8)
    return bins


def _assign_bins_by_grid(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Assign bins using a uniform grid. It preserves order, so only values sharing a cell with an edge are searched."""

    def to_grid_cells(points: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            scaled = (points - edges[2]) * scale
        return (
            np.fmax(np.fmin(scaled, GRID_CELLS + 1, out=scaled), -1, out=scaled).astype(
                np.intp
            )
            + 1
        )

    # Exclude the outermost edges from the grid range, since outliers can make them extreme.
    scale = GRID_CELLS / (float(edges[-3]) - float(edges[2]))
    if not 0 < scale < np.inf:
        return np.searchsorted(edges, values).astype(np.uint8)
    # The last code is a sentinel for cells that need a binary search.
    edge_cells = to_grid_cells(edges)
    sentinel = N_CODES - 1
    grid = np.repeat(
        np.arange(len(edges) + 1).astype(np.uint8),
        np.diff(edge_cells, prepend=0, append=GRID_CELLS + 3),
    )
    grid[edge_cells] = sentinel
    bins = looked_up(grid, to_grid_cells(values))
    row_indices = np.flatnonzero(bins == sentinel)
    bins[row_indices] = np.searchsorted(edges, values[row_indices])
    return bins


def _mean(cells: np.ndarray) -> np.ndarray:
    return cells.imag / np.maximum(cells.real, 1)
