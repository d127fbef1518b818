"""Hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Node IDs are assigned from the highest level down, so each layer covers a prefix of the nodes and is stored as a dense
adjacency array with one row per node. Searches are vectorised across queries, and nodes are inserted in batches that
are small relative to the current graph (Manohar et al., "ParlayANN", 2024).
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, find_runs
from tillcast.llm.vectors import iter_batch_slices

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
# Each beam entry is a sortable int64 that packs the high bits of the squared distance, a node ID and an expanded flag.
_NODE_BITS = 27
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with `2 * degree + 1` neighbour slots per node in `layers[0]` and `degree` in each upper layer."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
    ) -> "Graph":
        """Build the graph from distinct, shuffled points. Each layer has about `1 / degree` of the nodes below it.

        The last slot of the base layer links all nodes in a ring. This keeps every node reachable after pruning and
        makes the search exhaustive when the beam is as wide as the graph.
        """
        levels = rng.geometric(1 - 1 / degree, len(points)) - 1
        layers: list[np.ndarray] = []
        for level in range(levels.max(), -1, -1):
            n_slots = degree if level else 2 * degree
            layers.insert(
                0,
                _build_layer(
                    points,
                    layers,
                    np.count_nonzero(levels >= level),
                    n_slots,
                    degree,
                    beam_width,
                ),
            )
        ring = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
        ring[(layers[0] == ring).any(axis=1)] = NO_NODE
        return cls(points, [np.hstack([layers[0], ring]), *layers[1:]])

    @classmethod
    def from_slots(cls, points: np.ndarray, slots: Ragged, degree: int) -> "Graph":
        layer_ends = np.arange(2 * degree + 1, slots.sizes.max() + 1, degree)
        layer_cols = map(np.arange, [0, *layer_ends], layer_ends)
        return cls(
            points,
            [
                slots.values[slots.offsets[:-1][slots.sizes > cols[-1], None] + cols]
                for cols in layer_cols
            ],
        )

    def slots(self) -> Ragged:
        """Return each node's neighbour slots, concatenated across its layers from the base layer up."""
        node_ids = np.concatenate(
            [np.arange(len(layer)).repeat(layer.shape[1]) for layer in self.layers]
        )
        neighbours = np.concatenate([layer.ravel() for layer in self.layers])
        return Ragged(
            neighbours[np.argsort(node_ids, kind="stable")],
            sizes_to_offsets(np.bincount(node_ids)),
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return `beam_width` approximate nearest neighbours per query, or all nodes if the graph has fewer."""
        beam_width = min(beam_width, len(self.points))
        batches = iter_batch_slices(len(queries), 1, SEARCH_BATCH_SIZE)
        return np.concatenate(
            [
                _descend(self.points, self.layers, queries[batch], beam_width)
                for batch in batches
            ]
        )


def _build_layer(
    points: np.ndarray,
    upper_layers: list[np.ndarray],
    n_nodes: int,
    n_slots: int,
    degree: int,
    beam_width: int,
) -> np.ndarray:
    """Build a layer by copying the one above and inserting the remaining nodes. Spare slots amortise pruning."""
    links = np.full((n_nodes, n_slots + degree), NO_NODE, np.int32)
    n_inserted = 1
    if upper_layers:
        n_inserted = len(upper_layers[0])
        links[:n_inserted, :degree] = upper_layers[0]
    while n_inserted < n_nodes:
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(1 + n_inserted // 4, SEARCH_BATCH_SIZE), n_nodes),
        )
        links[new_nodes, :degree] = _select_diverse_neighbors(
            points,
            new_nodes,
            _descend(points, [links, *upper_layers], points[new_nodes], beam_width),
            degree,
        )
        _add_reverse_links(points, links, new_nodes, n_slots)
        n_inserted += len(new_nodes)
    nodes_to_prune = np.flatnonzero(links[:, n_slots] != NO_NODE)
    links[nodes_to_prune, :n_slots] = _select_diverse_neighbors(
        points, nodes_to_prune, links[nodes_to_prune], n_slots
    )
    return links[:, :n_slots].copy()


def _add_reverse_links(
    points: np.ndarray, links: np.ndarray, new_nodes: np.ndarray, n_slots: int
) -> None:
    source_idx, slot_idx = np.nonzero(links[new_nodes] != NO_NODE)
    targets = links[new_nodes[source_idx], slot_idx]
    order = np.argsort(targets)
    starts, sizes = find_runs(targets[order])
    nodes = targets[order[starts]]
    incoming = np.full((len(starts), sizes.max()), NO_NODE, np.int32)
    incoming[np.arange(len(nodes)).repeat(sizes), concat_ranges(0, sizes)] = new_nodes[
        source_idx[order]
    ]
    merged = np.sort(np.hstack([links[nodes], incoming]), axis=1)[:, ::-1]
    needs_pruning = merged[:, links.shape[1]] != NO_NODE
    merged[needs_pruning, :n_slots] = _select_diverse_neighbors(
        points, nodes[needs_pruning], merged[needs_pruning], n_slots
    )
    merged[needs_pruning, n_slots:] = NO_NODE
    links[nodes] = merged[:, : links.shape[1]]


def _select_diverse_neighbors(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n_links: int
) -> np.ndarray:
    """Select each node's nearest candidates, skipping any that are closer to a selected neighbour than to the node."""
    selected = np.full((len(nodes), n_links), NO_NODE, np.int32)
    for batch in iter_batch_slices(len(nodes), candidates.shape[1] * points.shape[1]):
        diffs = points[candidates[batch]] - points[nodes[batch], None]
        candidate_dists = np.where(
            candidates[batch] == NO_NODE, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        rows = np.arange(len(candidate_dists))
        for slot in range(n_links):
            nearest = candidate_dists.argmin(axis=1)
            nearest_dists = candidate_dists[rows, nearest]
            if not (has_candidate := nearest_dists < np.inf).any():
                break
            selected[batch, slot] = np.where(
                has_candidate, candidates[batch][rows, nearest], NO_NODE
            )
            candidate_dists[
                2 * (diffs @ diffs[rows, nearest, :, None])[..., 0]
                > nearest_dists[:, None]
            ] = np.inf
            candidate_dists[rows, nearest] = np.inf
    return selected


def _descend(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Search the upper layers greedily from node 0 to find entry points, then beam search the lowest layer."""
    entry_points = np.zeros(len(queries), np.int64)
    for links in reversed(layers[1:]):
        entry_points = _search_layer(points, links, queries, entry_points, 1)[:, 0]
    return _search_layer(points, layers[0], queries, entry_points, beam_width)


def _search_layer(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Beam search one layer, expanding the nearest unexpanded node in each query's beam until none remain."""
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    # Empty slots (NO_NODE) index the extra last column, which is marked as visited.
    unvisited = np.ones((len(queries), len(links) + 1), bool)
    unvisited[:, NO_NODE] = False
    frontier = entry_points[:, None]
    while len(active):
        is_new = unvisited[active[:, None], frontier]
        query_ids = active.repeat(np.count_nonzero(is_new, axis=1))
        nodes = frontier[is_new]
        unvisited[query_ids, nodes] = False
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(query_ids, axis=0)
        distance_bits = np.einsum("ij,ij->i", diffs, diffs).astype(float).view(np.int64)
        candidates = np.full(frontier.shape, _EMPTY_SLOT)
        candidates[is_new] = (
            distance_bits >> (_NODE_BITS + 1) << _NODE_BITS | nodes
        ) << 1
        top_k = np.sort(np.hstack([beams[active], candidates]), axis=1)[:, :beam_width]
        nearest_idx = np.arange(len(top_k)), (top_k & 1).argmin(axis=1)
        nearest = top_k[nearest_idx]
        top_k[nearest_idx] |= 1
        beams[active] = top_k
        has_unexpanded = nearest & 1 == 0
        active = active[has_unexpanded]
        frontier = links[_unpack_node_ids(nearest[has_unexpanded])]
    return np.where(beams == _EMPTY_SLOT, NO_NODE, _unpack_node_ids(beams))


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return beam_entries >> 1 & (1 << _NODE_BITS) - 1
