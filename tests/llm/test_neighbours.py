from math import dist, inf, nan

import numpy as np
import pytest

from tests.llm.corpora import as_if_large, embeddings
from tests.support import get_physical_plan
from tillcast.llm.neighbours import GraphIndex, GraphSettings, nearest_neighbours
from tillcast.llm.queries import nearest_vectors
from tillcast.llm.small_world import NO_NODE, Graph
from tillcast.sources.tables import read_table


def compute_recall(results, vectors: dict, query_ids) -> float:
    """Return recall@10, asserting that the scores, ranks and ordering of the results are exact."""
    hits = 0
    for query_id in query_ids:
        exact = sorted(
            (dist(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        assert all(
            score == pytest.approx(dist(vectors[query_id], vectors[n]), 1e-14)
            for _, n, score in neighbours
        )
        hits += len({n for _, n in exact[:10]} & {n for _, n, _ in neighbours})
    return hits / (10 * len(query_ids))


@pytest.fixture(scope="module")
def graph():
    rng = np.random.default_rng(1)
    return Graph.build(rng.normal(size=(3000, 12)), 6, 32, rng)


def test_layers_shrink_and_edges_stay_within_each_layer(graph):
    sizes = [len(layer) for layer in graph.layers]
    assert sizes[0] == 3000 and sizes[1:3] == pytest.approx([500, 83], rel=0.3)
    for layer in graph.layers:
        for node, slots in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in slots if neighbour != NO_NODE]
            assert len(set(neighbours) - {node}) == len(neighbours) and max(
                slots
            ) < len(layer)
    restored = Graph.from_slots(graph.points, graph.slots(), 6)
    assert len(restored.layers) == len(sizes) and all(
        map(np.array_equal, restored.layers, graph.layers)
    )


def test_narrow_beam_has_high_recall_and_full_beam_returns_all_nodes(graph):
    queries = np.random.default_rng(2).normal(size=(100, 12))
    exact = np.linalg.norm(graph.points - queries[:, None], axis=2).argsort(axis=1)
    hits = [
        len(set(actual[:10]) & set(expected[:10]))
        for actual, expected in zip(graph.search(queries, 40), exact)
    ]
    assert np.mean(hits) > 9
    assert sorted(graph.search(queries[:1], 5000)[0]) == list(range(3000))


def test_query_meets_recall_target(spark, data_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in read_table(spark, data_dir, "embeddings").collect()
    }
    assert (
        compute_recall(
            nearest_vectors(spark, data_dir).collect(),
            vectors,
            [n for n in vectors if n % 100 == 0],
        )
        >= 0.9
    )


def test_saved_sharded_index_handles_exact_and_near_duplicates(spark, output):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(2400, 24))
    matrix[::3], matrix[1::3] = matrix[0], matrix[0] + 1e-4 * matrix[1::3]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings_df = embeddings(spark, [(n, vector, 0) for n, vector in vectors.items()])
    with as_if_large(spark):
        GraphIndex.build(
            embeddings_df, output, GraphSettings(degree=8, shard_values=24 * 200)
        )
        index = GraphIndex.load(spark, output)
        result_df = index.search(embeddings_df.filter("vec_id % 10 = 0"))
        actual = result_df.collect()
    assert sorted(n for row in index.nodes.collect() for n in row.vec_ids) == list(
        vectors
    )
    assert index.n_shards == 12 and "Broadcast" not in get_physical_plan(result_df)
    assert compute_recall(actual, vectors, range(0, 2400, 30)) == 1
    assert (
        min(
            compute_recall(actual, vectors, range(start, 2400, 30))
            for start in (10, 20)
        )
        >= 0.95
    )


def test_edge_case_rows(spark):
    invalid_rows = [
        (20, None, 1),
        (21, [1, None], 1),
        (22, [nan, 1], 1),
        (23, [inf], 1),
        (24, [0, 0], 1),
        (25, [], 1),
    ]
    valid_rows = [
        (1, [1, 0], None),
        (1, [1, 0], 1),
        (4, [1, 2], 1),
        (3, [3], 1),
        (2, [1, 0, 0], 1),
        (5, [2.0**120], 1),
    ]
    embeddings_df = embeddings(spark, [*invalid_rows, *valid_rows, (None, [1, 0], 1)])
    actual = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT BETWEEN 2 AND 5"),
    ).collect()
    assert sorted(actual) == [
        (1, 1, 2, 0),
        (1, 2, 3, 2),
        (1, 3, 4, 2),
        (1, 4, 5, 2.0**120),
    ]


def test_result_is_empty_without_candidates_or_queries(spark):
    single_row_df = embeddings(spark, [(1, [1], 1)])
    empty_df = embeddings(spark, [])
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (single_row_df, single_row_df),
            (empty_df, single_row_df),
            (single_row_df, empty_df),
        ]
    )
