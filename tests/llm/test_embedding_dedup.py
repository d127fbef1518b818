from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    as_if_large,
    reference_components,
    sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm import embedding_dedup
from tillcast.llm.embedding_dedup import SearchSettings, embedding_classes, tune_index
from tillcast.llm.multi_index import MultiIndex, rotate_randomly, normalize_rows
from tillcast.llm.queries import near_duplicate_vectors
from tillcast.sources.tables import read_table, create_small_df


def vectors(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(2)


def brute_force_adjacency(matrix: np.ndarray) -> np.ndarray:
    return (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )


def test_nearest_cells_returns_cells_sorted_by_distance():
    rng = np.random.default_rng(0)
    sample = normalize_rows(rng.standard_normal((200, 7)))
    index = MultiIndex.fit(sample, 5, rng)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    distances = ((sample[:, None] - centroids) ** 2).sum(axis=2)
    cells_by_distance = np.argsort(distances, axis=1)
    assert np.array_equal(
        np.stack(list(index.nearest_cells(sample))), cells_by_distance
    )
    n_within_margin = (distances <= distances.min(axis=1, keepdims=True) + 0.2).sum(
        axis=1
    )
    expected = [
        cells[:n].tolist() for cells, n in zip(cells_by_distance, n_within_margin)
    ]
    assert [cells.tolist() for cells in index.nearest_cells(sample, 0.2)] == expected


def test_margin_is_minimal_for_target_recall():
    rng = np.random.default_rng(3)
    sample = normalize_rows(rng.standard_normal((1000, 16)))
    neighbors = rotate_randomly(sample, 0.95, rng)
    index = MultiIndex.fit(sample, 8, rng)
    margin = index.margin_needed(sample, neighbors, 0.9)
    probed_cells = zip(
        *(index.nearest_cells(side, margin) for side in (sample, neighbors))
    )
    n_recalled = sum(
        higher[0] in lower
        for lower, higher in (sorted(map(list, pair)) for pair in probed_cells)
    )
    assert 900 <= n_recalled <= 901


def test_large_near_duplicate_cluster_maps_to_single_cell(spark):
    rng = np.random.default_rng(4)
    cluster = normalize_rows(1 + 0.05 * rng.standard_normal((1000, 32)))
    matrix = np.concatenate([cluster, rng.standard_normal((2000, 32))])
    index = tune_index(
        vectors(spark, enumerate(matrix.tolist())), SearchSettings(cell_size=4)
    )
    assert (
        len(np.unique(index.grid.nearest_cells(cluster, index.margin).values))
        == 1
        < min(index.grid.shape)
    )


def test_recalls_pairs_just_above_threshold_and_rejects_pairs_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1500, 64)))
    neighbors = [
        rotate_randomly(originals[:1000], 0.9501, rng),
        rotate_randomly(originals[1000:], 0.9499, rng),
    ]
    matrix = np.concatenate([originals, *neighbors]) * rng.uniform(0.1, 10, (3000, 1))
    classes = embedding_classes(vectors(spark, enumerate(matrix.tolist()))).collect()
    actual = np.array([row.n_links for row in sorted(classes)])
    expected = brute_force_adjacency(matrix).sum(axis=1)
    assert (
        actual <= expected
    ).all() and actual.sum() >= 0.95 * expected.sum() == pytest.approx(1900)


def test_link_counts_and_components_are_exact_when_skewed_cell_is_tiled(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    dense_cluster = 1 + 0.3 * rng.standard_normal((150, 8))
    matrix = np.concatenate(
        [
            rng.standard_normal((250, 8)),
            dense_cluster,
            dense_cluster[:30],
            dense_cluster[:5],
        ]
    )
    adjacency = brute_force_adjacency(matrix)
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 8 * 100)
    with as_if_large(spark):
        actual = embedding_classes(
            vectors(spark, enumerate(matrix.tolist())), SearchSettings(cell_size=1000)
        ).collect()
    roots = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    assert sorted(actual) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(matrix))
    ]


@pytest.mark.parametrize("tile_vectors", [60, 1000])
def test_exhaustive_search_counts_each_pair_once_across_strips(
    spark, monkeypatch, tile_vectors
):
    def build_exhaustive_index(*args):
        return replace(tune_index(*args), margin=np.inf, strip_cells=3)

    matrix = np.random.default_rng(5).standard_normal((400, 4))
    adjacency = brute_force_adjacency(matrix)
    monkeypatch.setattr(embedding_dedup, "tune_index", build_exhaustive_index)
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 4 * tile_vectors)
    actual = embedding_classes(
        vectors(spark, enumerate(matrix.tolist())), SearchSettings(cell_size=16)
    ).collect()
    roots = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    assert sorted(actual) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(matrix))
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = sorted(read_table(spark, data_dir, "embeddings").collect())
    link_counts = brute_force_adjacency(np.array([row.embedding for row in rows])).sum(
        axis=1
    )
    actual = near_duplicate_vectors(spark, data_dir)["vec_id", "n_links"].collect()
    assert sorted(actual) == [
        (row.vec_id, n_links) for row, n_links in zip(rows, link_counts)
    ]


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    cases = [
        *[
            ((10 + n, embedding), (0, 10 + n, True))
            for n, embedding in enumerate(invalid_embeddings)
        ],
        ((None, [1.0, 1.0]), (0, None, True)),
        ((1, [1e300, 1e300]), (3, 1, True)),
        ((2, [1.0, 1.0]), (3, 1, False)),
        ((2, [1.0, 1.0]), (3, 1, False)),
        ((2, [-1.0, -1.0]), (0, 1, False)),
        ((3, [1e-300, 1e-300]), (3, 1, False)),
        ((4, [1.0, 1.0, 0.0]), (0, 4, True)),
        ((5, [1.0] * 20_000), (1, 5, True)),
        ((6, [2.0] * 20_000), (1, 5, False)),
        ((7, [1.0]), (0, 7, True)),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, [row for row, _ in cases]), "vector", "n_links", "kept"
    )
    assert sorted_tuples(embedding_classes(vectors_df).collect()) == sorted_tuples(
        (row[0], *result) for row, result in cases
    )


def test_empty_input(spark):
    assert embedding_classes(vectors(spark, [])).collect() == []
