import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    as_if_large,
    assert_matches_reference_sql,
    reference_components,
    make_docs_df,
    sorted_tuples,
    with_conflicting_columns,
    words,
)
from tillcast.llm import jaccard_join
from tillcast.llm.jaccard_join import select_cheapest_probes, near_duplicate_classes
from tillcast.llm.pigeonhole import SimilaritySettings
from tillcast.llm.queries import near_duplicate_documents
from tillcast.sources.tables import create_small_df


def families(
    seed: int, n_clusters: int, vocabulary: int = 5000
) -> list[tuple[int, str]]:
    """Generate texts of varying length, with edited variants whose similarities fall on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(n_clusters):
        cluster = [words(rng, rng.choice([2, 6, 9, 14, 25, 40, 70, 130]), vocabulary)]
        for _ in range(rng.randrange(9)):
            variant = list(rng.choice(cluster))
            pos = rng.choice([0, len(variant), rng.randrange(len(variant))])
            inserted_words = words(
                rng, rng.randint(1, 1 + len(variant) // 4), vocabulary
            )
            variant[pos : pos + rng.randrange(2)] = inserted_words
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_similar_pairs(
    rows: list[tuple[int, str]], similarity: SimilaritySettings
) -> list[tuple[int, int]]:
    def to_shingles(text: str) -> set:
        tokens = re.findall(r"\S+", text)
        width = similarity.shingle_words
        return {
            tuple(tokens[n : n + width]) for n in range(max(1, len(tokens) - width + 1))
        }

    pairs = combinations([(doc_id, to_shingles(text)) for doc_id, text in rows], 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= similarity.percent * len(x | y)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(near_duplicate_documents, spark, data_dir)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(1, 80),
        SimilaritySettings(2, 45),
        SimilaritySettings(1, 97),
    ],
)
def test_similar_sets_match_in_enough_segments_for_any_probe_allocation(similarity):
    rows = families(3, 80)
    sets = similarity.hashed_sets(pa.array([text for _, text in rows]))
    segments = similarity.segments(sets)
    (index_keys, owners), (probe_keys, segment_ids, depths) = (
        segments.index_entries(),
        segments.probes(),
    )
    similar_pairs = brute_force_similar_pairs(rows, similarity)
    assert len(similar_pairs) > 10
    for pair in similar_pairs:
        smaller, larger = sorted(pair, key=sets.sizes.__getitem__)
        is_hit = np.isin(probe_keys, index_keys[owners == smaller])
        max_depth_without_hit = np.full(len(segments.signatures), 2)
        np.minimum.at(max_depth_without_hit, segment_ids[is_hit], depths[is_hit] - 1)
        is_hit_guaranteed = (
            np.bincount(segments.placements, max_depth_without_hit)
            <= segments.max_difference_to_smaller
        )
        assert is_hit_guaranteed[segments.rows == larger].any()


def test_most_expensive_probes_are_pruned_and_depth_two_requires_depth_one(spark):
    costs = {(0, 1): 900, (0, 2): 1, (1, 1): 5, (1, 2): 70, (2, 2): 8}
    rows = [
        (1, 1, 1, 1, 3, segment, depth, 10 * segment + depth, cost)
        for (segment, depth), cost in costs.items()
    ]
    column_names = (
        "set_key doc_id label band n_dispensable segment depth key cost".split()
    )
    hits_df = create_small_df(
        spark, rows, ", ".join(f"{name} long" for name in column_names)
    )
    assert sorted(row.key for row in select_cheapest_probes(hits_df).collect()) == [
        11,
        22,
    ]


def test_components_match_brute_force_with_a_third_of_rows_in_one_cluster(spark):
    rng, rows = random.Random(4), families(4, 90)
    original = words(rng, 120)
    for doc_id in range(len(rows), len(rows) * 3 // 2):
        changed_positions = set(rng.sample(range(120), rng.randrange(5)))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"x{doc_id}" if n in changed_positions else word
                    for n, word in enumerate(original)
                ),
            )
        )
    actual = near_duplicate_classes(make_docs_df(spark, rows))[
        "doc_id", "component_id"
    ].collect()
    assert dict(actual) == reference_components(
        dict(rows), brute_force_similar_pairs(rows, SimilaritySettings())
    )


def test_link_counts_match_brute_force_across_tiles(spark, monkeypatch):
    similarity, rows = SimilaritySettings(2, 60), families(5, 50, vocabulary=12)
    rows += [(1000 + doc_id, text) for doc_id, text in rows[:20]]
    similar_pairs = brute_force_similar_pairs(rows, similarity)
    monkeypatch.setattr(jaccard_join, "TILE_BYTES", 10_000)
    with as_if_large(spark):
        actual = near_duplicate_classes(
            make_docs_df(spark, rows), similarity, count_links=True
        ).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_components(
        dict(rows), similar_pairs
    )
    assert all(
        row.n_links == sum(row.doc_id in pair for pair in similar_pairs)
        for row in actual
    )


def test_edge_case_rows(spark):
    long_doc_words = words(random.Random(6), 60_000, 10**9)
    cases = [
        ((1, None), (0, 1)),
        ((2, " \n"), (0, 2)),
        ((3, "Two  WORDS"), (1, 3)),
        ((4, "two\twords"), (1, 3)),
        ((4, "two\twords"), (1, 3)),
        ((None, "two words"), (1, None)),
        ((5, "É"), (1, 5)),
        ((6, "é"), (1, 6)),
        ((7, "a b c d e f g h"), (4, 7)),
        ((8, "a b c d e f g h i"), (5, 7)),
        ((8, "again " * 900), (1, 7)),
        ((10, " ".join(long_doc_words)), (59_996, 9)),
        ((9, " ".join(long_doc_words[9000:])), (50_996, 9)),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [row for row, _ in cases]), "component_id", "set_key"
    )
    assert sorted_tuples(near_duplicate_classes(docs_df).collect()) == sorted_tuples(
        (row[0], *result) for row, result in cases
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_docs_df(spark, [])).collect() == []
