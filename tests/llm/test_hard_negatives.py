import random
from math import floor, inf, isfinite, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import as_if_large, embeddings, run_corpus_sql, sorted_tuples
from tests.support import assert_same_rows
from tillcast.llm.hard_negatives import (
    MiningRule,
    mine_hard_negatives,
    pack_sort_key,
    stream_negatives,
    unpack_key,
)
from tillcast.llm.queries import hard_negatives, reference_sql
from tillcast.sources.tables import read_table

LONGS = st.integers(-(2**63), 2**63 - 1)


def anchor_filter():
    return F.col("vec_id") % 10 == 0


def expected_anchor_triples(anchor_id, candidates, rule):
    """Yield the expected triples for one anchor, given all of its (score, id, is_positive) candidates."""
    ranked = sorted(candidates, key=lambda row: (-row[0], row[1]))
    for positive_score, positive_id, _ in [row for row in ranked if row[2]][
        : rule.n_positives
    ]:
        low, high = (
            rule.low_percent * positive_score,
            rule.high_percent * positive_score,
        )
        negatives = [
            row for row in ranked if not row[2] and low <= 100 * row[0] <= high
        ]
        for rank, (score, negative_id, _) in enumerate(
            negatives[: rule.n_negatives], start=1
        ):
            yield anchor_id, positive_id, rank, negative_id, positive_score, score


def brute_force_triples(rows, rule=MiningRule()):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and isfinite(x) for x in row[1])
    ]
    quantized_rows = [
        (vec_id, [floor(256 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    for anchor_id, anchor, label in quantized_rows:
        if anchor_id % 10 == 0:
            candidates = [
                (sum(a * b for a, b in zip(anchor, v)), n, other_label == label)
                for n, v, other_label in quantized_rows
                if n != anchor_id
            ]
            yield from expected_anchor_triples(anchor_id, candidates, rule)


@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_keys_sort_by_anchor_then_descending_score_then_id(pairs):
    expected = sorted(pairs, key=lambda pair: (pair[0], -pair[1], pair[2]))
    assert (
        list(map(unpack_key, sorted(pack_sort_key(*pair) for pair in pairs)))
        == expected
    )


@given(
    st.lists(st.tuples(st.integers(-3, 12), st.booleans()), max_size=40),
    st.sampled_from([90, 100]),
)
def test_stream_negatives_matches_brute_force(pairs, high_percent):
    rule = MiningRule(n_positives=3, n_negatives=2, high_percent=high_percent)
    candidates = [
        (score, vec_id, is_positive)
        for vec_id, (score, is_positive) in enumerate(pairs)
    ]
    keys = sorted(
        (pack_sort_key(anchor_id, *row[:2]), row[2])
        for row in candidates
        for anchor_id in (-1, 7)
    )
    expected = [
        *expected_anchor_triples(-1, candidates, rule),
        *expected_anchor_triples(7, candidates, rule),
    ]
    assert sorted_tuples(stream_negatives(iter(keys), rule)) == sorted_tuples(expected)


@pytest.mark.parametrize(
    "unit, spread", [(1 / 256, 2), (1 / 1024, 900), (1 / 4, 8_000_001)]
)
def test_tiled_mining_matches_brute_force_with_ties_skew_and_scores_beyond_double_precision(
    spark, unit, spread
):
    rng = random.Random(spread)
    vectors = [
        [unit * rng.randint(-spread, spread) for _ in range(4)] for _ in range(300)
    ]
    rows = [
        (n - 50, vectors[n if n % 3 else 0], rng.choice([0, 0, 1, 2]))
        for n in range(300)
    ]
    with as_if_large(spark):
        triples_df = mine_hard_negatives(
            embeddings(spark, rows), anchor_filter(), MiningRule(3, 4), shard_values=100
        )
    assert triples_df.count() > 100 and sorted_tuples(
        triples_df.collect()
    ) == sorted_tuples(brute_force_triples(rows, MiningRule(3, 4)))


def test_edge_case_rows(spark):
    invalid_rows = [
        (20, None, 1),
        (21, [1, None], 2),
        (22, [nan, 1], 2),
        (23, [inf, 0], 2),
        (24, [0.5, 0], None),
    ]
    positives = [
        (0, [1, 0], 1),
        (5, [1, 1], 1),
        (6, [0, 1], 1),
        (7, [-1, 0], 1),
        (None, [2, 0], 1),
    ]
    negatives = [
        (1, [], 2),
        (2, [0.5], 2),
        (2, [0.5], 2),
        (8, [0, 0, 3], 3),
        (9, [-0.5, 0], 2),
        (30, [0.25, 0], 9),
    ]
    rows = [*invalid_rows, *positives, *negatives]
    embeddings_df = embeddings(spark, [*rows, rows[5], (11, [1e30, 0], 1)])
    actual = mine_hard_negatives(embeddings_df, anchor_filter()).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force_triples(rows))
    assert sorted(row[1:4] for row in actual) == [
        (5, 1, 2),
        (5, 2, 2),
        (6, 1, 1),
        (6, 2, 8),
    ]


def test_empty_input_returns_no_triples(spark):
    assert mine_hard_negatives(embeddings(spark, []), anchor_filter()).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(reference_sql("hard_negatives"), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        hard_negatives(read_table(spark, data_dir, "embeddings")), expected
    )
