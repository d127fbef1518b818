import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import reference_components, make_docs_df
from tests.support import session_settings
from tillcast.llm import shuffles
from tillcast.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    range_hashes,
    splitmix64,
    split_batches_by_bytes,
)
from tillcast.llm.bloom import build_bloom_filter
from tillcast.llm.components import connected_components, local_connected_components
from tillcast.llm.shuffles import cogroup_in_tiles, find_shared_keys
from tillcast.llm.words import WordCache, split_words
from tillcast.session import get_shuffle_partitions
from tillcast.sources.tables import create_small_df

TEXT_LISTS = st.lists(
    st.none() | st.text("ab\x00é 😀 \t\n\x0b\r\x1c", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_split_words_splits_on_ascii_whitespace_and_hashes_whole_words(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    flat_words = [word for row in expected for word in row]
    assert actual.counts.tolist() == [len(row) for row in expected]
    assert [
        bytes(actual.data[start:end]) for start, end in zip(actual.starts, actual.ends)
    ] == flat_words
    assert (
        len(set(zip(flat_words, actual.hashes())))
        == len(set(flat_words))
        == len(set(actual.hashes()))
    )


@settings(deadline=None)
@given(st.lists(TEXT_LISTS, max_size=4))
def test_word_cache_returns_same_values_after_reset(batches):
    def to_code_points(words: pa.Array) -> Ragged:
        words = words.to_pylist()
        return Ragged(
            np.array([ord(char) for word in words for char in word], int),
            sizes_to_offsets([*map(len, words)]),
        )

    cache = WordCache(to_code_points, max_words=3)
    for texts in batches:
        decoded = [
            "".join(map(chr, row)) for row in cache(pa.array(texts, pa.string()))
        ]
        assert decoded == [
            b"".join((text or "").encode().split()).decode() for text in texts
        ]


def test_range_hash_is_position_independent_and_order_sensitive():
    first, repeated, reordered = range_hashes(
        splitmix64(np.array([1, 2, 3, 9, 1, 2, 3, 1])), np.array([0, 4, 5]), 3
    )
    assert first == repeated != reordered


def test_split_batches_preserves_rows_and_splits_after_long_text():
    batch = pa.record_batch({"text": ["a", None, "b" * 5000, "c", ""]})
    assert [
        chunk["text"].to_pylist() for chunk in split_batches_by_bytes([batch], 1000)
    ] == [["a", None, "b" * 5000], ["c", ""]]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_components_map_each_node_to_min_node_id(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(local_connected_components(20, left, right))
    ) == reference_components(range(20), edges)


def test_components_span_shards(spark):
    rng, path = random.Random(1), list(range(-20, 20))
    rng.shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 160)],
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    edges_df = create_small_df(
        spark, [*edges, (5, None)], "node long, other long"
    ).coalesce(2)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, links_per_shard=20).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_shared_keys_require_distinct_owners(spark, monkeypatch):
    def extract_entries(batch: pa.RecordBatch):
        return batch["text"].cast(pa.int64()).to_numpy(), batch["doc_id"].to_numpy()

    rng = random.Random(2)
    owners_by_key = defaultdict(set)
    expected = defaultdict(list)
    rows = [
        (rng.randrange(3), str(rng.choice([0, rng.randrange(300)]))) for _ in range(900)
    ]
    for owner, key in rows:
        owners_by_key[int(key)].add(owner)
    for key in sorted(key for key in owners_by_key if len(owners_by_key[key]) > 1):
        for owner in owners_by_key[key]:
            expected[owner].append(key)
    monkeypatch.setattr(shuffles, "ENTRIES_PER_SHARD", 20)
    shared_df = find_shared_keys(make_docs_df(spark, rows), extract_entries, len(rows))
    assert dict(shared_df.collect()) == expected
    plan = shared_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(owner" in plan and "hashpartitioning(shard" not in plan


def test_shared_keys_final_shuffle_writes_fewer_records_than_owners(spark):
    def extract_entries(batch: pa.RecordBatch):
        owners = np.repeat(batch["doc_id"].to_numpy(), 40)
        return owners // 2 * 40 + np.arange(len(owners)) % 40, owners

    n_owners = 8 * get_shuffle_partitions(spark) ** 2
    shared_df = find_shared_keys(
        make_docs_df(spark, [(n, "") for n in range(n_owners)]),
        extract_entries,
        40 * n_owners,
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert dict(shared_df.collect()) == {
            n: list(range(n // 2 * 40, n // 2 * 40 + 40)) for n in range(n_owners)
        }
    plan_node = shared_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("shuffleRecordsWritten").value() < n_owners


def pairs(residents: pa.Table, visitors: pa.Table) -> pa.Table:
    pair_ids = [
        left * 1000 + right
        for left in residents["id"].to_pylist()
        for right in visitors["id"].to_pylist()
    ]
    return pa.table(
        {"pair": pair_ids, "load": [max(len(residents), len(visitors))] * len(pair_ids)}
    )


def test_cogroup_with_self_join_emits_each_pair_once_in_tiled_and_untiled_shards(spark):
    df = spark.range(110, numPartitions=2).selectExpr(
        "*", "greatest(id, 95) div 4 shard", "1 weight", "id salt"
    )
    pairs_df = cogroup_in_tiles(
        df.filter("id < 106"),
        df.filter("id >= 106"),
        pairs,
        "pair long, load long",
        25,
        True,
    )
    shards = [max(n, 95) // 4 for n in range(110)]
    expected = [
        left * 1000 + right
        for left in range(106)
        for right in range(110)
        if shards[left] == shards[right]
    ]
    assert sorted(row.pair for row in pairs_df.collect()) == expected


def test_cogroup_tiles_skewed_shard_and_emits_each_pair_once(spark):
    df = spark.range(110, numPartitions=2).selectExpr(
        "id", "greatest(id, 99) AS shard", "1 AS weight", "id AS salt"
    )
    actual = cogroup_in_tiles(
        df.filter("id < 108"), df.filter("id != 100"), pairs, "pair long, load long", 25
    ).collect()
    skewed_shard_pairs = [
        left * 1000 + right for left in range(100) for right in range(100)
    ]
    assert sorted(row.pair for row in actual) == [
        *skewed_shard_pairs,
        *[1001 * n for n in range(101, 108)],
    ]
    assert max(row.load for row in actual) < 40


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(2000, numPartitions=2).select(F.xxhash64("id").alias("key"))
    bloom = build_bloom_filter(keys_df, 2000)
    assert bloom.may_hold(keys_df.toArrow()["key"].to_numpy()).all()
    assert bloom.may_hold(splitmix64(np.arange(1, 100_000))).mean() < 0.001
