import hashlib
import random
from collections import Counter
from math import floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpora import as_if_large, embeddings, sorted_tuples
from tillcast.llm.hadamard import nearest_entries, walsh_hadamard
from tillcast.llm.queries import compressed_vectors
from tillcast.llm.vector_codes import (
    Codebooks,
    QuantizerSettings,
    compress,
    fit_codebooks,
    load_codebooks,
    reconstruct,
    save_codebooks,
    with_label_error,
)
from tillcast.sources.tables import read_table


def nearest_codeword(subvector, codewords) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, codeword)), index)
        for index, codeword in enumerate(codewords)
    )


def brute_force_quantize(rows, width: int, config=QuantizerSettings()):
    """Return the expected (id, code, error, label error) for each row, and the codebook checksum."""
    rows, codes, errors, components = sorted(rows, key=lambda row: row[:2]), [], [], []
    vectors = [
        [floor(256 * x) for x in row[1]] + [0] * config.n_parts * width for row in rows
    ]
    for start in range(0, config.n_parts * width, width):
        subvectors = [vector[start : start + width] for vector in vectors]
        codewords = subvectors[: config.n_entries]
        for _ in range(config.n_rounds):
            assignments = [
                nearest_codeword(subvector, codewords)[1] for subvector in subvectors
            ]
            for index in set(assignments):
                cluster = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == index
                ]
                codewords[index] = [
                    sum(values) // len(cluster) for values in zip(*cluster)
                ]
        distances, assignments = zip(
            *[nearest_codeword(subvector, codewords) for subvector in subvectors]
        )
        codes.append(assignments)
        errors.append(distances)
        components += [x for codeword in codewords for x in codeword]
    errors, error_by_label = list(map(sum, zip(*errors))), Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    encoded_rows = [
        (row[0], bytes(code), error, error_by_label[row[2]])
        for row, code, error in zip(rows, zip(*codes), errors)
    ]
    return (
        encoded_rows,
        hashlib.sha256(",".join(map(str, components)).encode()).hexdigest(),
    )


def collect_encoded_rows(df, codebooks):
    return sorted_tuples(
        with_label_error(compress(df, codebooks))[
            "vec_id", "code", "error", "label_error"
        ].collect()
    )


@pytest.mark.parametrize("size", [1, 2, 4, 32])
def test_walsh_hadamard_is_orthogonal_and_sequency_ordered(size):
    basis = walsh_hadamard(np.eye(size, dtype=np.int64))
    assert basis.dtype == np.int64 and np.array_equal(
        basis @ basis.T, size * np.eye(size)
    )
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(size))


@settings(deadline=None)
@given(st.integers(1, 11), st.sampled_from([1, 200, 2**28, 2**31]), st.integers(0, 999))
def test_pruned_search_finds_nearest_codeword_at_any_width_or_magnitude(
    width, max_magnitude, seed
):
    subvectors, codewords = np.split(
        np.random.default_rng(seed).integers(
            -max_magnitude, max_magnitude + 1, (29, width)
        ),
        [20],
    )
    indexes, distances = nearest_entries(subvectors, codewords)
    assert list(zip(distances, indexes)) == [
        nearest_codeword(subvector, codewords.tolist())
        for subvector in subvectors.tolist()
    ]


def test_query_matches_brute_force(spark, data_dir):
    encoded_rows, checksum = brute_force_quantize(
        read_table(spark, data_dir, "embeddings").collect(), width=4
    )
    expected = [
        (vec_id, code.hex(), *errors, checksum)
        for vec_id, code, *errors in encoded_rows
    ]
    assert sorted(compressed_vectors(spark, data_dir).collect()) == expected


def test_reloaded_codebooks_match_brute_force_with_padding_and_label_skew(
    spark, output
):
    rng = random.Random(4)
    config = QuantizerSettings(n_parts=2, n_entries=9, n_rounds=3)
    vectors = [[rng.randint(-700, 700) / 1024 for _ in range(6)] for _ in range(200)]
    rows = [(n, vectors[n if n % 3 else 0], None if n % 2 else n) for n in range(200)]
    df = embeddings(spark, rows[::-1])
    save_codebooks(spark, fit_codebooks(df, config), output)
    codebooks, (expected, checksum) = load_codebooks(
        spark, output
    ), brute_force_quantize(rows, 3, config)
    with as_if_large(spark):
        assert (collect_encoded_rows(df, codebooks), codebooks.sha256) == (
            sorted_tuples(expected),
            checksum,
        )
    for row in reconstruct(compress(df, codebooks), codebooks).collect():
        assert (
            sum(
                (floor(256 * x) - 256 * y) ** 2
                for x, y in zip(rows[row.vec_id][1], row.embedding)
            )
            == row.error
        )


def test_pickled_codebooks_do_not_require_library_on_executors():
    assert b"tillcast.sources" not in cloudpickle.dumps(
        Codebooks(np.zeros((1, 1, 1), np.int64), 256)
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (-1, None, 1),
        (-2, [1, None], 1),
        (-3, [nan], 1),
        (-4, [-inf], None),
        (-5, [1e30], 1),
    ]
    rows = [
        (1, [], None),
        (2, [-0.001], None),
        (3, [1, 2, 3], 1),
        (3, [1, 2, 3], 1),
        (4, [0, 0], 2),
        (5, [4e6, 1], 2),
    ]
    config = QuantizerSettings(n_parts=2, n_entries=4)
    df = embeddings(spark, [*invalid_rows, *rows])
    assert collect_encoded_rows(df, fit_codebooks(df, config)) == sorted_tuples(
        brute_force_quantize(rows, 2, config)[0]
    )
    small_df = embeddings(spark, [(None, [1], 1), (9, [-8e6], 1)])
    codebooks = fit_codebooks(small_df, QuantizerSettings(n_parts=1))
    assert codebooks.entries.tolist() == [[[-2048 * 10**6], [256]]]
    overflow_df = compress(
        embeddings(spark, [(1, [8e6], 1), (2, [1, 1], 1)]),
        Codebooks(codebooks.entries[:, :1], 256),
    )
    assert overflow_df["vec_id", "error"].collect() == [(1, None)]


def test_empty_input_produces_no_codes(spark):
    assert (
        collect_encoded_rows(
            embeddings(spark, []), fit_codebooks(embeddings(spark, []))
        )
        == []
    )
