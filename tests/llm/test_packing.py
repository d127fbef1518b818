import math
import operator
import os
import random
import zlib
from collections import defaultdict
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_docs_df, sorted_tuples, with_conflicting_columns
from tests.support import get_physical_plan
from tillcast.llm import packing
from tillcast.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from tillcast.llm.queries import packed_documents, load_word_vocabulary
from tillcast.llm.tokens import Vocabulary
from tillcast.sources.tables import read_table, create_small_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(load_word_vocabulary().definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode_by_word():
    return load_word_vocabulary().encoder()


def piece(doc_id: int, length: int, prompt_tokens: int = 0) -> Piece:
    return Piece(doc_id, length, prompt_tokens, 0, np.arange(length))


def group_contiguous_rows(rows, group_col: str, position_col: str) -> dict:
    """Return each group's rows sorted by position, asserting that there are no gaps or overlaps."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[position_col]):
        assert row[position_col] == sum(
            previous.length for previous in groups[row[group_col]]
        )
        groups[row[group_col]].append(row)
    return groups


def padding_ratio(lengths: list[int]) -> float:
    """Return the padding fraction when every sequence whose length is not a power of two is padded to 4,096."""
    return 1 - sum(lengths) / sum(
        length if length.bit_count() == 1 else 4096 for length in lengths
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"aB's1Σİ .\n\x0b\x1c\x85 ́", "<|endoftext|>", "'ll"])
        | st.text(max_size=2)
    )
)
def test_per_word_encoding_matches_full_text_encoding(ids_of, encode_by_word, parts):
    text = "".join(parts)
    assert encode_by_word(pa.array([text])).values.tolist() == ids_of(text)


def test_complementary_examples_share_a_sequence():
    examples = [piece(0, 50, 5), piece(1, 50, 5), piece(2, 50, 45), piece(3, 50, 45)]
    sequences = fill_sequences(
        iter(examples), SequenceLimits(100, 8, 50), fill_gaps=False
    )
    assert [[segment.doc_id for segment in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize("fill_gaps", [False, True])
@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(200, 64, 200),
        SequenceLimits(200, 64, 70),
        SequenceLimits(200, 4, 200),
    ],
)
def test_respects_all_limits_and_nearly_saturates_the_tightest(
    monkeypatch, limits, fill_gaps
):
    rng = random.Random(1)
    examples = [
        piece(n, length := rng.randint(1, 60), rng.randrange(length))
        for n in range(1500)
    ]
    monkeypatch.setattr(packing, "POOL_SIZE", 256)
    sequences = list(fill_sequences(iter(examples), limits, fill_gaps))
    loads = np.array(
        [
            np.sum([segment.demand for segment in sequence], axis=0)
            for sequence in sequences
        ]
    )
    utilisation = loads / [limits.tokens, limits.segments, limits.loss_tokens]
    assert utilisation.max() <= 1 and utilisation.mean(axis=0).max() > 0.93
    tokens = sorted(
        (segment.doc_id, token)
        for sequence in sequences
        for segment in sequence
        for token in segment.ids
    )
    assert tokens == [
        (example.doc_id, token) for example in examples for token in example.ids
    ]
    assert fill_gaps or loads[:, 1].sum() == len(examples)


def test_query_packs_every_token_once_with_minimal_padding_and_no_shuffle(
    spark, data_dir, ids_of
):
    packed_df = packed_documents(spark, data_dir)
    pieces = packed_df.collect()
    texts = dict(read_table(spark, data_dir, "documents")["doc_id", "text"].collect())
    pieces_by_doc = group_contiguous_rows(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    assert "Exchange" not in get_physical_plan(
        pack_examples(read_table(spark, data_dir, "documents"), load_word_vocabulary())
    )
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = np.array([*ids_of(texts[doc_id]), 2], "<u4")
        assert (
            sum(row.length for row in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        assert all(
            row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
            for row in doc_pieces
        )
    lengths = sorted(
        sum(row.length for row in sequence)
        for sequence in group_contiguous_rows(pieces, "sequence_id", "offset").values()
    )
    assert (
        lengths.count(4096) == sum(lengths) // 4096 and padding_ratio(lengths) < 0.001
    )


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(200, 64, 200),
        SequenceLimits(200, 64, 70),
        SequenceLimits(200, 4, 200),
    ],
)
def test_placement_matches_reference_dot_product_packer(limits):
    rng, capacity = random.Random(2), astuple(limits)
    examples = [
        piece(n, length := rng.randint(1, 60), rng.randrange(length))
        for n in range(150)
    ]
    pending = {example.doc_id: example.demand for example in examples}
    expected = []
    weights = [
        Fraction(sum(demands), limit**3)
        for demands, limit in zip(zip(*pending.values()), capacity)
    ]
    while pending:
        remaining, packed_ids = capacity, []
        while candidates := [
            n
            for n, demand in pending.items()
            if all(map(operator.le, demand, remaining))
        ]:
            packed_ids.append(
                max(
                    candidates,
                    key=lambda n: sum(
                        map(math.prod, zip(weights, pending[n], remaining))
                    ),
                )
            )
            remaining = list(map(operator.sub, remaining, pending.pop(packed_ids[-1])))
        expected.append(packed_ids)
    sequences = fill_sequences(iter(examples), limits, fill_gaps=False)
    assert [
        [segment.doc_id for segment in sequence] for sequence in sequences
    ] == expected


@pytest.mark.parametrize(
    "shortest, longest, n_tasks", [(11, 11, 1), (1, 1, 1), (11, 11, 211), (1, 900, 211)]
)
def test_short_texts_and_many_small_tasks_need_minimal_padding(
    shortest, longest, n_tasks
):
    rng = random.Random(3)
    examples = [piece(n, rng.randint(shortest, longest)) for n in range(5000)]
    sequences_by_task = (
        fill_sequences(iter(examples[task::n_tasks]), SequenceLimits(), True, True)
        for task in range(n_tasks)
    )
    sequences = [
        sequence for task_sequences in sequences_by_task for sequence in task_sequences
    ]
    assert (
        padding_ratio(
            [sum(len(segment.ids) for segment in sequence) for sequence in sequences]
        )
        < 0.01
    )
    assert max(map(len, sequences)) <= SequenceLimits().segments
    pieces = sorted(
        (segment for sequence in sequences for segment in sequence),
        key=lambda segment: (segment.doc_id, segment.start),
    )
    assert np.array_equal(
        *[
            np.concatenate([segment.ids for segment in segments])
            for segments in (pieces, examples)
        ]
    )


def test_packs_conversations_under_tight_loss_token_limit(spark, data_dir, ids_of):
    prompt_expr = "lag(text) OVER (PARTITION BY conv_id ORDER BY turn) AS prompt"
    turns_df = read_table(spark, data_dir, "conversations").selectExpr(
        "conv_id AS doc_id", "role", "text", prompt_expr
    )
    responses_df = turns_df.filter("role = 'assistant'").coalesce(1)
    limits = SequenceLimits(4096, 128, 512)
    pieces = pack_examples(
        responses_df, load_word_vocabulary(), limits, prompt_column="prompt"
    ).collect()
    sequences = group_contiguous_rows(pieces, "sequence_id", "offset").values()
    loss_token_counts = sorted(
        sum(row.loss_tokens for row in sequence) for sequence in sequences
    )
    assert (
        sum(loss_token_counts)
        == sum(len(ids_of(row.text)) + 1 for row in responses_df.collect())
        < sum(r.length for r in pieces)
    )
    assert loss_token_counts[-1] <= 512 and np.median(loss_token_counts) > 0.95 * 512


def test_prompts_are_excluded_from_loss_with_custom_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # These instructions are synthetic test data.
    rows = [
        (1, "Name a colour.\n", " Blue"),
        (2, "Count on. " * 9, " 1 2 3" * 7),
        (3, None, None),
    ]
    examples_df = create_small_df(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(1)
    pieces_df = pack_examples(
        examples_df,
        Vocabulary.from_file(path, 50256),
        SequenceLimits(16, 2, 8),
        prompt_column="question",
    )
    loss_token_ids = []
    for row in assemble_sequences(pieces_df).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (
            len(ids) == sum(row.lengths) <= 16
            and len(row.lengths) <= 2
            and sum(row.loss_tokens) <= 8
        )
        loss_token_ids += [
            token
            for end, n in zip(np.cumsum(row.lengths), row.loss_tokens)
            for token in ids[end - n : end]
        ]
    assert sorted(loss_token_ids) == sorted(
        Tokenizer.from_file(path).encode(" Blue" + " 1 2 3" * 7).ids + [50256] * 3
    )


def test_edge_case_rows(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "very long " * 100_000),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "prompt", "ids", "offset"
    )
    pieces = pack_examples(docs_df, load_word_vocabulary()).collect()
    group_contiguous_rows(pieces, "sequence_id", "offset")
    expected_sizes = [(doc_id, len(ids_of(text)) + 1) for doc_id, text in rows]
    assert sorted_tuples(
        (row.doc_id, row.doc_tokens) for row in pieces if not row.start
    ) == sorted_tuples(expected_sizes)
    assert sum(row.length for row in pieces) == sum(size for _, size in expected_sizes)


def test_empty_input(spark):
    assert (
        pack_examples(make_docs_df(spark, []), load_word_vocabulary()).collect() == []
    )
