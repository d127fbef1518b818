import random

import pytest

from tests.llm.corpora import (
    as_if_large,
    assert_matches_reference_sql,
    make_docs_df,
    sorted_tuples,
    with_conflicting_columns,
    words,
)
from tillcast.llm import substring_dedup
from tillcast.llm.queries import deduplicated_passages
from tillcast.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        tokens = text.split()
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        removed = {
            n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(start, start + width)
        }
        seen.update(windows)
        result.append(
            (
                doc_id,
                " ".join(w for n, w in enumerate(tokens) if n not in removed),
                len(tokens),
                len(removed),
            )
        )
    return result


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(deduplicated_passages, spark, data_dir)


@pytest.mark.parametrize("width, vocabulary", [(50, 5000), (12, 2), (1, 3000)])
def test_random_overlapping_texts_match_brute_force(
    spark, monkeypatch, width, vocabulary
):
    rng = random.Random(width)
    texts = [
        words(rng, 3 * width + 5, vocabulary),
        ["la"] * 4 * width,
        ["la", "lo"] * 2 * width,
    ]
    for i in range(90):
        text = words(rng, rng.randint(1, 9), vocabulary) + (
            texts[0] if i % 3 == 0 else []
        )
        for source in rng.choices(texts, k=rng.randrange(4)):
            start = rng.randrange(len(source))
            text += source[
                start : start + rng.choice([width - 1, width, width + 1, 3 * width])
            ]
        texts.append(text)
    rng.shuffle(texts)
    rows = [
        (n, "".join(word + rng.choice("   \n\t") for word in text))
        for n, text in enumerate(texts)
    ]
    monkeypatch.setattr(substring_dedup, "TILE_BYTES", 3000)
    with as_if_large(spark):
        result_df = remove_repeated_passages(
            make_docs_df(spark, rows), width, separator=" "
        )
        assert sorted(
            result_df["doc_id", "text", "n_words", "n_removed"].collect()
        ) == brute_force_substring_dedup(rows, width)


def test_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(1), 80_000, 10**9))
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((None, "a b c"), "a b c"),
        ((3, "a b c a b c"), "a b c a b c"),
        ((3, "a b c a b c"), "a b c a b c"),
        ((3, "also a b c"), "also a b c"),
        ((4, " né\n\na\tb c  end\n"), " né\n\nend\n"),
        ((4, "A b c"), "A b c"),
        ((5, long_text), long_text),
        ((6, f"new {long_text}"), "new "),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [row for row, _ in cases]), "n_words", "excerpt"
    )
    actual = remove_repeated_passages(docs_df, 3).collect()
    assert sorted_tuples((row.doc_id, row.text) for row in actual) == sorted_tuples(
        (row[0], text) for row, text in cases
    )
    last_doc = next(row for row in actual if row.doc_id == 6)
    assert (last_doc.n_words, last_doc.removed_words, last_doc.spans) == (
        80_001,
        [(1, 80_001)],
        "kept",
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
