import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_docs_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tillcast.llm import language_id
from tillcast.llm.language_id import fit_language_models, identify_languages
from tillcast.llm.queries import document_languages
from tillcast.sources.tables import read_table, create_small_df

TRAINING_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog and then the other one", "en"),
    (2, "der schnelle braune fuchs springt über den faulen hund und den anderen", "de"),
    (3, "быстрая рыжая лиса прыгает через ленивую собаку", "ru"),
    (4, "zzz zzz zzz", None),
    (None, None, "xx"),
]


def labelled(spark, rows):
    return create_small_df(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(2)


def brute_force_bits(training_text: str, text: str, order: int) -> float:
    training_text, text = (b" " * order + s.encode() for s in (training_text, text))
    context_counts, bits = defaultdict(Counter), 0.0
    for pos in range(order, len(training_text)):
        for length in range(order + 1):
            context_counts[training_text[pos - length : pos]][training_text[pos]] += 1
    for pos in range(order, len(text)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[text[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(text[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if text[pos] in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(with_conflicting_columns(labelled(spark, TRAINING_ROWS)))


def test_code_lengths_match_brute_force(models, monkeypatch):
    rng = random.Random(1)
    texts = [
        "the other fox",
        "",
        "über den hund",
        *["".join(rng.choices("the dünл\x00", k=n)) for n in (1, 9, 200)],
    ]
    training_texts, models = {
        lang: text for _, text, lang in TRAINING_ROWS
    }, models.group("a", "z")
    expected = [
        [brute_force_bits(training_texts[lang], text, 4) for lang in models.languages]
        for text in texts
    ]
    monkeypatch.setattr(language_id, "SLICE_BYTES", 17)
    assert models.languages == ("de", "en", "ru")
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the ", b"xthe", b"qqqq"])
def test_byte_probabilities_sum_to_one(models, context):
    ngrams = int.from_bytes(context, "little") + (np.arange(256) << 32)
    trees = models.group("a", "z").trees
    assert [
        np.exp2(-tree.code_lengths(ngrams)).sum() for tree in trees
    ] == pytest.approx([1, 1, 1])


def test_accuracy_on_held_out_documents(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.2 < len(held_out) / len(rows) < 0.45
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.95


def test_edge_case_rows(spark, models):
    mostly_german = "the dog " * 1000 + "der hund " * 300_000
    cases = {
        None: "und",
        "": "und",
        "12 + 3!": "und",
        "THE DOG": "en",
        "лиса": "ru",
        mostly_german: "de",
    }
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark, [(doc_id, text) for text in cases for doc_id in (None, 1, 1)]
        ),
        "score",
    )
    actual = identify_languages(docs_df, models).collect()
    assert len(actual) == 3 * len(cases)
    for row in actual:
        assert (row.lang_pred, row.language) == (cases[row.text], "kept")
        assert (
            (row.score, row.bits_per_byte) == (0, None)
            if row.lang_pred == "und"
            else 0.9 < row.score <= 1
        )


def test_unknown_script_gets_nearest_language_with_zero_confidence(spark, models):
    texts = [
        "η αλεπού πηδά πάνω από τον σκύλο " * 5,
        "狐狸跳过了那只狗。" * 10,
        "the dog and the fox 狐狸 " * 10,
    ]
    actual = sorted(
        identify_languages(make_docs_df(spark, enumerate(texts)), models).collect()
    )
    assert {row.lang_pred for row in actual} <= {"de", "en", "ru"}
    assert [row.score for row in actual] == pytest.approx([0, 0, 1], abs=0.01)


@pytest.mark.parametrize("grams_per_group", [1, 1000])
def test_ties_are_broken_alphabetically(spark, grams_per_group):
    tied_models = fit_language_models(
        labelled(spark, [(1, "aaaaaaaaab", "y"), (2, "aaaaaaaaab", "x")])
    )
    result_df = identify_languages(
        make_docs_df(spark, [(1, "ab")]), tied_models, grams_per_group
    )
    assert result_df["lang_pred", "score"].first() == ("x", 0.5)


def test_grouped_scoring_matches_single_pass(spark, models):
    texts = [None, "", "12", "the dog", "der hund", "den", "лиса the", "狐狸" * 20]
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark, [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
        ),
        "winners",
    )
    single_pass_df = identify_languages(docs_df, models)
    assert get_physical_plan(single_pass_df.filter("score > 0.5")).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(single_pass_df)
    assert len(models.group_ranges(1)) == 3
    assert_same_rows(
        identify_languages(docs_df, models, grams_per_group=1), single_pass_df
    )


def test_code_lengths_are_unaffected_by_millions_of_ngrams_from_other_languages(
    spark, models
):
    random_bytes = np.random.default_rng(0).integers(33, 127, (3, 800_000), np.uint8)
    noise_rows = [
        (10 + n, row.tobytes().decode(), f"noise {n}")
        for n, row in enumerate(random_bytes)
    ]
    large_models = fit_language_models(labelled(spark, TRAINING_ROWS + noise_rows))
    texts = ["the lazy fox", noise_rows[2][1][:999]]
    assert large_models.counts.count() > 2_000_000
    baseline, with_noise = (
        fitted.group("en", "en").code_lengths(pa.array(texts))
        for fitted in (models, large_models)
    )
    assert np.array_equal(baseline, with_noise)
    result_df = identify_languages(make_docs_df(spark, enumerate(texts)), large_models)
    assert sorted(result_df["doc_id", "lang_pred"].collect()) == [
        (0, "en"),
        (1, "noise 2"),
    ]


def test_per_language_sample_is_bounded_but_never_empty(spark):
    rows = [*[(n, "0123456789", "many") for n in range(3000)], (0, "x" * 9000, "long")]
    counts_df = fit_language_models(
        labelled(spark, rows), bytes_per_language=3000
    ).counts
    assert dict(counts_df.groupBy("lang").sum("n").collect()) == {
        "many": pytest.approx(3000, rel=0.2),
        "long": 9000,
    }


def test_empty_input(spark, models):
    assert identify_languages(make_docs_df(spark, []), models).collect() == []
    empty_models = fit_language_models(labelled(spark, []))
    assert (
        identify_languages(make_docs_df(spark, [(1, "a")]), empty_models)
        .first()
        .lang_pred
        == "und"
    )
