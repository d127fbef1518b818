"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    as_if_large,
    make_docs_df,
    sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm import bloom
from tillcast.llm.decontamination import find_benchmark_matches, flag_contaminated
from tillcast.llm.queries import contaminated_documents
from tillcast.sources.tables import read_tables, create_small_df

WALK_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. On the way home {0} walks {3} {4} more than {1} does. "
    "How far does {0} walk in all, if the first {2} {4} count twice?"
)
QUESTION = WALK_TEMPLATE.format("Tom", "Mia", 3, 5, "miles")
SEQUENCE = "Continue 1 1 2 3 5 8 13 21 34 55 89 144 233"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "what is the boiling point of water?"),
    (3, SEQUENCE),
    (4, "yes or no"),
    (5, None),
    (6, ""),
]
APPLES_TEMPLATE = "{0} buys {2} apples and gives {3} to {1}. How many apples does {0} have left for the pie?"
BENCHMARK_ITEMS += [
    (7, APPLES_TEMPLATE.format("Tom", "Mia", 5, 2)),
    (8, "the bill rose by a tenth when the waiter saw who had come in"),
    (9, "Define mitochondrial heteroplasmy briefly"),
]
INSTRUCTION = "read the following passage with care and then answer the question below in one sentence"
# Case name -> (text, expected benchmark item ids, whether the slot values were changed).
CASES = {
    "verbatim": (f"Exercise Sheet\n{QUESTION} Good luck.", [1], False),
    "in capitals": (f"FOO!! BAR!! {QUESTION.upper()}!!", [1], False),
    "bare lower case": (re.sub(r"\W+", "\n", QUESTION.lower()), [1], False),
    "new slots": (
        WALK_TEMPLATE.format("Ngozi", "Pavel", "12.5", "seven", "km"),
        [1],
        True,
    ),
    "double names": (
        WALK_TEMPLATE.format("Anna Lena", "Jean Luc", 8, 8, "feet"),
        [1],
        True,
    ),
    "a part": ("he said: " + " ".join(QUESTION.split()[4:20]) + " oh", [1], False),
    "short item": ("So, What is the boiling point of water? Guess.", [2], False),
    "two items": (f"{SEQUENCE} and {QUESTION}", [1, 3], False),
    "inconsistent slots": (
        "Ada walks 4 km to the market and meets Bo there. On the way home Cy walks 6 kg more than Di does. "
        "How far does Ed walk in all, if the first 9 hours count twice?",
        [],
        False,
    ),
    "slots of other types": (
        WALK_TEMPLATE.format(7, 9, "Tom", "Mia", "apples"),
        [],
        False,
    ),
    "other numbers": ("Continue 9 8 7 6 5 4 3 2 1 0 10 11 12 13", [], False),
    "names that are words": (APPLES_TEMPLATE.format("Bill", "Rose", 7, 3), [7], True),
    "numbers of two words": (
        APPLES_TEMPLATE.format("Ann", "Bob", "twenty five", "twenty-one"),
        [7],
        True,
    ),
    "new names in lower case": (
        APPLES_TEMPLATE.format("ann", "mary jo", 7, 3).lower(),
        [7],
        True,
    ),
    "a very short item": (
        "first define mitochondrial heteroplasmy briefly and go on",
        [9],
        False,
    ),
    "its other words": ("they discuss mitochondrial heteroplasmy briefly", [], False),
    "a common phrase": (
        "on the way home she asked yes or no, and how far does it go",
        [],
        False,
    ),
}


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string").coalesce(2)


@pytest.fixture(scope="module")
def flagged(spark):
    with as_if_large(spark):
        docs_df = make_docs_df(spark, enumerate(text for text, _, _ in CASES.values()))
        return dict(
            zip(
                CASES,
                sorted(
                    flag_contaminated(
                        docs_df, benchmark(spark, BENCHMARK_ITEMS)
                    ).collect()
                ),
            )
        )


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags_match_expected(flagged, case):
    (_, item_ids, reparameterised), row = CASES[case], flagged[case]
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, data_dir):
    corpus, items = (
        {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold()))
            for row in df.collect()
        }
        for df in read_tables(spark, data_dir, "documents", "benchmark")
    )
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in corpus.items()
    }
    assert any(expected.values())
    assert (
        dict(contaminated_documents(spark, data_dir)["doc_id", "item_ids"].collect())
        == expected
    )


def test_boilerplate_and_frequent_phrases_are_not_flagged(spark):
    rng = random.Random(5)
    item_bodies = [" ".join(rng.choices(PLAIN_WORDS, k=10)) for _ in range(500)]
    items = [
        *enumerate(f"{INSTRUCTION} {text}" for text in item_bodies),
        (500, INSTRUCTION[:-9]),
        (501, "none of the above"),
    ]
    cases = {
        f"we {INSTRUCTION[5:]} about cats": [],
        f"{INSTRUCTION} {item_bodies[7]}": [7, 500],
        f"so {item_bodies[8]}": [8],
    }
    cases |= {f"none of the above {text[:12]}": [] for text in item_bodies[:20]}
    actual = flag_contaminated(
        make_docs_df(spark, enumerate(cases)), benchmark(spark, items)
    ).collect()
    assert {row.text: row.item_ids for row in actual} == cases
    assert all(
        row.common_item_ids == [501] * row.text.startswith("none") for row in actual
    )


PLAIN_WORDS = [
    first + second
    for first in ("ba", "ko", "lu", "ri", "su")
    for second in ("dor", "fen", "mik", "vat")
]
SLOT_VALUES = {
    "name": ["Tom", "Mia", "Bador", "Anna Lena", "Jean Luc Roy"],
    "number": ["3", "12.5", "seven", "twenty five", "2 million"],
    "unit": ["km", "feet", "hours"],
}


def enumerate_alignments(window: list, tokens: list, offset: int, window_pos: int = 0):
    """Yield each alignment of `window` with the (kind, text) tokens from `offset`, as a matched value per position."""
    if window_pos == len(window):
        yield []
        return
    (kind, text), is_boundary = window[window_pos], window_pos in (0, len(window) - 1)
    for end in range(
        offset + 1,
        min(offset + (3 if kind == "name" and not is_boundary else 1), len(tokens)) + 1,
    ):
        token_kind, token_text = tokens[end - 1]
        if (
            token_kind != kind.replace("name", "word")
            or kind == "word"
            and token_text != text
        ):
            break
        value = None if kind == "name" and is_boundary else token_text
        yield from (
            [value, *rest]
            for rest in enumerate_alignments(window, tokens, end, window_pos + 1)
        )


def brute_force_match(item: list, doc: list) -> tuple[int, int] | None:
    """Return the counts of matched tokens and changed slots, or None if the document does not contain the item."""
    item = [
        (kind, text.lower().split()[-1] if kind == "name" else text)
        for kind, text in item
    ]
    token_groups = (
        (
            [("word", word) for word in part[1].lower().split()]
            if part[0] == "name"
            else [part]
        )
        for part in doc
    )
    tokens = [token for group in token_groups for token in group]
    hits = []
    for pos, (kind, text) in enumerate(tokens):
        tokens[pos] = (
            "word" if kind == "unit" and tokens[pos - 1][0] != "number" else kind
        ), text
    for start in range(len(item) - 7):
        for pos in range(len(tokens)):
            hits += [
                (pos - start, start, matched)
                for matched in enumerate_alignments(
                    item[start : start + 8], tokens, pos
                )
            ]
    alignments, changed_by_pos, last_shift = [], {}, -999
    for shift, start, matched in sorted(hits, key=lambda hit: hit[0]):
        alignments += [defaultdict(Counter)] * (shift - last_shift >= 3)
        last_shift = shift
        for item_pos, value in enumerate(matched, start):
            alignments[-1][item_pos].update([value] * (value is not None))
    for votes in alignments:
        chosen = {
            pos: max(counts, key=lambda v: (v == item[pos][1], counts[v]), default=None)
            for pos, counts in votes.items()
        }
        item_to_doc = {}
        doc_to_item = {}
        consistency_checks = []
        for pos in sorted(
            pos for pos in chosen if chosen[pos] and item[pos][0] != "word"
        ):
            original, matched = item[pos], (item[pos][0], chosen[pos])
            slot_checks = (
                [item_to_doc[original] == matched] if original in item_to_doc else []
            )
            slot_checks += (
                [doc_to_item[matched] == original]
                if matched in doc_to_item and matched[0] != "number"
                else []
            )
            consistency_checks += [all(slot_checks)] * bool(slot_checks)
            item_to_doc[original], doc_to_item[matched] = matched, original
        if 5 * sum(consistency_checks) >= 3 * len(consistency_checks):
            changed_by_pos |= {
                pos: changed_by_pos.get(pos, True)
                and matched not in (None, item[pos][1])
                for pos, matched in chosen.items()
            }
    if len(changed_by_pos) >= 12 or 5 * len(changed_by_pos) >= 4 * len(item):
        return len(changed_by_pos), sum(changed_by_pos.values())


def test_random_reparameterisations_match_brute_force_with_saturated_bloom_filters(
    spark, monkeypatch
):
    def sample_words(n: int) -> list:
        return [("word", word) for word in rng.sample(PLAIN_WORDS[1:], n)]

    def make_question() -> list:
        slot_groups = rng.choices(
            [["name"], ["name"], ["number"], ["number", "unit"]], k=rng.randint(2, 7)
        )
        return [
            part
            for kinds in slot_groups
            for part in [
                *[(k, rng.choice(SLOT_VALUES[k][:3])) for k in kinds],
                *sample_words(3),
            ]
        ]

    def reparameterise(item: list) -> list:
        replacements = {
            part: (part[0], rng.choice(SLOT_VALUES[part[0]]))
            for part in item
            if part[0] != "word"
        }
        skip_probability = rng.choice([0, 0, 0.5])
        parts = [
            part if rng.random() < skip_probability else replacements.get(part, part)
            for part in item
        ]
        return parts[rng.choice([0, 0, 5]) : rng.choice([99, 99, 15])]

    def to_text(parts: list) -> str:
        return " ".join(text for _, text in parts)

    rng = random.Random(6)
    items = [make_question() for _ in range(12)]
    corpus = [
        [
            part
            for item in rng.choices(items, k=2)
            for part in sample_words(4) + reparameterise(item)
        ]
        for _ in range(60)
    ]
    texts = [rng.choice([str, str.lower, str.upper])(to_text(doc)) for doc in corpus]
    reference_results = {
        (d, i): brute_force_match(item, doc)
        for d, doc in enumerate(corpus)
        for i, item in enumerate(items)
    }
    monkeypatch.setattr(bloom, "MAX_BITS", 1 << 13)
    monkeypatch.setattr(bloom, "MAX_KEYS", 1 << 10)
    matches_df = find_benchmark_matches(
        make_docs_df(spark, enumerate(texts)),
        benchmark(spark, enumerate(map(to_text, items))),
    )
    expected = [
        (*pair, *result) for pair, result in reference_results.items() if result
    ]
    assert 50 < len(expected) < 110
    assert (
        sorted(
            matches_df["doc_id", "item_id", "n_matched", "n_changed_slots"].collect()
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = (
        " ".join(random.Random(1).choices(["some", "Other", "words", "12"], k=300_000))
        + " so "
        + QUESTION
    )
    rows = [
        (1, None),
        (2, ""),
        (None, QUESTION),
        (3, QUESTION),
        (3, QUESTION),
        (3, "clean"),
        (4, long_text),
        (5, SEQUENCE),
    ]
    items_df = with_conflicting_columns(
        benchmark(spark, [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[0], (None, SEQUENCE)]),
        "doc_id",
    )
    actual = flag_contaminated(
        with_conflicting_columns(make_docs_df(spark, rows), "item_ids"), items_df
    ).collect()
    clean, contaminated = (False, []), (True, [1])
    expected = [
        clean,
        clean,
        contaminated,
        contaminated,
        contaminated,
        clean,
        contaminated,
        (True, []),
    ]
    assert sorted_tuples(
        (row.doc_id, row.contaminated, row.item_ids) for row in actual
    ) == sorted_tuples((row[0], *result) for row, result in zip(rows, expected))
    assert {row.window for row in actual} == {"kept"}


def test_empty_documents_or_empty_benchmark(spark):
    assert (
        flag_contaminated(
            make_docs_df(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            make_docs_df(spark, [(1, QUESTION)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )
