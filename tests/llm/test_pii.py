"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import make_docs_df, with_conflicting_columns
from tillcast.llm.pii import bootstrap_span_model, detect_pii, fit_span_model, masked
from tillcast.llm.pii_examples import generate_synthetic_examples
from tillcast.llm.pii_features import TokenisedTexts
from tillcast.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tillcast.llm.queries import personal_data_spans
from tillcast.llm.semi_markov import Lattice, SemiMarkovCrf, compute_marginals
from tillcast.sources.tables import read_table, create_small_df


def reference_regex_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = [
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(match)[::-1])
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(starts, ends, length: int, n_labels: int, pos: int = 0):
    """Yield every labelled segmentation as a list of (candidate, label) pairs; candidate is None for outside tokens."""
    if pos == length:
        yield []
        return
    steps = [
        (n, label, ends[n])
        for n in np.flatnonzero(starts == pos)
        for label in range(1, n_labels)
    ]
    for candidate, label, end in [(None, 0, pos + 1), *steps]:
        yield from (
            [(candidate, label), *rest]
            for rest in enumerate_labellings(starts, ends, length, n_labels, end)
        )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return bootstrap_span_model(read_table(spark, data_dir, "documents"))


def detect_entities(model, text: str) -> list[tuple[str, str]]:
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in model.spans(pa.array([text]))[0].as_py()
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.. -+(é01", "a@b.c", "255", "256", "1.2", "4111 1111", "11111111", "٣"]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    assert list(find_pattern_spans("".join(parts))) == reference_regex_spans(
        "".join(parts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, ends = np.array(
        [
            (s, e)
            for s in range(7)
            for e in range(s + 1, min(s + 4, 8))
            if rng.random() < 0.6
        ]
    ).T
    scores = rng.normal(-1, 2, (len(starts), 3))
    transitions = rng.normal(0, 1, (3, 3))
    transitions[0, 0] = 0
    labellings = list(enumerate_labellings(starts, ends, 7, 3))
    label_pairs = [
        list(
            zip([0, *(label for _, label in path)], [*(label for _, label in path), 0])
        )
        for path in labellings
    ]
    segments = [[segment for segment in path if segment[1]] for path in labellings]
    weights = np.exp(
        [
            sum(scores[segment] for segment in path_segments)
            for path_segments in segments
        ]
    )
    weights *= np.exp([sum(transitions[pair] for pair in path) for path in label_pairs])
    segment_marginals = np.zeros_like(scores)
    transition_marginals = np.zeros_like(transitions)
    for probability, path_segments, path in zip(
        weights / weights.sum(), segments, label_pairs
    ):
        for marginals, indices in (
            (segment_marginals, path_segments),
            (transition_marginals, path),
        ):
            for index in indices:
                marginals[index] += probability

    actual = compute_marginals(
        Lattice(np.zeros_like(starts), starts, ends, None, None), scores, transitions
    )
    assert actual[0] == pytest.approx(segment_marginals)
    assert actual[1].ravel()[1:] == pytest.approx(transition_marginals.ravel()[1:])
    crf = SemiMarkovCrf(None, None, transitions)
    viable_indices, labels = np.nonzero(crf.can_win(scores))
    best = crf.best_segments(
        starts[viable_indices],
        ends[viable_indices],
        labels,
        scores[viable_indices, labels],
    )
    assert list(zip(viable_indices[best], labels[best])) == segments[weights.argmax()]


def test_candidate_spans_and_scores_match_per_span_reference(model):
    texts = [
        "no digit, no sign (é) and no name in\nthese two long lines of more than eight words",
        "",
        "a." * 20,
    ]
    texts += [text for text, _ in generate_synthetic_examples([], 200, seed=5)]
    tokens, expected = TokenisedTexts(texts), []
    for row, text in enumerate(texts):
        matches = list(re.finditer(r"\w+|\S", text))
        pairs = (
            (first, last)
            for i, first in enumerate(matches)
            for last in matches[i : i + 16]
        )
        spans = ((row, first.start(), last.end()) for first, last in pairs)
        expected += [
            span
            for span in spans
            if re.fullmatch(r"(?=[\w(+])(\S+ +){0,7}\S*\w", text[span[1] : span[2]])
        ]
    ((starts, ends),) = tokens.candidates()
    assert (
        list(
            zip(
                tokens.rows[starts],
                tokens.first_characters[starts],
                tokens.end_characters[ends - 1],
            )
        )
        == expected
    )
    # These transition weights make every candidate viable, so none is pruned.
    unpruned_model = replace(
        model,
        field=replace(model.field, transitions=1e3 * np.eye(1 + len(model.kinds))),
    )
    *_, scores = unpruned_model.contenders(tokens, *next(tokens.stretches()))
    assert np.allclose(
        scores,
        model.field.scores(tokens.features(starts, ends))[:, 1:].ravel(),
        atol=1e-4,
    )


def test_upper_bound_pruning_keeps_all_viable_candidates(spark, data_dir, model):
    texts = [
        row.text or "" for row in read_table(spark, data_dir, "documents").collect()
    ]
    for batch in (
        texts,
        *[[text] for text, _ in generate_synthetic_examples([], 150, seed=6)],
        ["(", "+ ("],
        [""],
    ):
        tokens = TokenisedTexts(batch)
        for token_ranges, (starts, ends) in zip(
            tokens.stretches(), tokens.candidates(), strict=True
        ):
            viable_indices, labels = np.nonzero(
                model.field.can_win(model.field.scores(tokens.features(starts, ends)))
            )
            assert np.array_equal(
                model.contenders(tokens, *token_ranges)[:3],
                [starts[viable_indices], ends[viable_indices], labels],
            )


# Handwritten independently of the training templates. PII spans are delimited by « and ».
ANNOTATED_LINES = """Please forward the parcel to «Sarah Whitlock» before noon.
The applicant, «Tendai Moyo», has ten years of experience.
Hello «Yuki Tanaka», your order has shipped.
Kind regards, «Bjørn Ødegård»
This report was prepared by «Nkechi Obi» and reviewed last week.
«Dmitri Volkov» said the plant would close in spring.
According to Prof. «Lindqvist» the effect is small.
Customer name: «Siobhan O'Malley»
Yesterday «Rajesh Iyer» joined the board.
I spoke with «Thomas van Dijk» about the lease.
Owner: «LUCIA FERRARI»
Mrs «Abernathy» lives at «14 Larkspur Lane» with two cats.
The wifi password is «purplemonkeydishwasher» until Friday.
db.password=«hunter2»
Use the passphrase "«OpenSesameStreetNow»" to unlock it.
You can reach me on «415-555-0132» after six.
Her date of birth is «12 March 1987», according to the form.
Transfer it to «DE44 5001 0517 5407 3249 31» today.
Mail «sam [at] sample [dot] net» for details.
Passport no. «X12345678» expires soon.
Your password must be changed every month.
The password is required for this step.
Customer satisfaction rose in the third quarter.
The author argues that prices will fall.
We flew from Los Angeles to Santa Barbara.
She studied at George Mason University.
The Supreme Court heard the case in October.
Machine Learning and Data Science are popular courses.
Thanks for the quick reply. Next week works too.
Hello World is the first program that most people write.
The name of the file is printed on top.
It was published by Northwind Press in 1998.""".splitlines()


def test_precision_and_recall_on_handwritten_lines(model):
    expected = {
        (row, span)
        for row, line in enumerate(ANNOTATED_LINES)
        for span in re.findall("«(.*?)»", line)
    }
    texts = [re.sub("[«»]", "", line) for line in ANNOTATED_LINES]
    actual = {
        (row, span)
        for row, text in enumerate(texts)
        for _, span in detect_entities(model, text)
    }
    assert len(actual & expected) >= 0.75 * max(len(actual), len(expected))


def test_precision_and_recall_on_held_out_examples(model):
    examples = list(
        generate_synthetic_examples(
            ["quite other Words stand around these, like so.".split()], 600, seed=99
        )
    )
    expected = {
        (row, *span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    actual = set(model.tag(pa.array([text for text, _ in examples])))
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    "text, spans",
    [
        ("Write to jo at example dot org today", [("email", "jo at example dot org")]),
        (
            "We met Dr. Okafor and Maria Silva there",
            [("person", "Okafor"), ("person", "Maria Silva")],
        ),
        (
            "She lives at 221 Baker Street, call (202) 555-0143.",
            [("phone", "(202) 555-0143"), ("address", "221 Baker Street")],
        ),
        ("😀 first line\nSSN: 078-05-1120", [("national_id", "078-05-1120")]),
        (
            "He was born on 1980-04-12 but it opened on 2021-03-14",
            [("birth_date", "1980-04-12")],
        ),
        (
            f'set token = "{"0a1b" * 10}" after commit {"9f3c" * 10} landed',
            [("secret", "0a1b" * 10)],
        ),
        ("Licensed under CC BY-NC 4.0, version 3. It cost $1,234.50 in 1999-2004.", []),
        ("My name is Kevin Brown", [("person", "Kevin Brown")]),
        ("Patient: Wei Zhang", [("person", "Wei Zhang")]),
        (
            "password: correcthorsebatterystaple",
            [("secret", "correcthorsebatterystaple")],
        ),
        ("At San Jose Airport we read about Julia Programming", []),
        ("the numbers 4111111111111112 and 300.1.2.3 are not valid", []),
    ],
)
def test_crf_detects_entities_missed_by_patterns(model, text, spans):
    assert detect_entities(model, text) == spans


def test_query_keeps_pattern_spans_and_adds_only_secrets(spark, data_dir):
    for row in (
        personal_data_spans(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    ):
        expected = [
            ":".join(map(str, span)) for span in reference_regex_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in PATTERN_KINDS
        )
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'(?i)token = "(\w+)"', row.text)
        ]
        assert row.spans == ",".join(expected + secret_spans)


def test_learns_new_entity_type_from_annotated_lines(spark):
    rows = [
        (f"badge B-{n} of {n}", [{"kind": "badge", "start": 6, "end": 12}])
        for n in range(1000, 1300)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    custom_model = fit_span_model(
        create_small_df(spark, [*rows, (None, None), ("", None)], schema)
    )
    assert detect_entities(custom_model, "badge B-7777 of 8888") == [
        ("badge", "B-7777")
    ]


def test_masks_edge_case_rows(spark, model):
    long_prefix = "a" * 300_000 + " " + "7" * 300_000 + " and " + "filler " * 50_000
    cases = {
        None: None,
        "": "",
        "é a@b.org, 10.0.0.1@c.de": "é [EMAIL], [IP]",
        "ask Mr Doe on +49 30 1234567": "ask Mr [PERSON] on [PHONE]",
        long_prefix + "4111 1111 1111 1111": long_prefix + "[CARD]",
    }
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark, [(doc_id, text) for text in cases for doc_id in (None, 1, 1)]
        )
    )
    actual = (
        detect_pii(docs_df, model)
        .withColumn("masked", masked(F.col("text"), F.col("spans")))
        .collect()
    )
    assert len(actual) == 3 * len(cases)
    assert all(row.masked == cases[row.text] and row.start == "kept" for row in actual)


def test_empty_input(spark):
    empty_df = make_docs_df(spark, [])
    assert (
        detect_pii(empty_df, bootstrap_span_model(empty_df, n_examples=100)).collect()
        == []
    )
