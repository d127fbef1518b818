"""PII detection and masking: regex patterns first, then a semi-Markov CRF for the cases they cannot resolve."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import SLICE_BYTES, find_runs, split_batches_by_bytes
from tillcast.llm.documents import sample_by_hash
from tillcast.llm.pii_examples import Example, generate_synthetic_examples
from tillcast.llm.pii_features import TokenisedTexts
from tillcast.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tillcast.llm.semi_markov import Lattice, SemiMarkovCrf

LINES_PER_BATCH = 64
PASSAGE_CHARACTERS = 240
_PREFILTER_PATTERN = "[0-9@]"
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class SpanModel:
    """A fitted CRF whose label `n` maps to `kinds[n - 1]`. Pattern kinds come first, then the rest alphabetically."""

    kinds: tuple[str, ...]
    field: SemiMarkovCrf

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield the row, kind, start and end of each span in the highest-scoring labelling of every line."""
        rows = pa.record_batch(
            {"row": np.arange(len(texts)), "text": texts.fill_null("")}
        )
        for batch in split_batches_by_bytes([rows], SLICE_BYTES // 4):
            tokens, first_row = (
                TokenisedTexts(batch["text"].to_pylist()),
                batch["row"][0].as_py(),
            )
            candidates = [
                self.contenders(tokens, *chunk) for chunk in tokens.stretches()
            ]
            starts, ends, labels, scores = map(np.concatenate, zip(*candidates))
            for index in self.field.best_segments(starts, ends, labels, scores):
                start = tokens.first_characters[starts[index]]
                end = tokens.end_characters[ends[index] - 1]
                yield first_row + int(tokens.rows[starts[index]]), self.kinds[
                    labels[index] - 1
                ], int(start), int(end)

    def contenders(
        self, tokens: TokenisedTexts, window_starts: np.ndarray, window_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end, label and score of each candidate in the windows that could be in a best labelling.

        A window's upper bound is the sum of the best span-level score of its prefixes, its start boundary score and
        the best end boundary score overall. No candidate can exceed it, so windows whose bound is too low are pruned
        before individual spans are scored.
        """
        representatives, context_ids = tokens.openings(window_starts)
        start_scores = self.field.scores(
            tokens.opening_features(window_starts[representatives])
        ).take(context_ids, axis=0)
        all_ends = (
            np.arange(
                window_starts.min(initial=len(tokens.rows)), window_ends.max(initial=0)
            )
            + 1
        )
        representatives, context_ids = tokens.closings(all_ends)
        end_scores = self.field.scores(
            tokens.closing_features(all_ends[representatives])
        )

        upper_bounds = self._best_prefix_scores(tokens, window_starts, window_ends)
        upper_bounds += start_scores
        upper_bounds += end_scores.max(axis=0, initial=-np.inf)
        viable_windows = np.unique(
            np.flatnonzero(self.field.can_win(upper_bounds)) // upper_bounds.shape[1]
        )

        window_ids, ends = tokens.prefixes(
            window_starts[viable_windows], window_ends[viable_windows]
        )
        starts = window_starts[viable_windows[window_ids]]
        scores = (
            self._span_scores(tokens, starts, ends)
            + start_scores[viable_windows[window_ids]]
        )
        scores += end_scores[context_ids[np.searchsorted(all_ends, ends)]]
        viable_spans, labels = np.nonzero(self.field.can_win(scores))
        return (
            starts[viable_spans],
            ends[viable_spans],
            labels,
            scores[viable_spans, labels],
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pattern spans, plus the CRF spans that do not overlap any of them."""
        spans_by_row = defaultdict(list)
        pattern_masks = {}
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            spans_by_row[row], pattern_masks[row] = [
                (*span, True) for span in find_pattern_spans(text)
            ], np.zeros(len(text), bool)
            for _, start, end, _ in spans_by_row[row]:
                pattern_masks[row][start:end] = True
        for row, kind, start, end in self.tag(texts):
            if row not in pattern_masks or not pattern_masks[row][start:end].any():
                spans_by_row[row].append((kind, start, end, False))
        sorted_spans = [
            sorted(spans_by_row[row], key=lambda s: (self.kinds.index(s[0]), s[1]))
            for row in range(len(texts))
        ]
        return pa.array(sorted_spans, pa.list_(_SPAN_ARROW_TYPE))

    def _span_scores(
        self, tokens: TokenisedTexts, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        representatives, signature_ids = tokens.makes(starts, ends)
        return self.field.scores(
            tokens.span_features(starts[representatives], ends[representatives])
        ).take(signature_ids, axis=0)

    def _best_prefix_scores(
        self, tokens: TokenisedTexts, window_starts: np.ndarray, window_ends: np.ndarray
    ) -> np.ndarray:
        """Return each window's best prefix score per label, computed once per distinct window signature.

        Windows with the same signature have prefixes with the same signatures, so one representative is enough.
        """
        representatives, signature_ids = tokens.makes(window_starts, window_ends)
        window_ids, ends = tokens.prefixes(
            window_starts[representatives], window_ends[representatives]
        )
        scores, (run_starts, _) = self._span_scores(
            tokens, window_starts[representatives[window_ids]], ends
        ), find_runs(window_ids)
        best_scores = np.full(
            (len(representatives), scores.shape[1]), -np.inf, scores.dtype
        )
        best_scores[window_ids[run_starts]] = np.maximum.reduceat(scores, run_starts)
        return best_scores.take(signature_ids, axis=0)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column of `kind`, `start`, `end` and `by_pattern` structs, sorted by kind and then by start.

    Offsets are in code points and `end` is exclusive. Every line is scored, with no shuffle. A null or empty text has
    no spans. Rows are processed independently, regardless of id. Pattern spans of different kinds may overlap. When
    labellings have equal scores, the CRF keeps the first one it encounters.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], 4 * SLICE_BYTES
        )
        return pa.concat_arrays([model.spans(batch["text"]) for batch in batches])

    return docs.withColumn("spans", detect_spans(F.col("text").cast("string")))


def masked(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans are masked as one."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        placeholder = F.when(
            span["start"] >= acc["end"],
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        masked_prefix = F.concat_ws("", acc["text"], gap_text, placeholder)
        return F.struct(
            masked_prefix.alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    sorted_spans = F.sort_array(
        F.arrays_zip(*[spans[name].alias(name) for name in ("start", "end", "kind")])
    )
    initial_value = F.struct(
        F.lit("").alias("text"), F.lit(0).cast("long").alias("end")
    )
    return F.aggregate(sorted_spans, initial_value, mask_span, append_remainder)


def fit_span_model(annotated_df: DataFrame, max_examples: int = 10_000) -> SpanModel:
    """Fit the CRF on a hash-based sample of at most `max_examples` rows, each with a short `text` and its `spans`.

    Spans that are not candidates, or are not aligned to token boundaries, cannot be learned and are ignored.
    """
    rows = sample_by_hash(
        annotated_df.filter("text IS NOT NULL"),
        max_examples,
        F.xxhash64("text"),
        "text",
        "spans",
    ).collect()
    return _fit_from_examples(
        [
            (text, [(span.kind, span.start, span.end) for span in spans or []])
            for text, spans in rows
        ]
    )


def bootstrap_span_model(
    docs: DataFrame, n_examples: int = 6000, n_passages: int = 1000, seed: int = 0
) -> SpanModel:
    """Fit the CRF without annotations, on synthetic PII embedded in words from `n_passages` short corpus passages.

    Words containing a digit or an at sign are dropped because they could be real, unlabelled PII.
    """
    text = F.col("text").cast("string")
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", text)
    start = (
        F.pmod(sample_hash, F.greatest(F.length(text) - PASSAGE_CHARACTERS, F.lit(1)))
        + 1
    )
    sampled_df = sample_by_hash(
        docs, n_passages, sample_hash, F.substr(text, start, F.lit(PASSAGE_CHARACTERS))
    )
    passages = [passage.split() for (passage,) in sampled_df.collect() if passage]
    filtered_passages = [
        [word for word in words if not re.search(_PREFILTER_PATTERN, word)]
        for words in passages
    ]
    return _fit_from_examples(
        list(generate_synthetic_examples(filtered_passages, n_examples, seed))
    )


def _fit_from_examples(examples: list[Example]) -> SpanModel:
    kinds = (
        *PATTERN_KINDS,
        *sorted(
            {kind for _, spans in examples for kind, _, _ in spans} - set(PATTERN_KINDS)
        ),
    )
    lattices = [
        lattice for lattice in _build_lattices(examples, kinds) if len(lattice.starts)
    ]
    if not lattices:
        raise ValueError("the examples hold no candidate span to learn from")
    return SpanModel(kinds, SemiMarkovCrf.fit(lattices, 1 + len(kinds)))


def _build_lattices(
    examples: Iterable[Example], kinds: tuple[str, ...]
) -> Iterator[Lattice]:
    examples = iter(examples)
    while batch := list(islice(examples, LINES_PER_BATCH)):
        tokens = TokenisedTexts([text for text, _ in batch])
        starts, ends = map(np.concatenate, zip(*tokens.candidates()))
        rows = tokens.rows[starts]
        lines = tokens.lines[starts]
        gold_labels = {
            (row, *bounds): 1 + kinds.index(kind)
            for row, (_, spans) in enumerate(batch)
            for kind, *bounds in spans
        }
        span_keys = zip(
            rows.tolist(),
            tokens.first_characters[starts].tolist(),
            tokens.end_characters[ends - 1].tolist(),
        )
        labels = np.array([gold_labels.get(key, 0) for key in span_keys], np.int64)
        line_starts = tokens.breaks[lines] + 1
        yield Lattice(
            lines,
            starts - line_starts,
            ends - line_starts,
            tokens.features(starts, ends),
            labels,
        )
