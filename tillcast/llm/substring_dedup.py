"""Exact substring deduplication across documents using sharded Aho-Corasick automata.

1. Each sliding window of words gets an anchor (minimizer): the minimum hash of its shorter n-grams. Identical windows
   have the same anchor, and adjacent windows usually do too. All documents are scanned, and runs of windows whose
   anchors also occur in another document are extracted as candidate excerpts.
2. The windows in the excerpts are counted to confirm which are duplicates. Duplicate windows that only ever occur
   consecutively are merged into a passage, so every occurrence of such a window is within an occurrence of its passage.
3. Passages are sharded by anchor, and each shard is compiled into a word-level automaton. Excerpts are split into
   stretches (runs of windows with the same anchor). Each stretch is scanned only by the shard that can match it, so
   the cost does not grow with the number of shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    find_in_sorted,
    ragged_from_lists,
    range_hashes,
    concat_ranges,
    find_runs,
    splitmix64,
    split_batches_by_bytes,
)
from tillcast.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    merge_overlapping_spans,
    total,
    join_document_results,
)
from tillcast.llm.shuffles import (
    MIN_SHARDS_PER_TASK,
    Entries,
    cogroup_in_tiles,
    find_shared_keys,
)
from tillcast.llm.words import Words, split_words
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import releases_scratch, stored

# Target size of both the passage text in one automaton and the text it scans per call.
TILE_BYTES = 1 << 20
# The stretches of an excerpt overlap, so a shard receives several times the size of the underlying excerpt text.
EXCERPT_BYTES_PER_SHARD = TILE_BYTES // 8


@dataclass(frozen=True)
class Windows:
    """All sliding windows of `width` words in a batch of texts, each with its row, first word index and anchor."""

    width: int
    words: Words
    word_hashes: np.ndarray
    rows: np.ndarray
    first_words: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Windows":
        words = split_words(texts)
        ngram_size = (2 * width + 4) // 5
        hashes = words.hashes()
        counts = np.maximum(words.counts - width + 1, 0)
        first_words = concat_ranges(words.offsets[:-1], counts)
        min_hashes = range_hashes(
            hashes, np.arange(len(hashes) - ngram_size + 1), ngram_size
        ).view(np.int64)
        n_covered, n_ngrams = 1, width - ngram_size + 1
        while step := min(n_covered, n_ngrams - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return cls(
            width,
            words,
            hashes,
            np.repeat(np.arange(len(texts)), counts),
            first_words,
            min_hashes[first_words],
        )

    def hashes(self) -> np.ndarray:
        return range_hashes(self.word_hashes, self.first_words, self.width).view(
            np.int64
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of windows with the same anchor."""
        return find_runs(self.rows, self.anchors)

    def positions(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the word offset of each given window within its text."""
        return (
            self.first_words[window_indices]
            - self.words.offsets[self.rows[window_indices]]
        )

    def texts(self, run_starts: np.ndarray, n_windows: np.ndarray) -> pa.Array:
        return self.words.phrases(
            self.first_words[run_starts], n_windows + self.width - 1
        )


@releases_scratch
def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, separator: str | None = None
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched against the
    original input. Hashes only generate candidates; nothing is removed without an exact match by an automaton.

    Returns the input with the deduplicated `text`, `n_words` (the count before removal), `n_removed`, and
    `removed_words` (merged, zero-based, end-exclusive word ranges). The original whitespace is preserved unless a
    `separator` is given to join the words.

    Null texts have zero words and stay null. Texts that are shorter than a window or only contain internal repeats
    lose no words. Rows with the same ID are not deduplicated against each other, and rows with a null ID are excluded
    from matching. Long texts are never truncated, and empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    occurrences = stored(
        _extract_candidate_excerpts(texts, window_words).withColumn("excerpt", digest),
        "excerpts",
    )
    excerpts = stored(
        occurrences.groupBy("excerpt", "text").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
        ),
        "distinct-excerpts",
    )
    passages = stored(_find_duplicate_passages(excerpts, window_words), "passages")
    matches = stored(
        _locate_passages(passages, excerpts, window_words)
        .groupBy("excerpt")
        .agg(F.collect_list(F.struct("first_doc", "start", "end")).alias("matches")),
        "passage-matches",
    )
    duplicate_spans = (
        occurrences.join(matches, "excerpt")
        .select(*DOCUMENT_KEY, "position", F.inline("matches"))
        .filter(F.col("first_doc") < F.col("doc_id"))
        .select(
            *DOCUMENT_KEY,
            *[
                (F.col("position") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ],
        )
    )
    spans = F.coalesce("found.spans", F.array())
    annotated = join_document_results(
        docs,
        merge_overlapping_spans(duplicate_spans, "removed-words"),
        removed_words=spans,
    )
    removal_result = _remove_spans(
        F.col("text").cast("string"), F.col("removed_words"), separator
    )
    return annotated.withColumn("text", removal_result).withColumns(
        {name: F.col("text")[name] for name in ("text", "n_words", "n_removed")}
    )


def _extract_candidate_excerpts(texts: DataFrame, width: int) -> DataFrame:
    """Extract runs of windows whose anchors occur in multiple documents, each with its word offset as `position`."""

    def extract_anchors(batch: pa.RecordBatch) -> Entries:
        windows = Windows.of(batch["text"], width)
        run_starts, _ = windows.stretches()
        return (
            windows.anchors[run_starts],
            batch["doc_id"].to_numpy()[windows.rows[run_starts]],
        )

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            windows = Windows.of(batch["text"], width)
            is_shared = (
                find_in_sorted(
                    np.sort(ragged_from_lists(batch["keys"]).values), windows.anchors
                )
                >= 0
            )
            run_starts, n_windows = find_runs(windows.rows, is_shared)
            run_starts, n_windows = (
                run_starts[is_shared[run_starts]],
                n_windows[is_shared[run_starts]],
            )
            key_columns = (
                batch.select(DOCUMENT_KEY).take(windows.rows[run_starts]).columns
            )
            columns = [
                *key_columns,
                windows.positions(run_starts),
                windows.texts(run_starts, n_windows),
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "position", "text"])

    # The estimate assumes about three anchor changes per window length and six bytes per word.
    n_anchors = total(texts, F.octet_length("text")) // (2 * width)
    shared_anchors = find_shared_keys(
        texts.select("doc_id", "text"), extract_anchors, n_anchors
    )
    shared_anchors = stored(
        shared_anchors.withColumnRenamed("owner", "doc_id"), "shared-anchors"
    )
    return (
        texts.join(
            broadcast_if_small(shared_anchors.select("doc_id")), "doc_id", "left_semi"
        )
        .join(shared_anchors, "doc_id")
        .mapInArrow(
            extract_excerpts, "doc_id long, text_hash long, position long, text string"
        )
    )


def _find_duplicate_passages(excerpts: DataFrame, width: int) -> DataFrame:
    """Return passages (`anchor`, `text`, `first_doc`) that together cover every window found in multiple documents."""

    def explode_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            windows = Windows.of(batch["text"], width)
            hashes, (run_starts, n_windows) = windows.hashes(), windows.stretches()
            # Identify each window's successor by the hash of the one word it adds, or 0 at the end of a stretch.
            successors = np.roll(
                windows.word_hashes[windows.first_words + width - 1], -1
            ).view(np.int64)
            successors[run_starts + n_windows - 1] = 0
            doc_columns = (
                batch.select(["first_doc", "last_doc"]).take(windows.rows).columns
            )
            yield pa.record_batch(
                [hashes, successors, *doc_columns],
                ["window", "follower", "first_doc", "last_doc"],
            )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_docs = batch["first_doc"].to_numpy()
            hashes, counts, has_fixed_successor = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["windows"].flatten().flatten()
            )
            # Mix the document ID into the key so that a window only matches in the first document that contains it.
            keys = (
                hashes.view(np.uint64)
                + splitmix64(first_docs)[batch["windows"].value_parent_indices()]
            )
            order = np.argsort(keys)
            keys = keys[order]
            counts = counts[order]
            has_fixed_successor = has_fixed_successor[order]
            sources = {
                "first_doc": first_docs[batch["texts"].value_parent_indices()],
                "text": batch["texts"].flatten(),
            }
            for source_batch in split_batches_by_bytes([pa.record_batch(sources)]):
                windows = Windows.of(source_batch["text"], width)
                doc_ids = source_batch["first_doc"].to_numpy()[windows.rows]
                key_idx = find_in_sorted(
                    keys, windows.hashes().view(np.uint64) + splitmix64(doc_ids)
                )
                n_branches_before = np.cumsum(np.roll(~has_fixed_successor[key_idx], 1))
                run_starts, n_windows = find_runs(
                    key_idx >= 0, counts[key_idx], n_branches_before
                )
                # Deduplicate passages, since a repetitive text can contain the same one many times.
                unique_key_idx, unique_runs = np.unique(
                    key_idx[run_starts], return_index=True
                )
                unique_runs = np.sort(unique_runs[unique_key_idx >= 0])
                run_starts = run_starts[unique_runs]
                n_windows = n_windows[unique_runs]
                columns = [
                    windows.anchors[run_starts],
                    windows.texts(run_starts, n_windows),
                    doc_ids[run_starts],
                ]
                yield pa.record_batch(columns, ["anchor", "text", "first_doc"])

    has_fixed_successor = (F.min("follower") == F.max("follower")) & (
        F.min("follower") != 0
    )
    duplicate_windows = (
        excerpts.select("first_doc", "last_doc", "text")
        .mapInArrow(
            explode_windows, "window long, follower long, first_doc long, last_doc long"
        )
        .groupBy("window")
        .agg(
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
            F.count("*").alias("n_occurrences"),
            has_fixed_successor.alias("always_followed"),
        )
        .filter(F.col("first_doc") < F.col("last_doc"))
        .repartition("first_doc")
        .groupBy("first_doc")
        .agg(
            F.collect_list(
                F.struct("window", "n_occurrences", "always_followed")
            ).alias("windows")
        )
    )
    sources = excerpts.groupBy("first_doc").agg(F.collect_list("text").alias("texts"))
    return duplicate_windows.join(sources, "first_doc").mapInArrow(
        extract_passages, "anchor long, text string, first_doc long"
    )


def _locate_passages(passages: DataFrame, excerpts: DataFrame, width: int) -> DataFrame:
    """Find every passage match in each `excerpt`, with its `start` and `end` word offsets and its `first_doc`."""

    def split_into_stretches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            windows = Windows.of(batch["text"], width)
            run_starts, n_windows = windows.stretches()
            excerpt_ids = batch["excerpt"].take(windows.rows[run_starts])
            texts = windows.texts(run_starts, n_windows)
            columns = [
                excerpt_ids,
                windows.positions(run_starts),
                windows.anchors[run_starts],
                texts,
            ]
            yield pa.record_batch(columns, ["excerpt", "position", "anchor", "text"])

    n_shards = max(
        total(excerpts, F.octet_length("text")) // EXCERPT_BYTES_PER_SHARD,
        MIN_SHARDS_PER_TASK * get_shuffle_partitions(excerpts.sparkSession),
    )
    tile_columns = {
        "shard": F.pmod(F.xxhash64("anchor"), n_shards),
        "weight": F.octet_length("text"),
    }
    stretches = excerpts.select("excerpt", "text").mapInArrow(
        split_into_stretches, "excerpt binary, position long, anchor long, text string"
    )
    return cogroup_in_tiles(
        passages.withColumns({**tile_columns, "salt": F.xxhash64("text")}).drop(
            "anchor"
        ),
        stretches.withColumns(
            {**tile_columns, "salt": F.xxhash64("excerpt", "position")}
        ).drop("anchor"),
        _match_passages,
        "excerpt binary, start long, end long, first_doc long",
        TILE_BYTES,
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Build an Aho-Corasick automaton over the passages' word IDs and scan the stretches for matches."""
    passage_words = pc.ascii_split_whitespace(passages["text"].combine_chunks())
    encoded_words = passage_words.flatten().dictionary_encode()
    word_ids = (encoded_words.indices.to_numpy() + 1).tolist()
    bounds = passage_words.offsets.to_numpy()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id in range(len(passages)):
        automaton.add_word(
            tuple(word_ids[bounds[passage_id] : bounds[passage_id + 1]]), passage_id
        )
    automaton.make_automaton()

    # The trailing space adds an empty sentinel word to each stretch. No passage contains it, so matches cannot cross
    # into the next stretch.
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(stretches["text"].combine_chunks(), " ", "")
    )
    stream = (
        pc.index_in(words.flatten(), encoded_words.dictionary).fill_null(-1).to_numpy()
        + 1
    )
    last_words, passage_ids = (
        np.array(list(automaton.iter(tuple(stream.tolist()))), np.int64)
        .reshape(-1, 2)
        .T
    )
    offsets = words.offsets.to_numpy()
    rows = np.searchsorted(offsets, last_words, "right") - 1
    ends = stretches["position"].to_numpy()[rows] + last_words + 1 - offsets[rows]
    columns = [
        stretches["excerpt"].take(rows),
        ends - np.diff(bounds)[passage_ids],
        ends,
        passages["first_doc"].take(passage_ids),
    ]
    return pa.table(columns, ["excerpt", "start", "end", "first_doc"])


def _remove_spans(text: Column, spans: Column, separator: str | None) -> Column:
    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts, "starts": starts, "ends": ends})]
        )
        return pa.concat_arrays(
            [_remove_spans_from_batch(batch, separator) for batch in batches]
        )

    return remove_spans_udf(text, spans["start"], spans["end"])


def _remove_spans_from_batch(
    batch: pa.RecordBatch, separator: str | None
) -> pa.StructArray:
    words = split_words(batch["text"])
    starts = ragged_from_lists(batch["starts"])
    ends = ragged_from_lists(batch["ends"])
    n_removed = (ends.sums() - starts.sums()).view(np.int64)
    cleaned_texts = []
    for row in np.flatnonzero(n_removed):
        text, span_slice = batch["text"][row].as_buffer().to_pybytes(), slice(
            *starts.offsets[row : row + 2]
        )
        # Each removed span includes its trailing whitespace, up to the next word or the end of the text.
        bounds = words.starts[slice(*words.offsets[row : row + 2])]
        bounds = np.append(
            bounds - bounds[0] + len(text) - len(text.lstrip()), len(text)
        )
        retained_ranges = zip(
            [0, *bounds[ends.values[span_slice]]],
            [*bounds[starts.values[span_slice]], len(text)],
        )
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in retained_ranges)
        )
    cleaned_texts = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    texts = pc.replace_with_mask(
        batch["text"].cast(pa.string()), pa.array(n_removed > 0), cleaned_texts
    )
    if separator is not None:
        texts = pc.binary_join(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts)), separator
        )
    return pa.StructArray.from_arrays(
        [texts, words.counts, n_removed], ["text", "n_words", "n_removed"]
    )
