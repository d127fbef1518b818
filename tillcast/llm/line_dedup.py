"""Deduplication of repeated line sequences, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import (
    DOCUMENT_KEY,
    materialize_lookup,
    select_keyed_texts,
    merge_overlapping_spans,
    join_document_results,
)
from tillcast.sources.scratch import releases_scratch, stored


@releases_scratch
def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a duplicate occurrence of a sliding window of consecutive lines.

    Lines are split on line feeds and compared without normalization, using a 128-bit hash of each window. The first
    occurrence is the one with the smallest `doc_id`, then the smallest position, so duplicates within a document are
    also removed. Duplicates are detected on the original input. Only window hashes are shuffled, and partial
    aggregation reduces frequent windows to their first occurrence. Texts are never truncated.

    Returns the input with the deduplicated `text`, `n_lines` before removal, `n_lines_removed`, and
    `removed_lines`, the merged ranges of line numbers (zero-based, end-exclusive).

    Null or empty texts have zero lines and are unchanged, as are texts shorter than one window. Entirely blank
    windows are treated as formatting and ignored. Rows with a null `doc_id` pass through and do not affect other rows.
    Rows with the same id and text count as one document and get the same result; different texts that share an id are
    ordered by their hashes.
    """
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    windows = stored(
        _hash_line_windows(
            select_keyed_texts(docs).filter(F.col("doc_id").isNotNull()), window_lines
        ),
        "line-windows",
    )
    position = F.struct(*DOCUMENT_KEY, "start")
    repeated_windows = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), F.count("*").alias("n_occurrences"))
        .filter(F.col("n_occurrences") > 1)
    )
    duplicate_spans = (
        windows.join(
            materialize_lookup(repeated_windows, "repeated-line-windows", 32),
            ["high", "low"],
        )
        .filter(position > F.col("first"))
        .select(*DOCUMENT_KEY, "start", (F.col("start") + window_lines).alias("end"))
    )
    text = F.col("doc.text").cast("string")
    spans = F.coalesce("found.spans", F.array())
    return join_document_results(
        docs,
        merge_overlapping_spans(duplicate_spans, "removed-lines"),
        text=F.when(F.size(spans) > 0, _remove_line_spans(text, spans)).otherwise(text),
        n_lines=F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        n_lines_removed=F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_lines=spans,
    )


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per non-blank window with its document key, start line and two 64-bit hash halves."""
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(f"line_{shift}")
        for shift in range(window_lines)
    ]
    lines = [F.col(f"window.line_{shift}") for shift in range(window_lines)]
    return (
        texts.select(*DOCUMENT_KEY, F.split("text", "\n").alias("lines"))
        .select(
            *DOCUMENT_KEY, F.posexplode(F.arrays_zip(*shifted)).alias("start", "window")
        )
        .filter(F.btrim(F.concat(*lines), F.lit(" \t\r\v\f")) != "")
        .select(
            *DOCUMENT_KEY,
            "start",
            F.xxhash64(*lines).alias("high"),
            F.xxhash64(F.lit(1), *lines).alias("low"),
        )
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def select_lines_outside_spans(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per span.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), select_lines_outside_spans)[0], "\n"
    )
