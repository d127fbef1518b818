"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import bloom
from tillcast.llm.arrays import Ragged, sizes_to_offsets, split_batches_by_bytes
from tillcast.llm.documents import (
    DOCUMENT_KEY,
    materialize_lookup,
    broadcast_if_small,
    select_keyed_texts,
    total,
    join_document_results,
)
from tillcast.llm.templates import (
    KIND_BITS,
    MAX_NAME_WORDS,
    NAME,
    NUMBER,
    WORD,
    Canonicaliser,
    ItemWindows,
    find_matching_windows,
)
from tillcast.sources.scratch import releases_scratch, stored

# Both join keys are structs, so rows still match when an id is null.
_PAIR_KEY = ["doc", "item"]
_HITS_SCHEMA = (
    "doc_id long, text_hash long, window long, start long, values array<long>"
)
_ITEM_WINDOWS_SCHEMA = (
    "item_id long, text_hash long, n_characters int, n_tokens long, template long, window long, item_start long, "
    "item_values array<long>, is_literal boolean, path array<long>"
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a document contains a benchmark item.

    Windows are `window_tokens` tokens long; a shorter item forms a single window. A window shared by more than
    `max_sharing` distinct item templates is boilerplate, such as an instruction. An item's "own" tokens are those
    outside every boilerplate window. Consistent matches must cover one of the following:

    - the whole item;
    - at least `enough_tokens` of its own tokens;
    - at least `enough_share` of its own tokens, provided that these number at least `window_tokens` or that the
      matches also cover `enough_share` of all its tokens.

    An item with fewer than `min_template_tokens` tokens is matched verbatim. Such an item is a common phrase if it has
    fewer than `min_characters` characters, or if it occurs in more distinct texts than both `common_texts` and
    `common_share` of the row count. Common phrases are reported but do not count as contamination.
    """

    window_tokens: int = 8
    max_sharing: int = 8
    enough_tokens: int = 12
    enough_share: float = 0.8
    min_consistency: float = 0.6
    min_template_tokens: int = 5
    min_characters: int = 12
    common_texts: int = 10
    common_share: float = 0.001

    def __post_init__(self):
        if not 1 <= self.min_template_tokens <= self.window_tokens:
            raise ValueError("min_template_tokens must be between 1 and window_tokens")


@releases_scratch
def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids`, their `max_coverage`, and whether any is `reparameterised`.

    Common phrases are listed separately in `common_item_ids`. Texts and items are never truncated. Null or empty texts
    are not flagged, and an empty benchmark flags nothing. Each row is evaluated on its own text, even if its id is null
    or duplicated. Items with no words or numbers match nothing, duplicate items count once, and items with a null id
    flag documents but are not listed.
    """
    is_leak = ~F.col("is_common")
    doc_results = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.when(is_leak, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_set(F.when(~is_leak, F.col("item_id")))).alias(
                "common_item_ids"
            ),
            F.max(F.when(is_leak, F.col("coverage"))).alias("max_coverage"),
            F.max(F.col("n_changed_slots") > 0).alias("reparameterised"),
        )
    )
    return join_document_results(
        docs,
        materialize_lookup(
            doc_results,
            "contaminated",
            8 * (F.size("item_ids") + F.size("common_item_ids")),
        ),
        contaminated=F.col("found.max_coverage").isNotNull(),
        item_ids=F.coalesce("found.item_ids", F.array()),
        max_coverage=F.coalesce("found.max_coverage", F.lit(0.0)),
        reparameterised=F.coalesce("found.reparameterised", F.lit(False)),
        common_item_ids=F.coalesce("found.common_item_ids", F.array()),
    )


@releases_scratch
def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return matching document-item pairs with `n_matched`, `coverage`, `n_changed_slots` and `is_common`.

    `benchmark` must have the columns `item_id` and `text`. The template windows of both sides are joined on their hash.
    A Bloom filter prefilters the corpus windows inside each task, so no text is shuffled, and the join drops its false
    positives. Candidate pairs come only from an item's rare (seed) windows, so boilerplate is aligned only in documents
    that already match a seed window of that item.
    """
    raw_windows = stored(_extract_item_windows(benchmark, rule), "item-windows")
    item_windows = _with_seed_flags(raw_windows.drop("path"), rule)
    hits = _extract_document_windows(select_keyed_texts(docs), raw_windows)
    seeds = materialize_lookup(
        item_windows.filter("is_seed").select("item", "window").distinct(),
        "seed-windows",
        48,
    )
    candidate_pairs = hits.join(seeds, "window").select(*_PAIR_KEY).distinct()
    candidate_windows = candidate_pairs.join(
        broadcast_if_small(item_windows, 64 + 9 * rule.window_tokens), "item"
    )

    n_own = F.col("n_own_matched")
    coverage = F.col("n_matched") / F.col("item.n_tokens")
    meets_own_share = F.try_divide(n_own, "item.n_own") >= rule.enough_share
    meets_share_rule = meets_own_share & (
        (n_own >= rule.window_tokens) | (coverage >= rule.enough_share)
    )
    count_conditions = {
        "n_matched": F.lit(True),
        "n_own_matched": "is_own",
        "n_changed_slots": "changed",
    }
    matches = (
        _find_consistent_tokens(
            candidate_windows.join(hits, ["doc", "window"]), rule.min_consistency
        )
        .groupBy(*_PAIR_KEY, "position", "is_own")
        .agg(F.min("changed").alias("changed"))
        .groupBy(*_PAIR_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .filter((coverage == 1) | (n_own >= rule.enough_tokens) | meets_share_rule)
    )
    return _flag_common_items(stored(matches, "matches"), docs, rule).select(
        "doc.*",
        "item.item_id",
        "n_matched",
        coverage.alias("coverage"),
        "n_changed_slots",
        "is_common",
    )


def _extract_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicalise = Canonicaliser()
        for batch in split_batches_by_bytes(batches, 1 << 18):
            windows = ItemWindows.of(
                *canonicalise(batch["text"]),
                rule.window_tokens,
                rule.min_template_tokens
            )
            item_hashes = Ragged(
                windows.hashes.view(np.uint64),
                sizes_to_offsets(np.bincount(windows.item, minlength=len(batch))),
            )
            item_columns = [
                pc.utf8_length(batch["text"]),
                windows.templates.sizes,
                item_hashes.sums().view(np.int64),
            ]
            columns = [
                column.take(windows.item)
                for column in (*batch.select(DOCUMENT_KEY).columns, *item_columns)
            ]
            columns += [
                windows.hashes,
                windows.start,
                windows.values.to_arrow(),
                windows.is_literal,
            ]
            yield pa.record_batch([*columns, windows.paths.to_arrow()], column_names)

    column_names = [field.split()[0] for field in _ITEM_WINDOWS_SCHEMA.split(", ")]
    items = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    return items.mapInArrow(extract_windows, _ITEM_WINDOWS_SCHEMA).distinct()


def _with_seed_flags(windows: DataFrame, rule: MatchRule) -> DataFrame:
    """Annotate each window with its `item` struct, `own_flags` marking non-boilerplate tokens, and `is_seed`.

    Seed windows generate the candidate pairs. Every non-boilerplate window is a seed; an item with only boilerplate
    windows falls back to its rarest one.
    """
    template_counts = windows.groupBy("window").agg(
        F.count_distinct("template").alias("n_sharing")
    )
    start = F.col("item_start")
    is_boilerplate = F.col("n_sharing") > rule.max_sharing
    by_item = Window.partitionBy("item_id", "text_hash")
    radius = rule.window_tokens - 1
    nearby = F.collect_list(F.when(is_boilerplate, start)).over(
        by_item.orderBy(start).rowsBetween(-radius, radius)
    )

    def is_own_token(_: Column, offset: Column) -> Column:
        return ~F.exists(
            "nearby",
            lambda boilerplate_start: (start + offset - boilerplate_start).between(
                0, radius
            ),
        )

    # Count each token once: the first window contributes all its tokens, and each later window only its last.
    new_flags = F.when(start == 0, F.col("own_flags")).otherwise(
        F.slice("own_flags", -1, 1)
    )
    n_own = F.sum(F.size(F.array_remove(new_flags, False))).over(by_item)
    rarity = F.struct("n_sharing", start)
    annotated = (
        windows.join(template_counts, "window")
        .withColumn("nearby", nearby)
        .withColumn("own_flags", F.transform("item_values", is_own_token))
        .withColumns(
            {
                "n_own": n_own,
                "is_seed": ~is_boilerplate | (rarity == F.min(rarity).over(by_item)),
            }
        )
    )
    item = F.struct("item_id", "text_hash", "n_characters", "n_tokens", "n_own").alias(
        "item"
    )
    output_columns = [
        "window",
        "item_start",
        "item_values",
        "own_flags",
        "is_literal",
        "is_seed",
    ]
    return stored(annotated.select(item, *output_columns), "shared-windows")


def _extract_document_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that may match an item window, according to a Bloom filter.

    The corpus is scanned once per filter. Only a very large benchmark needs more than one.
    """
    n_keys = total(item_windows, F.size("path"))
    n_filters = 1 + n_keys // bloom.MAX_KEYS

    def scan_corpus(filter_index: int) -> DataFrame:
        keys = item_windows.filter(F.pmod("window", n_filters) == filter_index).select(
            F.explode("path").alias("key")
        )
        path_filter = bloom.build_bloom_filter(keys, n_keys // n_filters)

        def extract_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            canonicalise = Canonicaliser()
            for batch in split_batches_by_bytes(batches):
                for rows, starts, hashes, values in find_matching_windows(
                    canonicalise(batch["text"])[0], path_filter
                ):
                    columns = [
                        *batch.select(DOCUMENT_KEY).take(rows).columns,
                        hashes,
                        starts,
                        values.to_arrow(),
                    ]
                    yield pa.record_batch(
                        columns, [*DOCUMENT_KEY, "window", "start", "values"]
                    )

        hits = texts.mapInArrow(extract_windows, _HITS_SCHEMA)
        return stored(
            hits.select(
                F.struct(*DOCUMENT_KEY).alias("doc"), "window", "start", "values"
            ),
            "window-hits",
        )

    return reduce(DataFrame.union, map(scan_corpus, range(n_filters)))


def _find_consistent_tokens(hits: DataFrame, min_consistency: float) -> DataFrame:
    """Return the item tokens matched by alignments with consistent slot substitutions, each with a `changed` flag.

    An alignment groups an item's hits whose shifts in the document differ by no more than longer names can explain.
    A slot is checked when its value has already occurred in the alignment: it must map to the same document value
    again. Names and units are also checked in reverse, because their mapping must be one-to-one; different numbers may
    map to the same value. A name's document value is only known from windows with a token on both sides of it.
    """
    alignment_key = [*_PAIR_KEY, "alignment"]
    shift = F.col("start") - F.col("item_start")
    by_shift = Window.partitionBy(*_PAIR_KEY).orderBy("shift")
    original = F.col("original")
    offset = F.col("step")
    kind = original.bitwiseAND(KIND_BITS)
    is_known = (kind != NAME) | offset.between(1, F.size("own_flags") - 2)
    doc_value = F.when(F.col("is_literal"), original).when(
        is_known, F.get("values", offset).bitwiseOR(kind)
    )
    tokens = (
        hits.withColumn("shift", shift)
        .withColumn(
            "opens", F.col("shift") - F.lag("shift").over(by_shift) >= MAX_NAME_WORDS
        )
        .withColumn("alignment", F.count_if("opens").over(by_shift))
        .select("*", F.posexplode("item_values").alias("step", "original"))
        .withColumns(
            {
                "position": F.col("item_start") + offset,
                "is_own": F.get("own_flags", offset),
                "found": doc_value,
            }
        )
        .groupBy(*alignment_key, "position", "original", "is_own")
        .agg(
            F.when(F.max(F.col("found") == original), original)
            .otherwise(F.mode("found", True))
            .alias("found")
        )
    )
    is_known_slot = (kind != WORD) & F.col("found").isNotNull()

    def matches_previous_mapping(source_col: str, target_col: str) -> Column:
        by_position = Window.partitionBy(
            *alignment_key, is_known_slot, source_col
        ).orderBy("position")
        return F.lag(target_col).over(by_position) == F.col(target_col)

    is_reverse_consistent = F.when(
        kind != NUMBER, matches_previous_mapping("found", "original")
    )
    is_consistent = F.when(
        is_known_slot,
        F.least(matches_previous_mapping("original", "found"), is_reverse_consistent),
    )
    return (
        tokens.withColumn("agrees", is_consistent.cast("double"))
        .withColumn(
            "consistency", F.avg("agrees").over(Window.partitionBy(*alignment_key))
        )
        .filter(F.coalesce("consistency", F.lit(1.0)) >= min_consistency)
        .withColumn("changed", is_known_slot & (original != F.col("found")))
    )


def _flag_common_items(
    matches: DataFrame, docs: DataFrame, rule: MatchRule
) -> DataFrame:
    short_matches = matches.filter(F.col("item.n_tokens") < rule.min_template_tokens)
    if short_matches.isEmpty():
        return matches.withColumn("is_common", F.lit(False))
    is_frequent = F.count_distinct("doc.text_hash") > max(
        rule.common_texts, rule.common_share * docs.count()
    )
    is_common = is_frequent | (F.col("item.n_characters") < rule.min_characters)
    item_flags = materialize_lookup(
        short_matches.groupBy("item").agg(is_common.alias("is_common")),
        "short-items",
        48,
    )
    return matches.join(item_flags, "item", "left").fillna({"is_common": False})
