"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C).

Each language is modelled by a tree of byte contexts. A byte is encoded in the longest context in which it was
observed; every longer context emits an escape and excludes the bytes it could have encoded. The predicted language
is the one that encodes the text in the fewest bits.

An n-gram is a context plus the following byte, packed into a little-endian integer (oldest byte lowest).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    SLICE_BYTES,
    sliding_uint64_view,
    find_in_sorted,
    to_padded_bytes,
    split_batches_by_bytes,
)
from tillcast.llm.documents import (
    DOCUMENT_KEY,
    materialize_lookup,
    broadcast_if_small,
    select_keyed_texts,
    join_document_results,
)
from tillcast.sources.scratch import Workspace, releases_scratch, stored

UNDETERMINED = "und"
MAX_ORDER = 6
# Penalty for the unknown-language hypothesis, which encodes a text as raw bytes after a flag of this many bits.
UNKNOWN_FLAG_BITS = 64
# Marks the padding between texts and costs zero bits. Real n-grams have at most seven bytes, so none can collide.
GRAM_SENTINEL = 1 << 62
# Limits the n-grams a task holds in memory at once, at tens of bytes each. Does not affect results.
GRAMS_PER_GROUP = 1_000_000
_PREDICTION_SCHEMA = "struct<cost: double, lang: string, bits: double, odds: double>"


@dataclass(frozen=True)
class ContextTreeLevel:
    """The nodes of a context tree whose contexts are `order` bytes long.

    For each context, `totals` is the number of bytes observed, `variety` the number of distinct bytes, and `ruled_out`
    the total count of those bytes in the next shorter context. Every count array ends with a 0 for unseen keys.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    variety: np.ndarray
    ruled_out: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Immutable context statistics for one language, with levels ordered from longest context to shortest."""

    levels: tuple[ContextTreeLevel, ...]

    @classmethod
    def from_counts(
        cls, grams: np.ndarray, counts: np.ndarray, max_order: int
    ) -> "ContextTree":
        """Build all levels from the sorted, distinct n-grams of the highest order."""
        levels = []
        for order in range(max_order, -1, -1):
            contexts, context_idx = np.unique(
                _first_bytes(grams, order), return_inverse=True
            )
            suffix_grams, suffix_idx = np.unique(grams >> 8, return_inverse=True)
            suffix_counts = np.bincount(suffix_idx, counts)
            context_stats = [
                np.bincount(context_idx, weights, len(contexts) + 1)
                for weights in (counts, None, suffix_counts[suffix_idx])
            ]
            levels.append(
                ContextTreeLevel(
                    order, grams, np.append(counts, 0), contexts, *context_stats
                )
            )
            grams, counts = suffix_grams, suffix_counts
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(grams))
        pending = np.arange(len(grams))
        n_excluded = 0
        excluded_count = 0
        for level in self.levels:
            node = find_in_sorted(level.contexts, _first_bytes(grams, level.order))
            count = level.counts[find_in_sorted(level.grams, grams)]
            escapes = level.variety[node] - n_excluded
            total = level.totals[node] - excluded_count + escapes
            # Escaping costs nothing if the context has no bytes left after exclusion.
            probs[pending] *= np.divide(
                np.where(count, count, escapes),
                total,
                np.ones(len(total)),
                where=total > 0,
            )
            escaped = count == 0
            pending = pending[escaped]
            grams = grams[escaped] >> 8
            node = node[escaped]
            n_excluded = level.variety[node]
            excluded_count = level.ruled_out[node]
        probs[pending] /= 256 - n_excluded
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModelGroup:
    """Context trees and priors (document shares) for a subset of languages, in alphabetical order."""

    order: int
    languages: tuple[str, ...]
    shares: tuple[float, ...]
    trees: tuple[ContextTree, ...]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, first_text, starts in _iter_gram_chunks(
            texts, self.order, SLICE_BYTES // 2
        ):
            encoded = pa.array(grams).dictionary_encode()
            distinct, rank = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees):
                lengths = np.where(
                    distinct == GRAM_SENTINEL, 0, tree.code_lengths(distinct)
                )[rank]
                bits[
                    first_text : first_text + len(starts), lang_idx
                ] += np.add.reduceat(lengths[indices], starts)
        return bits

    def winners(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's lowest-cost `lang` with its `cost` and `bits`.

        `odds` is the total probability of all languages in the group relative to that of the best one.
        """
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        bits = self.code_lengths(pc.if_else(has_letter, texts, ""))
        costs = bits - np.log2(self.shares)
        best = np.arange(len(texts)), costs.argmin(axis=1)
        odds = np.exp2(costs[best][:, None] - costs).sum(axis=1)
        columns = [
            costs[best],
            pa.array(self.languages).take(best[1]),
            bits[best],
            odds,
        ]
        return pa.StructArray.from_arrays(
            columns, ["cost", "lang", "bits", "odds"], mask=pc.invert(has_letter)
        )


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models: `counts` has the count `n` per `lang` and `gram`; `languages` has `n_grams` and `share`."""

    order: int
    counts: DataFrame
    languages: DataFrame

    def group_ranges(self, grams_per_group: int) -> list[tuple[str, str]]:
        """Return the first and last language of each group. A language over the size limit gets its own group."""
        bounds, remaining = [], 0
        for lang, n_grams in (
            self.languages.select("lang", "n_grams").orderBy("lang").toLocalIterator()
        ):
            if n_grams > remaining:
                bounds.append((lang, lang))
                remaining = grams_per_group
            bounds[-1], remaining = (bounds[-1][0], lang), remaining - n_grams
        return bounds

    def group(self, first: str, last: str) -> LanguageModelGroup:
        in_group = F.col("lang").between(first, last)
        names, sizes, shares = zip(
            *sorted(
                self.languages.filter(in_group)["lang", "n_grams", "share"].collect()
            )
        )
        count_table = (
            self.counts.filter(in_group)
            .toArrow()
            .sort_by([("lang", "ascending"), ("gram", "ascending")])
        )
        grams, counts = (
            np.split(count_table[name].to_numpy(), np.cumsum(sizes)[:-1])
            for name in ("gram", "n")
        )
        trees = tuple(
            ContextTree.from_counts(*lang_stats, self.order)
            for lang_stats in zip(grams, counts)
        )
        return LanguageModelGroup(self.order, names, shares, trees)


def fit_language_models(
    labelled: DataFrame,
    order: int = 4,
    docs_per_language: int = 20_000,
    bytes_per_language: int = 64 << 20,
) -> LanguageModels:
    """Count byte n-grams of the lowercased `text` per `lang`. No n-grams are pruned, regardless of other languages.

    Only the training input is capped. A language exceeding `docs_per_language` documents or `bytes_per_language` of
    text is downsampled to roughly that limit by a hash of id and text; sampled texts are never truncated.
    Rows without a language or text are ignored. If no rows remain, the models contain no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 8 * SLICE_BYTES):
            for lang in batch["lang"].unique():
                for grams, _, _ in _iter_gram_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    order,
                    SLICE_BYTES,
                ):
                    grams, counts = np.unique(
                        grams[grams != GRAM_SENTINEL], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "n": counts,
                        }
                    )

    text = F.col("text").cast("string")
    lang_bytes = F.octet_length("lang")
    sample_key = F.pmod(F.xxhash64("doc_id", text), 1 << 53) / (1 << 53)
    labelled = (
        labelled.select(text, F.col("lang").cast("string"), sample_key.alias("draw"))
        .dropna()
        .filter(text != "")
    )
    rate = F.least(
        docs_per_language / F.count("*"),
        bytes_per_language / F.sum(F.octet_length(text)),
    )
    sizes = labelled.groupBy("lang").agg(
        F.count("*").alias("n_docs"), F.greatest(rate, F.min("draw")).alias("rate")
    )
    with Workspace(labelled.sparkSession) as workspace:
        sizes = stored(sizes, "language-sizes")
        sampled = labelled.join(broadcast_if_small(sizes, lang_bytes), "lang").filter(
            F.col("draw") <= F.col("rate")
        )
        grams = sampled.select("lang", "text").mapInArrow(
            count_grams, "lang string, gram long, n long"
        )
        counts = stored(
            grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts"
        )
        languages = (
            counts.groupBy("lang")
            .agg(F.count("*").alias("n_grams"))
            .join(sizes, "lang")
        )
        share = F.col("n_docs") / sizes.agg(F.sum("n_docs")).scalar()
        languages = stored(
            languages.select("lang", "n_grams", share.alias("share")), "languages"
        )
        return LanguageModels(order, workspace.keep(counts), workspace.keep(languages))


@releases_scratch
def identify_languages(
    docs: DataFrame, models: LanguageModels, grams_per_group: int = GRAMS_PER_GROUP
) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and the text's `bits_per_byte` in that language.

    The posterior includes a raw-bytes baseline alongside the languages. A text that no model can compress, such as
    one in an unknown script, is still assigned the closest language, but with a score near 0.

    Predictions depend only on `text`, which is never truncated. If all trees fit in one group there is no shuffle;
    each additional group adds a scan whose predictions are joined back. A text that is null or has no letters gets
    `und`, a score of 0 and a null `bits_per_byte`, as do all texts if the models contain no languages. Ties are
    broken alphabetically. Every row gets its own prediction, even if its id is null or duplicated.
    """
    text = F.col("text").cast("string")
    candidates = F.array().cast(f"array<{_PREDICTION_SCHEMA}>")
    if bounds := models.group_ranges(grams_per_group):
        candidates = F.array_compact(
            F.array(_predict_language(models.group(*bounds[0]), text))
        )
    if len(bounds) > 1:
        predictions = reduce(
            DataFrame.union,
            [
                _materialize_predictions(docs, models.group(*lang_range))
                for lang_range in bounds[1:]
            ],
        )
        predictions = predictions.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list("winner")).alias("winners")
        )
        predictions = materialize_lookup(
            predictions, "group-winners", 64 * F.size("winners")
        )
        docs, candidates = join_document_results(
            docs, predictions, lang_pred=F.col("found.winners")
        ), F.concat(candidates, "lang_pred")

    best = F.array_min("lang_pred")
    n_bytes = F.octet_length(text).cast("double")
    unknown_odds = F.pow(2, best["cost"] - UNKNOWN_FLAG_BITS - 8 * n_bytes)
    odds = F.aggregate(
        "lang_pred",
        unknown_odds,
        lambda acc, x: acc + x.odds * F.pow(2, best["cost"] - x.cost),
    )
    results = {
        "lang_pred": F.coalesce(best["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(1 / odds, F.lit(0.0)),
        "bits_per_byte": best["bits"] / F.nullifzero(n_bytes),
    }
    # Reuse an output column name for intermediate values to avoid overwriting other input columns.
    result_struct = F.struct(*[value.alias(name) for name, value in results.items()])
    scored = docs.withColumn("lang_pred", candidates).withColumn(
        "lang_pred", result_struct
    )
    return scored.withColumns({name: F.col("lang_pred")[name] for name in results})


def _materialize_predictions(docs: DataFrame, group: LanguageModelGroup) -> DataFrame:
    predictions = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _predict_language(group, F.col("text")).alias("winner")
    )
    return stored(
        predictions.groupBy(*DOCUMENT_KEY).agg(F.min("winner").alias("winner")),
        "winners",
    )


def _predict_language(group: LanguageModelGroup, text: Column) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays([group.winners(batch["text"]) for batch in batches])

    # Mark the UDF nondeterministic to prevent filter pushdown on its result, which would score every text twice.
    return predict.asNondeterministic()(text)


def _first_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * n_bytes) - 1)


def _iter_gram_chunks(
    texts: pa.Array, order: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield the n-gram ending at each byte of the lowercased texts, treating each text as left-padded with spaces.

    Each chunk has at most `chunk_size` n-grams, the index of its first text, and its texts' start offsets.
    """
    padded = to_padded_bytes(pc.utf8_lower(texts), order, 8)
    all_grams = sliding_uint64_view(padded.values)
    text_starts = padded.offsets[:-1]
    padding = (padded.offsets[1:, None] - np.arange(order + 8, 0, -1)).ravel()
    for start in range(0, len(all_grams), chunk_size):
        grams = _first_bytes(all_grams[start : start + chunk_size], order + 1).view(
            np.int64
        )
        end = start + len(grams)
        grams[padding[slice(*np.searchsorted(padding, [start, end]))] - start] = (
            GRAM_SENTINEL
        )
        first, last = np.searchsorted(text_starts, [start, end - 1], "right") - 1
        yield grams, first, np.maximum(text_starts[first : last + 1] - start, 0)
