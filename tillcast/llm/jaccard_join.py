"""Exact Jaccard similarity join of documents on their word shingles, using the signatures from `pigeonhole`.

1. Documents with identical shingle sets are deduplicated into one set.
2. All segment subsets are compared. Sets with enough unique subsets are pruned, which removes most of them.
3. Each remaining set is verified against the most representative set among those that share its subsets. This groups
   a cluster of near duplicates under one label with one comparison per member. Sets with enough subsets unique to
   their label are then pruned too.
4. The rest are indexed by subsets and one-deletion neighbourhoods. Each set selects the cheapest probes that still
   guarantee every link is found, is sent to the blocks that contain its candidates, and is verified there.

A matching pair is only skipped if it is already connected, so the components equal those of the full similarity graph.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    Ragged,
    ragged_from_lists,
    concat_ranges,
    split_batches_by_bytes,
)
from tillcast.llm.components import connected_components
from tillcast.llm.documents import (
    DOCUMENT_KEY,
    materialize_lookup,
    broadcast_if_small,
    select_keyed_texts,
    total,
)
from tillcast.llm.pigeonhole import SimilaritySettings
from tillcast.llm.shuffles import Entries, cogroup_in_tiles, find_shared_keys
from tillcast.sources.scratch import releases_scratch, stored

# Composite key of a distinct set: the first half of its 128-bit hash, and its smallest document id.
SET_KEY_COLUMNS = ["set_key", "doc_id"]
# Number of a set's shared subsets that vote on which set it is compared with first. Does not affect results.
N_VOTES = 8
BLOCK_BYTES = 1 << 20
TILE_BYTES = 2 * BLOCK_BYTES
SHINGLES_PER_CHUNK = 1 << 16


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each component, plus rows with a null id, preserving all columns.

    Rows with the same id and text are deduplicated, with a hash of the whole row as the tiebreaker. Only rows with a
    duplicate id are shuffled for this.
    """
    classes = near_duplicate_classes(docs, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    is_later = F.max(F.col("component_id") < F.col("doc_id")).alias("is_later")
    id_stats = classes.groupBy("doc_id").agg(is_later, F.count("*").alias("n_rows"))
    duplicate_ids = stored(id_stats.filter("is_later OR n_rows > 1"), "near-duplicates")

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    if (repeated_ids := duplicate_ids.filter("NOT is_later")).isEmpty():
        return join_docs(duplicate_ids, "left_anti")
    repeated_rows = join_docs(repeated_ids, "left_semi").select(
        F.struct("*").alias("row")
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = (
        repeated_rows.groupBy("row.doc_id", F.xxhash64("row.text"))
        .agg(min_hash_row)
        .select("row.*")
    )
    return join_docs(duplicate_ids, "left_anti").union(deduplicated)


@releases_scratch
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    With `count_links`, also return `n_links`, the number of other rows it links to directly. This requires verifying
    every pair within a cluster of near duplicates, in tiles, which computing only the components does not.

    Candidates are compared on all their 64-bit shingle hashes, and a link that merges components is also verified on
    the actual words. Identical sets are detected by a 128-bit hash.

    A null or blank text has an empty set and no links. A row with a null `doc_id` has no links and no component. Rows
    with the same id form one node: all are returned, with the same component. Other columns are ignored, texts are
    never truncated before shingling, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    profiles = stored(_build_set_profiles(texts, similarity), "shingle-profiles")
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = stored(
        profiles.filter(is_linkable)
        .groupBy(
            "set_key", "set_check", "n_shingles", "n_subsets", "n_spare", "min_hash"
        )
        .agg(
            *[F.min_by(name, "doc_id").alias(name) for name in DOCUMENT_KEY],
            F.count("*").alias("n_copies"),
        ),
        "distinct-sets",
    )
    candidates = stored(_find_candidate_sets(texts, sets, similarity), "crowded-sets")
    candidate_lookup = broadcast_if_small(
        candidates.select(*DOCUMENT_KEY, "set_key", "min_hash", "n_copies")
    )
    set_texts = stored(
        texts.join(candidate_lookup, DOCUMENT_KEY).drop("text_hash").distinct(),
        "crowded-texts",
    )

    if count_links:
        seeds = sets.select("doc_id", F.col("doc_id").alias("label")).limit(0)
    else:
        seeds = materialize_lookup(
            _assign_seed_labels(candidates, set_texts, similarity), "seed-labels"
        )
    labelled = candidates.join(seeds, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    blocks = _assign_blocks(
        set_texts.join(_find_cross_label_candidates(labelled), SET_KEY_COLUMNS)
    )
    verified = stored(
        _verify_block_probes(
            blocks, _plan_block_probes(blocks, similarity), similarity
        ),
        "verified-links",
    )

    duplicate_sets = sets.filter("n_copies > 1").select(
        "set_key", "set_check", F.col("doc_id").alias("first"), "n_copies"
    )
    members = profiles.withColumn(
        "set_key", F.when(is_linkable, F.col("set_key"))
    ).join(broadcast_if_small(duplicate_sets), ["set_key", "set_check"], "left")
    links = (
        members.select("doc_id", "first")
        .union(seeds)
        .union(verified.select("doc_id", "other"))
    )
    components = connected_components(links.toDF("node", "other")).withColumnRenamed(
        "node", "doc_id"
    )
    if count_links:
        degrees = materialize_lookup(
            verified.groupBy("set_key").agg(F.sum("n_links").alias("n_links")),
            "link-counts",
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("n_copies") - 1, F.lit(0)
        )
        members = members.join(degrees, "set_key", "left").withColumn(
            "n_links", n_links
        )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return members.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id, *(["n_links"] if count_links else [])
    )


def _hash_sets(sets: Ragged) -> np.ndarray:
    """Return each set's 128-bit hash as a two-row array of 64-bit halves."""
    return (
        np.frombuffer(b"".join(xxhash.xxh3_128_digest(row) for row in sets), np.int64)
        .reshape(-1, 2)
        .T
    )


def _build_set_profiles(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Summarize each document's shingle set. A set that shares at most `n_spare` of its subsets has no links."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = similarity.hashed_sets(batch["text"])
            segments = similarity.segments(sets)
            n_nonempty = np.bincount(
                segments.placements[segments.subsets.sizes > 0],
                minlength=len(segments.rows),
            )
            n_subsets = np.zeros(len(batch), np.int64)
            n_spare = sets.sizes
            np.add.at(n_subsets, segments.rows, n_nonempty)
            np.minimum.at(
                n_spare, segments.rows, n_nonempty - segments.max_difference - 1
            )
            min_hashes = np.append(sets.values.view(np.int64), 0)[sets.offsets[:-1]]
            stats = [sets.sizes, *_hash_sets(sets), n_subsets, n_spare, min_hashes]
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], *stats], output_names
            )

    output_names = [
        *DOCUMENT_KEY,
        "n_shingles",
        "set_key",
        "set_check",
        "n_subsets",
        "n_spare",
        "min_hash",
    ]
    return texts.mapInArrow(profile_batches, _long_columns_ddl(output_names))


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the sets that share more than `n_spare` subsets, with the signatures of those subsets as `keys`."""

    def extract_signatures(batch: pa.RecordBatch) -> Entries:
        hashed = similarity.hashed_sets(batch["text"])
        segments = similarity.segments(hashed)
        is_nonempty = segments.subsets.sizes > 0
        return (
            segments.signatures[is_nonempty],
            _hash_sets(hashed)[0][segments.rows[segments.placements[is_nonempty]]],
        )

    texts = texts.filter(F.col("doc_id").isNotNull()).select("text")
    shared_keys = find_shared_keys(
        texts, extract_signatures, total(sets, F.col("n_subsets"))
    ).withColumnRenamed("owner", "set_key")
    return _filter_by_shared_key_count(sets.join(shared_keys, "set_key", "left"))


def _assign_seed_labels(
    candidates: DataFrame, set_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return `doc_id` and `label` for the sets that link to their hub, the set most voted for by their first subsets."""

    def verify_hub_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            is_linked = list(
                map(
                    similarity.texts_link,
                    _to_utf8_bytes(batch["text"]),
                    _to_utf8_bytes(batch["hub_text"]),
                )
            )
            yield batch.select(["doc_id", "label"]).filter(is_linked)

    hub_priority = F.struct(
        (F.size("keys") / F.col("n_subsets")).alias("shared_part"),
        "n_copies",
        *SET_KEY_COLUMNS,
    )
    vote_key = F.explode(F.slice("keys", 1, N_VOTES)).alias("key")
    votes = candidates.select(
        *SET_KEY_COLUMNS, "n_shingles", hub_priority.alias("standing"), vote_key
    )
    hubs = materialize_lookup(
        votes.groupBy("key").agg(F.max("standing").alias("hub")), "hubs", 40
    )
    pairs = (
        votes.join(hubs, "key")
        .filter(F.col("hub") > F.col("standing"))
        .groupBy(*SET_KEY_COLUMNS, "n_shingles")
        .agg(F.mode("hub", deterministic=True).alias("hub"))
        .select(
            *SET_KEY_COLUMNS,
            "n_shingles",
            F.col("hub.set_key").alias("hub_key"),
            F.col("hub.doc_id").alias("label"),
        )
    )
    # Salt the join to avoid skew: split large clusters into chunks and replicate the hub's text to each.
    pairs = stored(pairs, "hub-pairs")
    hub_cols = ["hub_key", "label"]
    n_chunks = F.ceil(F.sum("n_shingles") / SHINGLES_PER_CHUNK).alias("n_pieces")
    clusters = materialize_lookup(pairs.groupBy(*hub_cols).agg(n_chunks), "families")
    members = pairs.join(clusters, hub_cols).select(
        *SET_KEY_COLUMNS, *hub_cols, F.pmod("set_key", "n_pieces").alias("piece")
    )
    hub_texts = (
        set_texts.select(*SET_KEY_COLUMNS, "text")
        .toDF(*hub_cols, "hub_text")
        .join(clusters, hub_cols)
    )
    hub_texts = hub_texts.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    )
    return (
        set_texts.join(materialize_lookup(members, "family-members"), SET_KEY_COLUMNS)
        .join(hub_texts.hint("merge"), [*hub_cols, "piece"])
        .select("doc_id", "label", "text", "hub_text")
        .mapInArrow(verify_hub_links, "doc_id long, label long")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )


def _find_cross_label_candidates(labelled: DataFrame) -> DataFrame:
    """Return the sets that share more than `n_spare` subsets with other labels, with `label` and the shared `keys`."""
    entries = labelled.select(*SET_KEY_COLUMNS, "label", F.explode("keys").alias("key"))
    cross_label_keys = (
        entries.groupBy("key")
        .agg((F.min("label") < F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    keys_by_set = (
        entries.join(
            materialize_lookup(cross_label_keys.select("key"), "contested-subsets"),
            "key",
            "left_semi",
        )
        .groupBy(*SET_KEY_COLUMNS)
        .agg(F.collect_list("key").alias("keys"))
    )
    return _filter_by_shared_key_count(
        labelled.drop("keys").join(keys_by_set, SET_KEY_COLUMNS, "left")
    ).select(*SET_KEY_COLUMNS, "label", "keys")


def _filter_by_shared_key_count(sets: DataFrame) -> DataFrame:
    return sets.withColumn("keys", F.coalesce("keys", F.array())).filter(
        F.size("keys") > F.col("n_spare")
    )


def _assign_blocks(set_texts: DataFrame) -> DataFrame:
    """Bucket the sets into blocks by their minimum shingle hash, which similar sets tend to share."""
    set_texts = stored(set_texts, "contested-texts")
    return set_texts.withColumn(
        "block",
        F.pmod(
            F.xxhash64("min_hash"), _estimate_partition_count(set_texts, BLOCK_BYTES)
        ),
    )


def _estimate_partition_count(set_texts: DataFrame, partition_bytes: int) -> int:
    n_cores = set_texts.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, total(set_texts, F.octet_length("text")) // partition_bytes)


def _plan_block_probes(blocks: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the blocks each set must probe, and the `keys` to look up in each, to find all smaller matching sets."""

    def build_index_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            keys, set_indices = similarity.segments(
                similarity.hashed_sets(batch["text"])
            ).index_entries()
            yield pa.record_batch(
                [keys, *batch.select(["block", "label"]).take(set_indices).columns],
                index_names,
            )

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            segments = similarity.segments(similarity.hashed_sets(batch["text"]))
            keys, segment_ids, depths = segments.probes()
            is_open, n_dispensable = segments.open_steps(
                ragged_from_lists(batch["keys"]).values
            )
            open_mask = is_open[depths - 1, segment_ids]
            keys = keys[open_mask]
            segment_ids = segment_ids[open_mask]
            depths = depths[open_mask]
            placements = segments.placements[segment_ids]
            set_columns = (
                batch.select([*SET_KEY_COLUMNS, "label"])
                .take(segments.rows[placements])
                .columns
            )
            bands = segments.is_own_band.astype(np.int64)
            segment_positions = concat_ranges(0, segments.n_segments)
            probe_columns = [
                bands[placements],
                n_dispensable[placements],
                segment_positions[segment_ids],
                depths,
                keys,
            ]
            yield pa.record_batch([*set_columns, *probe_columns], probe_names)

    index_names = ["key", "block", "member"]
    probe_names = [
        *SET_KEY_COLUMNS,
        "label",
        "band",
        "n_dispensable",
        "segment",
        "depth",
        "key",
    ]
    # Each text expands to hundreds of rows, so repartition first, with a partition count based on text size.
    blocks = blocks.repartition(
        _estimate_partition_count(blocks, TILE_BYTES), *SET_KEY_COLUMNS
    )
    entries = blocks.drop("keys").mapInArrow(
        build_index_entries, _long_columns_ddl(index_names)
    )
    probes = blocks.mapInArrow(generate_probes, _long_columns_ddl(probe_names))
    label_bounds = [F.min("member").alias("lowest"), F.max("member").alias("highest")]
    has_other_label = (F.col("lowest") != F.col("label")) | (
        F.col("highest") != F.col("label")
    )
    posting_stats = (
        entries.unionByName(probes.select("key"), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.count("member").alias("cost"),
            *label_bounds,
            F.max(F.col("member").isNull()).alias("is_offered"),
        )
        .filter(F.col("is_offered") & (F.col("cost") > 0))
    )
    hits = probes.join(stored(posting_stats, "list-sizes"), "key").filter(
        has_other_label
    )
    selected_probes = stored(select_cheapest_probes(hits), "chosen-lookups")
    probed_entries = entries.join(
        materialize_lookup(selected_probes.select("key").distinct(), "chosen-lists"),
        "key",
        "left_semi",
    )
    postings = stored(
        probed_entries.groupBy("key", "block").agg(*label_bounds), "postings"
    )
    block_probes = selected_probes.join(postings, "key").filter(has_other_label)
    return stored(
        block_probes.groupBy(*SET_KEY_COLUMNS, "block").agg(
            F.collect_set("key").alias("keys")
        ),
        "visits",
    )


def select_cheapest_probes(hits: DataFrame) -> DataFrame:
    """Select probes by cost. `hits` holds the probes that match another label, each with its posting list's length.

    Each segment has two steps. Each step rules out one difference, and the second requires the first. The
    `n_dispensable` most expensive steps per set and band are dropped, which is equivalent to greedily taking the
    cheapest available step until there are enough.
    """
    placement_cols = [*SET_KEY_COLUMNS, "label", "band", "n_dispensable"]
    steps = (
        hits.repartition(*SET_KEY_COLUMNS)
        .groupBy(*placement_cols, "segment")
        .agg(
            *[
                F.sum(F.when(F.col("depth") == depth, F.col("cost"))).alias(
                    f"cost_{depth}"
                )
                for depth in (1, 2)
            ],
            *[
                F.collect_list(F.when(F.col("depth") == depth, F.col("key"))).alias(
                    f"keys_{depth}"
                )
                for depth in (1, 2)
            ],
        )
        .selectExpr(
            *placement_cols,
            "segment",
            "stack(2, 1, cost_1, keys_1, 2, greatest(cost_1, cost_2), keys_2) AS (depth, cost, keys)",
        )
    )
    cost_desc_window = Window.partitionBy(*placement_cols).orderBy(
        F.desc_nulls_last("cost"), F.desc("depth"), "segment"
    )
    return (
        steps.withColumn("rank", F.row_number().over(cost_desc_window))
        .filter(F.col("rank") > F.col("n_dispensable"))
        .select(*SET_KEY_COLUMNS, "label", F.explode("keys").alias("key"))
    )


def _verify_block_probes(
    blocks: DataFrame, block_probes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify candidate pairs and return, per tile and linked set, one connected `other` document and its link count."""

    def verify_tile(indexed_sets: pa.Table, probe_sets: pa.Table) -> pa.Table:
        members = pa.concat_tables(
            [
                side.select([*SET_KEY_COLUMNS, "label", "n_copies", "text"])
                for side in (indexed_sets, probe_sets)
            ]
        )
        members = members.combine_chunks()
        labels = members["label"].to_numpy()
        n_copies = members["n_copies"].to_numpy()
        components = np.arange(len(members))
        n_links = np.zeros(len(members), np.int64)
        tile = _Tile(members, len(indexed_sets), similarity)
        for probe_idx, keys in enumerate(
            ragged_from_lists(probe_sets["keys"]), len(indexed_sets)
        ):
            candidates = tile.smaller_candidates(probe_idx, keys)
            matches = tile.linked_by_hashes(
                probe_idx, candidates[labels[candidates] != labels[probe_idx]]
            )
            n_links[matches] += n_copies[probe_idx]
            n_links[probe_idx] = n_copies[matches].sum()
            while len(matches := matches[components[matches] != probe_idx]):
                if similarity.texts_link(
                    *_to_utf8_bytes(members["text"].take([probe_idx, matches[0]]))
                ):
                    components[components == components[matches[0]]] = probe_idx
                matches = matches[1:]
        columns = [
            *members.select(SET_KEY_COLUMNS).columns,
            members["doc_id"].take(components),
            n_links,
        ]
        return pa.table(columns, output_names).filter(n_links > 0)

    output_names = [*SET_KEY_COLUMNS, "other", "n_links"]
    tiling_cols = {
        "shard": F.col("block"),
        "weight": F.octet_length("text"),
        "salt": F.col("set_key"),
    }
    blocks = blocks.drop("keys")
    probe_texts = block_probes.join(blocks.drop("block"), SET_KEY_COLUMNS)
    return cogroup_in_tiles(
        blocks.withColumns(tiling_cols),
        probe_texts.withColumns(tiling_cols),
        verify_tile,
        _long_columns_ddl(output_names),
        TILE_BYTES,
    )


class _Tile:
    """Dictionary-encoded shingle sets, with an inverted index over the first `n_indexed` of them."""

    def __init__(
        self, members: pa.Table, n_indexed: int, similarity: SimilaritySettings
    ):
        hashed = similarity.hashed_sets(members["text"])
        keys, set_indices = similarity.segments(
            hashed.take(np.arange(n_indexed))
        ).index_entries()
        order = np.argsort(keys)
        self._similarity = similarity
        self._keys = keys[order]
        self._owners = set_indices[order]
        shingles, shingle_ids = np.unique(hashed.values, return_inverse=True)
        self._sets = Ragged(shingle_ids, hashed.offsets)
        self._is_member = np.zeros(len(shingles), bool)
        self._ranks = np.argsort(
            np.lexsort(
                [*[members[name].to_numpy() for name in SET_KEY_COLUMNS], hashed.sizes]
            )
        )

    def smaller_candidates(self, probe_idx: int, keys: np.ndarray) -> np.ndarray:
        """Return the indexed sets in the keys' posting lists that sort before the probe set, by size and then id."""
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        candidates = np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )
        return candidates[self._ranks[candidates] < self._ranks[probe_idx]]

    def linked_by_hashes(self, probe_idx: int, candidates: np.ndarray) -> np.ndarray:
        probe_set = self._sets.values[
            slice(*self._sets.offsets[probe_idx : probe_idx + 2])
        ]
        candidate_sets = self._sets.take(candidates)
        self._is_member[probe_set] = True
        n_common = (
            Ragged(self._is_member[candidate_sets.values], candidate_sets.offsets)
            .sums()
            .view(np.int64)
        )
        self._is_member[probe_set] = False
        return candidates[
            self._similarity.links(n_common, len(probe_set), candidate_sets.sizes)
        ]


def _to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
