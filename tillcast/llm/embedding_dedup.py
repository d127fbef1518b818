"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity."""

from dataclasses import dataclass
from math import ceil, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    Ragged,
    ragged_from_lists,
    sizes_to_offsets,
    concat_ranges,
)
from tillcast.llm.components import connected_components, local_connected_components
from tillcast.llm.documents import materialize_lookup, sample_by_hash
from tillcast.llm.multi_index import (
    MultiIndex,
    brute_force_pairs,
    split_row_blocks,
    rotate_randomly,
    normalize_rows,
)
from tillcast.llm.shuffles import cogroup_in_tiles
from tillcast.sources.scratch import releases_scratch, stored

SAMPLES_PER_CODEWORD = 16
N_RECALL_QUERIES = 2000
# Minimum codeword spacing, as a fraction of the squared distance at the match threshold. Closer codewords would only
# split a cluster of near duplicates across many small cells, and each member would have to be shuffled to all of them.
CODEWORD_SPACING = 1 / 8
# Number of vector elements on each side of a tile, e.g. 8,192 vectors of 64 dimensions.
TILE_VALUES = 1 << 19


@dataclass(frozen=True)
class SearchSettings:
    """Vectors match at a similarity of `min_cosine` or more. The index is tuned to `target_recall` on the hardest pairs.

    The grid scales with the input to hold about `cell_size` vectors per cell. Codebook fitting and recall estimation
    use a sample of at most `sample_values` vector elements in total; every vector is still indexed and queried.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.98
    cell_size: int = 32
    sample_values: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.target_recall <= 1):
            raise ValueError("the cosine and the recall must be above 0 and at most 1")


@dataclass(frozen=True)
class TunedIndex:
    """A multi-index, the margin for probing beyond a vector's own cell, and the number of cells per strip.

    A strip is a run of cells in one grid row. Its cells are verified together, so a vector is shuffled to a strip only
    once, regardless of how many of its cells the vector probes.
    """

    grid: MultiIndex
    margin: float
    strip_cells: int = 1

    def strip_of(self, cell: Column) -> Column:
        """Return the first cell of the strip that contains `cell`."""
        return cell - cell % self.grid.shape[1] % self.strip_cells


@releases_scratch
def embedding_classes(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows into near duplicates; return `vec_id`, `n_links`, `component_id` and `kept`.

    `n_links` counts the other rows found whose double-precision cosine similarity meets the threshold. `component_id`
    is the smallest id in the connected component, and the row with that id is kept. Identical vectors are deduplicated
    before the search. For two vectors in different cells, only the one in the lower-numbered cell probes for the other,
    so each pair is compared at most once. Large cells are verified in tiles, which emit counts and a spanning forest
    instead of all matching pairs.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null id matches nothing and is
    kept. Vectors of different lengths never match. Duplicate rows are counted individually and match each other; rows
    with the same id share a component. Other columns are ignored, and empty input produces empty output.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    fingerprint = F.struct(
        F.xxhash64(embedding).alias("high"),
        F.xxhash64(F.lit(1), embedding).alias("low"),
    )
    keyed = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, fingerprint).alias("vector"),
        embedding,
    )
    deduped = stored(
        keyed.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("n_copies"),
            F.first(embedding).alias("embedding"),
        ),
        "distinct-vectors",
    )
    verified = stored(
        _find_verified_edges(
            deduped, tune_index(deduped, settings), settings.min_cosine
        ),
        "vector-links",
    )
    duplicates = deduped.filter(F.col("n_copies") > 1).select(
        "vector", "first", (F.col("n_copies") - 1).alias("n_links")
    )
    partial_counts = verified.select(*duplicates.columns).union(duplicates)
    degrees = partial_counts.groupBy("vector", "first").agg(
        F.sum("n_links").alias("n_links")
    )
    nodes = stored(
        keyed.drop("embedding").join(
            materialize_lookup(degrees, "link-counts", 24), "vector", "left"
        ),
        "vectors",
    )
    edges = (
        nodes.select("vec_id", "first")
        .union(verified.select("first", "other"))
        .toDF("node", "other")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return nodes.join(
        connected_components(edges), F.col("vec_id") == F.col("node"), "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def tune_index(vectors: DataFrame, settings: SearchSettings) -> TunedIndex:
    """Fit the codebooks on a sample of the valid vectors, and choose a probe margin that reaches the target recall.

    The target must be met on two sets of pairs: sampled vectors with their farthest match in the rest of the sample,
    found by brute force, and sampled vectors with a synthetic neighbour exactly at the threshold.
    """
    n_vectors, dimension = vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), deterministic=True)
    ).first()
    rng = np.random.default_rng(settings.seed)
    if not n_vectors:
        return TunedIndex(MultiIndex.fit(np.zeros((1, 2)), 1, rng), 0.0)
    n_codewords = ceil(sqrt(n_vectors / settings.cell_size))
    target_sample_size = max(
        8 * N_RECALL_QUERIES, 4 * SAMPLES_PER_CODEWORD * n_codewords
    )
    sample_size = max(1, min(target_sample_size, settings.sample_values // dimension))
    hash_col = F.xxhash64(F.lit(settings.seed), "embedding")
    values = F.slice("embedding", 1, dimension)
    sample = normalize_rows(
        _to_scaled_matrix(
            sample_by_hash(vectors, sample_size, hash_col, values).toArrow()[0],
            dimension,
        )
    )
    spacing = CODEWORD_SPACING * 2 * (1 - settings.min_cosine)
    grid = MultiIndex.fit(
        sample, min(n_codewords, ceil(len(sample) / SAMPLES_PER_CODEWORD)), rng, spacing
    )

    queries = sample[np.arange(N_RECALL_QUERIES) % len(sample)]
    eval_sets = [(queries, rotate_randomly(queries, settings.min_cosine, rng))]
    if len(sample) > N_RECALL_QUERIES:
        eval_sets.append(
            brute_force_pairs(queries, sample[N_RECALL_QUERIES:], settings.min_cosine)
        )
    margin = max(
        grid.margin_needed(*pairs, settings.target_recall) for pairs in eval_sets
    )
    # A vector probes the higher-numbered half of its nearest cells. Size strips so their typical probes fit in one tile.
    n_probes = n_vectors * (1 + grid.nearest_cells(queries, margin).sizes.mean()) / 2
    strip_cells = int(TILE_VALUES * prod(grid.shape) / (n_probes * dimension))
    return TunedIndex(grid, margin, max(1, min(strip_cells, grid.shape[1])))


def _find_verified_edges(
    deduped: DataFrame, index: TunedIndex, min_cosine: float
) -> DataFrame:
    """For each tile and matched `vector`, return its match count in that tile and one `other` id in its component."""

    @F.arrow_udf("array<long>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        """Return each vector's own cell, followed by those of its nearest cells that have a higher number."""
        chunks = []
        for block in split_row_blocks(
            np.arange(len(embeddings)), sum(index.grid.shape) + index.grid.dimension
        ):
            unit_vectors = normalize_rows(
                _to_scaled_matrix(embeddings.take(block), index.grid.dimension)
            )
            cells = index.grid.nearest_cells(unit_vectors, index.margin)
            is_probed = cells.values >= np.repeat(
                cells.values[cells.offsets[:-1]], cells.sizes
            )
            chunks.append(
                Ragged(
                    cells.values[is_probed], sizes_to_offsets(is_probed)[cells.offsets]
                ).to_arrow()
            )
        return pa.concat_arrays(chunks)

    def verify_tile(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        tile = pa.concat_tables(
            [side.select(columns) for side in (build_side, probe_side)]
        )
        matrix = _to_scaled_matrix(tile["embedding"], len(tile["embedding"][0]))
        norms = np.linalg.norm(matrix, axis=1)
        home_cells, row_ids, n_copies = (
            tile[name].to_numpy() for name in ("home", "serial", "n_copies")
        )
        labels = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        n_build = len(build_side)
        probe_cells = ragged_from_lists(probe_side["cells"])
        probe_rows = n_build + probe_cells.row_numbers
        for cell in np.intersect1d(home_cells[:n_build], probe_cells.values):
            targets = np.flatnonzero(home_cells[:n_build] == cell)
            for queries in split_row_blocks(
                probe_rows[probe_cells.values == cell], 4 * len(targets)
            ):
                is_match = (
                    matrix[queries]
                    @ matrix[targets].T
                    / np.outer(norms[queries], norms[targets])
                    >= min_cosine
                )
                # In its own cell every vector is both query and target, so compare row ids to count each pair once.
                is_match &= (home_cells[queries, None] != cell) | (
                    row_ids[queries, None] < row_ids[targets]
                )
                n_links[queries] += is_match @ n_copies[targets]
                n_links[targets] += n_copies[queries] @ is_match
                i, j = np.nonzero(is_match)
                labels = local_connected_components(
                    len(tile), labels[queries[i]], labels[targets[j]]
                )[labels]
        output_columns = [
            tile["vector"],
            tile["first"],
            tile["first"].take(labels),
            n_links,
        ]
        return pa.table(output_columns, ["vector", "first", "other", "n_links"]).filter(
            n_links > 0
        )

    def key_by_strip(strip: Column) -> DataFrame:
        dimension = F.size("embedding")
        return routed.withColumn("strip", strip).select(
            *columns,
            F.filter(
                "cells", lambda cell: index.strip_of(cell) == F.col("strip")
            ).alias("cells"),
            F.xxhash64("strip", dimension).alias("shard"),
            dimension.alias("weight"),
            F.col("serial").alias("salt"),
        )

    columns = ["vector", "first", "n_copies", "embedding", "home", "serial"]
    routed = deduped.withColumn("cells", get_probe_cells("embedding")).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    routed = stored(routed, "routed-vectors").withColumn("home", F.col("cells")[0])
    schema = (
        "vector struct<high: long, low: long>, first long, other long, n_links long"
    )
    home_strip = index.strip_of(F.col("home"))
    strips = F.array_distinct(F.transform("cells", index.strip_of))
    build_side = key_by_strip(home_strip)
    probe_side = key_by_strip(F.explode(F.array_remove(strips, home_strip)))
    return cogroup_in_tiles(
        build_side, probe_side, verify_tile, schema, TILE_VALUES, residents_visit=True
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Truncate or zero-pad vectors to `dimension`. Each is scaled by a power of two, which is exact and avoids overflow."""
    vectors = ragged_from_lists(embeddings)
    sizes = np.minimum(vectors.sizes, dimension)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < sizes[:, None]] = vectors.values[
        concat_ranges(vectors.offsets[:-1], sizes)
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
