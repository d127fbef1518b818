"""Compress embeddings to one byte per subvector, using product quantisation in exact integer arithmetic.

Only integer sums are aggregated, so codebooks and codes are deterministic across clusters and row orderings.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import Ragged, from_bytes
from tillcast.llm.hadamard import nearest_entries
from tillcast.llm.vectors import quantize_vectors, is_quantizable, iter_batch_slices
from tillcast.operators.joins import join_lookup, hot_keys_from_tally
from tillcast.sources import files
from tillcast.sources.scratch import stored


@dataclass(frozen=True)
class QuantizerSettings:
    """Product quantisation parameters.

    Each component x is quantised to floor(`scale` * x). Vectors are split into `n_parts` subvectors, each with a
    codebook of `n_entries` centroids.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_rounds: int = 2
    scale: int = 256

    def __post_init__(self):
        if not 1 <= self.n_entries <= 256 or min(self.n_parts, self.scale) < 1:
            raise ValueError(
                "a codebook has 1 to 256 entries, and the parts and the scale must be at least 1"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, indexed in `entries` by subvector, centroid and component. At most the size of 256 vectors."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    @property
    def sha256(self) -> str:
        """Checksum of all components in order, used to identify which codebooks produced a set of codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assignments(
        self, embeddings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of subvectors, nearest centroids and squared distances, indexed by subvector and row."""
        n_parts, n_entries, subvector_dim = self.entries.shape
        for batch_slice in iter_batch_slices(
            len(embeddings), 4 * max(n_entries, subvector_dim)
        ):
            subvectors = _split_subvectors(
                quantize_vectors(embeddings[batch_slice], self.dimension, self.scale),
                n_parts,
            )
            nearest, distances = zip(*map(nearest_entries, subvectors, self.entries))
            yield subvectors, np.stack(nearest), np.stack(distances)


def fit_codebooks(
    vectors: DataFrame, settings: QuantizerSettings = QuantizerSettings()
) -> Codebooks:
    """Train codebooks with k-means on every `embedding`, seeded from the rows with the smallest `vec_id`.

    Each round updates every centroid to floor(sum / count) of its assigned subvectors; unused centroids are unchanged.
    A round is a single scan in which each task pre-aggregates its rows, so only partial sums are shuffled, regardless
    of how many subvectors share a centroid.

    Vectors that `compress` drops are excluded from training. Shorter vectors are zero-padded to the longest dimension,
    rounded up to a multiple of `n_parts`. Null ids sort last, and ties on id are broken by embedding. With fewer rows
    than `n_entries` the codebooks are smaller, and with no rows they are empty.
    """
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        is_quantizable(F.col("embedding"), settings.scale)
    )
    subvector_dim = ceil(
        (valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
        / settings.n_parts
    )
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(settings.n_entries)
        .toArrow()["embedding"]
    )
    centroids = _split_subvectors(
        quantize_vectors(seeds, subvector_dim * settings.n_parts, settings.scale),
        settings.n_parts,
    )
    codebooks = Codebooks(centroids, settings.scale)
    for _ in range(settings.n_rounds):
        codebooks = _refine_codebooks(codebooks, valid_vectors)
    return codebooks


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    state = {
        "scale": codebooks.scale,
        "shape": codebooks.entries.shape,
        "entries": codebooks.entries.ravel().tolist(),
    }
    files.write_json(spark, path, state)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    state = files.read_json(spark, path)
    return Codebooks(
        np.array(state["entries"], np.int64).reshape(state["shape"]), state["scale"]
    )


def compress(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each `embedding`'s `code` (one nearest-centroid byte per subvector) and its total squared `error`.

    Ties resolve to the lowest centroid index. A row is dropped if its vector is null, has a null or non-finite
    component, has a norm too large for 64-bit integer arithmetic (2^31 / scale) or has more dimensions than the
    codebooks. Shorter vectors are zero-padded, and `error` is null if it overflows 64 bits. Rows are encoded
    independently, regardless of id, without a shuffle.
    """

    @F.arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        encoded_batches = []
        for _, nearest, distances in codebooks.assignments(embeddings):
            codes = Ragged(
                nearest.T.astype(np.uint8).ravel(),
                np.arange(0, nearest.size + 1, len(nearest)),
            )
            errors = [
                error if error < 2**63 else None
                for error in map(sum, distances.T.tolist())
            ]
            columns = [codes.to_binary(), pa.array(errors, pa.int64())]
            encoded_batches.append(
                pa.StructArray.from_arrays(columns, ["code", "error"])
            )
        return pa.concat_arrays(encoded_batches)

    embedding = F.col("embedding")
    valid_vectors = vectors.filter(
        is_quantizable(embedding, codebooks.scale)
        & (F.size(embedding) <= codebooks.dimension)
    )
    encoded_vectors = valid_vectors.withColumn("code", encode(embedding))
    return encoded_vectors.withColumns(
        {name: F.col("code")[name] for name in ("code", "error")}
    )


def reconstruct(encoded_vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Decode each `code` into an approximate `embedding` on the scale of the original vectors."""
    n_parts = len(codebooks.entries)

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        values = (
            codebooks.entries[
                np.arange(n_parts), from_bytes(codes).values.reshape(-1, n_parts)
            ]
            / codebooks.scale
        )
        return Ragged(
            values.ravel(), np.arange(0, values.size + 1, codebooks.dimension)
        ).to_arrow()

    return encoded_vectors.withColumn("embedding", decode("code"))


def with_label_error(encoded_vectors: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` per `label`, to show which labels are poorly quantised.

    Null labels form one group, and the sum is null if it overflows 64 bits. The input is scanned twice. If there are
    too many labels to broadcast, hot keys are salted.
    """
    keyed_rows = encoded_vectors.drop("label_error").select(
        F.struct("label").alias("group"), F.struct("*").alias("row")
    )
    label_errors = keyed_rows.groupBy("group").agg(
        F.try_sum("row.error").alias("label_error"), F.count("*").alias("n_rows")
    )
    label_errors = stored(label_errors, "label-errors")
    hot_labels = hot_keys_from_tally(label_errors, ["group"])["group"]
    return join_lookup(keyed_rows, label_errors, ["group"], hot_keys=hot_labels).select(
        "row.*", "label_error"
    )


def _split_subvectors(vectors: np.ndarray, n_parts: int) -> np.ndarray:
    return np.stack(np.split(vectors, n_parts, axis=1))


def _refine_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, codebooks.entries.size), np.int64)
        for batch in batches:
            for subvectors, nearest, _ in codebooks.assignments(batch["embedding"]):
                flat_indices = (
                    (n_entries * np.arange(n_parts)[:, None] + nearest) * subvector_dim
                )[..., None] + np.arange(subvector_dim)
                np.add.at(sums, flat_indices.ravel(), subvectors.ravel())
                np.add.at(counts, flat_indices.ravel(), 1)
        used_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": used_indices, "sum": sums[used_indices], "n": counts[used_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, sum long, n long"
    )
    flat_indices, sums, counts = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("sum", "n").toArrow()
    )
    centroids = codebooks.entries.copy()
    centroids.flat[flat_indices] = sums // counts
    return Codebooks(centroids, codebooks.scale)
