"""Carrying findings about documents back to their rows, without moving more text than is needed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.scratch import Workspace, stored

# What tells documents apart. With the hash, findings about one text never reach another under the same id.
DOCUMENT_KEY = ["doc_id", "text_hash"]
MAX_BROADCAST_BYTES = 64 << 20
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Within the block, pass rows to Python a few megabytes at a time, unless the session has a limit of its own.

    Spark's default lets a batch of documents grow to tens of megabytes, which every task then holds several times.
    """
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_CONF_KEY)


def corpus_job(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a session with small Arrow batches, and leave only the scratch tables that its result reads.

    In a session that has no limit of its own, the limit ends with the call, so the result is computed and stored first.
    """

    @wraps(compute)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        has_limit = spark.conf.get(ARROW_BATCH_CONF_KEY, None) is not None
        with Workspace(spark) as workspace, small_arrow_batches(spark):
            rows = compute(spark, *args, **kwargs)
            return workspace.keep(rows if has_limit else stored(rows, compute.__name__))

    return run


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash` and `text`, and none of the input's other columns."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def total(rows: DataFrame, amount: Column) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def sample_by_hash(
    rows: DataFrame, n_rows: int, draw: Column, *columns: Column | str
) -> DataFrame:
    """The `columns` of at most `n_rows` rows, chosen by the hash `draw`. All tasks together offer about twice that."""
    offered = rows.filter(F.pmod(draw, max(rows.count(), 1)) < 2 * n_rows + 64)
    return (
        offered.select(draw.alias("draw"), *columns)
        .orderBy("draw")
        .limit(n_rows)
        .drop("draw")
    )


def broadcast_if_small(table: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Measure a stored table, and mark it for broadcast if it is within `MAX_BROADCAST_BYTES`.

    A larger one is joined by a shuffle, in which adaptive execution splits the hot keys. `extra_bytes` is the
    size of a row's values that have no fixed width.
    """
    row_bytes = F.lit(8 * (len(table.columns) + 1)) + extra_bytes
    return (
        F.broadcast(table) if total(table, row_bytes) <= MAX_BROADCAST_BYTES else table
    )


def materialize_lookup(
    rows: DataFrame, purpose: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Compute the smaller side of a join once, and broadcast it if it turns out to be small."""
    return broadcast_if_small(stored(rows, purpose), extra_bytes)


def join_document_results(
    docs: DataFrame, findings: DataFrame, **results: Column
) -> DataFrame:
    """Every row of `docs` with the `results`, which may use the columns `doc.<name>` and `found.<name>`.

    `findings` has at most one row per `DOCUMENT`; its columns are null for a document without one.
    """
    same_text = F.xxhash64(F.col("doc.text").cast("string")) == F.col("found.text_hash")
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id"))
    columns = {
        name.lower(): F.col("doc.`" + name.replace("`", "``") + "`")
        for name in docs.columns
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return (
        docs.alias("doc")
        .join(findings.alias("found"), same_id & same_text, "left")
        .select(*columns.values())
    )


def merge_overlapping_spans(spans: DataFrame, purpose: str) -> DataFrame:
    """From rows of `DOCUMENT`, `start` and `end`, a lookup of each document's `spans`: sorted, apart and whole."""
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)))
        .withColumn(
            "run",
            F.count_if("opens").over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    return materialize_lookup(merged, purpose, 32 * F.size("spans"))
