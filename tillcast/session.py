"""SparkSession setup for the CLI and helpers for running independent Spark jobs concurrently."""

import gc
import socket
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from functools import cache, partial
from typing import Any, TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 4
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NO_BYTE_LIMIT = str(2**31 - 1)
# After freeing a block of up to 32 MB, glibc reuses twice that much memory instead of requesting new pages.
MALLOC_REUSE_BYTES = 30 << 20


def build_session(job_name: str) -> SparkSession:
    """Get or create a SparkSession. The master, resource sizing and shared directory are set through spark-submit."""
    return (
        SparkSession.builder.appName(f"tillcast {job_name}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for skewed workloads: the larger of shuffle partitions and default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_session_conf(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Bind `df` to a cloned session with config overrides, leaving other queries and threads unaffected."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in settings.items():
        cloned_session.conf().set(key, str(value))
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, df._jdf.logicalPlan()
        ),
        spark,
    )


@contextmanager
def arrow_batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches in this thread's jobs by row count only, which is sufficient for fixed-width rows.

    With a byte limit, Spark recomputes every column's size after each row, which costs more than sending the row.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(ARROW_MAX_BYTES_KEY)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0:
        sc.setLocalProperty(ARROW_MAX_BYTES_KEY, NO_BYTE_LIMIT)
    try:
        yield
    finally:
        sc.setLocalProperty(ARROW_MAX_BYTES_KEY, previous_limit)


def reduce_task_latency() -> None:
    """Reduce the overhead that would dominate a short task. Call this from a Python worker.

    Nagle's algorithm buffers the end of a task's input and output until earlier data is acknowledged, and delayed
    ACKs postpone that by 40 ms. The kernel re-enables delayed ACKs after every reply.
    """
    tcp_options = [
        getattr(socket, name)
        for name in ("TCP_NODELAY", "TCP_QUICKACK")
        if hasattr(socket, name)
    ]
    for connection in _init_worker():
        with suppress(OSError):
            for option in tcp_options:
                connection.setsockopt(socket.IPPROTO_TCP, option, 1)


@cache
def _init_worker() -> Iterable[socket.socket]:
    """Exclude existing objects from garbage collection and return the worker's sockets. Runs once per worker.

    Workers run GC after every task, and traversing the loaded libraries takes longer than a short task itself.
    """
    bytes(MALLOC_REUSE_BYTES)
    gc.collect()
    connections = WeakSet(obj for obj in gc.get_objects() if type(obj) is socket.socket)
    gc.freeze()
    return connections


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], Any],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs share the executors.

    Boosting in particular runs many short sequential jobs, leaving idle executor time that another step can use.
    The threads inherit the caller's workspace and job group, so cancelling the group cancels all of their jobs.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    return run_concurrently(
        spark, *[partial(func, item) for item in items], parallelism=parallelism
    )
