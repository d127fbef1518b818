"""Scratch storage in the cluster's shared folder, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tillcast.session import with_session_conf
from tillcast.sources import files
from tillcast.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Arguments = ParamSpec("Arguments")
# Temporary folders created since the innermost workspace was entered.
_tracked_folders: ContextVar[list[str] | None] = ContextVar(
    "working_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/tillcast/{purpose}-{uuid.uuid4().hex}"


def new_temp_folder(
    spark: SparkSession, purpose: str, beside: str | None = None
) -> str:
    """Return a unique folder path that the active `Workspace` deletes on exit, unless a retained result reads it.

    Pass an output folder as `beside` to stage files that will be moved into it, as they must be on the same file system.
    """
    return _track_folder(
        f"{beside}/_{purpose}-{uuid.uuid4().hex}"
        if beside
        else new_scratch_path(spark, purpose)
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as a scratch table, so Spark bases broadcast decisions on its actual size."""
    return write_table(rows, new_temp_folder(rows.sparkSession, purpose))


def materialize_and_clean_shuffles(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame and delete its shuffle files, which would otherwise remain until the next JVM GC."""
    return stored(with_session_conf(rows, _SHUFFLE_CLEANUP_CONF), purpose)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, preserving its partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _track_folder(_get_checkpoint_path(checkpointed_df))
    return checkpointed_df


def delete_checkpoint(rows: DataFrame) -> None:
    """Delete the files that `checkpointed` wrote for this DataFrame, so they do not accumulate in long loops."""
    _delete_folder(rows.sparkSession, _get_checkpoint_path(rows))


def delete_rdd_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files of an RDD that was checkpointed in this run."""
    _delete_folder(spark, rdd.getCheckpointFile())


class Workspace:
    """Context manager that deletes the scratch tables and checkpoints created in it on exit, unless still referenced.

    Call `keep` on every DataFrame used after the block. The folders it reads are transferred to the enclosing workspace,
    if any. A workspace only deletes folders created in its own block, so other runs and threads are unaffected.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = []
        self._read = set()

    def __enter__(self) -> "Workspace":
        self._token = _tracked_folders.set(self._folders)
        return self

    def __exit__(self, *_) -> None:
        _tracked_folders.reset(self._token)
        self.sweep()
        for folder in self._folders:
            _track_folder(folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        self._read.update(_iter_input_paths(rows))
        return rows

    def sweep(self, *active_dfs: DataFrame) -> None:
        """Immediately delete folders that neither retained DataFrames nor `active_dfs` read, e.g. between iterations."""
        referenced_paths = self._read.union(*map(_iter_input_paths, active_dfs))
        for folder in list(self._folders):
            qualified_folder = files.qualify_path(self._spark, folder)
            if not any(
                path is None or files.is_within(path, qualified_folder)
                for path in referenced_paths
            ):
                _delete_folder(self._spark, folder)
                self._folders.remove(folder)


def releases_scratch(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to delete its scratch tables, except those its result depends on."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        input_df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with Workspace(input_df.sparkSession) as workspace:
            return workspace.keep(operator(*args, **kwargs))

    return wrapper


def _iter_input_paths(rows: DataFrame) -> Iterator[str | None]:
    """Yield the table and checkpoint paths read by the plan and its subqueries, or None for an RDD with unknown inputs."""
    spark = rows.sparkSession
    plan = rows._jdf.queryExecution().analyzed()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for subplan in (plan, *as_java(plan.subqueriesAll())):
        for leaf in as_java(subplan.collectLeaves()):
            if leaf.nodeName() in ("LogicalRDD", "ExternalRDD"):
                checkpoint = leaf.rdd().getCheckpointFile()
                yield (
                    files.qualify_path(spark, checkpoint.get())
                    if checkpoint.isDefined()
                    else None
                )
            elif (
                leaf.nodeName() == "LogicalRelation"
                and leaf.relation().productPrefix() == "HadoopFsRelation"
            ):
                yield from (
                    path.toString()
                    for path in as_java(leaf.relation().location().rootPaths())
                )


def _get_checkpoint_path(rows: DataFrame) -> str:
    return rows._jdf.logicalPlan().rdd().getCheckpointFile().get()


def _track_folder(folder: str) -> str:
    if (tracked := _tracked_folders.get()) is not None:
        tracked.append(folder)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
