"""Expire old versions based on reachability.

The job hides expired versions from readers but deletes nothing. It publishes a list of the folders that are unreachable
from any retained version, which storage lifecycle rules or an administrator can delete at any later time.
"""

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillcast.exceptions import InputError
from tillcast.models.forecaster import forecaster_versions, get_promoted_folder
from tillcast.sources import files
from tillcast.sources.monthly import get_month_partitions
from tillcast.sources.tables import create_small_df, write_table
from tillcast.sources.versions import Versions

_SCHEMA = (
    "path string, state string, used_by string, is_removable boolean, n_bytes bigint"
)
_REMOVABLE_STATES = ("expired", "abandoned")

RetentionStatus = tuple[str, str, str | None]


def expire(spark: SparkSession, root_dir: str, keep: int) -> DataFrame:
    """Retain the last `keep` versions of each dataset under a model or output folder, plus any paths they reference.

    Publishes a report to `<root_dir>/expiry` and returns it, with one row per `path` and its `state`:

    - 'kept': one of the last `keep` versions.
    - 'referenced': older, but `used_by` a retained version, e.g. a promoted forecaster or an unchanged month partition.
    - 'expired': unreachable from any retained version. Includes the unreferenced parts of a partly referenced version.
    - 'abandoned': left incomplete by an interrupted run and superseded by a later one.

    Loads and training checkpoints are cumulative, so they are excluded, as are versions still being written.
    Versions are withdrawn before the report is published, so readers see only complete data if the job is interrupted,
    and a rerun finishes the work.
    """
    if keep < 1:
        raise InputError("at least the current version has to be kept")
    root_dir = files.qualify_path(spark, root_dir)
    _require_top_level_folder(spark, root_dir)
    datasets = Versions.replacing_under(spark, root_dir)
    retained = {
        version for versions in datasets for version in versions.published()[-keep:]
    }
    referrers = {
        target: version
        for version in sorted(retained)
        for target in _get_referenced_paths(spark, version)
    }
    statuses: list[RetentionStatus] = []
    for versions in datasets:
        if any(
            state in _REMOVABLE_STATES and files.is_within(versions.root, path)
            for path, state, _ in statuses
        ):
            continue
        for version in versions.published()[:-keep]:
            versions.withdraw(version)
        statuses += [(version, "kept", None) for version in versions.published()]
        statuses += [
            status
            for version in versions.withdrawn()
            for status in _classify_by_reachability(spark, version, referrers)
        ]
        statuses += [(version, "abandoned", None) for version in versions.abandoned()]
    rows = [
        (path, state, used_by, state in _REMOVABLE_STATES, files.size(spark, path))
        for path, state, used_by in statuses
    ]
    with Versions(spark, f"{root_dir}/expiry").publish() as version:
        return write_table(
            create_small_df(spark, rows, _SCHEMA).coalesce(1), f"{version}/table"
        )


def _get_referenced_paths(spark: SparkSession, version: str) -> list[str]:
    targets = [
        get_promoted_folder(spark, version),
        *get_month_partitions(spark, version).values(),
    ]
    return [files.qualify_path(spark, target) for target in targets if target]


def _classify_by_reachability(
    spark: SparkSession, path: str, referrers: dict[str, str]
) -> Iterator[RetentionStatus]:
    if path in referrers:
        yield path, "referenced", referrers[path]
    elif any(files.is_within(target, path) for target in referrers):
        for name in files.list_names(spark, path):
            yield from _classify_by_reachability(spark, f"{path}/{name}", referrers)
    else:
        yield path, "expired", None


def _require_top_level_folder(spark: SparkSession, path: str) -> None:
    """Reject subfolders of a model folder: scanning one alone would miss references from the serving version."""
    parent_dir = posixpath.dirname(path)
    for model_dir in (parent_dir, posixpath.dirname(parent_dir)):
        if "/" in model_dir and forecaster_versions(spark, model_dir).latest():
            raise InputError(
                f"{path} belongs to the model folder {model_dir}; expire that as a whole"
            )
