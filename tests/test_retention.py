"""Tests for version expiry and scratch cleanup.

Expiry only lists removable paths. The tests delete them, as the storage layer would, and check that no data that is
still needed is lost.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import Stop, assert_same_rows, day, message, store, table
from tillcast.exceptions import InputError
from tillcast.jobs.ingest import DayTable
from tillcast.jobs.retention import expire
from tillcast.jobs.train import train
from tillcast.jobs.update import publish_merged_history, read_published
from tillcast.models.boosting import BoostingSettings
from tillcast.models.forecaster import forecaster_versions, load_forecaster, promote
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.scratch import (
    Workspace,
    checkpointed,
    releases_scratch,
    get_shared_folder,
    stored,
)
from tillcast.sources.versions import Versions


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def publish(versions: Versions, n_versions: int = 1) -> list[str]:
    for _ in range(n_versions):
        with versions.publish() as version_dir:
            files.write_json(versions.spark, f"{version_dir}/state.json", 1)
    return versions.published()


def collect_states_by_path(listing) -> dict[str, str]:
    return {
        str(local(row.path)): row.state
        for row in listing.collect()
        if "/expiry/" not in row.path
    }


def delete_removable_paths(listing) -> None:
    for path in [local(row.path) for row in listing.filter("is_removable").collect()]:
        shutil.rmtree(path) if path.is_dir() else path.unlink()


class TestExpiry:
    def test_retains_latest_versions_and_deletes_nothing(self, spark, output):
        versions = Versions(spark, output)
        with pytest.raises(Stop), versions.publish() as aborted:
            files.write_json(spark, f"{aborted}/state.json", "half")
            raise Stop
        first, second, third = publish(versions, 3)
        publish(Versions(spark, f"{first}/inner"), 3)
        with versions.publish() as in_progress:
            files.write_json(spark, f"{in_progress}/state.json", "half")
            paths_before = set(Path(output).rglob("*"))
            listing = expire(spark, output, keep=2)
        assert collect_states_by_path(listing) == {
            aborted: "abandoned",
            first: "expired",
            second: "kept",
            third: "kept",
        }
        assert listing.filter("state = 'abandoned'").first().n_bytes >= len('"half"')
        assert versions.published() == [
            second,
            third,
            in_progress,
        ] and paths_before <= set(Path(output).rglob("*"))
        assert collect_states_by_path(expire(spark, output, keep=9))[first] == "expired"

    def test_retains_promoted_forecaster_despite_newer_candidates(self, spark, output):
        history = table(spark, "history_days", [day(1, "2021-01-04", 100)])
        candidate = f"{output}/candidate"
        run = train(
            history,
            table(spark, "stores", [store(1)]),
            candidate,
            BoostingSettings(1, 1, 1),
            valid_share=0,
        )
        (replaced,) = publish(forecaster_versions(spark, output))
        promote(spark, run.forecaster, output)
        promoted, rejected, latest = publish(forecaster_versions(spark, candidate), 2)
        listing = expire(spark, output, keep=1)
        states = list(
            map(
                collect_states_by_path(listing).get,
                [replaced, promoted, rejected, latest],
            )
        )
        assert states == ["expired", "referenced", "expired", "kept"]
        delete_removable_paths(listing)
        assert (
            load_forecaster(spark, output).predict(history).first().predicted_sales
            == 100
        )
        with pytest.raises(InputError, match="as a whole"):
            expire(spark, candidate, keep=1)

    def test_expires_only_rewritten_partitions_of_old_version(self, spark, output):
        history = table(
            spark, "history_days", [day(1, f"2021-0{month}-04") for month in (1, 2, 3)]
        )
        for i, month in enumerate([1, 2, 2]):
            reports = table(
                spark,
                "day_reports",
                [message(i, i, day(1, f"2021-0{month}-04", 7 + i))],
            )
            merged = publish_merged_history(history, reports, output).toArrow()
        first, second, _ = Versions(spark, output).published()
        listing = expire(spark, output, keep=1)
        states = collect_states_by_path(listing)
        partition_states = [
            states[f"{first}/table/sale_month=2021-0{month}"] for month in (1, 2, 3)
        ]
        assert (partition_states, states[second]) == (
            ["referenced", "expired", "referenced"],
            "expired",
        )
        delete_removable_paths(listing)
        assert_same_rows(read_published(spark, output), merged)
        assert set(collect_states_by_path(expire(spark, output, keep=1)).values()) == {
            "kept",
            "referenced",
        }

    def test_incremental_loads_never_expire(self, spark, output):
        day_table = DayTable(spark, output)
        for file_id in (1, 2):
            day_table.load(
                table(
                    spark,
                    "day_files",
                    [(file_id, f"{file_id}.csv", f"Store\n{file_id}")],
                )
            )
        assert expire(spark, output, keep=1).isEmpty() and day_table.rows().count() == 2

    @pytest.mark.parametrize("n_steps", range(4))
    def test_failure_at_any_step_is_safe_and_rerun_completes(
        self, spark, output, monkeypatch, n_steps
    ):
        versions = Versions(spark, output)
        touch = files.touch
        steps = count()
        *old, current = publish(versions, 3)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(
                files,
                "touch",
                lambda *args: Stop.here() if next(steps) == n_steps else touch(*args),
            )
            expire(spark, output, keep=1)
        assert (
            versions.current() == current
            and Versions(spark, f"{output}/expiry").latest() is None
        )
        assert all(
            files.read_json(spark, f"{version}/state.json")
            for version in versions.published()
        )
        assert collect_states_by_path(expire(spark, output, keep=1)) == {
            **dict.fromkeys(old, "expired"),
            current: "kept",
        }

    def test_current_version_cannot_expire(self, spark, output):
        with pytest.raises(InputError, match="current version"):
            expire(spark, output, keep=0)


class TestWorkspace:
    @pytest.fixture
    def left(self, spark):
        """Return a function listing the name prefixes of the test's remaining scratch tables and checkpoints."""

        def list_scratch_paths() -> set[Path]:
            checkpoints = local(spark.sparkContext.getCheckpointDir()).glob("rdd-*")
            return {*local(get_shared_folder(spark)).glob("tillcast/*"), *checkpoints}

        paths_before = list_scratch_paths()
        return lambda: sorted(
            path.name.rpartition("-")[0] for path in list_scratch_paths() - paths_before
        )

    def test_retains_only_result_dependencies(self, spark, left):
        existing_df = stored(spark.range(3), "earlier")
        with Workspace(spark) as workspace:
            (step_df,) = run_concurrently(
                spark, lambda: stored(checkpointed(existing_df), "step")
            )
            max_id = stored(step_df, "subquery").agg(F.max("id")).scalar()
            result = workspace.keep(
                stored(step_df, "result")
                .union(checkpointed(step_df))
                .filter(F.col("id") == max_id)
            )
        assert left() == [
            "earlier",
            "rdd",
            "result",
            "subquery",
        ] and result.collect() == [(2,), (2,)]

    def test_operator_result_is_released_with_enclosing_workspace(self, spark, left):
        operator = releases_scratch(lambda df: stored(stored(df, "step"), "result"))
        with Workspace(spark) as workspace:
            result = operator(operator(spark.range(3)))
            assert left() == ["result", "result"]
            workspace.sweep(result)
            assert left() == ["result"] and result.count() == 3
        assert left() == []

    def test_failure_cleans_up_all_tables_except_those_of_other_threads(
        self, spark, left
    ):
        with pytest.raises(Stop), Workspace(spark), ThreadPoolExecutor() as pool:
            pool.submit(stored, stored(spark.range(3), "own"), "foreign").result()
            raise Stop
        assert left() == ["foreign"]
