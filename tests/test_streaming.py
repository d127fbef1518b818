"""Streaming job tests: each job's input is repartitioned into several files, then the job fails mid-batch and resumes."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import Stop, assert_same_rows, run_sql, session_settings
from tillcast.jobs.ingest import DayTable
from tillcast.queries import reference_sql
from tillcast.queries.features import fit_on_history
from tillcast.sources.tables import read_table, create_small_df, write_table
from tillcast.streaming import ingest, sinks
from tillcast.streaming.ingest import FileIngestStream
from tillcast.streaming.monitors import FootfallMonitor, WeeklyErrorMonitor
from tillcast.streaming.reports import (
    MissingValueMonitor,
    LatestReportStream,
    ReportScoringStream,
)
from tillcast.streaming.runner import read_parquet_stream
from tillcast.streaming.sinks import UpsertTable


@pytest.fixture
def stop_and_resume(spark, odd_dir, tmp_path, monkeypatch):
    def run(table_name: str, job, writes_before_failure: int = 2):
        source_dir = f"{tmp_path}/feed"
        write_counter = count(1)
        read_table(spark, odd_dir, table_name).repartition(3).write.parquet(source_dir)

        def write_then_fail(*args, **options):
            write_table(*args, **options)
            if next(write_counter) == writes_before_failure:
                raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(sinks, "write_table", write_then_fail)
            job(read_parquet_stream(spark, source_dir, files_per_batch=1))
        job(read_parquet_stream(spark, source_dir, files_per_batch=1))

    return run


def assert_matches_batch_result(df, query_name: str, input_dir: str) -> None:
    assert_same_rows(df, run_sql(reference_sql(query_name), input_dir))


def test_file_ingest_matches_batch_after_restart(
    spark, stop_and_resume, odd_dir, output, tmp_path
):
    job = FileIngestStream(spark, output)
    stop_and_resume("day_files", job.run, writes_before_failure=5)
    assert_matches_batch_result(job.read(), "stream_ingest_day_files", odd_dir)
    batch_table = DayTable(spark, f"{tmp_path}/at_once")
    batch_table.load(read_table(spark, odd_dir, "day_files"))
    assert_same_rows(job.rows(), batch_table.rows())
    assert_same_rows(job.quarantine(), batch_table.quarantine())


def test_file_ingest_does_not_reread_batches_in_dynamic_overwrite_mode(
    spark, odd_dir, output, tmp_path, monkeypatch
):
    read_accepted = ingest.read_accepted
    folders_read = []

    def spy(spark, folders, layout):
        folders_read.extend(folders)
        return read_accepted(spark, folders, layout)

    monkeypatch.setattr(ingest, "read_accepted", spy)
    read_table(spark, odd_dir, "day_files").repartition(10).write.parquet(
        f"{tmp_path}/feed"
    )
    job = FileIngestStream(spark, output)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        job.run(read_parquet_stream(spark, f"{tmp_path}/feed", files_per_batch=1))
    assert_matches_batch_result(job.read(), "stream_ingest_day_files", odd_dir)
    assert len(folders_read) == len(set(folders_read)) == 10


def test_report_upsert_matches_batch_after_restart(
    spark, stop_and_resume, odd_dir, output
):
    job = LatestReportStream(spark, output)
    stop_and_resume("day_reports", job.run, writes_before_failure=4)
    assert_matches_batch_result(job.read(), "stream_upsert_day_reports", odd_dir)
    null_key_df = read_table(spark, odd_dir, "day_reports").filter(
        "store_id IS NULL OR sale_date IS NULL"
    )
    assert_same_rows(job.quarantine(), null_key_df.distinct())


def test_fill_values_match_batch_after_restart(spark, stop_and_resume, odd_dir, output):
    job = MissingValueMonitor(spark, output)
    stop_and_resume("day_reports", job.run)
    assert_matches_batch_result(job.read(), "stream_fill_values", odd_dir)


def test_scoring_features_match_batch_after_restart(
    spark, stop_and_resume, odd_dir, output
):
    _, features = fit_on_history(spark, odd_dir)
    job = ReportScoringStream(spark, output)
    stop_and_resume(
        "day_reports", lambda stream_df: job.run(stream_df, features.transform)
    )
    assert_matches_batch_result(job.read(), "stream_scoring_features", odd_dir)


def test_footfall_matches_batch_after_restart(spark, stop_and_resume, odd_dir, output):
    job = FootfallMonitor(spark, output)
    stop_and_resume("history_days", job.run)
    assert_matches_batch_result(
        job.read(read_table(spark, odd_dir, "stores")), "stream_store_traffic", odd_dir
    )


def test_weekly_errors_match_batch_after_restart(
    spark, stop_and_resume, odd_dir, output
):
    job = WeeklyErrorMonitor(spark, output)
    stop_and_resume("forecast_log", job.run)
    assert_matches_batch_result(job.read(), "stream_weekly_rmspe", odd_dir)


def test_redelivering_all_reports_is_idempotent(spark, odd_dir, tmp_path, output):
    job = LatestReportStream(spark, output)
    for _ in range(2):
        read_table(spark, odd_dir, "day_reports").write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        job.run(read_parquet_stream(spark, f"{tmp_path}/feed"))
    assert_matches_batch_result(job.read(), "stream_upsert_day_reports", odd_dir)
    state = spark.read.format("statestore").load(f"{output}/checkpoint")
    assert set(state.select("key.*", "value.*").columns) & set(
        job.quarantine().columns
    ) == {"report_id"}


def test_upsert_keeps_latest_row_per_key_across_snapshots_and_replays(spark, output):
    def make_changes(batch_id: int):
        return create_small_df(
            spark, [(None, batch_id), (batch_id, batch_id)], "key int, value int"
        )

    table = UpsertTable(spark, output, ["key"], snapshot_every=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(make_changes(batch_id), batch_id)
    with pytest.raises(Exception, match="cut short"):
        table.upsert(
            make_changes(4)
            .repartition(1)
            .withColumn("value", F.raise_error("cut short").cast("int")),
            4,
        )
    assert dict(table.read().collect()) == {None: 3, 0: 0, 1: 1, 2: 2, 3: 3}
