"""Queries that stream all available rows of a table and return the streaming job's output."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.forecaster import load_forecaster
from tillcast.queries.features import fit_on_history
from tillcast.queries.forecasting import save_compact_model
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table, table_path
from tillcast.streaming.ingest import FileIngestStream
from tillcast.streaming.monitors import FootfallMonitor, WeeklyErrorMonitor
from tillcast.streaming.reports import (
    MissingValueMonitor,
    LatestReportStream,
    ReportScoringStream,
)
from tillcast.streaming.runner import read_parquet_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name))


def stream_ingest_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming sales file exactly once and maintain totals per sale date."""
    job = FileIngestStream(spark, new_scratch_path(spark, "arriving-files"))
    job.run(_read_table_stream(spark, data_dir, "day_files"))
    return job.read()


def stream_upsert_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest report for each store-day, handling late, corrected and duplicate reports."""
    job = LatestReportStream(spark, new_scratch_path(spark, "latest-reports"))
    job.run(_read_table_stream(spark, data_dir, "day_reports"))
    return job.read()


def stream_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the report feed's missing values and their fill values by date received."""
    job = MissingValueMonitor(spark, new_scratch_path(spark, "feed-gaps"))
    job.run(_read_table_stream(spark, data_dir, "day_reports"))
    return job.read()


def stream_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform incoming reports using the feature pipeline fitted on the history."""
    _, features = fit_on_history(spark, data_dir)
    job = ReportScoringStream(spark, new_scratch_path(spark, "report-features"))
    job.run(_read_table_stream(spark, data_dir, "day_reports"), features.transform)
    return job.read()


def stream_predict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming report with a saved model to compare predicted and reported sales."""
    forecaster = load_forecaster(spark, save_compact_model(spark, data_dir))
    job = ReportScoringStream(spark, new_scratch_path(spark, "report-predictions"))
    job.run(_read_table_stream(spark, data_dir, "day_reports"), forecaster.predict)
    return job.read()


def stream_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each store's average daily footfall and row share as history rows arrive."""
    job = FootfallMonitor(spark, new_scratch_path(spark, "running-footfall"))
    job.run(_read_table_stream(spark, data_dir, "history_days"))
    return job.read(read_table(spark, data_dir, "stores"))


def stream_weekly_rmspe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's weekly RMSPE, including late-arriving rows."""
    job = WeeklyErrorMonitor(spark, new_scratch_path(spark, "weekly-errors"))
    job.run(_read_table_stream(spark, data_dir, "forecast_log"))
    return job.read()
