"""Queries that merge change feeds into the persisted tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.update import (
    publish_merged_history,
    publish_merged_stores,
    refresh_footfall,
)
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_tables


def merge_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest report for each store-day into the history for the next training run."""
    history, reports = read_tables(spark, data_dir, "history_days", "day_reports")
    return publish_merged_history(
        history, reports, new_scratch_path(spark, "merged-history")
    )


def merge_store_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each store into the store table."""
    stores, revisions = read_tables(spark, data_dir, "stores", "store_revisions")
    return publish_merged_stores(
        stores, revisions, new_scratch_path(spark, "merged-stores")
    )


def refresh_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily reports to the saved footfall table and return each store's average before and after."""
    history, reports, stores = read_tables(
        spark, data_dir, "history_days", "day_reports", "stores"
    )
    return refresh_footfall(
        history, reports, stores, new_scratch_path(spark, "footfall")
    )
