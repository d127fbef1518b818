"""Read job inputs, detecting the source format from the location."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.text import STRICT_DATE_FORMATS
from tillcast.jobs.ingest import (
    DayTable,
    get_latest_store_lines,
    load_with_inferred_layout,
)
from tillcast.jobs.update import read_published
from tillcast.layouts import DAYS_LAYOUT, STORES_LAYOUT, Layout
from tillcast.sources import files
from tillcast.sources.deliveries import Delivery, read_quarantine
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.versions import Versions

CATALOG_PREFIX = "table:"

logger = logging.getLogger(__name__)


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or folder, a catalog table (`table:<name>`), or the output of a load or merge job."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if Versions(spark, location).latest():
        return read_published(spark, location)
    if DayTable(spark, location).exists():
        return DayTable(spark, location).rows()
    return spark.read.parquet(location)


def open_csv_source(spark: SparkSession, location: str) -> Delivery:
    """Return a CSV path unchanged, or read the location as a table with one file per row."""
    return (
        location if _is_csv_location(spark, location) else open_table(spark, location)
    )


def open_days(
    spark: SparkSession,
    location: str,
    date_formats: Sequence[str] = STRICT_DATE_FORMATS,
) -> DataFrame:
    """Read daily sales from CSV files with a header, using `date_formats`, or from any `open_table` source."""
    if _is_csv_location(spark, location):
        return _load_csv(spark, location, replace(DAYS_LAYOUT, dates=date_formats))
    return open_table(spark, location)


def open_stores(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per store from CSV files with a header, or from any `open_table` source."""
    if _is_csv_location(spark, location):
        return get_latest_store_lines(_load_csv(spark, location, STORES_LAYOUT))
    return open_table(spark, location)


def _is_csv_location(spark: SparkSession, location: str) -> bool:
    if location.startswith(CATALOG_PREFIX):
        return False
    return location.endswith((".csv", ".csv.gz")) or files.glob_exists(
        spark, f"{location}/*.{{csv,csv.gz}}"
    )


def _load_csv(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "csv-input")
    df = load_with_inferred_layout(spark, location, layout, scratch_dir)
    if n_rejected := read_quarantine(spark, [scratch_dir]).count():
        logger.warning(
            "%d damaged lines of %s are set aside in %s",
            n_rejected,
            location,
            scratch_dir,
        )
    return df
