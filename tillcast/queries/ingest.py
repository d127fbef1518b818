"""Queries for ingesting and validating raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import parse_value
from tillcast.jobs.ingest import DayTable, StoreTable, check_day_files
from tillcast.jobs.prepare import export_wide_features, load_inputs_with_inferred_layout
from tillcast.layouts import Field, Layout
from tillcast.sources.deliveries import is_data_line, parse_lines, split_into_lines
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table, read_tables


def ingest_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales files with varying layouts into one typed table, quarantining malformed lines."""
    table = DayTable(spark, new_scratch_path(spark, "day-table"))
    table.load(read_table(spark, data_dir, "day_files"))
    return table.rows()


def recover_quarantined_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales lines quarantined only for their date format, and report the rejection reason for the rest."""
    table = DayTable(spark, new_scratch_path(spark, "day-table"))
    table.load(read_table(spark, data_dir, "day_files"))
    return table.recover()


def ingest_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load store files into a typed table, keeping the last valid record for each store."""
    table = StoreTable(spark, new_scratch_path(spark, "store-table"))
    table.load(read_table(spark, data_dir, "store_files"))
    return table.rows()


def validate_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales file's missing columns and malformed line counts by cause."""
    return check_day_files(spark, read_table(spark, data_dir, "day_files")).drop(
        "file_name"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct Date string in the sales files with its line count and parsed date, if valid."""
    layout = Layout((Field("Date", "date_text", "string"),))
    lines = split_into_lines(read_table(spark, data_dir, "day_files"), layout)
    raw_dates = parse_lines(lines.filter(is_data_line()), layout)
    date_counts = raw_dates.groupBy("date_text").agg(F.count("*").alias("n_lines"))
    return date_counts.withColumn("sale_date", parse_value(F.col("date_text"), "date"))


def features_for_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table from any file layout, skipping missing columns and passing unknown ones through."""
    output_dir = new_scratch_path(spark, "wide-features")
    history, stores = load_inputs_with_inferred_layout(
        spark, *read_tables(spark, data_dir, "day_files", "store_files"), output_dir
    )
    return export_wide_features(history, stores, output_dir)
