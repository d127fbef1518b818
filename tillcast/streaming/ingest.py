"""Streaming ingestion of sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.sales import has_positive_sales
from tillcast.functions.values import total
from tillcast.layouts import DAYS_LAYOUT, LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.fills import add_tallies
from tillcast.sources.deliveries import parse_records, read_accepted, read_quarantine
from tillcast.streaming.runner import run_stream
from tillcast.streaming.sinks import AppendTable, UpsertTable


class FileIngestStream:
    """Parses incoming files into typed records, quarantines invalid lines, and maintains totals per trading day."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self._records = AppendTable(spark, f"{output}/records")
        self._totals = UpsertTable(
            spark, f"{output}/daily_totals", ["sale_date"], add_tallies
        )
        self._store_days = AppendTable(spark, f"{output}/store_days")

    def run(self, day_files: DataFrame, every: str | None = None) -> None:
        run_stream(day_files, self.output, self._load, every)

    def read(self) -> DataFrame:
        """Return total sales and the counts of rows, files, stores and rows with positive sales per trading day."""
        store_counts_df = (
            self._store_days.read()
            .groupBy("sale_date")
            .agg(F.count_distinct("store_id").alias("n_stores"))
        )
        totals_df = self._totals.read().join(store_counts_df, "sale_date")
        return totals_df.select(
            "sale_date", "n_rows", "n_files", "n_stores", "n_selling", "sales_total"
        )

    def rows(self) -> DataFrame:
        return read_accepted(self.spark, self._records.complete_folders(), DAYS_LAYOUT)

    def quarantine(self) -> DataFrame:
        return read_quarantine(self.spark, self._records.complete_folders())

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch without reading data from earlier batches.

        A file never spans batches, so every metric except the store count is additive across batches. Each batch
        therefore also writes its distinct store-day keys, from which stores are counted at read time.
        """
        self._records.append(
            parse_records(self.spark, batch_df, DAYS_LAYOUT),
            batch_id,
            partition_by=["status"],
        )
        dated_df = read_accepted(
            self.spark, [self._records.folder(batch_id)], DAYS_LAYOUT
        ).filter(F.col("sale_date").isNotNull())
        self._store_days.append(dated_df.select(*STORE_DAY_KEY).distinct(), batch_id)
        totals_df = dated_df.groupBy("sale_date").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_if(has_positive_sales()).alias("n_selling"),
            total(F.when(has_positive_sales(), F.col(LABEL_COLUMN))).alias(
                "sales_total"
            ),
        )
        self._totals.upsert(totals_df, batch_id)
