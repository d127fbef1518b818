"""Streaming aggregations. The state store holds the running sums, and each micro-batch upserts the updated groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.calendar import week_start
from tillcast.operators.footfall import footfall_tally, compute_known_store_footfall
from tillcast.reports.accuracy import aggregate_errors
from tillcast.streaming.runner import run_stream
from tillcast.streaming.sinks import UpsertTable


class FootfallMonitor:
    """Tracks footfall per store across all daily sales records received so far."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._tally = UpsertTable(spark, f"{output}/footfall_tally", ["store_id"])

    def run(self, days_df: DataFrame, every: str | None = None) -> None:
        run_stream(footfall_tally(days_df), self.output, self._tally.upsert, every)

    def read(self, stores_df: DataFrame) -> DataFrame:
        """Return each known store's footfall per day and its share of the row count.

        The mean used for imputation and the denominator of the shares change with every new row. Both are applied
        at read time, so each batch only has to write the stores it contains.
        """
        totals_df = self._tally.read()
        n_known_rows = (
            totals_df.join(stores_df, "store_id", "left_semi")
            .agg(F.sum("n_rows"))
            .scalar()
        )
        return compute_known_store_footfall(totals_df, stores_df).withColumn(
            "store_freq", F.col("n_rows") / n_known_rows
        )


class WeeklyErrorMonitor:
    """Tracks RMSPE per model and week across all logged forecasts received so far."""

    KEYS = ("model_name", "week_start")

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._table = UpsertTable(spark, f"{output}/weekly_errors", self.KEYS)

    def run(self, forecast_log_df: DataFrame, every: str | None = None) -> None:
        sale_date = F.col("sale_date")
        dated_df = forecast_log_df.filter(sale_date.isNotNull()).withColumn(
            "week_start", week_start(sale_date)
        )
        weekly_errors_df = aggregate_errors(dated_df, self.KEYS).select(
            *self.KEYS, "n_used", "n_skipped", "rmspe"
        )
        run_stream(weekly_errors_df, self.output, self._table.upsert, every)

    def read(self) -> DataFrame:
        return self._table.read()
