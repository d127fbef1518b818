"""Streaming jobs for the store-day report feed, which contains late, corrected and duplicate reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.layouts import DAYS_LAYOUT, STORE_DAY_KEY
from tillcast.operators.cleaning import clean_days, filter_selling_days
from tillcast.operators.fills import (
    DAY_FILL_RULES,
    add_tallies,
    compute_fill_statistics,
    tally,
)
from tillcast.operators.merges import (
    REPORT_ORDER,
    has_store_day_key,
    get_latest_per_key,
)
from tillcast.streaming.runner import run_deduplicated_stream
from tillcast.streaming.sinks import AppendTable, UpsertTable


class LatestReportStream:
    """Maintains the latest report per store-day. Reports missing a store or a date are quarantined."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._table = UpsertTable(
            spark, f"{output}/store_days", STORE_DAY_KEY, _get_latest_reports
        )
        self._quarantine = AppendTable(spark, f"{output}/quarantine")

    def run(self, reports_df: DataFrame, every: str | None = None) -> None:
        run_deduplicated_stream(
            reports_df, "report_id", self.output, self._upsert, every
        )

    def read(self) -> DataFrame:
        """Return each store-day's latest reported values, their `report_id`, and the report count `n_reports`."""
        return self._table.read().select(*DAYS_LAYOUT.names, "report_id", "n_reports")

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quarantine.append(batch_df.filter(~has_store_day_key()), batch_id)
        valid_df = batch_df.filter(has_store_day_key()).withColumn(
            "n_reports", F.lit(1)
        )
        self._table.upsert(_get_latest_reports(valid_df, STORE_DAY_KEY), batch_id)


def _get_latest_reports(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(rows, keys, REPORT_ORDER, summed=["n_reports"])


class MissingValueMonitor:
    """Tracks missing values in reports for selling days, grouped by date received."""

    BY = ("received_on",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._tally = UpsertTable(
            spark, f"{output}/fill_tally", [*self.BY, *DAY_FILL_RULES.mode], add_tallies
        )

    def run(self, reports_df: DataFrame, every: str | None = None) -> None:
        received_on = F.to_date("received_at").alias("received_on")
        cleaned_df = clean_days(reports_df).select(
            "report_id", received_on, *DAY_FILL_RULES.strategies
        )
        run_deduplicated_stream(cleaned_df, "report_id", self.output, self._add, every)

    def read(self) -> DataFrame:
        """Return the value count, missing count and imputation value per date received and column."""
        return compute_fill_statistics(self._tally.read(), DAY_FILL_RULES, self.BY)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tally.upsert(tally(batch_df, DAY_FILL_RULES, self.BY), batch_id)


class ReportScoringStream:
    """Scores selling-day reports for stores seen in training, emitting one row per report even if it is redelivered."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._table = AppendTable(spark, f"{output}/scored_reports")

    def run(
        self,
        reports_df: DataFrame,
        transform_fn: Callable[..., DataFrame],
        every: str | None = None,
    ) -> None:
        """Apply `transform_fn`, either the `transform` of fitted features or a forecaster's `predict`, to each batch."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.append(transform_fn(batch_df, keep=["report_id"]), batch_id)

        run_deduplicated_stream(
            filter_selling_days(reports_df),
            "report_id",
            self.output,
            score_batch,
            every,
        )

    def read(self) -> DataFrame:
        return self._table.read()
