"""Resumable backfill of the training table, partitioned by month."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.calendar import NO_MONTH, sale_month
from tillcast.operators.cleaning import filter_selling_days
from tillcast.operators.digests import compute_fingerprint
from tillcast.plans.features import FeaturePlan, FittedFeatures
from tillcast.sources import files
from tillcast.sources.versions import Versions

MONTHS_PER_STEP = 12


@dataclass(frozen=True)
class Backfill:
    """Backfills the feature table at `<output>/feature_months`, with one partition per month.

    Features are fitted once on the full history and every run reuses that saved state, so rewriting a
    partition is idempotent. `spans` maps each month to its first and last sale date.
    """

    history: DataFrame
    output: str
    features: FittedFeatures
    spans: dict[str, list[str | None]]

    @classmethod
    def open(
        cls,
        history: DataFrame,
        stores: DataFrame,
        output: str,
        plan: FeaturePlan = FeaturePlan(),
    ) -> "Backfill":
        """Start a backfill, or resume the one in `output`. Raises `InputError` if the input or plan has changed."""
        spark = history.sparkSession
        feature_versions = Versions(spark, f"{output}/fitted_features")
        fingerprint = compute_fingerprint([history, stores], asdict(plan))
        if feature_versions.latest() is None:
            with feature_versions.publish() as version_dir:
                plan.fit(history, stores, version_dir)
                files.write_json(
                    spark,
                    f"{version_dir}/backfill.json",
                    {"source": fingerprint, "spans": _spans(history)},
                )
        version_dir = feature_versions.current()
        state = files.read_json(spark, f"{version_dir}/backfill.json")
        if state["source"] != fingerprint:
            raise InputError(
                f"the backfill in {output} was begun from other input; give it a new folder"
            )
        return cls(
            history, output, FittedFeatures.load(spark, version_dir), state["spans"]
        )

    def pending(self) -> list[str]:
        """Return the months that have not been recorded as complete."""
        latest_dir = self._progress.latest()
        return (
            files.read_json(self.history.sparkSession, f"{latest_dir}/pending.json")
            if latest_dir
            else list(self.spans)
        )

    def run(self, months_per_step: int = MONTHS_PER_STEP) -> DataFrame:
        """Write the pending months in batches, scanning the history once per batch, and return the table."""
        while pending_months := self.pending():
            self.write(pending_months[:months_per_step])
        return self.table()

    def write(self, months: Sequence[str]) -> None:
        """Write or overwrite the partitions for `months`, leaving other partitions untouched."""
        unknown_months = sorted(set(months) - set(self.spans))
        if unknown_months:
            raise InputError(f"the history has no sales in {', '.join(unknown_months)}")
        pending_months = set(self.pending())
        if not pending_months.issuperset(months):
            self._record(pending_months.union(months))
        days = self.history.filter(reduce(or_, map(self._in_month, months)))
        features_df = self._rows(days).hint("rebalance", "sale_month")
        writer = features_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("sale_month").parquet(self._table_path)
        self._record(pending_months.difference(months))

    def table(self) -> DataFrame:
        """Read the partitions written so far."""
        spark = self.history.sparkSession
        empty_df = self._rows(self.history.limit(0))
        if not files.exists(spark, self._table_path):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(self._table_path)

    @property
    def _table_path(self) -> str:
        return f"{self.output}/feature_months"

    @property
    def _progress(self) -> Versions:
        return Versions(self.history.sparkSession, f"{self.output}/progress")

    def _record(self, pending_months: set[str]) -> None:
        with self._progress.publish() as version_dir:
            files.write_json(
                self.history.sparkSession,
                f"{version_dir}/pending.json",
                sorted(pending_months),
            )

    def _rows(self, days: DataFrame) -> DataFrame:
        return self.features.transform(days).withColumn("sale_month", sale_month())

    def _in_month(self, month: str) -> Column:
        """Build a simple date range filter, so predicate pushdown can skip files from other months."""
        if month == NO_MONTH:
            return F.col("sale_date").isNull()
        return F.col("sale_date").between(
            *[F.lit(day).cast("date") for day in self.spans[month]]
        )


def _spans(history: DataFrame) -> dict[str, list[str | None]]:
    date_range = F.array(F.min("sale_date"), F.max("sale_date")).cast("array<string>")
    dates_df = filter_selling_days(history).select("sale_date").distinct()
    return dict(sorted(dates_df.groupBy(sale_month()).agg(date_range).collect()))


def compute_monthly_totals(features_df: DataFrame) -> DataFrame:
    """Aggregate a backfilled table by month: row count, distinct stores, total sales and total customers."""
    return features_df.groupBy("sale_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("store_id").alias("n_stores"),
        F.sum(LABEL_COLUMN).alias("sales_total"),
        F.sum("customers").alias("customers_total"),
    )
