"""Update the sales history, the store table and store footfall from their change feeds.

Each job publishes a new version of its output atomically, so an interrupted run leaves either the old or the new one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.layouts import DAYS_LAYOUT, STORE_DAY_KEY
from tillcast.operators.calendar import sale_month, in_date_range_of
from tillcast.operators.fills import add_tallies
from tillcast.operators.footfall import (
    FOOTFALL_SUM_COLUMNS,
    footfall_tally,
    compute_known_store_footfall,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.merges import (
    has_store_day_key,
    merge_reports,
    merge_revisions,
    winning_reports,
)
from tillcast.sources.monthly import MonthlyTable
from tillcast.sources.scratch import stored
from tillcast.sources.tables import write_table
from tillcast.sources.versions import Versions


def read_published(
    spark: SparkSession, output: str, dataset: str = "table"
) -> DataFrame:
    """Read the current version of a dataset published by one of these jobs, such as 'table' or 'quarantine'."""
    versions = Versions(spark, output)
    if dataset == "table" and MonthlyTable(versions).exists():
        return MonthlyTable(versions).read().drop("received_at")
    return spark.read.parquet(f"{versions.current()}/{dataset}")


def publish_merged_history(
    history: DataFrame, reports: DataFrame, output: str
) -> DataFrame:
    """Upsert the reports into the merged history at `output`, quarantining those without a store or a date.

    Only the first run reads `history`. Later runs start from the merged table and rewrite only the affected month
    partitions. A report never overwrites a newer one, so these runs need only the new part of the feed.
    """
    spark = history.sparkSession
    versions = Versions(history.sparkSession, output)
    table = MonthlyTable(versions)
    quarantined = reports.filter(~has_store_day_key())
    if table.exists():
        affected_rows = table.read(
            reports.filter(has_store_day_key())
            .agg(F.collect_set(sale_month()))
            .first()[0]
        )
        is_original = F.col("outcome") == "kept"
        merged = merge_reports(
            affected_rows.filter(is_original),
            reports,
            applied=affected_rows.filter(~is_original),
        )
        quarantined = quarantined.unionByName(
            read_published(spark, output, "quarantine"), allowMissingColumns=True
        )
    else:
        merged = merge_reports(history, reports)
    with versions.publish() as version_dir:
        write_table(quarantined.distinct(), f"{version_dir}/quarantine")
        table.write(merged, version_dir)
    return read_published(spark, output)


def publish_merged_stores(
    stores: DataFrame, revisions: DataFrame, output: str
) -> DataFrame:
    """Upsert the revisions into the store table, quarantining those with a null `store_id`."""
    with Versions(stores.sparkSession, output).publish() as version_dir:
        write_table(
            revisions.filter(F.col("store_id").isNull()).distinct(),
            f"{version_dir}/quarantine",
        )
        return write_table(merge_revisions(stores, revisions), f"{version_dir}/table")


def refresh_footfall(
    history: DataFrame, reports: DataFrame, stores: DataFrame, output: str
) -> DataFrame:
    """Incrementally refresh the saved footfall table and return each store's metrics before and after.

    Running totals and the applied reports are stored alongside the table. A refresh subtracts superseded rows from
    the totals and adds the latest reports, so only the first run scans the full history.
    Replaying a report is idempotent. `history` must be the same in every run.
    """
    spark = history.sparkSession
    reports = reports.select("report_id", "received_at", *DAYS_LAYOUT.names)
    versions = Versions(spark, output)
    incoming = stored(winning_reports(reports), "winning-reports")
    if versions.latest():
        old_totals = read_published(spark, output, "tally")
        applied = read_published(spark, output, "applied")
    else:
        old_totals = stored(footfall_tally(history), "footfall-tally")
        applied = incoming.limit(0)

    prior_reports = applied.join(incoming, list(STORE_DAY_KEY), "left_semi")
    new_keys = incoming.select(*STORE_DAY_KEY).join(
        applied, list(STORE_DAY_KEY), "left_anti"
    )
    replaced_history = join_lookup(
        history.filter(in_date_range_of(incoming)), new_keys, STORE_DAY_KEY, "left_semi"
    )
    superseded = replaced_history.select(*DAYS_LAYOUT.names).unionByName(
        prior_reports.select(*DAYS_LAYOUT.names)
    )
    latest_reports = winning_reports(incoming.unionByName(prior_reports))

    retractions = footfall_tally(superseded).withColumns(
        {name: -F.col(name) for name in FOOTFALL_SUM_COLUMNS}
    )
    merged_totals = add_tallies(
        old_totals.unionByName(retractions).unionByName(footfall_tally(latest_reports)),
        ["store_id"],
    )
    with versions.publish() as version_dir:
        write_table(
            applied.join(incoming, list(STORE_DAY_KEY), "left_anti").unionByName(
                latest_reports
            ),
            f"{version_dir}/applied",
        )
        new_totals = write_table(
            merged_totals.filter(F.col("n_rows") > 0), f"{version_dir}/tally"
        )
        footfall = write_table(
            compute_known_store_footfall(new_totals, stores), f"{version_dir}/table"
        )
    return _join_before_after(
        compute_known_store_footfall(old_totals, stores), footfall
    )


def _join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.alias("before")
        .join(after.alias("after"), "store_id", "full")
        .select(
            "store_id",
            F.coalesce("before.n_rows", F.lit(0)).alias("n_rows_before"),
            F.coalesce("after.n_rows", F.lit(0)).alias("n_rows_after"),
            F.col("before.customer_per_day").alias("customer_per_day_before"),
            F.col("after.customer_per_day").alias("customer_per_day_after"),
        )
    )
