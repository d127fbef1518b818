"""Last-write-wins upserts from feeds in which each message contains a full row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import named
from tillcast.layouts import DAYS_LAYOUT, STORE_DAY_KEY, STORES_LAYOUT
from tillcast.operators.calendar import in_date_range_of
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import stored

REPORT_ORDER = ("received_at", "report_id")
REVISION_ORDER = ("revised_at", "revision_id")


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with any `summed` columns totaled per key.

    Uses an aggregate rather than a window, so each task shuffles one row per key however often the key repeats.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *summed)]
    latest = F.max_by(F.struct(*map(named, value_cols)), F.struct(*order_by)).alias(
        "_latest"
    )
    sums = [F.sum(name).alias(name) for name in summed]
    return df.groupBy(*keys).agg(latest, *sums).select(*keys, "_latest.*", *summed)


def has_store_day_key() -> Column:
    return F.col("store_id").isNotNull() & F.col("sale_date").isNotNull()


def winning_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report for each store-day."""
    return get_latest_per_key(
        reports_df.filter(has_store_day_key()), STORE_DAY_KEY, REPORT_ORDER
    )


def merge_reports(
    history_df: DataFrame, reports_df: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest report for each store-day into the history.

    `report_id` and `received_at` come from that report, and `outcome` is 'kept', 'replaced' or 'inserted'. `applied`
    holds rows upserted by an earlier merge, which are deduplicated together with the new reports. Only history
    within the reports' date range is joined.
    """
    reports_df = reports_df.select(*DAYS_LAYOUT.names, *REPORT_ORDER)
    if applied is not None:
        reports_df = reports_df.unionByName(applied.select(*reports_df.columns))
    latest_df = stored(winning_reports(reports_df), "winning-reports")
    report_keys_df = latest_df.select(*STORE_DAY_KEY)
    in_range = has_store_day_key() & in_date_range_of(latest_df)
    in_range_df = history_df.filter(in_range).select(*DAYS_LAYOUT.names)
    unmatched_df = join_lookup(in_range_df, report_keys_df, STORE_DAY_KEY, "left_anti")
    unchanged_df = (
        history_df.filter(~in_range)
        .select(*DAYS_LAYOUT.names)
        .unionByName(unmatched_df)
    )

    matched_keys_df = join_lookup(
        in_range_df.select(*STORE_DAY_KEY), report_keys_df, STORE_DAY_KEY, "left_semi"
    )
    if applied is not None:
        matched_keys_df = matched_keys_df.union(
            applied.filter(F.col("outcome") == "replaced").select(*STORE_DAY_KEY)
        )
    upserts_df = latest_df.join(
        matched_keys_df.distinct().withColumn("outcome", F.lit("replaced")),
        list(STORE_DAY_KEY),
        "left",
    ).select(
        *DAYS_LAYOUT.names,
        "report_id",
        F.coalesce("outcome", F.lit("inserted")).alias("outcome"),
        "received_at"
    )
    audit_cols = {"report_id": F.lit(None).cast("bigint"), "outcome": F.lit("kept")}
    return unchanged_df.withColumns(audit_cols).unionByName(
        upserts_df, allowMissingColumns=True
    )


def merge_revisions(stores: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Upsert the latest revision for each store into the store table.

    `revision_id` comes from that revision, and `outcome` is 'kept', 'inserted', 'unchanged' or 'updated'.
    """
    latest_df = get_latest_per_key(
        revisions_df.filter(F.col("store_id").isNotNull()), ["store_id"], REVISION_ORDER
    )
    store_struct = F.struct(*STORES_LAYOUT.names)
    old = F.col("old")
    new = F.col("new")
    joined_df = stores.select("store_id", store_struct.alias("old")).join(
        latest_df.select("store_id", store_struct.alias("new"), "revision_id"),
        "store_id",
        "full",
    )
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.select(
        F.coalesce(new, old).alias("store"), "revision_id", outcome.alias("outcome")
    )
    return merged_df.select("store.*", "revision_id", "outcome")
