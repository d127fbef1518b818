import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_same_rows,
    column,
    day,
    message,
    run_sql,
    store,
    table,
)
from tillcast.jobs.update import (
    publish_merged_history,
    publish_merged_stores,
    read_published,
    refresh_footfall,
)
from tillcast.layouts import DAYS_LAYOUT, STORES_LAYOUT
from tillcast.operators.merges import merge_reports
from tillcast.queries import reference_sql
from tillcast.sources import files
from tillcast.sources.tables import read_tables

MERGE_CASES = [
    pytest.param(
        publish_merged_history, "history_days", "day_reports", DAYS_LAYOUT, id="reports"
    ),
    pytest.param(
        publish_merged_stores,
        "stores",
        "store_revisions",
        STORES_LAYOUT,
        id="revisions",
    ),
]


@pytest.mark.parametrize("merge, target, feed, layout", MERGE_CASES)
def test_merge_is_atomic_and_idempotent(
    spark, odd_dir, output, monkeypatch, merge, target, feed, layout
):
    base_df, updates_df = read_tables(spark, odd_dir, target, feed)
    initial_df = merge(base_df, updates_df.limit(0), output)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "touch", Stop.here)
        merge(initial_df, updates_df, output)
    assert_same_rows(read_published(spark, output).select(*layout.names), base_df)

    merged_df = merge(initial_df, updates_df, output)
    assert_same_rows(read_published(spark, output), merged_df)
    rerun_df = merge(merged_df, updates_df.union(updates_df), output)
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))


def test_null_key_records_are_deduplicated_and_quarantined(spark, tmp_path):
    null_key_rows = [
        message(1, 0, day(None, "2021-11-01")),
        message(2, 0, day(1, None)),
    ]
    reports = table(
        spark,
        "day_reports",
        [*null_key_rows, *null_key_rows, message(3, 0, day(1, "2021-11-01"))],
    )
    publish_merged_history(
        table(spark, "history_days", []), reports, f"{tmp_path}/days"
    )
    assert sorted(
        column(read_published(spark, f"{tmp_path}/days", "quarantine"), "report_id")
    ) == [1, 2]

    revisions = table(
        spark, "store_revisions", [message(4, 0, store(None)), message(5, 0, store(1))]
    )
    publish_merged_stores(table(spark, "stores", []), revisions, f"{tmp_path}/stores")
    assert column(
        read_published(spark, f"{tmp_path}/stores", "quarantine"), "revision_id"
    ) == [4]


def test_latest_report_replaces_all_rows_with_matching_key(spark):
    history = table(
        spark,
        "history_days",
        [day(1, "2021-10-01", 1), day(1, "2021-10-01", 2), day(1, None, 3)],
    )
    reports = [
        message(report_id, hour, day(1, "2021-10-01", None))
        for report_id, hour in [(9, 0), (4, 5), (5, 5)]
    ]
    merged_df = merge_reports(history, table(spark, "day_reports", reports)).orderBy(
        "outcome"
    )
    assert merged_df["sales_amount", "report_id", "outcome"].collect() == [
        (3, None, "kept"),
        (None, 5, "replaced"),
    ]


def test_incremental_merge_rewrites_only_affected_partitions_and_ignores_stale_reports(
    spark, output
):
    def get_partition_files(df, month: str) -> set[str]:
        return {path for path in df.inputFiles() if f"sale_month={month}" in path}

    history = table(
        spark,
        "history_days",
        [day(1, "2021-09-01", 1), day(1, "2021-10-01", 2), day(1, "2021-10-02", 3)],
    )
    on_time_reports = [message(7, 9, day(1, "2021-10-01", 4))]
    first_df = publish_merged_history(
        history, table(spark, "day_reports", on_time_reports), output
    )
    late_reports = [
        message(8, 1, day(1, "2021-10-01", 5)),
        message(9, 1, day(1, "2021-10-03", 6)),
    ]
    second_df = publish_merged_history(
        history.limit(0), table(spark, "day_reports", late_reports), output
    )
    outcomes = sorted(second_df["sales_amount", "outcome"].collect())
    assert outcomes == [(1, "kept"), (3, "kept"), (4, "replaced"), (6, "inserted")]
    assert (
        get_partition_files(first_df, "2021-09")
        == get_partition_files(second_df, "2021-09")
        != set()
    )
    assert not get_partition_files(first_df, "2021-10") & get_partition_files(
        second_df, "2021-10"
    )


def test_incremental_merges_match_single_merge(spark, odd_dir, output):
    history, reports = read_tables(spark, odd_dir, "history_days", "day_reports")
    for batch_filter in (
        "report_id >= 70",
        "report_id < 40",
        "report_id BETWEEN 30 AND 80",
    ):
        merged_df = publish_merged_history(
            history, reports.filter(batch_filter), output
        )
    assert_same_rows(merged_df, run_sql(reference_sql("merge_day_reports"), odd_dir))
    null_key_df = reports.filter("store_id IS NULL OR sale_date IS NULL").distinct()
    assert_same_rows(read_published(spark, output, "quarantine"), null_key_df)


def test_footfall_is_consistent_across_batches_replays_and_failures(
    spark, odd_dir, output, monkeypatch
):
    history, reports, stores = read_tables(
        spark, odd_dir, "history_days", "day_reports", "stores"
    )
    newer_reports = reports.filter("report_id >= 50")
    older_reports = reports.filter("report_id < 70")
    refresh_footfall(history, newer_reports, stores, output)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "touch", Stop.here)
        refresh_footfall(history, older_reports, stores, output)
    refresh_footfall(history, older_reports, stores, output)
    replayed_df = refresh_footfall(history, reports, stores, output)

    columns = "store_id, n_rows_after, customer_per_day_after"
    expected_sql = f"SELECT {columns} FROM ({reference_sql('refresh_store_traffic')}) WHERE n_rows_after > 0"
    assert_same_rows(
        replayed_df.select(*columns.split(", ")), run_sql(expected_sql, odd_dir)
    )
    assert (
        replayed_df.filter(F.col("n_rows_before") != F.col("n_rows_after")).count() == 0
    )


def test_footfall_refresh_inserts_updates_and_deletes_stores(spark, output):
    history = table(spark, "history_days", [day(1, "2021-10-01"), day(2, "2021-10-01")])
    days = [
        day(1, "2021-10-01", 0),
        day(2, "2021-10-02", customers=21),
        day(3, "2021-10-02", customers=None),
    ]
    reports = table(
        spark,
        "day_reports",
        [message(report_id, 0, row) for report_id, row in enumerate(days)],
    )
    refresh_footfall(
        history, reports, table(spark, "stores", map(store, [1, 2, 3])), output
    )
    assert dict(
        read_published(spark, output)["store_id", "customer_per_day"].collect()
    ) == {2: 15, 3: 15}
