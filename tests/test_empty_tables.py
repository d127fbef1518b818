"""Tests for queries when every table except `history_days` and `stores` is empty."""

import pytest

from tests.support import SCHEMAS, assert_same_rows, run_sql
from tillcast.queries import (
    accuracy,
    encoders,
    features,
    ingest,
    profiles,
    reference_sql,
    streams,
    updates,
)
from tillcast.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def quiet_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("quiet"))
    for name in SCHEMAS:
        df = read_table(spark, odd_dir, name)
        (df if name in ("history_days", "stores") else df.limit(0)).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        accuracy.baseline_holdout_rmspe,
        encoders.one_hot_encode,
        features.scoring_features,
        ingest.ingest_day_files,
        ingest.ingest_store_files,
        profiles.category_drift,
        profiles.row_loss_report,
        streams.stream_ingest_day_files,
        streams.stream_upsert_day_reports,
        streams.stream_weekly_rmspe,
        updates.merge_day_reports,
        updates.refresh_store_traffic,
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, quiet_dir, query):
    assert_same_rows(
        query(spark, quiet_dir), run_sql(reference_sql(query.__name__), quiet_dir)
    )


@pytest.mark.parametrize(
    "query, n_rows, figures",
    [
        (profiles.missing_value_profile, 9, (0, None, 0)),
        (profiles.fill_values, 5, (0, 0, None)),
        (profiles.value_rule_violations, 6, (0, 0, 0)),
        (profiles.approx_feature_quantiles, 3 * 99, (0, None)),
    ],
)
def test_profile_includes_rows_for_empty_table(
    spark, quiet_dir, query, n_rows, figures
):
    rows = query(spark, quiet_dir).filter("table_name = 'holdout_days'").collect()
    assert [row[-len(figures) :] for row in rows] == [figures] * n_rows
