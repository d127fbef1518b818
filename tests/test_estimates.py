"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql
from tillcast.queries import accuracy, profiles, reference_sql
from tillcast.reports import estimates

HAS_SALES_SQL = "isfinite(sales_amount) AND sales_amount > 0"


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_sorted_values(sql: str, data_dir: str) -> list:
    return sorted(run_sql(sql, data_dir)[0].drop_null().to_pylist())


def assert_percentiles(rows: list, sorted_values: list) -> None:
    estimated_values = [row.estimate for row in rows]
    assert estimated_values == sorted(estimated_values)
    for row in rows:
        quantile = row.percentile_no / 100
        tolerance = 1e-9 * max(1, abs(row.estimate))
        assert (
            bisect_left(sorted_values, row.estimate - tolerance)
            <= (quantile + 0.001) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, row.estimate + tolerance)
            >= (quantile - 0.001) * len(sorted_values) - 1
        )


def test_vocabulary_sizes(spark, folder):
    rows = profiles.approx_vocabulary_sizes(spark, folder).collect()
    assert len(rows) == 9
    for name, n_values, estimate in rows:
        value_expr = "store_id || '/' || sale_date" if name == "store_day" else name
        values = query_sorted_values(
            f"SELECT {value_expr} FROM history_days JOIN stores USING (store_id) WHERE {HAS_SALES_SQL}",
            folder,
        )
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_feature_percentiles(spark, folder):
    rows = sorted(profiles.approx_feature_quantiles(spark, folder).collect())
    assert len(rows) == 2 * 3 * 99
    for (table_name, column_name), group in groupby(rows, key=lambda row: row[:2]):
        values = query_sorted_values(
            f"SELECT {column_name} FROM {table_name} JOIN stores USING (store_id) WHERE {HAS_SALES_SQL}",
            folder,
        )
        group = list(group)
        assert all(
            row.n_values == len(values) and row.estimate in values for row in group
        )
        assert_percentiles(group, values)


def test_error_percentiles(spark, folder):
    rescaled_rows = run_sql(reference_sql("restore_forecast_scale"), folder).to_pylist()
    valid_rows = [row for row in rescaled_rows if row["percent_of_actual"] is not None]
    rows = sorted(accuracy.approx_error_quantiles(spark, folder).collect())
    assert len(rows) == 5 * len({row["model_name"] for row in valid_rows})
    for model, group in groupby(rows, key=lambda row: row.model_name):
        errors = sorted(
            abs(row["percent_of_actual"] - 100)
            for row in valid_rows
            if row["model_name"] == model
        )
        group = list(group)
        assert all(row.n_rows == len(errors) for row in group)
        assert_percentiles(group, errors)


def test_frequent_stores(spark, folder):
    counts = Counter(
        run_sql(f"SELECT store_id FROM history_days WHERE {HAS_SALES_SQL}", folder)[
            0
        ].to_pylist()
    )
    frequencies = {
        store_id: n / counts.total()
        for store_id, n in counts.items()
        if store_id is not None
    }
    rows = profiles.approx_frequent_stores(spark, folder).collect()
    assert {row.store_id for row in rows} >= {
        store_id for store_id, frequency in frequencies.items() if frequency >= 0.01
    }
    for store_id, n_rows, estimate in rows:
        assert n_rows == counts.total() and frequencies[store_id] >= 0.005
        assert estimate == pytest.approx(frequencies[store_id], abs=0.005)


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_capacity(spark):
    store_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 7 != 0 THEN id END"
    df = spark.range(400_000).selectExpr(
        "id", f"{store_id_expr} AS store_id", "double(NULL) AS void"
    )
    assert estimates.find_frequent_stores(df).collect() == [
        (-1, 400_000, pytest.approx(0.01, abs=0.0025))
    ]
    counts = estimates.estimate_distinct_counts(
        df, {name: F.col(name) for name in ("id", "void")}
    ).collect()
    assert counts == [("id", 400_000, pytest.approx(400_000, rel=0.05)), ("void", 0, 0)]
    assert_percentiles(
        estimates.estimate_column_percentiles(df, ["id"], range(1, 100)).collect(),
        range(400_000),
    )
    assert estimates.estimate_column_percentiles(df, ["void"], [50]).collect() == [
        ("void", 50, 0, None)
    ]
