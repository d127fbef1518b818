"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.layouts import DAYS_LAYOUT, STORES_LAYOUT
from tillcast.sources.tables import create_small_df

REPORTS_SCHEMA = f"report_id bigint, received_at timestamp_ntz, {DAYS_LAYOUT.schema}"
FILES_SCHEMA = "file_id bigint, file_name string, csv_text string"
SCHEMAS = {
    "history_days": DAYS_LAYOUT.schema,
    "holdout_days": DAYS_LAYOUT.schema,
    "planned_days": "store_id bigint, sale_date date, day_of_week bigint, is_open int, promo int, "
    "state_holiday string, school_holiday int",
    "stores": STORES_LAYOUT.schema,
    "day_reports": REPORTS_SCHEMA,
    "store_revisions": f"revision_id bigint, revised_at timestamp_ntz, {STORES_LAYOUT.schema}",
    "forecast_log": "store_id bigint, sale_date date, model_name string, issued_on date, "
    "target_scale string, predicted double, actual_sales double",
    "day_files": FILES_SCHEMA,
    "store_files": FILES_SCHEMA,
}


class Stop(Exception):
    """Simulates a job being killed at the point where the exception is raised."""

    @classmethod
    def here(cls, *_) -> None:
        raise cls


def day(
    store_id: int | None,
    sale_date: str | None,
    sales_amount: float | None = 100.0,
    **others,
) -> tuple:
    """Build a sales row, using defaults for unspecified columns."""
    values = {
        "store_id": store_id,
        "sale_date": sale_date and date.fromisoformat(sale_date),
        "day_of_week": 1,
        "sales_amount": sales_amount,
        "customers": 10,
        "is_open": 1,
        "promo": 0,
        "state_holiday": "0",
        "school_holiday": 0,
    }
    return tuple({**values, **others}.values())


def store(store_id: int | None, **others) -> tuple:
    """Build a store row, using defaults for unspecified columns."""
    values = dict(
        zip(
            STORES_LAYOUT.names,
            (store_id, "a", "a", 100, 1, 2020, 1, 1, 2020, "Jan,Apr,Jul,Oct"),
        )
    )
    return tuple({**values, **others}.values())


def message(message_id: int, hour_offset: int, row: tuple) -> tuple:
    """Build a report or revision row timestamped `hour_offset` hours after 2021-11-01 00:00."""
    return (
        message_id,
        datetime(2021, 11, 1 + hour_offset // 24, hour_offset % 24),
        *row,
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[name])


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def disable_broadcast_joins(spark: SparkSession):
    """Disable automatic broadcast joins to simulate a retail chain whose lookup tables are too large to broadcast."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _schema_signature(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in arrow_table.schema
    ]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*[values.to_pylist() for values in arrow_table.columns]), key=_sort_key
    )


def _sort_key(value) -> str:
    if isinstance(value, (tuple, list)):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
