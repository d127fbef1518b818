from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillcast.functions import calendar, errors
from tillcast.functions.sales import holiday_code, has_positive_sales
from tillcast.functions.scales import TARGET_SCALES
from tillcast.functions.text import split_fields
from tillcast.functions.values import floor_divide, truncating_divide
from tillcast.sources.tables import create_small_df

X, Y = "x", "y"


def evaluate(spark, column_fn, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"{X} {data_type}")
    return [value for (value,) in df.select(column_fn(F.col(X))).collect()]


def test_has_positive_sales_requires_finite_positive_amount(spark):
    amounts = [1.0, 0.0, -1.0, float("nan"), float("inf"), None]
    assert evaluate(spark, lambda _: has_positive_sales(X), amounts, "double") == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_holiday_code_normalizes_only_well_formed_zeros(spark):
    unchanged = ["a", "0.", " 0", "0\n", "-0", "", None]
    assert evaluate(spark, holiday_code, ["0", "00", "0.00", *unchanged], "string") == [
        "0",
        "0",
        "0",
        *unchanged,
    ]
    assert evaluate(spark, holiday_code, [0.0], "double") == ["0"]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(2**62), 2**62), min_size=1), st.integers(1, 10**6))
def test_integer_division_is_exact(spark, dividends, divisor):
    floored = evaluate(
        spark, lambda x: floor_divide(x, F.lit(divisor)), dividends, "bigint"
    )
    truncated = evaluate(
        spark, lambda x: truncating_divide(x, F.lit(divisor)), dividends, "bigint"
    )
    assert floored == [x // divisor for x in dividends]
    assert truncated == [
        x // divisor if x >= 0 else -(-x // divisor) for x in dividends
    ]


def test_january_first_can_fall_in_previous_iso_year(spark):
    def iso_week_parts(date_col):
        return F.struct(
            calendar.iso_year(date_col),
            calendar.iso_week(date_col),
            calendar.week_start(date_col),
        )

    assert evaluate(spark, iso_week_parts, [date(2021, 1, 1)], "date") == [
        (2020, 53, date(2020, 12, 28))
    ]


def test_months_since_week_uses_calendar_year_with_iso_week(spark):
    dates = [date(2014, 12, 30), date(2015, 1, 2), None]
    months = evaluate(
        spark,
        lambda x: calendar.months_since_week(x, F.lit(2012), F.lit(18)),
        dates,
        "date",
    )
    assert months == [19.75, 31.75, None]


@pytest.mark.parametrize("scale", TARGET_SCALES.values(), ids=TARGET_SCALES)
def test_target_scale_round_trips(spark, scale):
    sales = [0.01, 1.0, 5000.0, 1e9]
    assert evaluate(
        spark, lambda x: scale.to_sales(scale.to_label(x)), sales, "double"
    ) == pytest.approx(sales)


def test_rmspe_matches_expected_value(spark):
    df = create_small_df(
        spark, [(110, 100), (180, 200), (400, 400), (5, 0)], f"{X} double, {Y} double"
    )
    metrics = df.agg(
        errors.rmspe(F.col(X), F.col(Y)), errors.rmspe_ratio(F.col(X), F.col(Y))
    ).first()
    assert tuple(metrics) == pytest.approx((8.164966, 0.08164966))


def test_single_pass_mean_baseline_rmspe_matches_two_pass(spark):
    df = create_small_df(spark, [(100,), (200,), (600,)], f"{Y} double")
    one_pass, two_passes = df.agg(
        errors.mean_baseline_rmspe(F.col(Y)), errors.rmspe(F.lit(300), F.col(Y))
    ).first()
    assert one_pass == pytest.approx(two_passes)


def test_split_fields_handles_long_lines_without_stack_overflow(spark):
    lines = [
        '"' + 'ab""' * 200_000 + '"',
        ",".join(['"x"'] * 100_000),
        '"' + "a" * 500_000,
    ]
    field_counts = evaluate(
        spark, lambda line: F.array_size(split_fields(line)), lines, "string"
    )
    assert field_counts == [1, 100_000, None]
