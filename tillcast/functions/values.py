"""Missing-value handling and exact integer arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

WIDE_INTEGER_TYPE = "decimal(38,0)"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL. The name may contain dots, commas or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.expr(quote_identifier(name))


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so a range check covers all three."""
    return (value > float("-inf")) & (value < float("inf"))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.nanvl(named(name), F.lit(None).cast(data_type))
    return named(name)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_sum(df: DataFrame, name: str) -> Column:
    """Sum a column. Integral columns return a decimal, so summing 64-bit values cannot overflow the result.

    The high and low 32 bits are summed separately, which is several times faster than summing decimals.
    """
    if not isinstance(df.schema[name].dataType, IntegralType):
        return F.sum(nan_to_null(df, name))
    high_sum = f"sum({quote_identifier(name)} DIV {2**32})"
    low_sum = f"sum({quote_identifier(name)} % {2**32})"
    return F.expr(f"CAST({high_sum} AS {WIDE_INTEGER_TYPE}) * {2**32} + {low_sum}")


def truncating_divide(dividend: Column, count: Column) -> Column:
    """Return `dividend / count` rounded toward zero, without casting to double; null if `count` is 0."""
    return F.when(count > 0, F.call_function("div", dividend, count))


def floor_divide(dividend: Column, count: Column) -> Column:
    """Return `dividend / count` rounded down, without casting to double; null if `count` is 0."""
    return truncating_divide(dividend - F.pmod(dividend, count), count)
