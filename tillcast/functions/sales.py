"""Row-level validation and normalization rules for daily sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.layouts import LABEL_COLUMN

NO_HOLIDAY = "0"
# Matches the representations of zero that source exports use for "no holiday": 0, 00, 0.0, etc.
_ZERO_PATTERN = r"\A0+(?:\.0+)?\z"


def has_positive_sales(amount_col: str = LABEL_COLUMN) -> Column:
    """Return true for a finite, positive amount. Uses a simple range filter to allow predicate pushdown."""
    return (F.col(amount_col) > 0) & (F.col(amount_col) < float("inf"))


def holiday_code(code: Column) -> Column:
    """Cast the holiday code to string and normalize any form of zero to '0'. Other values and nulls are unchanged."""
    code_str = code.cast("string")
    return F.when(
        (code_str == NO_HOLIDAY) | code_str.rlike(_ZERO_PATTERN), NO_HOLIDAY
    ).otherwise(code_str)
