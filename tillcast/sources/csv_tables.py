"""Read and write CSV tables in a dialect that preserves nulls, empty strings, whitespace, quotes and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import parse_value
from tillcast.functions.values import named
from tillcast.layouts import INDEX_HEADERS, Layout
from tillcast.operators.columns import require_columns, require_parsable

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads `nullValue` as null even when quoted. A sentinel that never occurs keeps "" distinct from null.
_SENTINEL_TEXT = "\x00\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a directory of CSV files with a header and no index, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read CSV files with a common header and cast the layout's columns to their declared types.

    Columns are matched by field name or source header. An unnamed index column is dropped, and other columns
    remain strings. A value that cannot be parsed as its type fails the job.
    """
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=_SENTINEL_TEXT)
        .csv(path)
        .drop(*INDEX_HEADERS)
    )
    matched_fields = {
        key: field
        for field in layout.fields
        for key in (field.header, field.name)
        if key in raw_df.columns
    }
    casts = {
        key: parse_value(named(key), field.type)
        for key, field in matched_fields.items()
        if field.type != "string"
    }
    raw_df = raw_df.withColumns({key: F.nullif(named(key), F.lit("")) for key in casts})
    parsed_df = raw_df.withColumns(casts).withColumnsRenamed(
        {key: field.name for key, field in matched_fields.items()}
    )
    require_columns(parsed_df, layout.required)
    require_parsable(raw_df, casts)
    return parsed_df
