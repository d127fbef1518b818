"""Strict CSV parsing. Values that do not fully match their format become null.

Spark's CSV reader applies one header to every file in a read and silently repairs bad quoting. Source files
each have their own schema and malformed records must be reported, so lines are parsed here instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
# Possessive quantifiers prevent backtracking, so long lines match in linear time without overflowing the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_YEAR_PATTERN = r"((?!0000)[0-9]{4})"
_TIME_OF_DAY_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"

STRICT_DATE_FORMATS = ("iso",)
COMMON_DATE_FORMATS = ("compact", "year-first", "year-last", "with-time")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields; null if the quoting is malformed. Lines without quotes use a simple split."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_date(
    text: Column, date_formats: Sequence[str] = STRICT_DATE_FORMATS
) -> Column:
    """Parse a date using the first matching format. Each format is a Spark datetime pattern or one of:

    - `iso`: yyyy-MM-dd.
    - `compact`: yyyyMMdd.
    - `year-first`: year, month and day, with a consistent '-', '/' or '.' separator and a 1-2 digit month and day.
    - `year-last`: month, day and year, with the same rules. Parsed as day-first only if the first number exceeds 12.
    - `with-time`: any other format may be followed by a space or 'T' and HH:mm or HH:mm:ss, which is dropped.
    """
    if "with-time" in date_formats:
        text = F.regexp_replace(text, _TIME_OF_DAY_PATTERN, "")

    def parse_with_regex(pattern: str, iso_replacement: str) -> Column:
        pattern = rf"\A{pattern}\z"
        return F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
        )

    def parse_with_format(fmt: str) -> Column:
        if fmt == "iso":
            return F.when(
                text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"),
                text.try_cast("date"),
            )
        if fmt == "compact":
            return parse_with_regex(_YEAR_PATTERN + "([0-9]{2})([0-9]{2})", "$1-$2-$3")
        if fmt == "year-first":
            return parse_with_regex(
                _YEAR_PATTERN + r"([-/.])([0-9]{1,2})\2([0-9]{1,2})", "$1-$3-$4"
            )
        if fmt == "year-last":
            day_first = parse_with_regex(
                r"(1[3-9]|[23][0-9])([-/.])([0-9]{1,2})\2" + _YEAR_PATTERN, "$4-$3-$1"
            )
            return F.coalesce(
                day_first,
                parse_with_regex(
                    r"([0-9]{1,2})([-/.])([0-9]{1,2})\2" + _YEAR_PATTERN, "$4-$1-$3"
                ),
            )
        return F.try_to_date(text, fmt)

    return F.coalesce(
        *map(
            parse_with_format,
            [fmt for fmt in date_formats if fmt != "with-time"] or STRICT_DATE_FORMATS,
        )
    )


def parse_value(
    text: Column, data_type: str, date_formats: Sequence[str] = STRICT_DATE_FORMATS
) -> Column:
    """Parse text as a 'date' (using `date_formats`), 'double', 'int', 'bigint' or 'string'. '3.0' is a valid integer."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text, date_formats)
    if data_type == "double":
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
