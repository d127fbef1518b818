"""Helpers for selecting, validating and naming columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.exceptions import InputError, MissingColumnError
from tillcast.functions.values import named


def unique(names: Iterable[str]) -> tuple[str, ...]:
    """Remove duplicate names, preserving order."""
    return tuple(dict.fromkeys(names))


def existing_columns(names: Iterable[str], columns: Sequence[str]) -> tuple[str, ...]:
    """Return the distinct names present in `columns`. Used to skip rules for missing columns."""
    return unique(name for name in names if name in columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise MissingColumnError(
            f"the input lacks the column {', '.join(missing_cols)}"
        )


def require_parsable(df: DataFrame, parse_exprs: Mapping[str, Column]) -> None:
    """Raise `InputError` with the column name and value if any non-null value parses to null."""
    if parse_exprs:
        malformed = df.agg(
            *[
                F.min(F.when(expr.isNull(), named(name)))
                for name, expr in parse_exprs.items()
            ]
        ).first()
        for name, value in zip(parse_exprs, malformed):
            if value is not None:
                raise InputError(
                    f"the column {name} holds the malformed value {value!r}"
                )


def align_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, in order. Raise `MissingColumnError` listing any that are missing."""
    require_columns(df, names)
    return df.select(*map(named, names))


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Resolve name collisions by appending `_2`, `_3` and so on. Comparison is case-insensitive, as in Spark."""
    used = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
