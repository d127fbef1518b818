"""Sparse MLlib vectors from category codes and numbers, made in the JVM."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.columns import deduplicate_names


class Indicators(NamedTuple):
    """`width` entries of which the one at `code` is 1. A null or negative code sets none."""

    code: Column
    width: int


def with_vector(
    rows: DataFrame, name: str, parts: Sequence[Column | Indicators]
) -> DataFrame:
    """Add a vector of the parts in order. A plain column is one entry, and must hold a number in every row.

    A row costs its number of parts, however many indicators there are. The encoder learns the widths from the
    schema, so this runs no job and works on streams.
    """
    parts = [part for part in parts if not isinstance(part, Indicators) or part.width]
    if not parts:
        return rows.withColumn(name, array_to_vector(F.array().cast("array<double>")))
    entries = deduplicate_names(
        [f"_part{number}" for number in range(len(parts))], taken=rows.columns
    )
    *codes, whole = deduplicate_names(
        [*[f"{entry}_code" for entry in entries], "_vector"], taken=rows.columns
    )
    columns, encoded = {}, {}
    for part, entry, code in zip(parts, entries, codes):
        if isinstance(part, Indicators):
            # One more category stands for all that was not fitted. It is the last, which the encoder leaves out.
            nominal = {"ml_attr": {"type": "nominal", "num_vals": part.width + 1}}
            columns[code] = (
                F.when(part.code >= 0, part.code)
                .otherwise(part.width)
                .alias(code, metadata=nominal)
            )
            encoded[code] = entry
        else:
            columns[entry] = part.alias(entry)
    rows = rows.select("*", *columns.values())
    if encoded:
        encoder = OneHotEncoder(
            inputCols=list(encoded), outputCols=list(encoded.values()), dropLast=True
        )
        rows = encoder.fit(rows).transform(rows)
    rows = VectorAssembler(inputCols=entries, outputCol=whole).transform(rows)
    # Only the size is kept of the assembler's description, which has an entry per position and would travel in plans.
    size = sum(part.width if isinstance(part, Indicators) else 1 for part in parts)
    vector = F.col(whole).alias(name, metadata={"ml_attr": {"num_attrs": size}})
    return rows.drop(name).select("*", vector).drop(*entries, *codes, whole)


def nonzero_positions(vector: Column) -> Column:
    """The ascending positions at which a vector, sparse or dense, is not zero."""
    stored = F.unwrap_udt(vector)

    def position(value: Column, number: Column) -> Column:
        return F.when(value != 0, F.coalesce(F.get(stored["indices"], number), number))

    return F.array_compact(F.transform(stored["values"], position))
