"""Union and unpivot helpers that let a single aggregation cover many tables or columns."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union all tables, prepending a `label_col` column with each row's source table name."""
    labeled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def explode_entries(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per entry: its name as `label_col`, followed by its columns."""
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *[value.alias(column) for column, value in columns.items()]
        )
        for name, columns in entries.items()
    ]
    return F.inline(F.array(*structs))
