"""Persisted lookup tables for label, frequency and smoothed target encoding.

The lookups are fitted from a category tally: any pre-aggregated table with the category columns plus `n_rows`,
`label_sum` and `label_count`. Sales are aggregated before the store join, so fitting never joins individual rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.values import total
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.cleaning import clean_days
from tillcast.operators.columns import existing_columns
from tillcast.operators.fills import FillRules, tally
from tillcast.operators.joins import (
    KeyShares,
    join_lookup,
    join_stores,
    hot_keys_from_tally,
)
from tillcast.operators.ranking import with_rank
from tillcast.operators.splits import is_train
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.scratch import stored
from tillcast.sources.tables import read_folders, write_table

LOOKUP_COLUMNS = {
    "column_name": "string",
    "category": "string",
    "n_rows": "bigint",
    "label_code": "bigint",
    "row_share": "double",
    "target_value": "double",
}
_LOOKUP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LOOKUP_COLUMNS.items()
)


def label_aggregates(sales_df: DataFrame) -> list[Column]:
    """Return the label sum and count aggregates. If the data has been split, only training labels are used."""
    label = (
        F.col(LABEL_COLUMN)
        if LABEL_COLUMN in sales_df.columns
        else F.lit(None).cast("double")
    )
    if "side" in sales_df.columns:
        label = F.when(is_train(), label)
    return [F.sum(label).alias("label_sum"), F.count(label).alias("label_count")]


def category_tally(
    sales_df: DataFrame, stores: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Aggregate unimputed rows with positive sales for known stores. `columns` may come from either table."""
    group_cols = ["store_id", *existing_columns(columns, sales_df.columns)]
    tally_df = tally(
        clean_days(sales_df), FillRules(), group_cols, label_aggregates(sales_df)
    )
    return join_stores(stored(tally_df, "category-tally"), stores, hot_stores={})


def smoothed_mean(
    label_sum: Column, n: Column, global_mean: Column, midpoint: float, width: float
) -> Column:
    """Shrink a category's mean toward the global mean, more strongly for categories with fewer rows.

    The weight of the category mean is a logistic function of `n` that equals 0.5 at `midpoint` rows
    (Micci-Barreca, SIGKDD Explorations 3(1), 2001).
    """
    weight = 1 / (1 + F.exp((midpoint - n) / width))
    return F.when(
        n > 0, weight * (label_sum / n) + (1 - weight) * global_mean
    ).otherwise(global_mean)


@dataclass(frozen=True)
class CategoryTables:
    """One persisted lookup per column, kept as tables because cardinality can reach the number of stores.

    `hot_keys` holds each column's most frequent values, so lookup joins can skip hot key detection.
    """

    spark: SparkSession
    path: str
    types: dict[str, str]
    n_rows: int
    label_mean: float | None
    hot_keys: dict[str, KeyShares] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        tally_df: DataFrame,
        columns: Sequence[str],
        path: str,
        *,
        ranked: bool = True,
        midpoint: float = 1.0,
        width: float = 1.0,
    ) -> "CategoryTables":
        """Fit the lookups and save them to `path`, overwriting any existing ones.

        Nulls get no category but count toward the row total. `ranked=False` skips label codes, which require a sort.
        """
        spark = tally_df.sparkSession
        global_stats_df = tally_df.agg(
            total("n_rows"), F.try_divide(F.sum("label_sum"), F.sum("label_count"))
        )
        (n_rows, label_mean), hot_keys = run_concurrently(
            spark, global_stats_df.first, lambda: hot_keys_from_tally(tally_df, columns)
        )
        if columns:
            counts_df = _count_categories(tally_df, columns)
            if ranked:
                counts_df = with_rank(
                    counts_df, columns, "label_code", within="column_name"
                )
            else:
                counts_df = counts_df.withColumn(
                    "label_code", F.lit(None).cast("bigint")
                )
            target = smoothed_mean(
                F.col("label_sum"),
                F.col("label_count"),
                F.lit(label_mean),
                midpoint,
                width,
            )
            lookups_df = counts_df.withColumns(
                {"row_share": F.col("n_rows") / n_rows, "target_value": target}
            )
            column_no = F.array_position(
                F.lit(list(columns)), F.col("column_name")
            ).alias("column_no")
            write_table(
                lookups_df.select(*LOOKUP_COLUMNS, column_no),
                f"{path}/lookups",
                ["column_no"],
                replace=True,
            )
        types = {
            name: tally_df.schema[name].dataType.simpleString() for name in columns
        }
        metadata = {
            "types": types,
            "n_rows": n_rows,
            "label_mean": label_mean,
            "hot_keys": hot_keys,
        }
        files.write_json(spark, f"{path}/categories.json", metadata)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryTables":
        return cls(spark, path, **files.read_json(spark, f"{path}/categories.json"))

    def copy_to(self, path: str) -> None:
        if files.exists(self.spark, f"{self.path}/lookups"):
            lookups_df = self.spark.read.schema(
                f"{_LOOKUP_SCHEMA}, column_no int"
            ).parquet(f"{self.path}/lookups")
            write_table(lookups_df, f"{path}/lookups", ["column_no"])
        metadata = files.read_json(self.spark, f"{self.path}/categories.json")
        files.write_json(self.spark, f"{path}/categories.json", metadata)

    def lookups(self, *columns: str) -> DataFrame:
        """Read the saved lookups for the given columns, with categories as strings.

        Only those columns' partitions are read, so a large lookup does not inflate a small one's size estimate.
        """
        column_nos = [
            column_no
            for column_no, name in enumerate(self.types, start=1)
            if name in columns
        ]
        return read_folders(
            self.spark,
            [f"{self.path}/lookups/column_no={n}" for n in column_nos],
            _LOOKUP_SCHEMA,
        )

    def attach(self, df: DataFrame, column: str, **encodings: str) -> DataFrame:
        """Add category encodings, given as `output_col="lookup_col"`. Null and unseen categories get null."""
        lookup_df = self.lookups(column).select(
            F.col("category").cast(self.types[column]).alias(column),
            *[
                F.col(lookup_col).alias(output_col)
                for output_col, lookup_col in encodings.items()
            ],
        )
        return join_lookup(
            df, lookup_df, [column], "left", self.hot_keys.get(column)
        ).select(*df.columns, *encodings)


def _count_categories(tally_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per column and non-null category, with the typed value set only in its source column."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", "label_sum", "label_count")]
    counts_df = tally_df.groupingSets([[name] for name in columns], *columns).agg(*sums)
    categories_df = counts_df.withColumns(
        {
            "column_name": F.coalesce(
                *[F.when(F.col(name).isNotNull(), name) for name in columns]
            ),
            "category": F.coalesce(*[F.col(name).cast("string") for name in columns]),
        }
    )
    return categories_df.filter(F.col("category").isNotNull())
