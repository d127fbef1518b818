"""Encoding plans that map categorical columns to one-hot, label, frequency or target encoders."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.functions.values import named
from tillcast.operators.categories import CategoryTables
from tillcast.operators.columns import existing_columns, unique
from tillcast.operators.joins import join_lookup, join_stores
from tillcast.operators.ranking import with_rank
from tillcast.operators.vectors import Indicators, with_vector
from tillcast.sources import files
from tillcast.sources.scratch import stored
from tillcast.sources.tables import create_small_df, write_table

ONE_HOT = "one_hot"
# Output column suffix for each encoder backed by a lookup table.
LOOKUP_SUFFIXES = {"label": "code", "frequency": "freq", "target": "target"}
ENCODERS = (ONE_HOT, *LOOKUP_SUFFIXES)
UNSEEN_CODE = -1
INDICATOR_CODES = "indicator_codes"
# Inline up to this many indicators as literals to avoid joins. Larger vocabularies use a lookup table.
MAX_INLINE_INDICATORS = 200


def encoded_name(column: str, encoder: str) -> str:
    """Return the output column name, e.g. `store_freq` for frequency-encoded `store_id`."""
    return f"{column.removesuffix('_id')}_{LOOKUP_SUFFIXES[encoder]}"


@dataclass(frozen=True)
class EncodingPlan:
    """The input columns for each encoder.

    - `one_hot`: one binary indicator per fitted category, in sorted order; all zeros for null and unseen values.
    - `label`: the rank among the fitted categories; -1 for null and unseen values.
    - `frequency`: the category's relative frequency in the training data; 0 for null and unseen values.
    - `target`: the category's smoothed mean sales; the global mean for null and unseen values.

    Frequency encoding keeps its source column, and the others replace it.
    """

    one_hot: Sequence[str] = ()
    label: Sequence[str] = ()
    frequency: Sequence[str] = ()
    target: Sequence[str] = ()
    target_midpoint: float = 1.0
    target_width: float = 1.0

    @classmethod
    def from_config(cls, config: Mapping) -> "EncodingPlan":
        """Build a plan from a mapping such as `{"one_hot": ["store_type"], "target": ["store_id"]}`."""
        unknown_keys = sorted(set(config) - set(asdict(cls())))
        if unknown_keys:
            raise InputError(
                f"unknown encoder {', '.join(unknown_keys)}; choose from {', '.join(ENCODERS)}"
            )
        return cls(**config)

    @property
    def columns(self) -> tuple[str, ...]:
        return unique(name for encoder in ENCODERS for name in getattr(self, encoder))

    @property
    def replaced(self) -> set[str]:
        return {*self.one_hot, *self.label, *self.target}

    @property
    def lookups(self) -> dict[str, tuple[str, str]]:
        """Map each lookup-encoded output column to its source column and encoder."""
        return {
            encoded_name(column, encoder): (column, encoder)
            for encoder in LOOKUP_SUFFIXES
            for column in getattr(self, encoder)
        }

    @property
    def outputs(self) -> list[str]:
        return [ONE_HOT, *self.lookups] if self.one_hot else list(self.lookups)

    def limited_to(self, columns: Sequence[str]) -> "EncodingPlan":
        return replace(
            self,
            **{
                encoder: existing_columns(getattr(self, encoder), columns)
                for encoder in ENCODERS
            },
        )

    def fit(self, stats_df: DataFrame, path: str) -> "FittedEncoding":
        """Fit on aggregated category statistics and save to `path`. Columns missing from `stats_df` are skipped."""
        spark = stats_df.sparkSession
        plan = self.limited_to(stats_df.columns)
        tables = CategoryTables.fit(
            stats_df,
            plan.columns,
            path,
            ranked=bool(plan.label),
            midpoint=plan.target_midpoint,
            width=plan.target_width,
        )
        state = {"plan": asdict(plan), **_fit_indicators(tables, plan.one_hot)}
        files.write_json(spark, f"{path}/encoding.json", state)
        return FittedEncoding.load(spark, path)


def _fit_indicators(tables: CategoryTables, columns: Sequence[str]) -> dict:
    """Return indicator counts (`widths`) and vocabularies by column. Large vocabularies go to a table instead."""
    if not columns:
        return {"widths": {}, "vocabularies": {}}
    category = F.col("category")
    column_name = F.col("column_name")
    sort_keys = {
        f"_{i}": F.when(column_name == c, category.cast(tables.types[c]))
        for i, c in enumerate(columns)
    }
    categories_df = (
        tables.lookups(*columns).select(column_name, category).withColumns(sort_keys)
    )
    rows = categories_df.orderBy(*sort_keys).take(MAX_INLINE_INDICATORS + 1)
    if len(rows) <= MAX_INLINE_INDICATORS:
        vocabularies = {
            name: [row.category for row in rows if row.column_name == name]
            for name in columns
        }
        return {
            "widths": {name: len(vocabularies[name]) for name in columns},
            "vocabularies": vocabularies,
        }
    ranked = with_rank(
        categories_df, list(sort_keys), "code", within="column_name"
    ).drop(*sort_keys)
    widths = dict(
        write_table(ranked, f"{tables.path}/indicators", replace=True)
        .groupBy(column_name)
        .count()
        .collect()
    )
    return {
        "widths": {name: widths.get(name, 0) for name in columns},
        "vocabularies": None,
    }


@dataclass(frozen=True)
class FittedEncoding:
    """An encoding plan and its fitted state. `shares` is `tables` unless the frequencies have been refitted.

    `widths` holds the indicator count per one-hot column. `vocabularies` holds the categories, or None if there
    are too many to inline.
    """

    plan: EncodingPlan
    widths: dict[str, int]
    vocabularies: dict[str, list[str]] | None
    tables: CategoryTables
    shares: CategoryTables

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedEncoding":
        state = files.read_json(spark, f"{path}/encoding.json")
        tables = CategoryTables.load(spark, path)
        return cls(
            EncodingPlan(**state["plan"]),
            state["widths"],
            state["vocabularies"],
            tables,
            tables,
        )

    def copy_to(self, path: str) -> None:
        """Copy the fitted state to `path` so that `load` can read it from there."""
        self.tables.copy_to(path)
        if self.vocabularies is None:
            write_table(self.indicators(), f"{path}/indicators")
        spark = self.tables.spark
        files.write_json(
            spark,
            f"{path}/encoding.json",
            files.read_json(spark, f"{self.tables.path}/encoding.json"),
        )

    def indicators(self) -> DataFrame:
        """Return each indicator's `column_name`, `category` and `code` (its zero-based index within the column)."""
        spark = self.tables.spark
        schema = "column_name string, category string, code bigint"
        if self.vocabularies is None:
            return spark.read.schema(schema).parquet(f"{self.tables.path}/indicators")
        rows = [
            (name, value, code)
            for name, values in self.vocabularies.items()
            for code, value in enumerate(values)
        ]
        return create_small_df(spark, rows, schema)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the plan's output columns and, for a large vocabulary, each one-hot column's `indicator_codes`."""
        df = self.with_lookups(df)
        if not self.plan.one_hot:
            return df
        if self.vocabularies is not None:
            bits = [
                bit for column in self.vocabularies for bit in self._bits(df, column)
            ]
            return df.withColumn(ONE_HOT, F.array(*bits).cast("array<int>"))
        codes, arrays = self._codes(df), []
        for code, width in zip(codes, self.widths.values()):
            one_hot_array = F.concat(
                _zeros(code), F.array(F.lit(1)), _zeros(width - 1 - code)
            )
            arrays.append(F.coalesce(one_hot_array, _zeros(F.lit(width))))
        return df.withColumns(
            {ONE_HOT: F.concat(*arrays), INDICATOR_CODES: F.array(*codes)}
        )

    def with_sparse_one_hot(self, df: DataFrame, name: str = ONE_HOT) -> DataFrame:
        """Add the indicators as a sparse MLlib vector, which, unlike the array, stays small for any vocabulary size."""
        df = self.with_lookups(df)
        return with_vector(
            df,
            name,
            [Indicators(*pair) for pair in zip(self._codes(df), self.widths.values())],
        )

    @property
    def looked_up(self) -> list[str]:
        """The columns that `with_lookups` may add."""
        return [*self.plan.lookups, *map(_indicator_code_name, self.widths)]

    def transform_joined(self, daily_df: DataFrame, stores: DataFrame) -> DataFrame:
        """Join and encode. Stores are encoded first, so the daily records need only one join on `store_id`."""
        return self.transform(
            join_stores(
                daily_df,
                self.encoded_stores(stores),
                self.shares.hot_keys.get("store_id"),
            )
        )

    def encoded_stores(self, stores: DataFrame) -> DataFrame:
        return stored(self.with_lookups(stores), "encoded-stores")

    def with_lookups(self, df: DataFrame) -> DataFrame:
        """Add any missing lookup-encoded columns whose source column is present in `df`."""
        for column in (
            existing_columns(self.widths, df.columns)
            if self.vocabularies is None
            else ()
        ):
            if _indicator_code_name(column) not in df.columns:
                codes = self.indicators().filter(F.col("column_name") == column)
                codes = codes.select(
                    F.col("category").cast(self.tables.types[column]), "code"
                )
                hot_keys = self.tables.hot_keys.get(column)
                joined = join_lookup(
                    df,
                    codes.toDF(column, _indicator_code_name(column)),
                    [column],
                    "left",
                    hot_keys,
                )
                df = joined.select(
                    *map(named, df.columns), _indicator_code_name(column)
                )
        for name, (column, encoder) in self.plan.lookups.items():
            if column in df.columns and name not in df.columns:
                tables, value_column, default_value = {
                    "label": (self.tables, "label_code", UNSEEN_CODE),
                    "frequency": (self.shares, "row_share", 0.0),
                    "target": (self.tables, "target_value", self.tables.label_mean),
                }[encoder]
                df = tables.attach(df, column, **{name: value_column})
                df = df.withColumn(name, F.coalesce(name, F.lit(default_value)))
        return df

    def _codes(self, df: DataFrame) -> list[Column]:
        """Return the index of the active indicator for each one-hot column, or null if none is active."""
        if self.vocabularies is None:
            return [
                _cast_column_or_null(df, _indicator_code_name(column), "int")
                for column in self.widths
            ]
        positions = [
            F.array_position(
                F.lit(values).cast("array<string>"),
                _cast_column_or_null(df, column, "string"),
            )
            for column, values in self.vocabularies.items()
        ]
        return [F.nullifzero(position).cast("int") - 1 for position in positions]

    def _bits(self, df: DataFrame, column: str) -> list[Column]:
        category = _cast_column_or_null(df, column, "string")
        return [
            F.call_function("int", F.equal_null(category, F.lit(value)))
            for value in self.vocabularies[column]
        ]


def _cast_column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    return (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)


def _indicator_code_name(column: str) -> str:
    return f"_{column}_indicator"


def _zeros(count: Column) -> Column:
    return F.array_repeat(F.lit(0), count)
