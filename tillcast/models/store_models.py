"""Per-store ridge regression on log sales.

A linear model needs only the sums of products of its terms. Spark computes these with partial aggregation, so no task
has to hold a store's rows in memory, however many there are. That leaves one small linear system per store.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.columns import existing_columns
from tillcast.operators.joins import join_stores
from tillcast.plans.features import FeaturePlan, FittedFeatures
from tillcast.sources.tables import write_table
from tillcast.sources.versions import Versions

RIDGE_PENALTY = 0.1
# Forecasts are clipped to within this factor of the store's minimum and maximum training sales.
MAX_EXTRAPOLATION = 2.0


@dataclass(frozen=True)
class StoreModels:
    """Fitted per-store models. `table` has one row per store: `n_train`, `weights` and the range of its log sales."""

    features: FittedFeatures
    table: DataFrame

    @classmethod
    def fit(
        cls, history: DataFrame, stores: DataFrame, model_dir: str
    ) -> "StoreModels":
        """Fit a model for each store with training rows, and publish them as a table sorted by store."""
        spark = history.sparkSession
        with _versions(spark, model_dir).publish() as version_dir:
            features = FeaturePlan().fit(history, stores, version_dir)
            models = _fit_models(
                features.transform(history), _regression_terms(features)
            )
            write_table(models.orderBy("store_id"), f"{version_dir}/models")
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "StoreModels":
        version_dir = _versions(spark, model_dir).current()
        return cls(
            FittedFeatures.load(spark, version_dir),
            spark.read.parquet(f"{version_dir}/models"),
        )

    def predict(self, store_days: DataFrame) -> DataFrame:
        """Return the store, date, actual sales (if present), `n_train` and `predicted_sales` for each scorable row."""
        df = join_stores(
            self.features.transform(store_days), self.table, self.features.hot_stores
        )
        output = sum(
            F.col("weights")[i] * term
            for i, term in enumerate(_regression_terms(self.features))
        )
        clipped = F.least(
            F.greatest(output, F.col("min_label") - log(MAX_EXTRAPOLATION)),
            F.col("max_label") + log(MAX_EXTRAPOLATION),
        )
        passthrough_columns = existing_columns(
            [*STORE_DAY_KEY, LABEL_COLUMN], df.columns
        )
        return df.select(
            *passthrough_columns, "n_train", F.exp(clipped).alias("predicted_sales")
        )


def _versions(spark: SparkSession, model_dir: str) -> Versions:
    return Versions(spark, f"{model_dir}/store_models")


def _regression_terms(features: FittedFeatures) -> list[Column]:
    """Return the intercept, the log ratio of customers to the store's average, the flags and the weekday indicators.

    An imputed customer count is the chain-wide mean and says nothing about the store, so it gets its own indicator.
    """
    fill_value = int(features.day_fills["customers"])
    customers = F.col("customers")
    store_mean = F.col("customer_per_day")
    is_observed = (customers > 0) & (customers != fill_value)
    baseline = F.when(store_mean > 0, store_mean).otherwise(max(fill_value, 1))
    terms = [
        F.lit(1),
        F.when(is_observed, F.ln(customers / baseline)).otherwise(0),
        ~is_observed,
        F.col("promo") == 1,
        F.col("school_holiday") == 1,
        *[F.col("day_of_week") == day for day in range(2, 8)],
    ]
    return [term.cast("double") for term in terms]


def _fit_models(df: DataFrame, terms: list[Column]) -> DataFrame:
    names = [f"term_{i}" for i in range(len(terms))]
    terms_df = df.select(
        "store_id",
        F.ln(LABEL_COLUMN).alias("label"),
        *[t.alias(name) for t, name in zip(terms, names)],
    )
    products = [
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(names, 2)
    ]
    stats_df = terms_df.groupBy("store_id").agg(
        F.count("*").alias("n_train"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.array(*map(F.expr, products)).alias("products"),
        F.array(*[F.expr(f"sum({name} * label)") for name in names]).alias("moments"),
    )
    weights = _make_ridge_solver(len(terms), RIDGE_PENALTY)("products", "moments")
    return stats_df.select(
        "store_id", "n_train", "min_label", "max_label", weights.alias("weights")
    )


def _make_ridge_solver(n_terms: int, penalty: float):
    """Return a pandas UDF that solves the ridge normal equations for a batch of stores.

    The intercept is not penalized, so predictions for a store with few rows shrink toward its mean.
    """

    @F.pandas_udf("array<double>")
    def solve(products: pd.Series, moments: pd.Series) -> pd.Series:
        upper = np.triu_indices(n_terms)
        gram = np.zeros((len(products), n_terms, n_terms))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = np.stack(products)
        gram += np.diag([0.0] + [penalty] * (n_terms - 1))
        return pd.Series(
            list(np.linalg.solve(gram, np.stack(moments)[..., None])[..., 0])
        )

    return solve
