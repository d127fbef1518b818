"""Assemble model inputs: one numeric feature vector per row, with no missing values."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain, count, groupby

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tillcast.functions.values import is_finite, named
from tillcast.operators.vectors import Indicators, with_vector
from tillcast.plans.encoding import INDICATOR_CODES, MAX_INLINE_INDICATORS, ONE_HOT
from tillcast.plans.features import Feature
from tillcast.sources import files


@dataclass(frozen=True)
class FeatureMatrix:
    """The ordered model inputs and the means used to impute any remaining missing values.

    Missing values can come from a null date, a store whose open status is always null, a column without a fill
    rule, or text in a column that was numeric in training. They are imputed here so that no rows are dropped.
    """

    inputs: list[Feature]
    means: dict[str, float]
    is_sparse: bool

    @classmethod
    def fit(cls, df: DataFrame, layout: list[Feature], path: str) -> "FeatureMatrix":
        """Fit on the training table and save to `path`."""
        matrix = cls.of(df, layout)
        matrix.save(df.sparkSession, path)
        return matrix

    @classmethod
    def of(cls, df: DataFrame, layout: list[Feature]) -> "FeatureMatrix":
        """Derive the model inputs and means from a training table, excluding the label and string columns."""
        numeric_cols = [
            feature.name
            for feature in layout
            if feature.kind == "number"
            and isinstance(df.schema[feature.name].dataType, (NumericType, BooleanType))
        ]
        inputs = [
            feature
            for feature in layout
            if feature.kind == "indicator" or feature.name in numeric_cols
        ]
        means = df.agg(
            F.array(
                *[
                    F.coalesce(F.avg(_finite_or_null(c)), F.lit(0.0))
                    for c in numeric_cols
                ]
            )
        ).first()[0]
        n_indicators = sum(feature.width for feature in inputs) - len(numeric_cols)
        return cls(
            inputs, dict(zip(numeric_cols, means)), n_indicators > MAX_INLINE_INDICATORS
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureMatrix":
        state = files.read_json(spark, f"{path}/matrix.json")
        return cls(
            [Feature(*feature) for feature in state["inputs"]],
            state["means"],
            state["is_sparse"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/matrix.json", asdict(self))

    @property
    def size(self) -> int:
        return sum(feature.width for feature in self.inputs)

    def input_at(self, positions: np.ndarray | int):
        """Map each vector position to the index of its feature in `inputs`."""
        return np.searchsorted(
            np.cumsum([feature.width for feature in self.inputs]), positions, "right"
        )

    def array(self) -> Column:
        """Return the model inputs as an `array<double>` column."""
        return F.concat(
            *[
                (
                    F.col(ONE_HOT).cast("array<double>")
                    if kind == "indicator"
                    else self._numbers(features)
                )
                for kind, features in self._runs()
            ]
        )

    def struct(self, bitmasks: Sequence[Column]) -> Column:
        """Return the inputs as a struct with one field per numeric feature and `bitmasks` replacing the indicators."""
        groups = [
            bitmasks if kind == "indicator" else map(self._number, features)
            for kind, features in self._runs()
        ]
        return F.struct(
            *[field.alias(f"_{i}") for i, field in enumerate(chain(*groups))]
        )

    def assemble(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Add the model inputs as an MLlib vector column. Sparse vectors are built from `indicator_codes`."""
        if not self.is_sparse:
            return df.withColumn(name, array_to_vector(self.array()))
        codes = (F.get(INDICATOR_CODES, i) for i in count())
        parts = [
            (
                Indicators(next(codes), feature.width)
                if feature.kind == "indicator"
                else self._number(feature)
            )
            for feature in self.inputs
        ]
        return with_vector(df, name, parts)

    def _runs(self) -> list[tuple[str, list[Feature]]]:
        """Group consecutive inputs by kind: leading numeric features, indicators, then trailing numeric features."""
        return [
            (kind, list(features))
            for kind, features in groupby(self.inputs, lambda feature: feature.kind)
        ]

    def _numbers(self, features: list[Feature]) -> Column:
        return F.array(*map(self._number, features))

    def _number(self, feature: Feature) -> Column:
        return F.coalesce(
            _finite_or_null(feature.name), F.lit(self.means[feature.name])
        )


def _finite_or_null(name: str) -> Column:
    value = named(name).try_cast("double")
    return F.when(is_finite(value), value)
