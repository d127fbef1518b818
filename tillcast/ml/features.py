"""Transformers, estimators and models that turn raw daily sales into feature vectors."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession

from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.ml.persistence import SavedStage, param
from tillcast.operators.calendar import with_calendar_features
from tillcast.operators.categories import label_aggregates
from tillcast.operators.cleaning import clean_days
from tillcast.operators.columns import align_columns, existing_columns, require_columns
from tillcast.operators.fills import FillRules, apply_fills, fit_fills, tally
from tillcast.operators.joins import KeyShares, join_stores
from tillcast.plans.encoding import (
    INDICATOR_CODES,
    ONE_HOT,
    EncodingPlan,
    FittedEncoding,
)
from tillcast.plans.features import METADATA_COLUMNS, FeaturePlan, build_feature_layout
from tillcast.plans.matrix import FeatureMatrix
from tillcast.sources import files
from tillcast.sources.scratch import Workspace, stored, new_temp_folder
from tillcast.sources.tables import write_table

_TO_STRING_LIST = TypeConverters.toListString


def feature_pipeline(stores: DataFrame, plan: FeaturePlan = FeaturePlan()) -> Pipeline:
    """Build a pipeline from a feature plan. Once fitted on the history, it returns the same rows as the fitted plan."""
    return Pipeline(
        stages=[
            DayCleaner(),
            GapFiller(meanCols=plan.day_fills.mean, modeCols=plan.day_fills.mode),
            StoreEnricher(
                stores, meanCols=plan.store_fills.mean, modeCols=plan.store_fills.mode
            ),
            CalendarFeatures(),
            CategoryEncoder.of(plan.encoding),
            ColumnAligner(
                droppedCols=[
                    *plan.dropped,
                    *sorted(plan.encoding.replaced),
                    *METADATA_COLUMNS,
                ]
            ),
        ]
    )


class DayCleaner(SavedStage, Transformer):
    """Drops days without sales if the sales column is present, and normalizes the "no holiday" value."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return clean_days(df)


class CalendarFeatures(SavedStage, Transformer):
    """Adds the week, the months since the competitor opened and the months since the current promotion began."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_calendar_features(df)


class _HasFillRules(SavedStage):
    meanCols = param(
        "meanCols", "columns that are filled with their truncated mean", _TO_STRING_LIST
    )
    modeCols = param(
        "modeCols",
        "columns that are filled with their most frequent value",
        _TO_STRING_LIST,
    )
    defaults = {"meanCols": [], "modeCols": []}

    @property
    def rules(self) -> FillRules:
        return FillRules(
            self.getOrDefault(self.meanCols), self.getOrDefault(self.modeCols)
        )


class GapFiller(_HasFillRules, Estimator):
    """Fits all imputation values in one pass. Unlike MLlib's `Imputer`, supports strings and skips missing columns."""

    def _fit(self, df: DataFrame) -> "GapFillerModel":
        return GapFillerModel(fit_fills(df, self.rules))


class GapFillerModel(SavedStage, Model):
    def __init__(self, fill_values: Mapping[str, str] | None = None):
        super().__init__()
        self.fills = fill_values

    def save_state(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/fills.json", self.fills)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.fills = files.read_json(spark, f"{folder}/fills.json")

    def _transform(self, df: DataFrame) -> DataFrame:
        return apply_fills(df, self.fills)


class StoreEnricher(_HasFillRules, Estimator):
    """Imputes nulls in the store table, and derives active stores and typical customer counts from daily sales."""

    def __init__(self, stores: DataFrame | None = None, **params):
        super().__init__(**params)
        self.stores = stores

    def save_state(self, spark: SparkSession, folder: str) -> None:
        write_table(self.stores, f"{folder}/stores")

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.stores = spark.read.parquet(f"{folder}/stores")

    def _fit(self, df: DataFrame) -> "StoreEnricherModel":
        with Workspace(df.sparkSession) as workspace:
            enriched_df, hot_stores = FeaturePlan(FillRules(), self.rules).fit_stores(
                df, self.stores
            )
            return StoreEnricherModel(
                workspace.keep(stored(enriched_df, "enriched-stores")), hot_stores
            )


class StoreEnricherModel(SavedStage, Model):
    """Joins the enriched store table, overwriting input columns with the same name. Unmatched rows are dropped."""

    def __init__(
        self, stores: DataFrame | None = None, hot_stores: KeyShares | None = None
    ):
        super().__init__()
        self.stores, self.hot_stores = stores, hot_stores

    def save_state(self, spark: SparkSession, folder: str) -> None:
        write_table(self.stores, f"{folder}/stores")
        files.write_json(spark, f"{folder}/hot_stores.json", self.hot_stores)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.stores = spark.read.parquet(f"{folder}/stores")
        self.hot_stores = files.read_json(spark, f"{folder}/hot_stores.json")

    def _transform(self, df: DataFrame) -> DataFrame:
        return join_stores(
            df.drop(*set(self.stores.columns) - {"store_id"}),
            self.stores,
            self.hot_stores,
        )


class CategoryEncoder(SavedStage, Estimator):
    """Fits any combination of the four `EncodingPlan` encoders in one pass. Lookups are kept as Spark tables."""

    oneHotCols = param(
        "oneHotCols", "columns whose indicators form the array one_hot", _TO_STRING_LIST
    )
    labelCols = param(
        "labelCols", "columns to encode by the rank of their value", _TO_STRING_LIST
    )
    frequencyCols = param(
        "frequencyCols",
        "columns to encode by their value's share of the rows",
        _TO_STRING_LIST,
    )
    targetCols = param(
        "targetCols",
        "columns to encode by their value's smoothed mean sales",
        _TO_STRING_LIST,
    )
    targetMidpoint = param(
        "targetMidpoint",
        "the rows at which a value's own mean counts half",
        TypeConverters.toFloat,
    )
    targetWidth = param(
        "targetWidth",
        "how gradually a value's own mean takes over",
        TypeConverters.toFloat,
    )
    _PLAN_FIELDS = {
        "oneHotCols": "one_hot",
        "labelCols": "label",
        "frequencyCols": "frequency",
        "targetCols": "target",
        "targetMidpoint": "target_midpoint",
        "targetWidth": "target_width",
    }
    defaults = {
        name: getattr(EncodingPlan(), field) for name, field in _PLAN_FIELDS.items()
    }

    @classmethod
    def of(cls, plan: EncodingPlan) -> "CategoryEncoder":
        return cls(
            **{name: getattr(plan, field) for name, field in cls._PLAN_FIELDS.items()}
        )

    def _fit(self, df: DataFrame) -> "CategoryEncoderModel":
        plan = EncodingPlan(
            **{
                field: self.getOrDefault(name)
                for name, field in self._PLAN_FIELDS.items()
            }
        )
        folder = new_temp_folder(df.sparkSession, "encoding")
        with Workspace(df.sparkSession):
            category_stats = tally(
                df,
                FillRules(),
                existing_columns(plan.columns, df.columns),
                label_aggregates(df),
            )
            return CategoryEncoderModel(
                plan.fit(stored(category_stats, "category-tally"), folder)
            )


class CategoryEncoderModel(SavedStage, Model):
    """Adds the encoded columns. The `one_hot` column's metadata lists its source `columns` and their `widths`."""

    def __init__(self, encoding: FittedEncoding | None = None):
        super().__init__()
        self.encoding = encoding

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.encoding.copy_to(folder)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.encoding = FittedEncoding.load(spark, folder)

    def _transform(self, df: DataFrame) -> DataFrame:
        plan = self.encoding.plan
        widths = self.encoding.widths
        require_columns(df, plan.columns)
        df = df.drop(*plan.outputs)
        encoded_df = self.encoding.transform(df)
        if widths:
            encoded_df = encoded_df.withMetadata(
                ONE_HOT, {"columns": list(widths), "widths": list(widths.values())}
            )
        return align_columns(
            encoded_df,
            existing_columns(
                [*df.columns, *plan.outputs, INDICATOR_CODES], encoded_df.columns
            ),
        )


class ColumnAligner(SavedStage, Estimator):
    """Records the training table's column order: store, date, then all remaining columns not in `droppedCols`."""

    droppedCols = param("droppedCols", "columns that are no features", _TO_STRING_LIST)
    defaults = {"droppedCols": []}

    def _fit(self, df: DataFrame) -> "ColumnAlignerModel":
        features = df.drop(*self.getOrDefault(self.droppedCols))
        return ColumnAlignerModel(
            existing_columns([*STORE_DAY_KEY, *features.columns], df.columns)
        )


class ColumnAlignerModel(SavedStage, Model):
    """Selects exactly the training table's columns. Only the label column is optional."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self.columns = columns

    def save_state(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/columns.json", self.columns)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.columns = files.read_json(spark, f"{folder}/columns.json")

    def _transform(self, df: DataFrame) -> DataFrame:
        return align_columns(
            df,
            [
                name
                for name in self.columns
                if name != LABEL_COLUMN or name in df.columns
            ],
        )


class FeatureAssembler(SavedStage, Estimator):
    """Fits the layout of the `features` vector and the means used to impute any remaining missing values."""

    excludedCols = param(
        "excludedCols",
        "number columns that are no inputs, beside the label",
        _TO_STRING_LIST,
    )
    defaults = {"excludedCols": list(STORE_DAY_KEY)}

    def _fit(self, df: DataFrame) -> "FeatureAssemblerModel":
        one_hot_metadata = (
            df.schema[ONE_HOT].metadata
            if ONE_HOT in df.columns
            else {"columns": [], "widths": []}
        )
        input_columns = df.drop(*self.getOrDefault(self.excludedCols)).columns
        layout = build_feature_layout(
            input_columns,
            dict(zip(one_hot_metadata["columns"], one_hot_metadata["widths"])),
        )
        return FeatureAssemblerModel(FeatureMatrix.of(df, layout))


class FeatureAssemblerModel(SavedStage, Model):
    def __init__(self, matrix: FeatureMatrix | None = None):
        super().__init__()
        self.matrix = matrix

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.matrix.save(spark, folder)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.matrix = FeatureMatrix.load(spark, folder)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.matrix.assemble(df)
