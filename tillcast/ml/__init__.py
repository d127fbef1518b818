"""Feature stages, a regressor and an evaluator for `pyspark.ml` that can be composed, tuned and saved with MLlib.

Each stage wraps the same operator that the jobs use. The jobs fuse the steps into one pass over the history; a pipeline
needs one pass per estimator, but its stages can be reordered and combined with any other stage.
"""

from tillcast.ml.features import (
    CalendarFeatures,
    CategoryEncoder,
    ColumnAligner,
    DayCleaner,
    FeatureAssembler,
    GapFiller,
    StoreEnricher,
    feature_pipeline,
)
from tillcast.ml.regression import SalesBooster
from tillcast.models.evaluation import RmspeEvaluator

__all__ = [
    "CalendarFeatures",
    "CategoryEncoder",
    "ColumnAligner",
    "DayCleaner",
    "FeatureAssembler",
    "GapFiller",
    "RmspeEvaluator",
    "SalesBooster",
    "StoreEnricher",
    "feature_pipeline",
]
