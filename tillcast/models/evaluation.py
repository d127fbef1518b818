"""MLlib evaluator for root mean square percentage error (RMSPE)."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.functions.errors import rmspe, rmspe_ratio
from tillcast.functions.scales import TARGET_SCALES
from tillcast.functions.values import is_finite, named
from tillcast.layouts import LABEL_COLUMN

METRICS = {"percent": rmspe, "ratio": rmspe_ratio}


class RmspeEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluates RMSPE on the original sales scale, for use with `TrainValidationSplit` and `CrossValidator`.

    Rows without finite, positive sales are skipped because their error is undefined. The result is infinite if no rows
    remain or any remaining prediction is null or non-finite, so a model cannot score better by failing to predict.
    """

    metricName = Param(
        Params._dummy(), "metricName", "'percent' or 'ratio'", TypeConverters.toString
    )
    labelScale = Param(
        Params._dummy(),
        "labelScale",
        "the scale of the labels",
        TypeConverters.toString,
    )
    predictionScale = Param(
        Params._dummy(),
        "predictionScale",
        "the scale of the predictions",
        TypeConverters.toString,
    )

    def __init__(self, **params: str):
        super().__init__()
        self._setDefault(
            labelCol=LABEL_COLUMN, predictionCol="predicted_sales", metricName="percent"
        )
        self._setDefault(labelScale="identity", predictionScale="identity")
        self._set(**params)

    def aggregate(self) -> Column:
        """Return the metric as an aggregate expression for any grouping. It is null for groups without sales."""
        actual = self._chosen(self.labelScale, TARGET_SCALES).to_sales(
            named(self.getLabelCol())
        )
        predicted = self._chosen(self.predictionScale, TARGET_SCALES).to_sales(
            named(self.getPredictionCol())
        )
        predicted = F.when(is_finite(predicted), predicted).otherwise(float("inf"))
        return self._chosen(self.metricName, METRICS)(
            predicted, F.when(is_finite(actual) & (actual > 0), actual)
        )

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        error = dataset.agg(self.aggregate()).first()[0]
        return float("inf") if error is None else error

    def _chosen(self, param: Param, choices: dict):
        if (name := self.getOrDefault(param)) not in choices:
            raise InputError(
                f"unknown {param.name} {name!r}; choose from {list(choices)}"
            )
        return choices[name]
