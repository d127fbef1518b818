"""Target transformations for training on sales, each paired with its exact inverse."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.values import is_finite


class TargetScale(NamedTuple):
    to_label: Callable[[Column], Column]
    to_sales: Callable[[Column], Column]
    array_to_sales: Callable[[np.ndarray], np.ndarray]


TARGET_SCALES = {
    "identity": TargetScale(
        lambda sales: sales, lambda prediction: prediction, np.asarray
    ),
    "log": TargetScale(F.ln, F.exp, np.exp),
    "log2": TargetScale(F.log2, lambda prediction: F.pow(2.0, prediction), np.exp2),
    "log1p": TargetScale(F.log1p, F.expm1, np.expm1),
}


def inverse_transform_sales(prediction: Column, scale_name: Column) -> Column:
    """Convert a raw prediction to sales using each row's scale; null for an unknown scale or a non-finite result."""
    sales = F.coalesce(
        *[
            F.when(scale_name == name, scale.to_sales(prediction))
            for name, scale in TARGET_SCALES.items()
        ]
    )
    return F.when(is_finite(sales), sales)
