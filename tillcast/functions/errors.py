"""Root mean square percentage error (RMSPE) expressions, usable in any grouped aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_relative_error(predicted: Column, actual: Column) -> Column:
    """Return the per-row squared relative error, or null if `actual` is zero."""
    return F.pow(F.try_divide(predicted, actual) - 1, 2)


def rmspe_ratio(predicted: Column, actual: Column) -> Column:
    """Compute a group's RMSPE as a fraction."""
    return F.sqrt(F.avg(squared_relative_error(predicted, actual)))


def rmspe(predicted: Column, actual: Column) -> Column:
    """Compute a group's RMSPE as a percentage."""
    return 100 * rmspe_ratio(predicted, actual)


def constant_forecast_mspe(
    forecast: Column, inverse_mean: Column, inverse_variance: Column
) -> Column:
    """Compute the mean squared relative error of a constant forecast from the mean and variance of 1 / actual."""
    bias = forecast * inverse_mean - 1
    return bias * bias + forecast * forecast * inverse_variance


def mean_baseline_rmspe(actual: Column) -> Column:
    """Compute the RMSPE, as a percentage, of a baseline that predicts the group mean. Needs only a single pass."""
    return 100 * F.sqrt(
        constant_forecast_mspe(F.avg(actual), F.avg(1 / actual), F.var_pop(1 / actual))
    )


def rmspe_from_sum(squared_error_sum: Column, n_rows: Column) -> Column:
    """Compute the RMSPE as a percentage from a sum and a count, which, unlike RMSPE, are additive across groups."""
    return 100 * F.sqrt(F.try_divide(squared_error_sum, n_rows))
