"""Experiments that train several temporary forecasters and compare their RMSPE, reported as a percentage."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillcast.models.boosting import COMPACT, BoostingSettings
from tillcast.models.forecaster import TrainingSet, max_concurrent_trainings
from tillcast.operators.cleaning import filter_selling_days
from tillcast.plans.encoding import LOOKUP_SUFFIXES
from tillcast.plans.features import FORECAST_PLAN, FeaturePlan
from tillcast.session import map_concurrently
from tillcast.sources.scratch import Workspace, new_temp_folder
from tillcast.sources.tables import create_small_df

_ERRORS_SCHEMA = "constant_rmspe double, rmspe double"


def _evaluate_plan(
    history: DataFrame,
    stores: DataFrame,
    test_days: DataFrame,
    plan: FeaturePlan,
    settings: BoostingSettings,
) -> tuple[int, Row]:
    """Train without a validation split, and return the training row count and the error metrics on `test_days`."""
    with Workspace(history.sparkSession):
        temp_dir = new_temp_folder(history.sparkSession, "experiment")
        forecaster = TrainingSet.build(
            history, stores, temp_dir, plan, valid_share=0
        ).fit(settings)
        return (
            forecaster.features.n_rows,
            forecaster.predict(test_days).agg(*forecaster.errors()).first(),
        )


def compare_plans(
    history: DataFrame,
    stores: DataFrame,
    holdout: DataFrame,
    plans: dict[str, FeaturePlan],
    settings: BoostingSettings = COMPACT,
) -> DataFrame:
    """Return one row of holdout metrics per plan. `is_best` flags a single plan with the lowest RMSPE."""
    spark = history.sparkSession
    evaluate_on_holdout = partial(
        _evaluate_plan, history, stores, holdout, settings=settings
    )
    results = map_concurrently(
        spark, evaluate_on_holdout, plans.values(), max_concurrent_trainings(history)
    )
    metrics = {name: row for name, (_, row) in zip(plans, results)}
    best_name = min(
        metrics,
        key=lambda name: (
            metrics[name].rmspe if metrics[name].n_scored else float("inf")
        ),
    )
    rows = [(name, *row, name == best_name) for name, row in metrics.items()]
    return create_small_df(
        spark, rows, f"plan string, n_scored bigint, {_ERRORS_SCHEMA}, is_best boolean"
    )


def store_encoding_plans(
    base_plan: FeaturePlan = FeaturePlan(),
) -> dict[str, FeaturePlan]:
    """Return variants of the base plan that apply label, frequency and target encoding to `store_id`."""
    base_encoding = base_plan.encoding.limited_to(
        [name for name in base_plan.encoding.columns if name != "store_id"]
    )
    return {
        encoder: replace(
            base_plan,
            encoding=replace(
                base_encoding,
                **{encoder: (*getattr(base_encoding, encoder), "store_id")},
            ),
        )
        for encoder in LOOKUP_SUFFIXES
    }


def backtest(
    history: DataFrame,
    stores: DataFrame,
    cutoff_dates: Sequence[date],
    settings: BoostingSettings = COMPACT,
    plan: FeaturePlan = FORECAST_PLAN,
) -> DataFrame:
    """For each cutoff date, fit the features and model on earlier data and evaluate on the following month."""
    spark = history.sparkSession
    sale_date = F.col("sale_date")
    first_sales = (
        filter_selling_days(history)
        .groupBy("store_id")
        .agg(F.min(sale_date).alias("sale_date"))
    )
    matched_first_sales = first_sales.join(stores, "store_id", "left_semi")
    has_training_data = dict(
        zip(
            cutoff_dates,
            matched_first_sales.agg(
                *[F.min(sale_date) < cutoff for cutoff in cutoff_dates]
            ).first(),
        )
    )

    def evaluate_cutoff(cutoff: date) -> tuple:
        if not has_training_data[cutoff]:
            return cutoff, 0, 0, None, None
        test_days = history.filter(
            (sale_date >= cutoff) & (sale_date < F.add_months(F.lit(cutoff), 1))
        )
        n_train, metrics = _evaluate_plan(
            history.filter(sale_date < cutoff), stores, test_days, plan, settings
        )
        return cutoff, n_train, *metrics

    results = map_concurrently(
        spark, evaluate_cutoff, cutoff_dates, max_concurrent_trainings(history)
    )
    return create_small_df(
        spark,
        results,
        f"cut_date date, n_train bigint, n_test bigint, {_ERRORS_SCHEMA}",
    )
