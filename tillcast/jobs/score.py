"""Scoring jobs. They read only a model folder and the rows to score, never the sales history."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.sales import has_positive_sales
from tillcast.jobs.prepare import publish_enriched_stores
from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.models.explanations import explain
from tillcast.models.export import tree_nodes
from tillcast.models.forecaster import Forecaster, load_forecaster, store_updates
from tillcast.operators.columns import align_columns, existing_columns, require_columns
from tillcast.operators.joins import join_lookup
from tillcast.sources import files
from tillcast.sources.csv_tables import write_csv
from tillcast.sources.tables import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringOptions:
    """Overrides for the saved feature state.

    `refit` recomputes the fill values and store shares from the rows being scored. `enriched_stores` replaces
    the saved store table.
    """

    refit: bool = False
    enriched_stores: DataFrame | None = None

    def load(self, model_dir: str, df: DataFrame) -> Forecaster:
        forecaster = load_forecaster(df.sparkSession, model_dir)
        features = forecaster.features
        if self.enriched_stores is not None:
            features = features.with_stores(self.enriched_stores)
        return replace(
            forecaster, features=features.refit(df) if self.refit else features
        )


def evaluate(
    holdout: DataFrame, model_dir: str, options: ScoringOptions = ScoringOptions()
) -> DataFrame:
    """Return one row with holdout counts by outcome, errors in percent, and the ratio of predicted to actual sales."""
    require_columns(holdout, [LABEL_COLUMN])
    forecaster = options.load(model_dir, holdout)
    total_ratio = F.try_divide(F.sum("predicted_sales"), F.sum(LABEL_COLUMN)).alias(
        "total_ratio"
    )
    metrics = forecaster.predict(holdout).agg(*forecaster.errors(), total_ratio)
    n_holdout, n_with_sales = holdout.agg(
        F.count("*"), F.count_if(has_positive_sales())
    ).first()
    return metrics.select(
        F.lit(n_holdout).cast("bigint").alias("n_holdout"),
        F.lit(n_holdout - n_with_sales).cast("bigint").alias("n_not_selling"),
        (n_with_sales - F.col("n_scored")).alias("n_no_store"),
        *metrics.columns,
    )


def write_predictions(
    df: DataFrame,
    model_dir: str,
    output_dir: str,
    options: ScoringOptions = ScoringOptions(),
) -> DataFrame:
    """Overwrite `<output_dir>/predictions` with a prediction for every row that the forecaster can score."""
    return write_table(
        options.load(model_dir, df).predict(df),
        f"{output_dir}/predictions",
        replace=True,
    )


def write_explanations(
    df: DataFrame,
    model_dir: str,
    output_dir: str,
    options: ScoringOptions = ScoringOptions(),
) -> DataFrame:
    """Replace `<output>/explanations` by each prediction's parts; `<output>/explained_inputs.json` names them."""
    forecaster = options.load(model_dir, df)
    explanations = write_table(
        explain(forecaster, df), f"{output_dir}/explanations", replace=True
    )
    feature_names = [feature.name for feature in forecaster.matrix.inputs]
    files.write_json(
        df.sparkSession, f"{output_dir}/explained_inputs.json", feature_names
    )
    return explanations


def export_trees(spark: SparkSession, model_dir: str, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/tree_nodes` with the serving forecaster's splits and leaves."""
    return write_table(
        tree_nodes(spark, load_forecaster(spark, model_dir)),
        f"{output_dir}/tree_nodes",
        replace=True,
    )


def update_stores(model_dir: str, stores: DataFrame, footfall: DataFrame) -> None:
    """Update the serving forecaster's store table with the current stores and their refreshed `customer_per_day`.

    Stores missing from `footfall` have no sales and are dropped. Missing values are imputed as in training; trees and
    encodings are unchanged. The new table is published atomically and then overwrites the enriched store CSV.
    """
    spark = stores.sparkSession
    require_columns(footfall, ["store_id", "customer_per_day"])
    current_stores = stores.drop("customer_per_day").join(
        footfall.select("store_id", "customer_per_day"), "store_id"
    )
    enriched = (
        load_forecaster(spark, model_dir, as_trained=True)
        .features.with_stores(current_stores)
        .enriched_stores
    )
    with store_updates(spark, model_dir).publish() as version_dir:
        write_csv(enriched, version_dir)
    publish_enriched_stores(enriched, model_dir)


def write_updated_predictions(
    df: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite `<output_dir>/predictions` with the features and `predicted_sales` based on the updated store table.

    `predicted_before` is the prediction based on the training-time store table, and is null for new stores.
    """
    original, updated = (
        load_forecaster(df.sparkSession, model_dir, as_trained)
        for as_trained in (True, False)
    )
    original_predictions = original.predict(
        df.withColumn("as_given", F.struct("*")), keep=["as_given"]
    )
    new_store_rows = join_lookup(
        df, original.features.stores.select("store_id"), ["store_id"], "left_anti"
    )
    baseline = original_predictions.select(
        "as_given.*", F.col("predicted_sales").alias("predicted_before")
    )
    scored = updated.score(
        updated.inputs_of(
            baseline.unionByName(new_store_rows, allowMissingColumns=True),
            ["predicted_before"],
        )
    )
    output_cols = existing_columns(
        [
            *STORE_DAY_KEY,
            *updated.features.columns,
            "predicted_before",
            "predicted_sales",
        ],
        scored.columns,
    )
    return write_table(
        align_columns(scored, output_cols), f"{output_dir}/predictions", replace=True
    )


def write_forecasts(
    planned_days: DataFrame,
    model_dir: str,
    output_dir: str,
    options: ScoringOptions = ScoringOptions(),
) -> DataFrame:
    """Overwrite `<output_dir>/forecasts` with a forecast for every planned day of each store seen in training.

    Each forecast includes the original promotion flag, without imputation. `<output_dir>/forecast_report.json` records
    how many planned rows had no matching store in the model.
    """
    passthrough_cols = existing_columns([*STORE_DAY_KEY, "promo"], planned_days.columns)
    forecaster = options.load(model_dir, planned_days)
    predictions = forecaster.predict(
        planned_days.withColumn("as_planned", F.struct(*passthrough_cols)),
        keep=["as_planned"],
    )
    forecasts = write_table(
        predictions.select("as_planned.*", "predicted_sales"),
        f"{output_dir}/forecasts",
        replace=True,
    )

    n_planned = planned_days.count()
    n_forecast = forecasts.count()
    report = {
        "n_planned": n_planned,
        "n_forecast": n_forecast,
        "n_no_trained_store": n_planned - n_forecast,
    }
    files.write_json(
        planned_days.sparkSession, f"{output_dir}/forecast_report.json", report
    )
    logger.info(
        "%(n_no_trained_store)d of %(n_planned)d planned rows have no trained store",
        report,
    )
    return forecasts
