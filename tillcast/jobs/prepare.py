"""Publish the cleaned history, the enriched stores and the wide feature table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.ingest import get_latest_store_lines, load_with_inferred_layout
from tillcast.layouts import DAYS_LAYOUT, ENRICHED_STORES_LAYOUT, STORES_LAYOUT
from tillcast.operators.calendar import CALENDAR_FEATURES
from tillcast.operators.cleaning import clean_days
from tillcast.operators.fills import (
    DAY_FILL_RULES,
    FillRules,
    apply_fills,
    count_missing,
    fit_fills,
)
from tillcast.plans.features import METADATA_COLUMNS, FeaturePlan
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.csv_tables import read_csv, write_csv
from tillcast.sources.deliveries import Delivery
from tillcast.sources.tables import write_table
from tillcast.sources.versions import Versions


def publish_clean_history(
    history: DataFrame, output_dir: str, rules: FillRules = DAY_FILL_RULES
) -> DataFrame:
    """Write the days with sales, with missing values imputed and counted in `n_filled`, and save the fill values."""
    cleaned = clean_days(history)
    fill_values = fit_fills(cleaned, rules)
    imputed = apply_fills(
        cleaned.withColumn("n_filled", count_missing(cleaned, list(fill_values))),
        fill_values,
    )
    table = write_table(imputed, f"{output_dir}/clean_history", replace=True)
    files.write_json(
        history.sparkSession, f"{output_dir}/fill_values.json", fill_values
    )
    return table


def publish_enriched_stores(enriched_stores: DataFrame, output_dir: str) -> str:
    """Overwrite the enriched store CSV (imputed attributes and typical footfall) and return its path."""
    path = f"{output_dir}/enriched_stores"
    write_csv(enriched_stores, path)
    return path


def read_enriched_stores(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, ENRICHED_STORES_LAYOUT)


def load_inputs_with_inferred_layout(
    spark: SparkSession,
    sales_files: Delivery,
    store_files: Delivery,
    output_dir: str,
    plan: FeaturePlan = FeaturePlan(),
) -> tuple[DataFrame, DataFrame]:
    """Load the sales history and the store table, inferring their schemas from the files.

    Each run saves its parsed and quarantined lines in a new version of `<output_dir>/inputs`.
    """
    reserved_names = (
        *DAYS_LAYOUT.names,
        *ENRICHED_STORES_LAYOUT.names,
        *CALENDAR_FEATURES,
        *plan.encoding.outputs,
        *METADATA_COLUMNS,
    )
    with Versions(spark, f"{output_dir}/inputs").publish() as version_dir:
        history, stores = run_concurrently(
            spark,
            lambda: load_with_inferred_layout(
                spark, sales_files, DAYS_LAYOUT, f"{version_dir}/days", reserved_names
            ),
            lambda: load_with_inferred_layout(
                spark,
                store_files,
                STORES_LAYOUT,
                f"{version_dir}/stores",
                reserved_names,
            ),
        )
    return history, get_latest_store_lines(stores)


def export_wide_features(
    history: DataFrame,
    stores: DataFrame,
    output_dir: str,
    plan: FeaturePlan = FeaturePlan(),
) -> DataFrame:
    """Write the training table with one named column per one-hot indicator, for tools that cannot read arrays."""
    features = plan.fit(history, stores, f"{output_dir}/fitted_features")
    return write_table(
        features.widen(features.transform(history)),
        f"{output_dir}/wide_features",
        replace=True,
    )
