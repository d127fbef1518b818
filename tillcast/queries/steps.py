"""Standalone queries for each pipeline step, from raw tables to forecast evaluation.

The jobs combine these steps. Run a step in isolation to inspect its output when debugging a feature or metric.
"""

from dataclasses import asdict, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import errors
from tillcast.functions.calendar import iso_week, iso_year
from tillcast.functions.sales import holiday_code, has_positive_sales
from tillcast.functions.scales import TARGET_SCALES
from tillcast.jobs.train import TrainingRun
from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.ml import CategoryEncoder, DayCleaner, GapFiller
from tillcast.models.boosting import EARLY_STOPPING, LOG_TARGET_BY_TREE, PLAIN_TARGET
from tillcast.models.forecaster import load_forecaster
from tillcast.operators.calendar import CALENDAR_FEATURES, with_calendar_features
from tillcast.operators.cleaning import clean_days, complete_rows, filter_selling_days
from tillcast.operators.columns import align_columns
from tillcast.operators.fills import (
    DAY_FILL_RULES,
    STORE_FILL_RULES,
    FillRules,
    fill_gaps,
)
from tillcast.operators.footfall import footfall_tally, compute_known_store_footfall
from tillcast.operators.joins import join_stores
from tillcast.plans.encoding import EncodingPlan
from tillcast.plans.features import DEFAULT_ENCODING, RAW_INPUTS, FeaturePlan
from tillcast.plans.matrix import FeatureMatrix
from tillcast.queries.encoders import DAY_CATEGORIES, encode_holdout, fit_day_categories
from tillcast.queries.features import enriched_store_csv, fit_on_history
from tillcast.queries.forecasting import save_compact_model, train_and_validate
from tillcast.reports.accuracy import aggregate_errors, add_predicted_sales
from tillcast.sources.scratch import new_scratch_path, stored
from tillcast.sources.tables import read_table, read_tables, create_small_df


def filter_positive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to rows with finite, positive sales, leaving their values unchanged."""
    return filter_selling_days(read_table(spark, data_dir, "history_days"))


def normalize_holiday_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw holiday code in the history with its row count and normalized value."""
    by_raw_code = read_table(spark, data_dir, "history_days").groupBy(
        F.col("state_holiday").alias("spelling")
    )
    return by_raw_code.agg(F.count("*").alias("n_rows")).withColumn(
        "state_holiday", holiday_code(F.col("spelling"))
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop holdout rows with missing values, so that scoring uses only observed data."""
    return complete_rows(read_table(spark, data_dir, "holdout_days"))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop holdout feature rows that still have missing values after imputation."""
    _, features = fit_on_history(spark, data_dir)
    return complete_rows(
        features.transform(read_table(spark, data_dir, "holdout_days"))
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each numeric store column with its truncated mean."""
    stores = read_table(spark, data_dir, "stores").select(
        "store_id", *STORE_FILL_RULES.mean
    )
    return fill_gaps(stores, STORE_FILL_RULES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each categorical store column with its mode."""
    rules = FillRules(mode=("store_type", "assortment", "promo2", "promo_interval"))
    return fill_gaps(
        read_table(spark, data_dir, "stores").select("store_id", *rules.mode), rules
    )


def impute_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feature plan's imputation rules to the full store table."""
    return fill_gaps(read_table(spark, data_dir, "stores"), STORE_FILL_RULES)


def impute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feature plan's imputation rules to history rows with positive sales."""
    return fill_gaps(
        clean_days(read_table(spark, data_dir, "history_days")), DAY_FILL_RULES
    )


def impute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the planned days with means and modes fitted on the history, skipping rules for absent columns."""
    history, planned = read_tables(spark, data_dir, "history_days", "planned_days")
    imputer = GapFiller(meanCols=DAY_FILL_RULES.mean, modeCols=DAY_FILL_RULES.mode)
    return Pipeline(stages=[DayCleaner(), imputer]).fit(history).transform(planned)


def join_sales_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and join the positive-sales history and the store table, dropping rows with no matching store."""
    return FeaturePlan().fill_and_join(
        *read_tables(spark, data_dir, "history_days", "stores")
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined history without the raw columns used only to derive features."""
    return join_sales_stores(spark, data_dir).drop(*RAW_INPUTS)


def customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known store's average daily footfall, with the underlying customer total and day count."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    return compute_known_store_footfall(
        stored(footfall_tally(history), "footfall-tally"), stores
    )


def store_customer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each known store's customer counts, after imputation, over days with positive sales."""
    return customers_per_day(spark, data_dir).select("store_id", "customers_total")


def store_open_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known store's positive-sales days that have a non-null open flag."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    return (
        footfall_tally(history)
        .join(stores, "store_id", "left_semi")
        .select("store_id", "n_rows", "open_count")
    )


def attach_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's reported footfall with its store's average daily footfall."""
    daily_footfall = filter_selling_days(
        read_table(spark, data_dir, "history_days")
    ).select(*STORE_DAY_KEY, "customers")
    return join_stores(
        daily_footfall,
        customers_per_day(spark, data_dir).select("store_id", "customer_per_day"),
    )


def enrich_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add average daily footfall to the imputed store table, keeping only stores with sales."""
    footfall = customers_per_day(spark, data_dir).select("store_id", "customer_per_day")
    return impute_stores(spark, data_dir).join(footfall, "store_id")


def write_enriched_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched store CSV and return its distinct raw lines, as a downstream consumer would read them."""
    return (
        spark.read.text(enriched_store_csv(spark, data_dir))
        .toDF("line_text")
        .distinct()
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year and month of each history row."""
    history = read_table(spark, data_dir, "history_days")
    return history.select(
        *STORE_DAY_KEY,
        F.year("sale_date").alias("sale_year"),
        F.month("sale_date").alias("month_no"),
    )


def week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO week and ISO week-numbering year of each history row."""
    sale_date = F.col("sale_date")
    history = read_table(spark, data_dir, "history_days")
    return history.select(
        *STORE_DAY_KEY,
        iso_year(sale_date).alias("iso_year"),
        iso_week(sale_date).alias("week_of_year"),
    )


def competition_open_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months since the store's competitor opened, and the imputed opening date, for each training row."""
    return _select_calendar_feature(spark, data_dir, "competition_open")


def promo_open_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months since the store joined the ongoing promotion, and the imputed start, for each training row."""
    return _select_calendar_feature(spark, data_dir, "promo_open")


def _select_calendar_feature(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    joined_df = join_stores(
        filter_positive_sales(spark, data_dir), impute_stores(spark, data_dir)
    )
    _, input_cols = CALENDAR_FEATURES[name]
    return with_calendar_features(joined_df).select("store_id", *input_cols, name)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each store, weekday and holiday code in the positive-sales history."""
    _, tables = fit_day_categories(spark, data_dir)
    return tables.lookups(*DAY_CATEGORIES).select(
        "column_name", "category", "n_rows", "row_share"
    )


def encode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unimputed holdout with the default plan: four one-hot columns and a frequency-encoded store ID."""
    history, holdout, stores = read_tables(
        spark, data_dir, "history_days", "holdout_days", "stores"
    )
    pipeline_dir = new_scratch_path(spark, "encoding-pipeline")
    Pipeline(stages=[DayCleaner(), CategoryEncoder.of(DEFAULT_ENCODING)]).fit(
        join_stores(history, stores)
    ).save(pipeline_dir)
    encoded_df = PipelineModel.load(pipeline_dir).transform(
        join_stores(holdout, stores)
    )
    return encoded_df.select(*STORE_DAY_KEY, LABEL_COLUMN, *DEFAULT_ENCODING.outputs)


def persist_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply label, frequency and target encoding to the holdout's store ID using a single saved lookup table."""
    store_cols = ("store_id",)
    return encode_holdout(
        spark,
        data_dir,
        EncodingPlan(label=store_cols, frequency=store_cols, target=store_cols),
    )


def persist_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a model's saved features in order, each with its source column and imputation mean."""
    history, features = fit_on_history(spark, data_dir)
    matrix_dir = new_scratch_path(spark, "feature-matrix")
    FeatureMatrix.fit(features.transform(history), features.layout, matrix_dir)
    matrix = FeatureMatrix.load(spark, matrix_dir)
    means = F.map_from_arrays(
        F.lit(list(matrix.means)), F.lit(list(matrix.means.values()))
    )
    return (
        features.describe(matrix.inputs)
        .drop("feature_kind")
        .withColumn("gap_value", means[F.col("column_name")])
    )


def align_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the holdout to the wide training schema, with one column per indicator, in the saved order."""
    _, features = fit_on_history(spark, data_dir)
    feature_df = features.transform(read_table(spark, data_dir, "holdout_days"))
    return features.widen(align_columns(feature_df, features.columns))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the feature vector for each holdout row, imputing remaining missing values with training means."""
    history, features = fit_on_history(spark, data_dir)
    matrix = FeatureMatrix.fit(
        features.transform(history),
        features.layout,
        new_scratch_path(spark, "feature-matrix"),
    )
    assembled_df = matrix.assemble(
        features.transform(read_table(spark, data_dir, "holdout_days"), with_codes=True)
    )
    return assembled_df.select(
        *STORE_DAY_KEY,
        F.col(LABEL_COLUMN).alias("label"),
        vector_to_array(assembled_df.features).alias("features"),
    )


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the label to every target scale for each history row with positive sales."""
    labels = [
        scale.to_label(F.col(LABEL_COLUMN)).alias(f"{name}_label")
        for name, scale in TARGET_SCALES.items()
    ]
    return filter_positive_sales(spark, data_dir).select(*STORE_DAY_KEY, *labels)


def inverse_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and inverse-transformed prediction counts, and the sales range, per model and target scale."""
    predictions = add_predicted_sales(read_table(spark, data_dir, "forecast_log"))
    return predictions.groupBy("model_name", "target_scale").agg(
        F.count("*").alias("n_rows"),
        F.count("predicted_sales").alias("n_restored"),
        F.min("predicted_sales").alias("least_sales"),
        F.max("predicted_sales").alias("greatest_sales"),
    )


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 200 trees of depth 10 on untransformed sales and report validation error and hyperparameters."""
    run = train_and_validate(spark, data_dir, PLAIN_TARGET)
    return _add_training_params(run.summary(), run)


def train_gbt_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 30 trees of depth 10 on log sales and report validation error and hyperparameters.

    Rows and columns are subsampled per tree.
    """
    run = train_and_validate(spark, data_dir, LOG_TARGET_BY_TREE)
    return _add_training_params(run.summary(), run)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve for 30 rounds on log sales with early stopping, starting from the mean prediction."""
    run = train_and_validate(
        spark, data_dir, replace(EARLY_STOPPING, rounds=LOG_TARGET_BY_TREE.rounds)
    )
    return _add_training_params(run.rounds(), run)


def _add_training_params(df: DataFrame, run: TrainingRun) -> DataFrame:
    settings = asdict(run.forecaster.settings)
    return df.withColumns(
        {name: F.lit(value) for name, value in settings.items() if value is not None}
    )


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model, and return each tree's weight, depth and node count."""
    ensemble = load_forecaster(spark, save_compact_model(spark, data_dir)).ensemble
    trees = enumerate(zip(ensemble.trees, ensemble.treeWeights), start=1)
    rows = [
        (round_no, weight, tree.depth, tree.numNodes)
        for round_no, (tree, weight) in trees
    ]
    return create_small_df(
        spark, rows, "round_no int, weight double, depth int, n_nodes int"
    )


def predict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for every training row using a saved model, to help identify outlier days."""
    forecaster = load_forecaster(spark, save_compact_model(spark, data_dir))
    return forecaster.predict(read_table(spark, data_dir, "history_days"))


def rmspe_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSPE of logged forecasts, as a percentage, per model and sale date."""
    group_keys = ["model_name", "sale_date"]
    return aggregate_errors(
        read_table(spark, data_dir, "forecast_log"), group_keys
    ).select(*group_keys, "n_used", "rmspe")


def rmspe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store RMSPE over all logged forecasts, as a fraction, to find stores that are hard to forecast."""
    predictions = add_predicted_sales(
        read_table(spark, data_dir, "forecast_log").filter(
            has_positive_sales("actual_sales")
        )
    )
    rmspe = errors.rmspe_ratio(F.col("predicted_sales"), F.col("actual_sales"))
    return predictions.groupBy("store_id").agg(
        F.count("predicted_sales").alias("n_used"), rmspe.alias("rmspe_ratio")
    )


def rmspe_log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSPE, as a percentage, for each log target scale after converting predictions back to sales."""
    forecast_log = read_table(spark, data_dir, "forecast_log").filter(
        F.col("target_scale").isin("log", "log2", "log1p")
    )
    return aggregate_errors(forecast_log, ["target_scale"]).select(
        "target_scale", "n_used", "rmspe"
    )
