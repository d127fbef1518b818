"""Tests for the custom stages with MLlib's pipeline, persistence and tuning APIs."""

from math import inf, sqrt

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import (
    ParamGridBuilder,
    TrainValidationSplit,
    TrainValidationSplitModel,
)
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    run_sql,
    store,
    table,
)
from tillcast.exceptions import InputError, MissingColumnError
from tillcast.functions.errors import rmspe
from tillcast.ml import (
    CategoryEncoder,
    FeatureAssembler,
    GapFiller,
    RmspeEvaluator,
    SalesBooster,
    feature_pipeline,
)
from tillcast.plans import encoding, matrix
from tillcast.plans.encoding import EncodingPlan
from tillcast.plans.features import FeaturePlan
from tillcast.queries import reference_sql
from tillcast.queries.encoders import FULL_PLAN
from tillcast.sources.scratch import Workspace
from tillcast.sources.tables import read_tables, create_small_df

TABLES = ("history_days", "stores", "holdout_days")


def fit_and_reload(spark, pipeline: Pipeline, df, path: str) -> PipelineModel:
    """Fit and save the pipeline, then reload it from `path` after the fit's temporary workspace is deleted."""
    with Workspace(spark):
        pipeline.fit(df).save(path)
    return PipelineModel.load(path)


class TestPipeline:
    @pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
    def test_reloaded_model_produces_scoring_features(
        self, spark, request, tables, output
    ):
        input_dir = request.getfixturevalue(tables)
        history, stores, holdout = read_tables(spark, input_dir, *TABLES)
        model = fit_and_reload(spark, feature_pipeline(stores), history, output)
        df = model.transform(
            holdout.withColumns({"store_type": F.lit("stray"), "store_freq": F.lit(9)})
        )
        assert_same_rows(df, run_sql(reference_sql("scoring_features"), input_dir))
        assert not any(
            keyword in get_physical_plan(df)
            for keyword in ("hashpartitioning", "Python")
        )
        assert (
            "sales_amount" not in model.transform(holdout.drop("sales_amount")).columns
        )
        for col_name in ("customers", "state_holiday"):
            with pytest.raises(MissingColumnError, match=col_name):
                model.transform(holdout.drop(col_name))

    def test_large_vocabulary_is_saved_as_tables_and_assembled(
        self, spark, odd_dir, output, monkeypatch
    ):
        for module in (encoding, matrix):
            monkeypatch.setattr(module, "MAX_INLINE_INDICATORS", 2)
        history, stores, holdout = read_tables(spark, odd_dir, *TABLES)
        pipeline = Pipeline(stages=[feature_pipeline(stores), FeatureAssembler()])
        df = fit_and_reload(spark, pipeline, history, output).transform(holdout)
        expected = run_sql(reference_sql("assemble_features"), odd_dir).select(
            ["store_id", "features"]
        )
        assert_same_rows(
            df.select("store_id", vector_to_array(df.features).alias("features")),
            expected,
        )

    def test_unfitted_pipeline_is_saved_with_plan_and_stores(
        self, spark, odd_dir, tmp_path
    ):
        history, stores, holdout = read_tables(spark, odd_dir, *TABLES)
        plan = FeaturePlan(
            encoding=EncodingPlan(**FULL_PLAN, target_midpoint=3)
        ).without("customers")
        feature_pipeline(stores, plan).save(f"{tmp_path}/pipeline")
        df = Pipeline.load(f"{tmp_path}/pipeline").fit(history).transform(holdout)
        assert_same_rows(
            df, plan.fit(history, stores, f"{tmp_path}/plan").transform(holdout)
        )

    def test_stages_accept_arbitrary_schemas(self, spark):
        df = create_small_df(
            spark,
            [("x", 1), ("x", 4), ("y", None), (None, None)],
            "colour string, size int",
        )
        stages = [
            GapFiller(meanCols=["size", "absent"], modeCols=["colour"]),
            CategoryEncoder(labelCols=["colour"]),
        ]
        encoded_df = Pipeline(stages=stages).fit(df).transform(df)
        assert sorted(encoded_df.collect()) == [
            ("x", 1, 0),
            ("x", 2, 0),
            ("x", 4, 0),
            ("y", 2, 1),
        ]

    def test_save_does_not_overwrite_existing_stage(self, spark, output):
        first, second = (GapFiller(meanCols=["id"]).fit(spark.range(n)) for n in (3, 9))
        first.save(output)
        with pytest.raises(FileExistsError):
            second.save(output)
        assert type(first).load(output).fills == {"id": "1"}


class TestEvaluator:
    @pytest.fixture
    def rows(self, spark):
        data = [(100, 110), (200, 160), (0, 5), (-3, 5), (None, 5), (float("nan"), 5)]
        return create_small_df(
            spark, data, "sales_amount double, predicted_sales double"
        )

    def test_evaluates_only_positive_sales_on_any_scale(self, rows):
        expected = sqrt((0.1**2 + 0.2**2) / 2)
        assert RmspeEvaluator().evaluate(rows) == pytest.approx(100 * expected)
        log_df = rows.select(
            F.log1p("sales_amount").alias("y"), F.log2("predicted_sales").alias("p")
        )
        scales = {"labelScale": "log1p", "predictionScale": "log2"}
        evaluator = RmspeEvaluator(
            labelCol="y", predictionCol="p", metricName="ratio", **scales
        )
        assert evaluator.evaluate(log_df) == pytest.approx(expected)

    @pytest.mark.parametrize("failure", [None, float("nan")])
    def test_missing_predictions_give_infinite_error(self, rows, failure):
        prediction_col = F.when(F.col("sales_amount") == 200, failure).otherwise(100.0)
        assert (
            RmspeEvaluator().evaluate(
                rows.withColumn("predicted_sales", prediction_col)
            )
            == inf
        )
        assert RmspeEvaluator().evaluate(rows.limit(0)) == inf

    def test_rejects_unknown_metric(self, rows):
        with pytest.raises(InputError, match="permille"):
            RmspeEvaluator(metricName="permille").evaluate(rows)

    def test_tuning_selects_model_with_lowest_rmspe(self, spark, output):
        # A few outliers skew the mean of raw sales far from a typical day but barely affect the mean of log sales.
        days = [
            day(1, "2021-01-04", 100 * (1 + n % 2) * (1 if n % 7 else 30), promo=n % 2)
            for n in range(300)
        ]
        history = table(spark, "history_days", days)
        pipeline = Pipeline(
            stages=[
                feature_pipeline(table(spark, "stores", [store(1)])),
                FeatureAssembler(),
            ]
        )
        df = pipeline.fit(history).transform(history).checkpoint()
        booster = SalesBooster(rounds=2, depth=1)
        grid = (
            ParamGridBuilder()
            .addGrid(booster.targetScale, ["identity", "log2"])
            .build()
        )
        tuner = TrainValidationSplit(
            estimator=booster,
            estimatorParamMaps=grid,
            evaluator=RmspeEvaluator(),
            seed=42,
        )
        tuner.setTrainRatio(0.7).fit(df).save(output)

        tuned_model = TrainValidationSplitModel.load(output)
        assert tuned_model.bestModel.getOrDefault("targetScale") == "log2"
        split_df = df.withColumn("draw", F.rand(42))
        valid_df = booster.fit(split_df.filter("draw < 0.7"), grid[1]).transform(
            split_df.filter("draw >= 0.7")
        )
        expected_rmspe = valid_df.agg(
            rmspe(F.col("predicted_sales"), F.col("sales_amount"))
        ).first()[0]
        assert (
            tuned_model.validationMetrics[0]
            > tuned_model.validationMetrics[1]
            == pytest.approx(expected_rmspe)
        )
