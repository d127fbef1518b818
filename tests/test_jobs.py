"""Tests for the artifacts written by the training and scoring jobs."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_same_rows,
    column,
    day,
    message,
    run_sql,
    store,
    table,
)
from tillcast.exceptions import InputError, MissingColumnError
from tillcast.functions.values import is_finite
from tillcast.jobs import experiments, score
from tillcast.jobs.prepare import read_enriched_stores
from tillcast.jobs.train import retrain, train, tune
from tillcast.layouts import STORES_LAYOUT
from tillcast.models.boosting import BoostingSettings
from tillcast.models.forecaster import load_forecaster
from tillcast.models.importance import rank_features
from tillcast.plans.features import FORECAST_PLAN
from tillcast.queries import reference_sql
from tillcast.queries.forecasting import BACKTEST_CUTS
from tillcast.sources import files
from tillcast.sources.tables import read_table, read_tables, create_small_df, table_path
from tillcast.streaming.reports import ReportScoringStream
from tillcast.streaming.runner import read_parquet_stream

TINY_SETTINGS = BoostingSettings(rounds=2, depth=3, rate=0.5, target_scale="log1p")


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return (
        model_dir,
        train(
            *read_tables(spark, odd_dir, "history_days", "stores"),
            model_dir,
            TINY_SETTINGS,
        ).forecaster,
    )


@pytest.fixture(scope="module")
def holdout(spark, odd_dir):
    return read_table(spark, odd_dir, "holdout_days")


@pytest.fixture(scope="module")
def one_store(spark):
    """Return (history, stores) where store 1 sells 100, plus 60 on promo days and 20 on school holidays."""
    flags = [(promo, holiday) for promo in (0, 1) for holiday in (0, 1)] * 10
    days = [
        day(1, "2021-01-04", 100 + 60 * p + 20 * h, promo=p, school_holiday=h)
        for p, h in flags
    ]
    return table(spark, "history_days", days), table(
        spark, "stores", [store(1), store(2)]
    )


class TestScoring:
    def test_reloaded_model_scores_all_edge_case_rows_identically(
        self, trained, holdout, odd_dir, output
    ):
        model_dir, forecaster = trained
        score.write_predictions(holdout.union(holdout), model_dir, output)
        predictions_df = score.write_predictions(holdout, model_dir, output)
        assert_same_rows(predictions_df, forecaster.predict(holdout))
        n_scorable = run_sql(reference_sql("scoring_features"), odd_dir).num_rows
        assert (
            predictions_df.filter(is_finite(F.col("predicted_sales"))).count()
            == n_scorable
        )

    def test_target_does_not_leak_into_predictions(self, trained, holdout):
        doubled_df = holdout.withColumn("sales_amount", 2 * F.col("sales_amount"))
        assert_same_rows(
            *[
                trained[1].predict(df).drop("sales_amount")
                for df in (holdout, doubled_df)
            ]
        )

    def test_streaming_predictions_match_batch(self, spark, trained, odd_dir, output):
        stream_df = read_parquet_stream(
            spark, table_path(odd_dir, "day_reports"), files_per_batch=1
        )
        batch_df = trained[1].predict(
            read_table(spark, odd_dir, "day_reports").distinct(), keep=["report_id"]
        )
        job = ReportScoringStream(spark, output)
        job.run(stream_df, load_forecaster(spark, trained[0]).predict)
        assert_same_rows(job.read(), batch_df)

    def test_missing_column_raises_with_column_name(self, trained, holdout):
        with pytest.raises(MissingColumnError, match="customers"):
            score.evaluate(holdout.drop("customers"), trained[0])

    def test_metrics_are_null_when_no_rows_are_scored(self, spark, trained):
        holdout = table(spark, "holdout_days", [day(777, None), day(1, None, 0)])
        assert score.evaluate(holdout, trained[0]).collect() == [
            (2, 1, 1, 0, None, None, None)
        ]

    def test_scoring_can_read_published_store_csv(self, spark, trained, holdout):
        stores = read_enriched_stores(spark, f"{trained[0]}/enriched_stores").filter(
            "store_id != 1"
        )
        predictions_df = (
            score.ScoringOptions(enriched_stores=stores)
            .load(trained[0], holdout)
            .predict(holdout)
        )
        assert_same_rows(
            predictions_df, trained[1].predict(holdout.filter("store_id != 1"))
        )

    def test_forecast_report_counts_rows_without_trained_store(
        self, spark, one_store, output
    ):
        train(*one_store, output, TINY_SETTINGS, FORECAST_PLAN, valid_share=0)
        days_df = table(
            spark,
            "holdout_days",
            [day(1, None, promo=None), day(2, None), day(None, None)],
        )
        forecasts_df = score.write_forecasts(
            days_df.drop("sales_amount", "customers"), output, output
        )
        assert forecasts_df.collect() == [(1, None, None, pytest.approx(100))]
        assert (
            files.read_json(spark, f"{output}/forecast_report.json")[
                "n_no_trained_store"
            ]
            == 2
        )

    def test_tolerates_missing_text_and_unparseable_numeric_pass_through_columns(
        self, one_store, output
    ):
        history, stores = one_store
        extended_df = history.withColumns({"Remark": F.lit("dry"), "Rain": F.lit(2.5)})
        forecaster = train(
            extended_df, stores, output, TINY_SETTINGS, valid_share=0
        ).forecaster
        assert_same_rows(
            forecaster.predict(history.withColumn("Rain", F.lit("n/a"))),
            forecaster.predict(extended_df),
        )
        with pytest.raises(MissingColumnError, match="Rain"):
            forecaster.predict(history)

    def test_contributions_attribute_value_change_to_split_feature(
        self, spark, one_store, output
    ):
        train(
            *one_store,
            output,
            BoostingSettings(rounds=2, depth=1, rate=0.5),
            valid_share=0,
        )
        peak_row = (
            score.write_explanations(one_store[0], output, output)
            .filter("sales_amount = 180")
            .first()
        )
        contributions = dict(
            zip(
                files.read_json(spark, f"{output}/explained_inputs.json"),
                peak_row.contributions,
                strict=True,
            )
        )
        assert (peak_row.base_sales, peak_row.predicted_sales) == pytest.approx(
            (140, 175)
        )
        assert {
            name: value for name, value in contributions.items() if value
        } == pytest.approx({"promo": 30, "school_holiday": 5})


def test_store_updates_are_atomic(spark, output, monkeypatch):
    def predict_by_store() -> dict:
        return dict(
            load_forecaster(spark, output)
            .predict(days_df)["store_id", "predicted_sales"]
            .collect()
        )

    days_df = table(
        spark, "history_days", [day(n, "2021-01-04", 100 * n) for n in (1, 2, 3)]
    )
    near = {"competition_distance": 10}
    far = {"competition_distance": 900}
    settings = BoostingSettings(rounds=1, depth=1, rate=1)
    train(
        days_df,
        table(spark, "stores", [store(1, **near), store(2, **far)]),
        output,
        settings,
        valid_share=0,
    )
    updated_stores = table(
        spark,
        "stores",
        [store(1, **far), store(2, **far), store(3, store_type="new", **near)],
    )
    traffic_df = create_small_df(
        spark, [(1, 10), (2, 10), (3, None)], "store_id bigint, customer_per_day bigint"
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "touch", Stop.here)
        score.update_stores(output, updated_stores, traffic_df)
    with pytest.raises(InputError, match="store 2 more than once"):
        score.update_stores(
            output,
            updated_stores.union(updated_stores.filter("store_id = 2")),
            traffic_df,
        )
    with pytest.raises(
        InputError, match="customer_per_day holds the malformed value 'many'"
    ):
        score.update_stores(
            output,
            updated_stores,
            traffic_df.withColumn("customer_per_day", F.lit("many")),
        )
    assert predict_by_store() == {1: 100, 2: 200}

    score.update_stores(output, updated_stores, traffic_df)
    assert predict_by_store() == {1: 200, 2: 200, 3: 100}
    assert_same_rows(
        read_enriched_stores(spark, f"{output}/enriched_stores").select(
            *STORES_LAYOUT.names
        ),
        updated_stores,
    )
    comparison_df = score.write_updated_predictions(days_df, output, output)[
        "store_id", "store_freq", "predicted_before"
    ]
    assert sorted(comparison_df.collect()) == [
        (1, 0.5, 100),
        (2, 0.5, 200),
        (3, 0, None),
    ]


class TestTraining:
    def test_failed_run_keeps_previous_forecaster_serving(
        self, spark, one_store, output, monkeypatch
    ):
        new_settings = BoostingSettings(rounds=1, depth=1, rate=0.5)
        train(*one_store, output, TINY_SETTINGS)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(files, "touch", Stop.here)
            train(*one_store, output, new_settings)
        assert load_forecaster(spark, output).settings == TINY_SETTINGS
        train(*one_store, output, new_settings)
        assert load_forecaster(spark, output).settings == new_settings

    def test_rejects_history_with_only_unknown_stores(self, one_store, output):
        with pytest.raises(InputError, match="no selling day of a known store"):
            train(
                one_store[0], one_store[1].filter("store_id = 2"), output, TINY_SETTINGS
            )

    def test_tuning_saves_best_candidate(self, spark, one_store, output):
        candidates = [BoostingSettings(rounds=1, depth=1, rate=0.03), TINY_SETTINGS]
        assert column(tune(*one_store, output, candidates), "is_best") == [False, True]
        assert load_forecaster(spark, output).settings == TINY_SETTINGS

    def test_feature_importance_is_normalized_gain(self, spark, one_store, output):
        run = train(
            *one_store,
            output,
            BoostingSettings(rounds=2, depth=1, rate=0.5),
            valid_share=0,
        )
        promo_gain, holiday_gain = 30**2, 10**2 - 5**2
        assert rank_features(spark, run.forecaster).take(3) == [
            ("promo", pytest.approx(promo_gain / (promo_gain + holiday_gain)), 1),
            (
                "school_holiday",
                pytest.approx(holiday_gain / (promo_gain + holiday_gain)),
                2,
            ),
            ("assortment", 0, 3),
        ]

    def test_promotes_candidate_only_if_better(self, spark, one_store, output):
        history, stores = one_store
        holdout = table(
            spark,
            "holdout_days",
            [day(1, "2021-02-01", 500), day(2, "2021-02-01", 500)],
        )

        def retrain_and_predict(reported_sales: float) -> list:
            reports = [
                message(store_id, 0, day(store_id, "2021-01-04", reported_sales))
                for store_id in (1, 2)
            ]
            result_df = retrain(
                history,
                table(spark, "day_reports", reports),
                stores,
                holdout,
                output,
                TINY_SETTINGS,
            )
            assert column(result_df, "n_scored") == [1, 1]
            prediction = (
                load_forecaster(spark, output).predict(holdout).first().predicted_sales
            )
            return [*column(result_df, "is_serving"), round(prediction)]

        assert retrain_and_predict(10) == [True, False, 100]
        assert retrain_and_predict(450) == [False, True, 450]
        assert read_enriched_stores(spark, f"{output}/enriched_stores").count() == 2
        moved_dir = shutil.move(output, f"{output}-moved")
        assert (
            round(
                load_forecaster(spark, moved_dir)
                .predict(holdout)
                .first()
                .predicted_sales
            )
            == 450
        )

    def test_backtest_metrics_are_null_when_train_or_test_split_is_empty(
        self, one_store
    ):
        history = one_store[0].withColumn("sale_date", F.lit(BACKTEST_CUTS[0]))
        metrics_df = experiments.backtest(
            history, one_store[1], BACKTEST_CUTS[:2], TINY_SETTINGS
        ).drop("cut_date")
        assert metrics_df.collect() == [(0, 0, None, None), (40, 0, None, None)]
