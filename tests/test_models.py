"""Tests for the models on small inputs whose expected results are known or can be computed by brute force."""

from contextlib import closing
from dataclasses import replace
from itertools import count
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tests.support import Stop, column, day, store, table
from tillcast.functions.errors import rmspe_ratio
from tillcast.models import early_stopping, multipliers, stages
from tillcast.models.binned import BinnedLearner
from tillcast.models.boosting import BoostingSettings, fit_ensemble
from tillcast.models.early_stopping import (
    find_best_round,
    fit_with_early_stopping,
    find_stopping_round,
)
from tillcast.models.ensembles import (
    RoundError,
    build_ensemble,
    errors_by_round,
    get_weighted_trees,
)
from tillcast.models.multipliers import fit_multipliers
from tillcast.models.stages import fit_trees, sample_columns
from tillcast.models.store_models import StoreModels
from tillcast.queries.forecasting import fit_sales_multipliers
from tillcast.sources.tables import read_table


def make_training_df(spark, sales_expr: str, n_rows: int = 400):
    """Build training data with binary features a and b and numeric feature c, balanced across (a, b) pairs."""
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id", "id % 2 AS a", "id DIV 2 % 2 AS b", "id % 37 AS c"
    )
    return df.select(
        F.expr(f"double({sales_expr}) AS sales_amount"),
        F.expr("if(id DIV 4 % 4 = 0, 'valid', 'train') AS side"),
        array_to_vector(F.array("a", "b", "c")).alias("features"),
    )


def validation_rmspe(df, ensemble, settings) -> float:
    predicted = settings.scale.to_sales(F.col("prediction"))
    return (
        ensemble.transform(df.where("side = 'valid'"))
        .agg(rmspe_ratio(predicted, F.col("sales_amount")))
        .first()[0]
    )


class TestFixedRounds:
    def test_second_tree_is_scaled_by_learning_rate(self, spark):
        df = make_training_df(spark, "1000 + 400 * a + 200 * b")
        ensemble = fit_ensemble(df, BoostingSettings(rounds=2, depth=1, rate=0.3))
        assert sorted(
            set(column(ensemble.transform(df), "prediction"))
        ) == pytest.approx([1070, 1130, 1470, 1530])

    def test_validation_labels_do_not_leak_into_training(self, spark):
        df = make_training_df(spark, "1000 + 400 * a + c")
        settings = BoostingSettings(rounds=2, depth=2, rate=0.3)
        corrupt_df = df.withColumn(
            "sales_amount", F.expr("if(side = 'valid', 1, sales_amount)")
        )
        first, second = (
            column(fit_ensemble(data, settings).transform(df), "prediction")
            for data in (df, corrupt_df)
        )
        assert first == second

    def test_error_curve_matches_models_trained_for_each_round_count(self, spark):
        df = make_training_df(spark, "1000 + 400 * a + 200 * b + 9 * c")
        settings = BoostingSettings(rounds=3, depth=3, rate=0.5, target_scale="log2")
        curve = errors_by_round(df, fit_ensemble(df, settings), settings.scale)
        ensembles = [
            fit_ensemble(df, replace(settings, rounds=rounds)) for rounds in (1, 2, 3)
        ]
        errors = [validation_rmspe(df, ensemble, settings) for ensemble in ensembles]
        assert [point.valid_rmspe for point in curve] == pytest.approx(errors)


class TestBinnedLearner:
    SETTINGS = BoostingSettings(rounds=1, depth=4, rate=0.1, bins=8)

    @staticmethod
    def labelled(spark, label_expr: str):
        return make_training_df(spark, label_expr).select(
            "features", F.col("sales_amount").alias("label")
        )

    def test_tree_grown_on_new_labels_matches_full_refit(self, spark):
        with closing(
            BinnedLearner(self.labelled(spark, "0"), self.SETTINGS)
        ) as learner:
            for label_expr in ("400 * a + c * c", "pmod(xxhash64(id), 200) - 90 * b"):
                df = self.labelled(spark, label_expr)
                trees = learner.grow(df, seed=1), DecisionTreeRegressor(
                    **self.SETTINGS.shape
                ).fit(df)
                actual, expected = (
                    column(tree.transform(df), "prediction") for tree in trees
                )
                assert (
                    actual == pytest.approx(expected)
                    and trees[0].numNodes == trees[1].numNodes > 15
                )

    def test_growing_a_tree_reads_each_row_once(self, spark):
        rows_read = spark.sparkContext.accumulator(0)
        df = self.labelled(spark, "400 * a + c")

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        with closing(BinnedLearner(df, self.SETTINGS)) as learner:
            learner.grow(df.mapInArrow(count_rows, df.schema), seed=1)
        assert rows_read.value == df.count()


class TestColumnsPerTree:
    SETTINGS = BoostingSettings(
        rounds=5, depth=5, rate=0.3, column_sample=0.7, column_draw="tree"
    )

    @pytest.fixture(scope="class")
    @classmethod
    def rows(cls, spark):
        """Training data with ten equally important features, so a deep tree would split on all of them."""
        feature_cols = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(2)) for i in range(10)]
        return spark.range(600, numPartitions=2).select(
            sum(feature_cols, F.lit(100.0)).alias("sales_amount"),
            F.lit("train").alias("side"),
            array_to_vector(F.array(*feature_cols)).alias("features"),
        )

    @pytest.fixture(scope="class")
    @classmethod
    def ensemble(cls, rows):
        return fit_trees(rows, cls.SETTINGS)

    def test_each_tree_splits_on_its_sampled_features(self, ensemble):
        used_features = [
            set(tree.featureImportances.indices) for tree in ensemble.trees
        ]
        assert used_features == [
            sample_columns(10, self.SETTINGS, round_no) for round_no in range(1, 6)
        ]
        assert {len(columns) for columns in used_features} == {7} and len(
            set.union(*used_features)
        ) == 10
        assert ensemble.treeWeights == [1, 0.3, 0.3, 0.3, 0.3]

    def test_rounds_per_stage_does_not_affect_predictions(self, rows, ensemble):
        short_stage_ensemble = fit_trees(rows, self.SETTINGS, rounds_per_stage=2)
        expected = column(ensemble.transform(rows), "prediction")
        assert column(
            short_stage_ensemble.transform(rows), "prediction"
        ) == pytest.approx(expected)

    @pytest.mark.parametrize("n_features, n_drawn", [(1, 1), (27, 18), (90, 63)])
    def test_sample_size_is_rounded_down_but_at_least_one(self, n_features, n_drawn):
        assert len(sample_columns(n_features, self.SETTINGS, 1)) == n_drawn


class TestEarlyStopping:
    NOISY = "1000 + 400 * a + pmod(xxhash64(id), 200)"

    def test_earliest_tied_round_is_best_and_patience_counts_from_it(self):
        curve = [RoundError(0.0, error) for error in (5.0, 3.0, 3.0, 4.0, 1.0)]
        settings = BoostingSettings(rounds=7, depth=1, rate=0.1, patience=2)
        assert (find_best_round(curve, 2), find_stopping_round(curve, settings)) == (
            2,
            4,
        )
        assert (
            find_best_round(curve, 3),
            find_stopping_round(curve, replace(settings, patience=3)),
        ) == (5, 7)

    def test_each_tree_fits_residuals_of_previous_trees(self, spark, output):
        df = make_training_df(spark, "1000 + 400 * a + 390 * b")
        ensemble, _ = fit_with_early_stopping(
            df, BoostingSettings(rounds=4, depth=1, rate=0.03, patience=9), output
        )
        assert [tree.featureImportances.indices[0] for tree in ensemble.trees[1:]] == [
            0,
            1,
            0,
            1,
        ]
        assert ensemble.treeWeights[1:] == [0.03] * 4

    def test_each_round_shrinks_residual_by_learning_rate(self, spark, output):
        df = make_training_df(spark, "1000 + 400 * a")
        settings = BoostingSettings(rounds=5, depth=1, rate=0.1, patience=9)
        ensemble, curve = fit_with_early_stopping(df, settings, output)
        resid = 200 * 0.9**5
        assert sorted(
            set(column(ensemble.transform(df), "prediction"))
        ) == pytest.approx([1000 + resid, 1400 - resid])
        assert [
            point.valid_rmspe / curve[0].valid_rmspe for point in curve
        ] == pytest.approx(0.9 ** np.arange(5))

    def test_stops_on_overfitting_and_keeps_best_round(self, spark, output):
        df = make_training_df(spark, self.NOISY)
        settings = BoostingSettings(rounds=50, depth=5, rate=0.6, patience=3)
        ensemble, curve = fit_with_early_stopping(df, settings, output)
        assert len(curve) == find_best_round(curve) + 3 < 50
        assert validation_rmspe(df, ensemble, settings) == pytest.approx(
            min(point.valid_rmspe for point in curve)
        )

    def test_each_stage_checkpoints_once_and_evaluates_in_one_pass(
        self, spark, output, monkeypatch
    ):
        checkpoint_spy = Mock(wraps=stages.checkpointed)
        eval_spy = Mock(wraps=errors_by_round)
        monkeypatch.setattr(stages, "checkpointed", checkpoint_spy)
        monkeypatch.setattr(early_stopping, "errors_by_round", eval_spy)
        df = make_training_df(spark, self.NOISY)
        settings = BoostingSettings(rounds=8, depth=2, rate=0.1, patience=9)
        ensemble, curve = fit_with_early_stopping(
            df, settings, output, rounds_per_stage=4
        )
        assert (checkpoint_spy.call_count, eval_spy.call_count) == (1 + 2, 2)
        expected = [
            validation_rmspe(
                df,
                build_ensemble(spark, get_weighted_trees(ensemble)[: 1 + n]),
                settings,
            )
            for n in (1, 4, 5, 8)
        ]
        assert [curve[n - 1].valid_rmspe for n in (1, 4, 5, 8)] == pytest.approx(
            expected
        )

    @pytest.mark.parametrize("draw", ["split", "tree"])
    def test_resumed_run_trains_only_missing_trees(
        self, spark, tmp_path, monkeypatch, draw
    ):
        df = make_training_df(spark, self.NOISY)
        settings = BoostingSettings(
            6, 2, 0.1, row_sample=0.9, column_sample=0.7, patience=9, column_draw=draw
        )
        _, expected_curve = fit_with_early_stopping(
            df, settings, f"{tmp_path}/unbroken"
        )
        grow_tree = stages._grow_tree
        call_counter = count(1)

        def fail_on_fifth_round(*args, **kwargs):
            return (
                Stop.here() if next(call_counter) == 5 else grow_tree(*args, **kwargs)
            )

        monkeypatch.setattr(stages, "_grow_tree", fail_on_fifth_round)
        with pytest.raises(Stop):
            fit_with_early_stopping(
                df, settings, f"{tmp_path}/stopped", rounds_per_stage=2
            )
        _, resumed_curve = fit_with_early_stopping(
            df, settings, f"{tmp_path}/stopped", rounds_per_stage=2
        )
        assert next(call_counter) == 8
        assert np.array(resumed_curve) == pytest.approx(np.array(expected_curve))


class TestMultipliers:
    @pytest.fixture
    def many_promos_dir(self, spark, tmp_path) -> str:
        """Write a history table with 1,100 distinct promo values, each occurring in only a few stores."""
        spark.range(5500, numPartitions=2).selectExpr(
            "id % 1100 DIV 100 + pmod(xxhash64(id), 4) AS store_id",
            "date_add(DATE '2021-01-04', int(pmod(xxhash64(id, 1), 60))) AS sale_date",
            "int(id % 1100) AS promo",
            "double(100 + id % 1100 + pmod(xxhash64(id, 2), 300)) AS sales_amount",
        ).write.parquet(f"{tmp_path}/history_days.parquet")
        return str(tmp_path)

    @pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "many_promos_dir"])
    def test_fit_matches_dense_least_squares(self, spark, request, tables):
        input_dir = request.getfixturevalue(tables)
        pdf = (
            read_table(spark, input_dir, "history_days")
            .toPandas()
            .dropna(subset=["store_id", "sale_date", "promo"])
        )
        pdf = pdf[np.isfinite(pdf.sales_amount) & (pdf.sales_amount > 0)]
        calendar = pd.to_datetime(pdf.sale_date).dt.isocalendar()
        levels = {
            "store": pdf.store_id,
            "weekday": calendar.day,
            "week": calendar.week,
            "promo": pdf.promo,
        }
        design_matrix = pd.get_dummies(
            pd.DataFrame({"base": 0, **levels}).astype(int).astype(str), dtype=float
        )
        lstsq_coefs = np.linalg.lstsq(design_matrix, np.log(pdf.sales_amount))[0]

        fitted = fit_sales_multipliers(spark, input_dir).toPandas()
        fitted = fitted.set_index(fitted.factor + "_" + fitted.level_no.astype(str))
        effects = np.log(fitted.multiplier)
        assert fitted.n_rows.to_dict() == design_matrix.sum().to_dict()
        assert (design_matrix @ effects).to_numpy() == pytest.approx(
            design_matrix.to_numpy() @ lstsq_coefs, abs=1e-7
        )
        assert (effects * fitted.n_rows).groupby(fitted.factor).sum().drop(
            "base"
        ).abs().max() < 1e-6

    def test_finds_optimum_with_collinear_factors(self, spark):
        history = table(
            spark,
            "history_days",
            [day(1, "2021-01-04", 100), day(2, "2021-01-12", 400, promo=1)],
        )
        fitted = {
            (row.factor, row.level_no): row.multiplier
            for row in fit_multipliers(history).collect()
        }
        first_day_levels = [
            ("base", 0),
            ("store", 1),
            ("weekday", 1),
            ("week", 1),
            ("promo", 0),
        ]
        assert (
            fitted["base", 0],
            np.prod([fitted[level] for level in first_day_levels]),
        ) == pytest.approx((200, 100))

    def test_raises_when_refinement_does_not_converge(self, spark, monkeypatch):
        for name, value in {
            "DIRECT_PROMO_LEVELS": 1,
            "TOLERANCE": 0.0,
            "STALLED_STEPS": 1,
        }.items():
            monkeypatch.setattr(multipliers, name, value)
        history = table(
            spark,
            "history_days",
            [day(1, "2021-01-04", 100 + 7 * n, promo=n) for n in range(3)],
        )
        with pytest.raises(ArithmeticError, match="stopped improving"):
            fit_multipliers(history)

    def test_empty_input_returns_only_base_row_with_null_multiplier(self, spark):
        assert fit_multipliers(table(spark, "history_days", [])).collect() == [
            ("base", 0, 0, None)
        ]


def test_each_store_is_scored_by_model_trained_on_its_own_history(spark, output):
    store_1_days = [day(1, "2021-01-04", 5.0 * n, customers=n) for n in range(100, 300)]
    history = table(
        spark,
        "history_days",
        [*store_1_days, day(2, None, 70, customers=None, is_open=None)],
    )
    StoreModels.fit(history, table(spark, "stores", map(store, [1, 2, 3])), output)
    models = StoreModels.load(spark, output)
    assert models.table.where("store_id = 2").first().n_train == 1

    scoring_inputs = [(1, 150), (1, 10**15), (2, 900), (3, 900)]
    holdout = table(
        spark,
        "holdout_days",
        [day(store_id, None, customers=n) for store_id, n in scoring_inputs],
    )
    predictions = models.predict(holdout)[
        "store_id", "n_train", "predicted_sales"
    ].collect()
    expected = [
        (1, 200, pytest.approx(750, rel=0.01)),
        (1, 200, pytest.approx(2990)),
        (2, 1, pytest.approx(70)),
    ]
    assert sorted(predictions) == expected
