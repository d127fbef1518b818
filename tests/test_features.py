from dataclasses import replace
from math import exp
from pathlib import Path

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    column,
    day,
    get_physical_plan,
    run_sql,
    store,
    table,
)
from tillcast.exceptions import InputError, MissingColumnError, NothingToFillError
from tillcast.jobs.backfill import Backfill
from tillcast.jobs.prepare import publish_clean_history
from tillcast.jobs.train import train
from tillcast.models.boosting import BoostingSettings
from tillcast.operators.categories import category_tally
from tillcast.plans import encoding, matrix
from tillcast.plans.encoding import EncodingPlan
from tillcast.plans.features import FeaturePlan, FittedFeatures
from tillcast.plans.matrix import FeatureMatrix
from tillcast.queries import reference_sql, steps
from tillcast.queries.features import (
    enriched_stores,
    feature_matrix,
    feature_schema,
    scoring_features,
    training_features,
)
from tillcast.sources import files
from tillcast.sources.tables import read_table

NULL_COMPETITION_FIELDS = dict.fromkeys(
    [
        "competition_distance",
        "competition_open_since_month",
        "competition_open_since_year",
    ]
)


@pytest.fixture(scope="module")
def stores(spark):
    return table(
        spark,
        "stores",
        [
            (1, "a", "a", 100, 9, 2008, 0, None, None, None),
            (2, "b", "c", 201, 4, 2016, 1, 13, 2010, "Jan,Apr,Jul,Oct"),
            (3, "a", "c", None, None, None, 1, 40, 2015, "Feb,May,Aug,Nov"),
            (4, "d", "b", 400, 12, 2011, 1, 1, 2012, "Jan,Apr,Jul,Oct"),
        ],
    )


@pytest.fixture(scope="module")
def history(spark):
    return table(
        spark,
        "history_days",
        [
            day(1, "2014-12-29", 5000, customers=500, promo=1),
            day(
                1, "2014-12-30", 4000, customers=None, is_open=None, state_holiday=None
            ),
            day(1, "2015-01-01", 0, customers=0, is_open=0, state_holiday="a"),
            day(1, "2015-01-02", 4500, customers=451, promo=None),
            day(2, "2015-01-01", 8000, customers=800, is_open=0, state_holiday="a"),
            day(2, "2015-01-02", None, customers=700, promo=1),
            day(3, "2015-01-05", 3000, customers=301, state_holiday="0.0"),
            day(9, "2015-01-05", 6000, customers=600, promo=1, state_holiday="b"),
            day(None, "2015-01-06", 2000, customers=208),
        ],
    )


@pytest.fixture(scope="module")
def holdout(spark):
    return table(
        spark,
        "holdout_days",
        [
            day(1, "2016-01-01", 5200, customers=None, promo=1),
            day(2, "2016-01-02", 7000, customers=710, promo=1),
            day(2, "2016-01-04", 7500, customers=751, promo=None, state_holiday="c"),
            day(4, "2016-01-04", 1000, customers=100, promo=1),
        ],
    )


@pytest.fixture(scope="module")
def features(spark, history, stores, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features"))
    FeaturePlan().fit(history, stores, path)
    return FittedFeatures.load(spark.newSession(), path)


def ordered(df, *columns):
    return df.orderBy("store_id", "sale_date").select(*columns).collect()


class TestFeaturePlan:
    def test_training_features_match_expected_values(self, features, history):
        columns = (
            "customers",
            "competition_distance",
            "customer_per_day",
            "competition_open",
            "promo_open",
        )
        assert ordered(
            features.transform(history), *columns, "week_of_year", "store_freq"
        ) == [
            (500, 100, 713, 75, 19.75, 1, 0.6),
            (476, 100, 713, 75, 19.75, 1, 0.6),
            (451, 100, 713, 76, 31.75, 1, 0.6),
            (800, 201, 800, -15, 57.0, 1, 0.2),
            (301, 233, 301, 41, -9.5, 2, 0.2),
        ]

    def test_scoring_uses_only_saved_state(self, features, holdout):
        assert ordered(
            features.transform(holdout), "customers", "promo", "store_freq", "one_hot"
        ) == [
            (476, 1, 0.6, [1, 0, 1, 0, 0, 1, 1, 0]),
            (710, 1, 0.2, [0, 1, 0, 1, 0, 1, 1, 0]),
            (751, 0, 0.2, [0, 1, 0, 1, 0, 1, 0, 0]),
        ]

    def test_refit_computes_fill_values_and_frequencies_from_holdout(
        self, features, holdout
    ):
        rows = ordered(
            features.refit(holdout).transform(holdout),
            "customers",
            "promo",
            "store_freq",
        )
        assert rows == [(520, 1, 1 / 3), (710, 1, 2 / 3), (751, 1, 2 / 3)]

    def test_aligns_columns_and_drops_extra_columns(self, features, holdout):
        reordered_df = holdout.select(
            *reversed(holdout.columns), F.lit("z").alias("store_type")
        ).drop("is_open")
        assert_same_rows(features.transform(reordered_df), features.transform(holdout))

    @pytest.mark.parametrize("name", ["customers", "sale_date", "state_holiday"])
    def test_missing_column_raises_with_column_name(self, features, holdout, name):
        with pytest.raises(MissingColumnError, match=name):
            features.transform(holdout.drop(name))

    def test_all_null_column_raises_with_column_name(
        self, spark, features, history, stores, output
    ):
        null_promo_df = history.withColumn("promo", F.lit(None).cast("int"))
        with pytest.raises(NothingToFillError, match="promo"):
            FeaturePlan().fit(null_promo_df, stores, output)
        with pytest.raises(NothingToFillError, match="promo"):
            features.refit(null_promo_df)
        with pytest.raises(NothingToFillError, match="competition_distance"):
            FeaturePlan().fit(
                history,
                table(spark, "stores", [store(1, **NULL_COMPETITION_FIELDS)]),
                output,
            )

    def test_extra_numeric_columns_become_features_but_text_and_metadata_do_not(
        self, history, stores, output
    ):
        extended_df = history.withColumns(
            {"rain.mm": F.lit(2.5), "note": F.lit("x"), "report_id": F.lit(7)}
        )
        fitted = FeaturePlan().fit(
            extended_df, stores.withColumn("customer_per_day", F.lit(5)), output
        )
        features_df = fitted.transform(extended_df)
        fitted_matrix = FeatureMatrix.fit(features_df, fitted.layout, output)
        assert "note" in features_df.columns and "report_id" not in features_df.columns
        assert (
            fitted_matrix.means["rain.mm"] == 2.5
            and fitted_matrix.means["customer_per_day"] == 5
        )
        assert not {"note", "sales_amount"} & {
            feature.name for feature in fitted_matrix.inputs
        }

    @pytest.mark.parametrize(
        "data_type, customers", [("bigint", 2**63 - 1), ("int", -7), ("double", 9.5)]
    )
    def test_customer_per_day_is_floored_for_any_numeric_type(
        self, history, stores, output, data_type, customers
    ):
        constant_df = history.withColumns(
            {"customers": F.lit(customers).cast(data_type), "is_open": F.lit(1)}
        )
        fitted = FeaturePlan().fit(constant_df, stores, output)
        assert set(column(fitted.stores, "customer_per_day")) == {customers // 1}

    def test_calendar_features_can_be_encoded(self, history, stores, output):
        fitted = FeaturePlan(encoding=EncodingPlan(frequency=["week_of_year"])).fit(
            history, stores, output
        )
        assert sorted(column(fitted.transform(history), "week_of_year_freq")) == [
            0.2,
            0.8,
            0.8,
            0.8,
            0.8,
        ]

    def test_target_encoding_does_not_leak_validation_labels(
        self, history, stores, output
    ):
        split_df = history.withColumn(
            "side", F.when(F.col("sales_amount") > 4200, "valid").otherwise("train")
        )
        fitted = FeaturePlan(encoding=EncodingPlan(target=["store_id"])).fit(
            split_df, stores, output
        )
        assert dict(fitted.stores.select("store_id", "store_target").collect()) == {
            1: 3750,
            2: 3500,
            3: 3250,
        }

    def test_scoring_uses_one_pruned_scan_and_one_broadcast_join(self, spark, data_dir):
        plan = get_physical_plan(scoring_features(spark, data_dir))
        assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
        assert "GreaterThan(sales_amount,0.0)" in plan
        assert not any(
            token in plan for token in ("hashpartitioning", "Python", "is_open")
        )


class TestEncodingPlan:
    def test_skips_empty_lists_and_missing_columns(
        self, history, holdout, stores, output
    ):
        plan = EncodingPlan.from_config(
            {"one_hot": ["absent"], "label": [], "frequency": ["promo", "absent"]}
        )
        fitted = plan.fit(category_tally(history, stores, plan.columns), output)
        assert fitted.transform(holdout).columns == [*holdout.columns, "promo_freq"]

    def test_rejects_unknown_encoder(self):
        with pytest.raises(InputError, match="hashing"):
            EncodingPlan.from_config({"hashing": ["store_id"]})

    def test_numeric_categories_sort_numerically_and_refit_overwrites_state(
        self, spark, output
    ):
        days_df = table(
            spark,
            "history_days",
            [day(10, None, 30), day(2, None, 90), day(10, None, 60)],
        )
        category_counts = category_tally(
            days_df, table(spark, "stores", [store(2), store(10)]), ["promo"]
        )
        EncodingPlan(label=["promo"]).fit(category_counts, output)
        fitted = EncodingPlan(*[["store_id"]] * 4).fit(category_counts, output)
        store_10 = ([0, 1], 1, 2 / 3, pytest.approx(60 - 15 / (1 + exp(-1))))
        assert ordered(fitted.transform(days_df), *fitted.plan.outputs) == [
            ([1, 0], 0, 1 / 3, 75),
            store_10,
            store_10,
        ]
        assert fitted.tables.lookups("promo").count() == 0


class TestLargeVocabulary:
    @pytest.mark.parametrize(
        "query",
        [
            scoring_features,
            feature_schema,
            steps.assemble_features,
            steps.encode_columns,
        ],
    )
    def test_lookup_table_vocabulary_matches_reference_sql(
        self, spark, odd_dir, monkeypatch, query
    ):
        for module in (encoding, matrix):
            monkeypatch.setattr(module, "MAX_INLINE_INDICATORS", 2)
        assert_same_rows(
            query(spark, odd_dir), run_sql(reference_sql(query.__name__), odd_dir)
        )

    def test_encodes_and_trains_on_high_cardinality_column(
        self, spark, tmp_path, output
    ):
        stores = table(
            spark, "stores", [store(n, promo_interval=f"{n:04d}") for n in range(6000)]
        )
        history = table(
            spark,
            "history_days",
            [day(n, "2021-01-04", 900 if n == 4321 else 100) for n in range(6000)],
        )
        for name, df in {"stores": stores, "history_days": history}.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        assert enriched_stores(spark, str(tmp_path)).count() == 6000
        one_hot = (
            training_features(spark, str(tmp_path))
            .filter("store_id = 4321")
            .first()
            .one_hot
        )
        assert (len(one_hot), [i for i, bit in enumerate(one_hot) if bit]) == (
            6003,
            [0, 1, 2 + 4321, 6002],
        )
        run = train(
            history,
            stores,
            output,
            BoostingSettings(rounds=1, depth=1, rate=0.3),
            valid_share=0,
        )
        assert isinstance(run.training.rows.first().features, SparseVector)
        assert column(
            run.forecaster.predict(history).filter("predicted_sales > 500"), "store_id"
        ) == [4321]

    def test_sparse_predictions_match_dense_without_json_or_python_udfs(
        self, spark, output
    ):
        stores = table(
            spark, "stores", [store(n, promo_interval=f"{n:04d}") for n in range(6000)]
        )
        days = [
            day(
                n, "2021-01-04", 100 + 5000 * (n % 1500 == 7) + 9 * (n % 2), promo=n % 2
            )
            for n in range(6000)
        ]
        history = table(spark, "history_days", days)
        forecaster = train(
            history, stores, output, BoostingSettings(2, 3, 0.5), valid_share=0
        ).forecaster
        unseen_df = history.filter("store_id % 100 < 9").withColumn(
            "state_holiday", F.lit("new")
        )
        sparse_predictions = forecaster.predict(unseen_df)
        assert not any(
            token in get_physical_plan(sparse_predictions).lower()
            for token in ("json", "python")
        )
        assert sparse_predictions.select("predicted_sales").distinct().count() > 3
        dense_forecaster = replace(
            forecaster, matrix=replace(forecaster.matrix, is_sparse=False)
        )
        assert_same_rows(sparse_predictions, dense_forecaster.predict(unseen_df))

    @pytest.mark.parametrize("most_inline", [2, 200])
    def test_sparse_one_hot_matches_dense_array(
        self, history, stores, output, monkeypatch, most_inline
    ):
        monkeypatch.setattr(encoding, "MAX_INLINE_INDICATORS", most_inline)
        days_df = history.withColumn("void", F.lit(None).cast("string"))
        plan = EncodingPlan(one_hot=["store_id", "void", "state_holiday"])
        fitted = plan.fit(category_tally(days_df, stores, plan.columns), output)
        rows = fitted.with_sparse_one_hot(fitted.transform(days_df), "vector").collect()
        assert [row.vector.toArray().tolist() for row in rows] == [
            row.one_hot for row in rows
        ]


class TestSavedLayout:
    def test_wide_columns_match_saved_schema(self, spark, data_dir):
        wide_df = steps.align_feature_columns(spark, data_dir)
        compact_df = scoring_features(spark, data_dir)
        schema = feature_schema(spark, data_dir).collect()
        assert wide_df.columns == [row.feature_name for row in schema]
        one_hot = F.array(
            *[
                f"`{row.feature_name}`"
                for row in schema
                if row.feature_kind == "indicator"
            ]
        )
        assert_same_rows(
            wide_df.select("sales_amount", one_hot.alias("one_hot")),
            compact_df["sales_amount", "one_hot"],
        )

    def test_saved_fill_values_equal_feature_means(self, spark, data_dir):
        exploded_df = feature_matrix(spark, data_dir).select(F.posexplode("features"))
        means = dict(exploded_df.groupBy("pos").avg("col").collect())
        saved_schema = steps.persist_feature_schema(spark, data_dir).collect()
        assert len(saved_schema) == len(means)
        assert all(
            row.gap_value in (None, pytest.approx(means[row.position_no]))
            for row in saved_schema
        )


def test_cleaning_is_idempotent(spark, odd_dir, tmp_path):
    cleaned_df = publish_clean_history(
        read_table(spark, odd_dir, "history_days"), f"{tmp_path}/once"
    )
    recleaned_df = publish_clean_history(cleaned_df, f"{tmp_path}/twice")
    assert_same_rows(recleaned_df, cleaned_df.withColumn("n_filled", F.lit(0)))
    assert (
        files.read_json(spark, f"{tmp_path}/once/fill_values.json")["state_holiday"]
        == "0"
    )


class TestBackfill:

    def test_overwrites_only_the_requested_month_partition(
        self, history, stores, features, output
    ):
        backfill = Backfill.open(history, stores, output)
        backfill.run()
        files_before = set(Path(output, "feature_months").glob("*/*.parquet"))
        backfill.write(["2015-01"])
        changed_files = files_before ^ set(
            Path(output, "feature_months").glob("*/*.parquet")
        )
        assert {path.parent.name for path in changed_files} == {"sale_month=2015-01"}
        assert_same_rows(
            backfill.table().drop("sale_month"), features.transform(history)
        )

    def test_rejects_resuming_with_different_input_or_plan(
        self, history, stores, output
    ):
        Backfill.open(history, stores, output)
        with pytest.raises(InputError, match="other input"):
            Backfill.open(history.union(history), stores, output)
        with pytest.raises(InputError, match="other input"):
            Backfill.open(history, stores, output, replace(FeaturePlan(), dropped=()))
