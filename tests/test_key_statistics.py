"""Tests that hot keys are detected and saved at fit time, so a shuffle join scans its input only once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    column,
    session_settings,
    disable_broadcast_joins,
)
from tillcast.operators.joins import sketch_hot_keys, hot_keys_from_tally
from tillcast.plans.encoding import EncodingPlan
from tillcast.plans.features import FeaturePlan, FittedFeatures

N_ROWS = 12_000
FEATURE_PLAN = FeaturePlan(
    encoding=EncodingPlan(frequency=["store_id"], label=["till"])
)


@pytest.fixture(scope="module")
def days(spark):
    """Return skewed rows: a third belong to store 1, a sixth to an unknown store, and half have a null till."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN -5 ELSE id END AS store_id",
        "DATE '2021-01-04' AS sale_date",
        "double(100 + id) AS sales_amount",
        "nullif(id % 50, 0) AS customers",
        "if(id % 4 < 2, NULL, id) AS till",
    )


@pytest.fixture(scope="module")
def stores(spark):
    return spark.range(N_ROWS).selectExpr(
        "id AS store_id", "nullif(id % 9, 0) AS competition_distance"
    )


@pytest.fixture(scope="module")
def features(spark, days, stores, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features"))
    FEATURE_PLAN.fit(days, stores, path)
    return FittedFeatures.load(spark, path)


@pytest.fixture
def metered(spark, days):
    """Return an instrumented `days` DataFrame and a function that reports how many times it was scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return days.mapInArrow(count_rows, days.schema), lambda: rows_read.value / N_ROWS


def test_hot_keys_from_counts_match_sketched_hot_keys(days):
    hot_keys = hot_keys_from_tally(
        days.groupBy("store_id", "till").agg(F.count("*").alias("n_rows")),
        ["store_id", "till"],
    )
    assert sorted(hot_keys["store_id"].values()) == pytest.approx([1 / 6, 1 / 3])
    for name, frequencies in hot_keys.items():
        assert frequencies == pytest.approx(
            sketch_hot_keys(days.withColumn(name, F.col(name).cast("int")), [name])
        )


def test_scoring_scans_input_once_with_shuffle_joins(spark, days, features, metered):
    instrumented_df, scan_count = metered
    with disable_broadcast_joins(spark):
        shuffle_result = features.transform(instrumented_df).toArrow()
    assert scan_count() == 1
    assert_same_rows(shuffle_result, features.transform(days))


def test_fill_and_join_scans_once_for_fill_values_and_once_for_join(
    spark, stores, metered
):
    instrumented_df, scan_count = metered
    with disable_broadcast_joins(spark):
        joined_df = FEATURE_PLAN.fill_and_join(instrumented_df, stores)
        assert scan_count() == 1
        assert (joined_df.count(), scan_count()) == (N_ROWS * 5 / 6, 2)


def test_saved_statistics_spread_hot_key_across_partitions(spark, days, stores):
    with disable_broadcast_joins(spark), session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = FEATURE_PLAN.fill_and_join(days, stores).withColumn(
            "task", F.spark_partition_id()
        )
        assert max(Counter(column(joined_df, "task")).values()) < N_ROWS / 3


def test_join_is_correct_with_stale_hot_key_statistics(spark, days, features):
    shifted_df = days.withColumn("store_id", F.col("store_id") + 1)
    with disable_broadcast_joins(spark):
        shuffle_result = features.transform(shifted_df).toArrow()
    assert_same_rows(shuffle_result, features.transform(shifted_df))
