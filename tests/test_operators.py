from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    session_settings,
    disable_broadcast_joins,
)
from tillcast.exceptions import MissingColumnError, NothingToFillError
from tillcast.operators.columns import align_columns, deduplicate_names
from tillcast.operators.digests import compute_fingerprint
from tillcast.operators.fills import FillRules, fill_gaps, fit_fills
from tillcast.operators.joins import join_lookup
from tillcast.operators.ranking import with_rank
from tillcast.operators.splits import DUPLICATES_PER_CHUNK, with_train_valid_split
from tillcast.queries.features import train_valid_split, training_features
from tillcast.sources.tables import create_small_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class TestFills:
    def test_mean_is_truncated_toward_zero(self, spark):
        df = create_small_df(
            spark,
            [(-2, 2.5), (-3, 3.25), (-3, float("nan")), (None, None)],
            "a int, b double",
        )
        filled_df = fill_gaps(df, FillRules(mean=["a", "b"]))
        assert filled_df.collect() == [(-2, 2.5), (-3, 3.25), (-3, 2.0), (-2, 2.0)]
        assert filled_df.dtypes == df.dtypes

    def test_mean_is_exact_when_sum_overflows_bigint(self, spark):
        values = [2**63 - 1, 2**63 - 2, 2**63 - 9, -5]
        df = create_small_df(
            spark, [(value, -value) for value in values], "a bigint, b bigint"
        )
        mean = sum(values) // 4
        assert fit_fills(df, FillRules(mean=["a", "b"])) == {
            "a": str(mean),
            "b": str(-mean),
        }

    def test_mode_ties_resolve_to_smallest_number_or_string(self, spark):
        df = create_small_df(
            spark,
            [(10, "10"), (2, "2"), *[(None, None)] * 3],
            "number int, text string",
        )
        assert fit_fills(df, FillRules(mode=["number", "text"])) == {
            "number": "2",
            "text": "10",
        }

    def test_skips_missing_columns(self, spark):
        df = create_small_df(spark, [(None,)], "a int")
        assert fill_gaps(df, FillRules(mean=["b"], mode=["c"])).collect() == [(None,)]

    @pytest.mark.parametrize(
        "rules", [FillRules(mean=["full", "void"]), FillRules(mode=["full", "void"])]
    )
    def test_all_null_column_raises_with_column_name(self, spark, rules):
        with pytest.raises(NothingToFillError, match="column void$"):
            fit_fills(create_small_df(spark, [(1, None)], "full int, void int"), rules)


class TestLookupJoin:
    @pytest.fixture
    def rows(self, spark):
        skewed_key = F.when(F.col("id") % 3 == 0, 1).when(
            F.col("id") % 3 == 1, F.col("id")
        )
        return spark.range(24_000, numPartitions=8).select(skewed_key.alias("key"))

    @pytest.fixture
    def lookup(self, spark):
        return spark.range(0, 12_000).select(
            F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
        )

    def test_small_lookup_is_broadcast(self, rows, lookup):
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookup(rows, lookup, ["key"])
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_regular_join(self, spark, rows, lookup, how):
        with disable_broadcast_joins(spark):
            joined_df = join_lookup(rows, lookup, ["key"], how)
            assert "Broadcast" not in get_physical_plan(joined_df)
            assert_same_rows(joined_df, rows.join(lookup, "key", how))

    def test_hot_and_null_keys_are_spread_across_partitions(self, spark, rows, lookup):
        with disable_broadcast_joins(spark), session_settings(spark, NO_COALESCE_CONF):
            joined_df = join_lookup(rows, lookup, ["key"], "left").withColumn(
                "task", F.spark_partition_id()
            )
            assert max(Counter(column(joined_df, "task")).values()) < 24_000 / 3


class TestRanking:
    def test_ranks_are_consecutive_across_partitions_and_restart_per_group(self, spark):
        df = spark.range(3000).selectExpr(
            "string(id % 3) AS kind", "id * 7919 % 3001 AS value"
        )
        with session_settings(spark, NO_COALESCE_CONF):
            ranked_df = with_rank(df, ["value"], "rank", within="kind")
            assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
        window_rank_expr = (
            "bigint(row_number() OVER (PARTITION BY kind ORDER BY value) - 1) AS rank"
        )
        assert_same_rows(ranked_df, df.selectExpr("*", window_rank_expr))


class TestSplit:
    def test_split_depends_on_seed_but_not_order_or_partitioning(self, spark):
        df = spark.range(2000).selectExpr(
            "id % 700 AS a", "if(id % 5 = 0, NULL, 'x') AS b"
        )
        assert_same_rows(
            with_train_valid_split(df),
            with_train_valid_split(df.orderBy(F.desc("a")).repartition(5)),
        )
        assert (
            with_train_valid_split(df)
            .exceptAll(with_train_valid_split(df, seed=1))
            .count()
            > 0
        )

    def test_duplicate_rows_are_split_proportionally(self, spark):
        n_duplicates = 2 * DUPLICATES_PER_CHUNK + 17
        counts = Counter(
            column(
                with_train_valid_split(
                    spark.range(n_duplicates).select(F.lit(1).alias("a"))
                ),
                "side",
            )
        )
        assert counts.total() == n_duplicates
        assert counts["valid"] / n_duplicates == pytest.approx(0.3, abs=0.02)

    def test_split_ratio_is_consistent_across_stores_and_months(self, spark, data_dir):
        split_df = train_valid_split(spark, data_dir)
        assert_same_rows(
            split_df.drop("side"),
            training_features(spark, data_dir).select(*split_df.columns[:3]),
        )
        valid_ratio = F.avg((F.col("side") == "valid").cast("int"))
        n_rows, overall_ratio = split_df.agg(F.count("*"), valid_ratio).first()
        assert abs(overall_ratio - 0.3) <= 0.01 + 2 / sqrt(n_rows)
        for group_key in (F.col("store_id"), F.trunc("sale_date", "month")):
            group_stats = (
                split_df.groupBy(group_key).agg(F.count("*"), valid_ratio).collect()
            )
            assert all(
                abs(ratio - 0.3) <= 0.06 + 3 / sqrt(n) for _, n, ratio in group_stats
            )


class TestColumns:
    def test_align_columns_reorders_and_drops_extra_columns(self, spark):
        df = create_small_df(spark, [(1, 2, 3)], "b int, extra int, `a.x` int")
        assert align_columns(df, ["a.x", "b"]).collect() == [(3, 1)]
        with pytest.raises(MissingColumnError, match="new"):
            align_columns(df, ["a.x", "new"])

    def test_deduplicates_names_case_insensitively(self):
        assert deduplicate_names(["t_a", "t_A", "id"], taken=["ID"]) == [
            "t_a",
            "t_A_2",
            "id_2",
        ]


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def digest(rows, settings=None):
        return compute_fingerprint(
            [create_small_df(spark, rows, "a int, b int")], settings
        )

    rows = [(1, 2), (None, 3)]
    assert digest(rows) == digest(rows[::-1])
    assert (
        len(
            {
                digest(rows),
                digest(rows, {"depth": 3}),
                digest(rows * 3),
                digest([(1, 2), (3, None)]),
            }
        )
        == 4
    )
