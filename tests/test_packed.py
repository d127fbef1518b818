"""Tests for the packed-row learner for large datasets, forced to run on small data and compared with MLlib."""

import gc
import socket
from contextlib import closing
from dataclasses import replace
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_same_rows,
    column,
    day,
    get_physical_plan,
    session_settings,
    store,
    table,
)
from tillcast import session
from tillcast.jobs import experiments, score
from tillcast.jobs.train import retrain, train, tune
from tillcast.models import histograms, packed, stages
from tillcast.models.binned import BinnedLearner
from tillcast.models.boosting import BoostingSettings, fit_ensemble
from tillcast.models.early_stopping import fit_with_early_stopping
from tillcast.models.ensembles import accumulate_predictions, errors_by_round
from tillcast.models.forecaster import TrainingSet, load_forecaster
from tillcast.models.histograms import Binning, RowBlock, TreeRouter, Tree
from tillcast.models.importance import rank_features
from tillcast.models.packed import PackedRows, fit_binning
from tillcast.models.scoring import BatchScorer
from tillcast.models.stages import PackedResiduals, fit_trees, sample_columns
from tillcast.models.tree_files import as_ensemble
from tillcast.operators import joins
from tillcast.plans.encoding import EncodingPlan
from tillcast.plans.features import FeaturePlan
from tillcast.queries.forecasting import BACKTEST_CUTS, save_compact_model
from tillcast.session import ARROW_MAX_BYTES_KEY, NO_BYTE_LIMIT
from tillcast.sources.scratch import get_shared_folder
from tillcast.streaming.reports import ReportScoringStream
from tillcast.streaming.runner import read_parquet_stream

SETTINGS = BoostingSettings(
    rounds=3, depth=4, rate=0.3, target_scale="log2", bins=256, min_leaf_rows=20
)
STUMP_SETTINGS = BoostingSettings(rounds=2, depth=1, rate=0.5)


@pytest.fixture(autouse=True)
def few_rows_are_many(monkeypatch):
    monkeypatch.setattr(packed, "LEAST_PACKED_ROWS", 1)


@pytest.fixture
def no_row_objects(monkeypatch):
    """Raise if a learner that keeps one object per row is used."""
    for learner, method in (
        (GBTRegressor, "fit"),
        (DecisionTreeRegressor, "fit"),
        (BinnedLearner, "grow"),
    ):
        monkeypatch.setattr(learner, method, Stop.here)


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with ten binary features, a weekday, a feature with more values than bins, and a constant."""
    inputs = [
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(size))
        for n, size in enumerate([*[2] * 10, 7, 900, 1])
    ]
    sales = (
        500
        + 300 * sum(inputs[:10])
        + 90 * inputs[10]
        + inputs[11]
        + F.pmod(F.xxhash64("id"), F.lit(997)) / 10
    )
    return spark.range(3000, numPartitions=3).select(
        sales.alias("sales_amount"),
        F.expr("if(id % 4 = 0, 'valid', 'train') AS side"),
        array_to_vector(F.array(*inputs)).alias("features"),
    )


@pytest.fixture(scope="module")
def one_store(spark):
    """July and August history and store table for one store: sales of 100, +60 on promos, +20 in school holidays."""
    flags = [
        (date, promo, holiday)
        for date in ("2021-07-05", "2021-08-02")
        for promo in (0, 1)
        for holiday in (0, 1)
    ]
    days = [
        day(1, date, 100 + 60 * p + 20 * h, promo=p, school_holiday=h)
        for date, p, h in flags * 5
    ]
    return table(spark, "history_days", days), table(spark, "stores", [store(1)])


@pytest.fixture
def copies_at_each_fit(spark, monkeypatch):
    """Record the number of new training tables on disk after each model fit."""
    paths_before = list_training_table_paths(spark)
    counts = []
    original_fit = TrainingSet.fit

    def fit_and_count(training, settings):
        forecaster = original_fit(training, settings)
        counts.append(len(list_training_table_paths(spark) - paths_before))
        return forecaster

    monkeypatch.setattr(TrainingSet, "fit", fit_and_count)
    return counts


@pytest.fixture
def looked_up_rows(monkeypatch):
    """Record the row count of each lookup that gathers per-row split features from the code matrix."""
    counts = []

    def lookup_spy(values, indices):
        if values.ndim == 2:
            counts.append(len(indices))
        return values.take(indices)

    monkeypatch.setattr(histograms, "looked_up", lookup_spy)
    return counts


def make_unbalanced_tree() -> tuple[Tree, Binning, np.ndarray]:
    """Return a tree that predicts its only feature, its binning, and 1000 rows. Each of ten levels isolates one row."""
    tree = Tree.of_leaves(np.array([1000 + 9945j]))
    node = np.array([0])
    for value in range(10):
        node = tree.split(node, 0, value, 1, np.array([complex(1, value)]))[:, 1]
    return (
        tree,
        Binning([np.arange(10.0)]),
        np.arange(1000).clip(max=10).astype(np.uint8)[None],
    )


def list_training_table_paths(spark) -> set[Path]:
    return set(
        Path(urlparse(get_shared_folder(spark)).path).glob("tillcast/training-rows-*")
    )


def drop_rows_if_batch_bytes_measured(df):
    """Filter out all rows in tasks that enforce a byte limit on their Arrow batches."""
    is_uncapped = F.udf(
        lambda: TaskContext.get().getLocalProperty(ARROW_MAX_BYTES_KEY)
        == NO_BYTE_LIMIT,
        "boolean",
    )
    return df.filter(is_uncapped())


def open_packed_rows(df, settings):
    return closing(
        PackedRows(
            df.withColumn("output", F.lit(0.0)), fit_binning(df, settings), settings
        )
    )


def test_trees_match_mllib(rows):
    actual = fit_trees(rows, SETTINGS)
    expected = fit_ensemble(rows, SETTINGS)
    actual_preds, expected_preds = (
        column(ensemble.transform(rows), "prediction")
        for ensemble in (actual, expected)
    )
    assert (
        actual_preds == pytest.approx(expected_preds, rel=1e-12)
        and actual.treeWeights == expected.treeWeights
    )
    for tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        assert tree.numNodes == expected_tree.numNodes > 15
        assert tree.featureImportances.toArray() == pytest.approx(
            expected_tree.featureImportances.toArray()
        )


def test_packed_row_uses_three_bytes_plus_residual(rows):
    with open_packed_rows(rows, SETTINGS) as dataset:
        assert dataset.blocks.map(
            lambda block: block.codes.nbytes + block.residuals.nbytes
        ).sum() == 3000 * (3 + 8)


def test_row_sample_is_stable_across_tree_levels_and_task_counts(rows, monkeypatch):
    settings = replace(SETTINGS, row_sample=0.5, depth=2)
    with open_packed_rows(rows, settings) as dataset:
        tree = dataset.grow(seed=1)
        other_tree = dataset.grow(seed=2)
    assert 1400 < tree.cells[0].real < 1600 and tree.cells[0] != other_tree.cells[0]
    monkeypatch.setattr(packed, "ROWS_PER_TASK", (1000, 1000))
    monkeypatch.setattr(packed, "HISTOGRAMS_PER_SUM", 2)
    with open_packed_rows(rows, settings) as dataset:
        assert dataset.grow(seed=1).cells == pytest.approx(tree.cells)
        leaves = np.flatnonzero(tree.features < 0)
        assert dataset._left_sums(tree, leaves, seed=1)[:, -1] == pytest.approx(
            tree.cells[leaves]
        )


def test_backtest_avoids_per_row_objects(one_store, no_row_objects):
    result = experiments.backtest(*one_store, BACKTEST_CUTS[:1], STUMP_SETTINGS).first()
    errors = np.array([105, 115, 165, 175]) / [100, 120, 160, 180] - 1
    assert (result.n_train, result.n_test, result.rmspe) == (
        20,
        20,
        pytest.approx(100 * np.sqrt(np.mean(errors**2))),
    )


def test_saved_forecaster_supports_explanations_and_feature_ranking(
    spark, one_store, output, no_row_objects
):
    run = train(*one_store, output, STUMP_SETTINGS, valid_share=0)
    assert run.training.rows.inputFiles()
    peak_day = (
        score.write_explanations(one_store[0], output, output)
        .filter("sales_amount = 180")
        .first()
    )
    assert (peak_day.base_sales, peak_day.predicted_sales) == pytest.approx((140, 175))
    assert [value for value in peak_day.contributions if value] == pytest.approx(
        [30, 5]
    )
    assert rank_features(spark, run.forecaster).first() == (
        "promo",
        pytest.approx(900 / 975),
        1,
    )


def test_columns_are_sampled_per_split(rows, no_row_objects):
    settings = replace(SETTINGS, rounds=1, column_sample=0.15)
    sampled, unsampled = (
        fit_trees(rows, config).trees[0]
        for config in (settings, replace(settings, column_sample=1))
    )
    assert (
        len(sampled.featureImportances.indices) > 2
        and sampled.featureImportances != unsampled.featureImportances
    )


def test_early_stopping_evaluates_every_round_and_resumes(
    rows, tmp_path, no_row_objects
):
    settings = replace(
        SETTINGS,
        rounds=4,
        depth=2,
        row_sample=0.9,
        column_sample=0.7,
        column_draw="tree",
        patience=9,
    )
    ensemble, curve = fit_with_early_stopping(
        rows, settings, f"{tmp_path}/unbroken", rounds_per_stage=3
    )
    assert np.array(curve) == pytest.approx(
        np.array(errors_by_round(rows, ensemble, settings.scale)[1:])
    )
    fit_with_early_stopping(rows, replace(settings, rounds=2), f"{tmp_path}/stopped")
    assert np.array(
        fit_with_early_stopping(rows, settings, f"{tmp_path}/stopped")[1]
    ) == pytest.approx(np.array(curve))


def test_each_tree_splits_only_on_its_sampled_columns(rows, no_row_objects):
    settings = replace(SETTINGS, column_sample=0.3, column_draw="tree")
    ensemble = fit_trees(rows, settings)
    assert ensemble.treeWeights == [1, 0.3, 0.3]
    for round_no, tree in enumerate(ensemble.trees, start=1):
        assert (
            set()
            < set(tree.featureImportances.indices)
            <= sample_columns(13, settings, round_no)
        )


def test_checkpoints_preserve_predictions_and_are_cleaned_up(
    spark, rows, monkeypatch, no_row_objects
):
    def list_persisted_rdds() -> set:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        return {
            *checkpoint_dir.glob("rdd-*"),
            *spark.sparkContext._jsc.getPersistentRDDs(),
        }

    settings = replace(SETTINGS, rounds=6, depth=1)
    rdds_before = list_persisted_rdds()
    expected = column(fit_trees(rows, settings).transform(rows), "prediction")
    monkeypatch.setattr(packed, "TREES_PER_CHECKPOINT", 2)
    assert column(
        fit_trees(rows, settings).transform(rows), "prediction"
    ) == pytest.approx(expected)
    assert list_persisted_rdds() <= rdds_before


def test_backtest_keeps_one_training_table_at_a_time(one_store, copies_at_each_fit):
    result = experiments.backtest(*one_store, BACKTEST_CUTS[:2], STUMP_SETTINGS)
    assert column(result, "n_train") == [20, 40] and copies_at_each_fit == [1, 1]


def test_closing_packed_rows_deletes_shuffle_files(spark, rows):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    with open_packed_rows(rows, STUMP_SETTINGS) as dataset:
        dataset.grow(seed=1)
        latest_file = max(
            list_shuffle_files(), key=lambda path: int(path.name.split("_")[1])
        )
    assert not latest_file.exists()


def test_plan_comparison_keeps_one_training_table_at_a_time(
    one_store, copies_at_each_fit
):
    result = experiments.compare_plans(
        *one_store, one_store[0], experiments.store_encoding_plans(), STUMP_SETTINGS
    )
    assert column(result, "n_scored") == [40] * 3 and copies_at_each_fit == [1] * 3


def test_retraining_keeps_one_training_table_at_a_time_and_cleans_up(
    spark, one_store, output, copies_at_each_fit
):
    (history, stores), paths_before = one_store, list_training_table_paths(spark)
    result = retrain(
        history,
        table(spark, "day_reports", []),
        stores,
        history,
        output,
        STUMP_SETTINGS,
    )
    assert column(result, "n_scored") == [40, 40] and copies_at_each_fit == [1, 1]
    assert (
        list_training_table_paths(spark) == paths_before
        and score.evaluate(history, output).first().n_scored == 40
    )


@pytest.mark.parametrize("one_hot, n_masks", [((), 0), (("store_type", "store_id"), 2)])
def test_training_table_has_narrow_schema_and_packs_like_feature_vectors(
    spark, output, one_hot, n_masks
):
    days = [
        day(n, "2021-07-05", 100.0 + n, customers=3 * n, promo=n % 2)
        for n in range(1, 41)
    ]
    history = table(spark, "history_days", days)
    stores = table(spark, "stores", [store(n) for n in range(1, 41)])
    plan = FeaturePlan(encoding=EncodingPlan(one_hot=one_hot, frequency=("store_id",)))
    training = TrainingSet.build(history, stores, output, plan, valid_share=0)
    stored_columns = spark.read.parquet(*training.rows.inputFiles()).columns
    assert len(set(stored_columns) - {"side", *training.features.columns}) == n_masks

    expected = training.matrix.assemble(training.features.transform(history))
    vectors = [
        dict(df["sales_amount", "features"].collect())
        for df in (training.rows, expected)
    ]
    assert vectors[0] == vectors[1]
    codes = []
    for df in (training.rows, training.rows.drop(packed.INPUTS)):
        with open_packed_rows(df, SETTINGS) as dataset:
            codes.append(
                dataset.blocks.map(
                    lambda block: (block.key, block.codes.tolist())
                ).collectAsMap()
            )
    assert codes[0] == codes[1]


@pytest.mark.parametrize("n_edges", [0, 1, 64, 65, 255])
def test_value_on_bin_edge_falls_in_lower_bin(n_edges):
    edges = np.arange(float(n_edges))
    values = np.append(np.arange(-1, 257, 0.5), [np.nan, np.inf, -np.inf])
    assert Binning([edges]).encode([values], len(values)).tolist() == [
        np.searchsorted(edges, values).tolist()
    ]


def test_packing_disables_arrow_batch_byte_limit(spark, rows):
    input_df = drop_rows_if_batch_bytes_measured(rows).withColumn("output", F.lit(0.0))
    with closing(
        PackedRows(input_df, fit_binning(rows, STUMP_SETTINGS), STUMP_SETTINGS)
    ) as dataset:
        assert spark.sparkContext.getLocalProperty(ARROW_MAX_BYTES_KEY) is None
        assert dataset.grow(seed=1).cells[0].real == 3000


def test_training_table_is_deleted_before_saved_model_scores(spark, one_store, output):
    for name, df in zip(("history_days", "stores"), one_store):
        df.write.parquet(f"{output}/{name}.parquet")
    before = list_training_table_paths(spark)
    model_dir = save_compact_model(spark, output, settings=STUMP_SETTINGS)
    assert (
        list_training_table_paths(spark) == before
        and score.evaluate(one_store[0], model_dir).first().n_scored == 40
    )


def test_errors_by_round_disables_arrow_batch_byte_limit(rows):
    ensemble = fit_trees(rows, STUMP_SETTINGS)
    expected = np.array(errors_by_round(rows, ensemble, STUMP_SETTINGS.scale))
    assert np.array(
        errors_by_round(
            drop_rows_if_batch_bytes_measured(rows), ensemble, STUMP_SETTINGS.scale
        )
    ) == pytest.approx(expected)


def test_mean_initialization_does_not_need_feature_vectors(rows):
    with closing(PackedResiduals(rows, STUMP_SETTINGS)) as residuals:
        result = accumulate_predictions(
            rows.drop("features").withColumn("output", F.lit(1.0)),
            [residuals.mean_tree()],
        )
    mean = rows.filter("side = 'train'").agg(F.avg("sales_amount")).first()[0]
    assert column(result, "output") == pytest.approx([1 + mean] * 3000, rel=1e-12)


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 10])
def test_routing_skips_lookups_on_upper_tree_levels(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    sizes = np.array([2, 2, 3, 5, 7, 55, 64, 200, 256])
    bins = rng.integers(0, sizes, (500, len(sizes)))
    binning = Binning([np.arange(size - 1.0) for size in sizes])
    tree = Tree.of_leaves(np.zeros(1, complex))
    level = np.array([0])
    for _ in range(depth):
        level = rng.permutation(level)[: 1 + 3 * len(level) // 4]
        features = rng.integers(0, len(sizes), len(level))
        level = tree.split(
            level,
            features,
            rng.integers(0, sizes[features] - 1),
            1,
            np.zeros(len(level)),
        ).ravel()

    def find_leaf(row, node=0):
        if tree.features[node] < 0:
            return node
        return find_leaf(
            row, tree.left[node] + (row[tree.features[node]] > tree.last_bins[node])
        )

    codes = binning.encode(bins.T, len(bins))
    lookups = []
    monkeypatch.setattr(
        histograms,
        "looked_up",
        lambda values, indices: lookups.append(values) or values.take(indices),
    )
    assert TreeRouter(tree, binning).leaves(codes).tolist() == list(
        map(find_leaf, bins)
    )
    assert sum(array is codes for array in lookups) == max(0, depth - 5)


@pytest.mark.parametrize("share", [1e-9, 0.3, 0.9, 1 - 1e-9])
def test_sample_mask_matches_uniform_draws(share):
    block = RowBlock((3, 4), True, np.zeros((1, 20_001), np.uint8), np.zeros(20_001))
    expected = packed._make_rng(7, *block.key).random(20_001, np.float32) < share
    assert packed._sample_mask(block, share, 7).tolist() == expected.tolist()


def test_histogram_worker_excludes_imported_libraries_from_gc(spark):
    def get_gc_state(blocks):
        root = Tree.of_leaves(np.zeros(1, complex))
        list(packed._sum(Binning([np.zeros(1)]), root, np.array([0]), 1, 0, blocks))
        yield gc.get_freeze_count(), any(obj is vars(np) for obj in gc.get_objects())

    [(n_frozen, is_numpy_scanned)] = (
        spark.sparkContext.parallelize([], 1).mapPartitions(get_gc_state).collect()
    )
    assert n_frozen > 0 and not is_numpy_scanned


def test_small_stores_table_is_broadcast_when_history_is_much_larger(
    spark, one_store, output, monkeypatch
):
    history, stores = one_store
    large_df = (
        history.crossJoin(spark.range(1000))
        .withColumn("sales_amount", 100 + F.rand(1))
        .drop("id")
    )
    large_df.write.parquet(f"{output}/many")
    features = FeaturePlan().fit(history, stores, f"{output}/state")
    large_df = spark.read.parquet(f"{output}/many")

    def run_join(days, threshold):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            result = features.transform(days).withColumn(
                "sales_amount", F.round("sales_amount", 1)
            )
            result = result.groupBy(result.columns).count()
            return "BroadcastHashJoin" in get_physical_plan(result), result.toArrow()

    (is_broadcast, broadcast), (is_forced, shuffled) = run_join(
        large_df, "1"
    ), run_join(large_df, "-1")
    assert is_broadcast and not is_forced and not run_join(history, "1")[0]
    assert_same_rows(broadcast, shuffled)
    monkeypatch.setattr(joins, "MAX_LOPSIDED_BYTES", 10)
    assert not run_join(large_df, "1")[0]


def test_building_training_set_leaves_no_large_shuffle_files(spark, one_store, output):
    def list_large_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        paths = [
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ]
        return {
            path
            for path in paths
            if spark._jvm.java.io.File(str(path)).length() > 100_000
        }

    history, stores = one_store
    large_df = (
        history.crossJoin(spark.range(2000))
        .withColumn("sales_amount", 100 + F.rand(1))
        .drop("id")
    )
    large_df.coalesce(1).write.parquet(f"{output}/many")
    files_before = list_large_shuffle_files()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        training = TrainingSet.build(
            spark.read.parquet(f"{output}/many"), stores, f"{output}/state"
        )
    assert (
        list_large_shuffle_files() <= files_before and training.rows.count() == 80_000
    )


@pytest.mark.parametrize("one_hot", [(), ("store_type", "store_id")])
def test_batch_scoring_matches_mllib(spark, output, monkeypatch, one_hot):
    def make_history(customers):
        pairs = [(n, k) for n in range(1, 41) for k in customers]
        days = [
            day(n, "2021-07-05", 50.0 + (n * 37 + (k or 0) * 11) % 89, customers=k)
            for n, k in pairs
        ]
        return table(
            spark,
            "history_days",
            [*days, day(1, None, 70.0), day(99, "2021-07-05", 70.0)],
        )

    stores = table(spark, "stores", [store(n) for n in range(1, 41)])
    plan = FeaturePlan(encoding=EncodingPlan(one_hot=one_hot))
    settings = replace(SETTINGS, depth=8, min_leaf_rows=1)
    forecaster = TrainingSet.build(
        make_history(range(0, 40, 2)), stores, output, plan, valid_share=0
    ).fit(settings)
    # Odd customer counts fall exactly on the split thresholds.
    test_df = make_history([None, *range(-1, 42)])
    expected = forecaster.score(forecaster.inputs_of(test_df))
    expected = expected["store_id", "sale_date", "sales_amount", "predicted_sales"]
    monkeypatch.setattr(GBTRegressionModel, "transform", Stop.here)
    assert_same_rows(forecaster.predict(test_df), expected)
    assert forecaster.predict(test_df.filter("store_id = 99")).collect() == []


def test_validation_error_avoids_per_row_vectors(one_store, output, monkeypatch):
    training = TrainingSet.build(*one_store, output)
    forecaster = training.fit(STUMP_SETTINGS)
    expected = (
        forecaster.score(training.rows.filter("side = 'valid'"))
        .agg(*forecaster.errors())
        .first()
        .rmspe
    )
    monkeypatch.setattr(GBTRegressionModel, "transform", Stop.here)
    assert training.valid_rmspe(forecaster) == pytest.approx(expected, rel=1e-12)


def test_published_forecaster_scores_from_already_saved_trees(
    one_store, output, monkeypatch
):
    forecaster = train(*one_store, output, STUMP_SETTINGS, valid_share=0).forecaster
    for method in ("transform", "save"):
        monkeypatch.setattr(GBTRegressionModel, method, Stop.here)
    predicted = dict(
        forecaster.predict(one_store[0])["sales_amount", "predicted_sales"].collect()
    )
    assert predicted == pytest.approx({100: 105, 120: 115, 160: 165, 180: 175})


def test_tuning_reuses_packed_rows_for_same_target_scale(
    one_store, output, monkeypatch
):
    candidates = [
        replace(STUMP_SETTINGS, rate=rate, target_scale=scale)
        for rate in (0.1, 0.9)
        for scale in ("identity", "log2")
    ]
    training = TrainingSet.build(*one_store, f"{output}/alone")
    expected = [training.valid_rmspe(training.fit(settings)) for settings in candidates]
    scales, original_init = [], PackedRows.__init__

    def init_spy(self, rows, binning, settings):
        scales.append(settings.target_scale)
        original_init(self, rows, binning, settings)

    monkeypatch.setattr(PackedRows, "__init__", init_spy)
    assert column(tune(*one_store, output, candidates), "valid_rmspe") == pytest.approx(
        expected, rel=1e-12
    )
    assert scales == ["identity", "log2"]


def test_write_predictions_avoids_per_row_vectors(one_store, output, monkeypatch):
    train(*one_store, output, STUMP_SETTINGS, valid_share=0)
    monkeypatch.setattr(GBTRegressionModel, "transform", Stop.here)
    predicted = column(
        score.write_predictions(one_store[0], output, output), "predicted_sales"
    )
    assert sorted(predicted) == pytest.approx(np.repeat([105, 115, 165, 175], 10))


def test_write_forecasts_avoids_per_row_vectors(one_store, output, monkeypatch):
    train(
        *one_store,
        output,
        STUMP_SETTINGS,
        FeaturePlan().without("customers"),
        valid_share=0,
    )
    monkeypatch.setattr(GBTRegressionModel, "transform", Stop.here)
    forecasts = score.write_forecasts(
        one_store[0].drop("sales_amount", "customers"), output, output
    )
    assert sorted(column(forecasts, "predicted_sales")) == pytest.approx(
        np.repeat([105, 115, 165, 175], 10)
    )


def test_stream_scoring_avoids_per_row_vectors(spark, one_store, output, monkeypatch):
    train(*one_store, output, STUMP_SETTINGS, valid_share=0)
    one_store[0].withColumn(
        "report_id", F.col("sales_amount").cast("bigint")
    ).write.parquet(f"{output}/feed")
    monkeypatch.setattr(GBTRegressionModel, "transform", Stop.here)
    job = ReportScoringStream(spark, f"{output}/stream")
    job.run(
        read_parquet_stream(spark, f"{output}/feed"),
        load_forecaster(spark, output).predict,
    )
    predicted = job.read().orderBy("report_id")
    assert column(predicted, "predicted_sales") == pytest.approx([105, 115, 165, 175])


def test_histogram_worker_enables_tcp_nodelay(spark):
    def get_nodelay_flags(blocks):
        root = Tree.of_leaves(np.zeros(1, complex))
        list(packed._sum(Binning([np.zeros(1)]), root, np.array([0]), 1, 0, blocks))
        for connection in session._init_worker():
            if connection.fileno() >= 0:
                yield bool(
                    connection.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
                )

    assert set(
        spark.sparkContext.parallelize([], 1).mapPartitions(get_nodelay_flags).collect()
    ) == {True}


def test_stage_training_overlaps_mllib_conversion_of_previous_stage(
    rows, tmp_path, monkeypatch
):
    next_stage_started = Event()
    overlaps = []
    grow = PackedResiduals.grow
    convert = stages.as_ensemble

    def signal_and_grow(residuals, rounds):
        if rounds.start == 3:
            next_stage_started.set()
        return grow(residuals, rounds)

    def wait_and_convert(spark, trees, *args):
        if len(trees) == 2:
            overlaps.append(next_stage_started.wait(20))
        return convert(spark, trees, *args)

    monkeypatch.setattr(PackedResiduals, "grow", signal_and_grow)
    monkeypatch.setattr(stages, "as_ensemble", wait_and_convert)
    ensemble, curve = fit_with_early_stopping(
        rows, replace(STUMP_SETTINGS, rounds=3, patience=9), str(tmp_path), 2
    )
    assert overlaps == [True] and len(curve) == ensemble.getNumTrees - 1 == 3


def test_adding_tree_caches_only_new_residuals(spark, rows):
    def get_cached_rdd_sizes() -> dict[int, int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in rdd_infos}

    wide_features = F.array(
        *[F.pmod(F.xxhash64("sales_amount", F.lit(n)), F.lit(200)) for n in range(16)]
    )
    with open_packed_rows(
        rows.withColumn("features", array_to_vector(wide_features)), STUMP_SETTINGS
    ) as dataset:
        tree = dataset.grow(seed=1)
        sizes_before = get_cached_rdd_sizes()
        dataset.add([(tree, 1.0)])
        assert dataset.grow(seed=2).values[0] == pytest.approx(0, abs=1e-6)
        assert (
            8
            < sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in sizes_before
            )
            / 3000
            < 12
        )


def test_recomputed_blocks_stay_aligned_with_residuals(rows):
    input_df = rows.repartition(7).withColumn("output", F.lit(0.0))
    with closing(
        PackedRows(
            input_df,
            fit_binning(rows, STUMP_SETTINGS),
            STUMP_SETTINGS,
            with_labels=True,
        )
    ) as dataset:
        dataset.add([(Tree.of_leaves(np.array([1 + 100j])), 1.0)])
        for sort_keys in (
            dataset.blocks.map(
                lambda block: (sum(block.key), block.key, block.on_train)
            )
            .glom()
            .collect()
        ):
            assert sort_keys == sorted(sort_keys)
        dataset._inputs.unpersist(blocking=True)
        assert (
            dataset.blocks.map(
                lambda block: int((block.labels - 100 == block.residuals).sum())
            ).sum()
            == 3000
        )


def test_routing_to_hot_leaf_skips_lookups(looked_up_rows):
    tree, binning, codes = make_unbalanced_tree()
    assert (
        tree.values[TreeRouter(tree, binning).leaves(codes)].tolist()
        == codes[0].tolist()
    )
    assert max(looked_up_rows, default=0) == 0


@pytest.mark.parametrize("most_compared", [25, 224])
def test_only_rows_outside_hot_paths_need_lookups(
    looked_up_rows, monkeypatch, most_compared
):
    monkeypatch.setattr(histograms, "MOST_COMPARED_SPLITS", most_compared)
    bins = np.random.default_rng(1).random((10, 5000)) < 0.12
    binning = Binning([np.zeros(1)] * 10)
    tree = Tree.of_leaves(np.array([5000 + 0j]))
    expected = np.zeros(5000, int)
    for feature, goes_right in enumerate(bins):
        level, node_idx = np.unique(expected, return_inverse=True)
        expected = tree.split(level, feature, 0, 1, np.bincount(node_idx, ~goes_right))[
            node_idx, goes_right.astype(int)
        ]
    assert (
        TreeRouter(tree, binning).leaves(binning.encode(bins, 5000)).tolist()
        == expected.tolist()
    )
    assert 0 < max(looked_up_rows) <= 5000 - 2500 * (most_compared > 25)


@pytest.mark.parametrize("n_nodes, n_additions", [(1, 3), (16, 3), (17, 4), (300, 5)])
def test_histograms_accumulate_byte_pairs_for_small_node_counts(n_nodes, n_additions):
    rng = np.random.default_rng(n_nodes)
    sizes = np.array([2, 7, 64, 64, 200, 256])
    binning = Binning([np.arange(size - 1.0) for size in sizes])
    codes = binning.encode(rng.integers(0, sizes, (900, len(sizes))).T, 900)
    residuals = np.arange(900.0)
    row_idx = np.arange(0, 900, 2)
    node_idx = rng.integers(0, n_nodes, 450)
    acc = histograms.HistogramAccumulator(binning, n_nodes)
    expected = np.zeros(n_nodes * sum(binning.widths), complex)
    acc.add(codes, residuals, row_idx, node_idx)
    for byte_histogram, byte_codes in zip(binning.by_byte(expected), codes):
        np.add.at(
            byte_histogram, (node_idx, byte_codes[row_idx]), 1 + 1j * residuals[row_idx]
        )
    assert (
        acc.histogram().tolist() == expected.tolist()
        and len(acc._groups) == n_additions
    )


def test_binning_uses_binary_search_for_few_values(monkeypatch):
    values = np.random.default_rng(1).lognormal(6, 0.5, 20_000)
    edges = np.append(np.quantile(values, np.arange(1, 255) / 255), 1e12)
    search = np.searchsorted
    search_sizes = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, keys: search_sizes.append(len(keys)) or search(array, keys),
    )
    assert Binning([edges]).encode([values], len(values)).tolist() == [
        search(edges, values).tolist()
    ]
    assert sum(search_sizes) < len(values) / 10


@pytest.mark.parametrize("size", [5e-324, 1e-300, 1e-3, 1, 1e300, 1e306])
def test_binning_is_exact_near_edges_of_any_magnitude(size):
    edges = np.arange(-127, 128) * size
    values = np.hstack(
        [
            edges,
            np.nextafter(edges, np.inf),
            np.nextafter(edges, -np.inf),
            np.nan,
            np.inf,
            -np.inf,
        ]
    )
    assert Binning([edges]).encode([values], len(values)).tolist() == [
        np.searchsorted(edges, values).tolist()
    ]


def test_saved_trees_route_to_hot_leaf_without_lookups(spark, output, looked_up_rows):
    tree, binning, codes = make_unbalanced_tree()
    ensemble = as_ensemble(spark, [(tree, 1.0)], binning, SETTINGS.shape)
    ensemble.save(output)
    scorer = BatchScorer.read(spark, ensemble, output)
    [(router, values)] = scorer.trees
    assert (
        values[router.leaves(scorer.binning.encode(codes, 1000))].tolist()
        == codes[0].tolist()
    )
    assert max(looked_up_rows, default=0) == 0
