"""Check row counts and held-out accuracy of the forecasting queries at their full settings."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql
from tillcast.models.boosting import COMPACT
from tillcast.queries import forecasting, reference_sql, steps, streams

DAY_COLUMNS = ["store_id", "sale_date", "sales_amount"]
SETTINGS = ["depth", "rate", "target_scale", "row_sample", "column_sample"]


def get_query_for_test(test_name: str):
    query_name = test_name.removeprefix("test_")
    return next(
        getattr(module, query_name)
        for module in (forecasting, steps, streams)
        if hasattr(module, query_name)
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            lambda query: query(spark, data_dir).toPandas(), get_query_for_test(name)
        )
        for name in test_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results) -> pd.DataFrame:
    """Return the result of the query that the test is named after."""
    return results[request.node.name].result()


@pytest.fixture(scope="module")
def exact(data_dir):
    query_names = {
        "training": "training_features",
        "scored": "scoring_features",
        "planned": "planned_day_features",
        "reported": "stream_scoring_features",
        "losses": "row_loss_report",
        "refreshed": "refresh_store_traffic",
    }
    tables = SimpleNamespace(
        **{
            key: run_sql(reference_sql(name), data_dir).to_pandas()
            for key, name in query_names.items()
        }
    )
    tables.mean = tables.training.sales_amount.mean()
    return tables


def rmspe(predicted, actual_df: pd.DataFrame) -> float:
    return 100 * np.sqrt(np.mean((predicted / actual_df.sales_amount - 1) ** 2))


def assert_same_days(
    result: pd.DataFrame, expected: pd.DataFrame, columns: list[str] = DAY_COLUMNS
) -> None:
    assert sorted(map(repr, result[columns].values.tolist())) == sorted(
        map(repr, expected[columns].values.tolist())
    )
    assert np.isfinite(result.predicted_sales).all()


def assert_summary(summary: pd.Series, training_df: pd.DataFrame) -> None:
    assert (summary.n_rows, summary.n_stores) == (
        len(training_df),
        training_df.store_id.nunique(),
    )
    assert summary.constant_rmspe == pytest.approx(
        rmspe(training_df.sales_amount.mean(), training_df)
    )
    assert 0 < summary.valid_rmspe < summary.constant_rmspe / 2


def assert_holdout_errors(metrics_df: pd.DataFrame, reference) -> None:
    assert (metrics_df.n_scored == len(reference.scored)).all()
    assert np.allclose(
        metrics_df.constant_rmspe, rmspe(reference.mean, reference.scored)
    )
    assert metrics_df.rmspe.between(1e-9, metrics_df.constant_rmspe / 2).all()


def assert_early_stopping(curve: pd.DataFrame, rounds: int, patience: int) -> None:
    best = curve.loc[curve.valid_rmspe.idxmin()]
    assert list(curve.round_no) == list(
        range(1, min(rounds, best.round_no + patience) + 1)
    )
    assert list(curve.round_no[curve.is_best]) == [best.round_no]
    assert 0 < best.valid_rmspe < best.constant_rmspe / 2


def test_train_from_csv_files(result, data_dir):
    days, stores = (
        run_sql(reference_sql(f"ingest_{kind}_files"), data_dir).to_pandas()
        for kind in ("day", "store")
    )
    assert result.squeeze().n_accepted == len(days)
    assert_summary(
        result.squeeze(),
        days[(days.sales_amount > 0) & days.store_id.isin(stores.store_id)],
    )


def test_train_forecaster_early_stopping(result):
    assert_early_stopping(result, rounds=1500, patience=100)


def test_tune_forecaster(result):
    assert sorted(zip(result.target_scale, result.rate_percent)) == [
        *[("identity", 3), ("identity", 30)],
        *[("log2", 3), ("log2", 30)],
    ]
    assert list(result.valid_rmspe[result.is_best]) == [result.valid_rmspe.min()]
    assert 0 < result.valid_rmspe.min() < result.constant_rmspe[0] / 2


def test_feature_importance(result):
    rank = result.set_index("feature_name").rank_no
    assert (
        list(rank) == list(range(1, 16)) and result.importance.is_monotonic_decreasing
    )
    assert result.importance.min() >= 0 and result.importance.sum() == pytest.approx(1)
    assert (
        rank.customers < rank[["school_holiday", "state_holiday", "week_of_year"]].min()
    )


def test_early_stopping_curve(result):
    assert_early_stopping(result, rounds=30, patience=100)
    assert list(result.loc[0, ["patience", *SETTINGS]]) == [
        100,
        10,
        0.03,
        "log2",
        0.9,
        0.7,
    ]


def test_persist_model(result):
    assert list(result.round_no) == list(range(1, COMPACT.rounds + 1))
    assert (result.n_nodes > 1).all() and (result.depth <= COMPACT.depth).all()
