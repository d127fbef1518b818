"""Compare each query that can be expressed in SQL with its reference SQL, on sample and edge-case data."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql
from tillcast import queries
from tillcast.queries import reference_sql

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
]
REFERENCE_SQL_NAMES = sorted(
    path.stem for path in Path(queries.__file__).with_name("sql").glob("[a-z]*.sql")
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """Futures for the selected test cases, run concurrently because a single case leaves most cores idle."""
    data_dirs = {"sample": data_dir, "odd": odd_dir}

    def run_case(name: str, tables: str):
        query = next(
            getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
        )
        return query(spark, data_dirs[tables]).toArrow(), run_sql(
            reference_sql(name), data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
