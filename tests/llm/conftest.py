import pytest

from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
