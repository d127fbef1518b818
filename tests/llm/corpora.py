"""Small synthetic corpora and assertion helpers shared by the operator tests."""

import random
from collections.abc import Iterable
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, session_settings
from tillcast.llm import documents, queries
from tillcast.sources.tables import create_small_df, table_path

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = "text_hash start end spans found doc row key keys label window lines shard language count a.b".split()


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string").coalesce(3)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of id, vector and label, plus columns that collide with the vector operators' internal ones."""
    df = create_small_df(
        spark, rows, "vec_id long, embedding array<float>, label int"
    ).coalesce(3)
    conflicting_names = "shard block task node score rank is_anchor code error label_error group row a.b".split()
    return df.withColumns({name: F.lit("kept") for name in conflicting_names})


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("kept") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def as_if_large(spark: SparkSession):
    """Disable broadcasts and shuffle partition coalescing to simulate a production-scale corpus."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
        yield


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_reference_sql(query, spark: SparkSession, data_dir: str) -> None:
    assert_same_rows(
        query(spark, data_dir),
        run_corpus_sql(queries.reference_sql(query.__name__), data_dir),
    )


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
