"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in `data_dir` as a file or folder named `<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_named_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders into one DataFrame, skipping missing ones because empty partitions have no folder."""
    folders = [folder for folder in folders if files.exists(spark, folder)]
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_small_df(spark, [], schema)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write the DataFrame as a Parquet table and read it back. Fails if `path` exists, unless `replace` is set."""
    writer = rows.write.mode("overwrite" if replace else "errorifexists").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid launching a Spark job or a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
