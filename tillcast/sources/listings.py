"""File listings as DataFrames, so that they can be joined and ranked at any scale."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES_PER_TASK = 5000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name`, `length` and `modified` (in microseconds) for each file that a scan of `path` would cover.

    File contents are not read. Scans skip empty files, so the names come from the scan's file index and are
    parallelized without leaving the JVM. Empty files have length 0 and a null modification time.
    """
    scan_df = spark.read.format("binaryFile").load(path)
    jvm = spark._jvm
    input_files = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles())
    )
    uris_rdd = spark._jsc.parallelize(
        input_files, max(1, ceil(len(input_files) / NAMES_PER_TASK))
    )
    uris_ds = spark._jsparkSession.createDataset(
        uris_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    names_df = DataFrame(uris_ds.toDF(), spark).select(
        F.regexp_replace("value", "^([^/]*:)///", "$1/").alias("file_name")
    )
    metadata_df = scan_df.select(
        "_metadata.file_path", "length", F.unix_micros("modificationTime")
    )
    return names_df.join(
        metadata_df.toDF("file_name", "length", "modified"), "file_name", "left"
    ).fillna({"length": 0})
