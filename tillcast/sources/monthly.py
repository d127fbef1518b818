"""A versioned daily sales table in which each new version rewrites only the month partitions that changed."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.operators.calendar import sale_month
from tillcast.sources import files
from tillcast.sources.tables import write_table
from tillcast.sources.versions import Versions

_MANIFEST_FILE = "months.json"
_PARTITION_PREFIX = "sale_month="


@dataclass(frozen=True)
class MonthlyTable:
    """A table whose per-version manifest maps each month to its partition path, which may be in an earlier version."""

    versions: Versions

    def exists(self) -> bool:
        latest_version = self.versions.latest()
        return latest_version is not None and files.exists(
            self.versions.spark, f"{latest_version}/{_MANIFEST_FILE}"
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the given months from the current version, or all months by default."""
        spark = self.versions.spark
        partitions = get_month_partitions(spark, self.versions.current())
        paths = [
            path
            for month, path in partitions.items()
            if months is None or month in months
        ]
        return spark.read.schema(
            StructType.fromJson(self._listing()["schema"])
        ).parquet(*paths)

    def write(self, df: DataFrame, version_path: str) -> None:
        """Write the version being published, replacing the month partitions present in `df` and keeping the rest."""
        spark = self.versions.spark
        partitions = self._listing()["folders"] if self.exists() else {}
        rebalanced_df = df.withColumn("sale_month", sale_month()).hint(
            "rebalance", "sale_month"
        )
        write_table(rebalanced_df, f"{version_path}/table", ["sale_month"])
        for name in files.list_names(spark, f"{version_path}/table"):
            if name.startswith(_PARTITION_PREFIX):
                partitions[name.removeprefix(_PARTITION_PREFIX)] = (
                    f"{version_path.rpartition('/')[2]}/table/{name}"
                )
        files.write_json(
            spark,
            f"{version_path}/{_MANIFEST_FILE}",
            {"schema": df.schema.jsonValue(), "folders": partitions},
        )

    def _listing(self) -> dict:
        return files.read_json(
            self.versions.spark, f"{self.versions.current()}/{_MANIFEST_FILE}"
        )


def get_month_partitions(spark: SparkSession, version_path: str) -> dict[str, str]:
    """Return the partition path for each month of a version, or an empty dict if it has no month manifest."""
    if not files.exists(spark, f"{version_path}/{_MANIFEST_FILE}"):
        return {}
    root = version_path.rpartition("/")[0]
    manifest = files.read_json(spark, f"{version_path}/{_MANIFEST_FILE}")
    return {month: f"{root}/{path}" for month, path in manifest["folders"].items()}
