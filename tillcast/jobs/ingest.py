"""Ingest and validate source CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.exceptions import MalformedDateError
from tillcast.functions.text import (
    COMMON_DATE_FORMATS,
    STRICT_DATE_FORMATS,
    parse_value,
)
from tillcast.functions.values import named
from tillcast.layouts import DAYS_LAYOUT, INDEX_HEADERS, STORES_LAYOUT, Field, Layout
from tillcast.operators.columns import deduplicate_names
from tillcast.operators.merges import get_latest_per_key
from tillcast.sources import files
from tillcast.sources.deliveries import (
    Delivery,
    lines_to_records,
    extract_header_names,
    is_data_line,
    open_delivery,
    parse_lines,
    parse_records,
    read_quarantined_lines,
    read_accepted,
    read_lines,
    read_quarantine,
    write_records,
)
from tillcast.sources.tables import read_folders, write_table
from tillcast.sources.versions import Versions

# Marker file for a load whose quarantine supersedes those of all earlier loads.
_FULL_QUARANTINE = "_whole_quarantine"
_LINE_COLUMNS = (
    "file_id",
    "file_name",
    "header",
    "line_no",
    "line_text",
    "reason",
    "status",
)


@dataclass(frozen=True)
class DayTable:
    """Typed daily sales table stored in a folder. Each load is appended atomically."""

    spark: SparkSession
    folder: str

    def load(
        self,
        delivery: Delivery,
        strict: bool = False,
        dates: Sequence[str] = STRICT_DATE_FORMATS,
    ) -> None:
        """Append the delivery's files that have not been loaded yet, quarantining malformed lines.

        `dates` lists the accepted date formats. In strict mode, a malformed date fails the load and nothing is added.
        """
        manifest_paths = [f"{load_dir}/files" for load_dir in self._loads.published()]
        loaded_files = (
            read_folders(self.spark, manifest_paths, "file_id bigint, file_name string")
            if manifest_paths
            else None
        )
        with self._loads.publish() as load_dir:
            records = parse_records(
                self.spark, delivery, replace(DAYS_LAYOUT, dates=dates), loaded_files
            )
            records = write_records(records, f"{load_dir}/records")
            if strict:
                _raise_on_malformed_date(
                    read_quarantine(self.spark, [f"{load_dir}/records"])
                )
            write_table(
                records.select("file_id", "file_name").distinct(), f"{load_dir}/files"
            )

    def recover(self, dates: Sequence[str] = COMMON_DATE_FORMATS) -> DataFrame:
        """Reparse quarantined lines with additional date formats and move the valid ones into the table.

        The recovered rows and the remaining quarantine are published atomically. Returns each line's `outcome`
        ('recovered' or the rejection reason), along with the typed values of recovered lines.
        """
        layout = replace(DAYS_LAYOUT, dates=dates)
        lines = read_quarantined_lines(
            self.spark, self.quarantine(), self._records(), layout
        )
        with self._loads.publish() as load_dir:
            records = write_records(
                lines_to_records(lines, layout), f"{load_dir}/records"
            )
            files.touch(self.spark, f"{load_dir}/records/{_FULL_QUARANTINE}")
        value_cols = [
            F.when(F.col("reason").isNull(), F.col(name)).alias(name)
            for name in DAYS_LAYOUT.names
        ]
        return records.select(
            "file_id",
            "line_no",
            F.coalesce("reason", F.lit("recovered")).alias("outcome"),
            *value_cols,
        )

    def exists(self) -> bool:
        return self._loads.latest() is not None

    def rows(self) -> DataFrame:
        """Return the accepted rows with `file_id`, `line_no` and the typed sales columns."""
        return read_accepted(self.spark, self._records(), DAYS_LAYOUT)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file, line number, text and rejection reason."""
        active_dirs = []
        for folder in reversed(self._records()):
            active_dirs.append(folder)
            if files.exists(self.spark, f"{folder}/{_FULL_QUARANTINE}"):
                break
        return read_quarantine(self.spark, active_dirs)

    @property
    def _loads(self) -> Versions:
        return Versions(self.spark, f"{self.folder}/loads", cumulative=True)

    def _records(self) -> list[str]:
        return [f"{load_dir}/records" for load_dir in self._loads.published()]


def _raise_on_malformed_date(rejected: DataFrame) -> None:
    bad_row = (
        rejected.filter(F.col("reason") == "bad_date")
        .orderBy("file_id", "line_no")
        .first()
    )
    if bad_row:
        raise MalformedDateError(
            f"malformed date in {bad_row.file_name}, line {bad_row.line_no}: {bad_row.line_text}"
        )


@dataclass(frozen=True)
class StoreTable:
    """Typed store table stored in a folder. Each load is a full refresh."""

    spark: SparkSession
    folder: str

    def load(self, delivery: Delivery) -> None:
        """Overwrite the table with the latest accepted line for each store, quarantining malformed lines."""
        with self._versions.publish() as version_dir:
            write_records(
                parse_records(self.spark, delivery, STORES_LAYOUT),
                f"{version_dir}/records",
            )
            latest = get_latest_store_lines(
                read_accepted(self.spark, [f"{version_dir}/records"], STORES_LAYOUT)
            )
            write_table(
                latest.select(*STORES_LAYOUT.names, "file_id", "line_no"),
                f"{version_dir}/table",
            )

    def rows(self) -> DataFrame:
        """Return one row per store, with its source `file_id` and `line_no`."""
        return self.spark.read.parquet(f"{self._versions.current()}/table")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file, line number, text and rejection reason."""
        return read_quarantine(self.spark, [f"{self._versions.current()}/records"])

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.folder)


def get_latest_store_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by store, keeping the last line of the latest file, since stores are resent when they change."""
    return get_latest_per_key(lines, ["store_id"], ["file_id", "line_no"])


def check_day_files(
    spark: SparkSession, delivery: Delivery, dates: Sequence[str] = STRICT_DATE_FORMATS
) -> DataFrame:
    """Return each file's line counts (total, accepted, and rejected by reason) and its missing columns."""
    lines = parse_lines(
        read_lines(spark, delivery, DAYS_LAYOUT), replace(DAYS_LAYOUT, dates=dates)
    )
    lines = lines.withColumn(
        "outcome", F.when(is_data_line(), F.coalesce("reason", F.lit("accepted")))
    )
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("accepted", "bad_shape", "bad_date", "bad_number")
    ]
    missing_headers = F.filter(
        F.lit(DAYS_LAYOUT.headers),
        lambda _, index: F.get("header.positions", index) < 0,
    )
    return (
        lines.groupBy("file_id", "file_name", "header")
        .agg(F.count("outcome").alias("n_lines"), *outcome_counts)
        .withColumn("missing_columns", F.array_join(missing_headers, ","))
        .drop("header")
    )


def load_with_inferred_layout(
    spark: SparkSession,
    delivery: Delivery,
    known: Layout,
    folder: str,
    taken: tuple[str, ...] = (),
) -> DataFrame:
    """Infer the schema from the file headers and return the accepted rows, quarantining the rest in `folder`.

    Known columns match by CSV header or, for exported tables, by column name. Optional ones that no file has are
    omitted. Unknown columns are named after their headers, avoiding collisions with other columns and with `taken`,
    and are cast to double if all their values are numeric. A file whose first line lacks the store column is treated
    as headerless: it is quarantined and contributes no columns.
    """
    delivery, store_idx = open_delivery(spark, delivery), known.names.index("store_id")
    headers = {
        name
        for (name,) in extract_header_names(
            delivery, [known.headers[store_idx], known.names[store_idx]]
        ).collect()
    }
    fields = [
        field if field.header in headers else field._replace(header=field.name)
        for field in known.fields
    ]
    selected_fields = [
        field
        for field in fields
        if field.header in headers or field.name in ("store_id", *known.required)
    ]
    extra_headers = sorted(
        headers - {field.header for field in selected_fields} - set(INDEX_HEADERS)
    )
    extra_names = deduplicate_names(
        extra_headers, taken=[*known.names, *_LINE_COLUMNS, *taken]
    )
    extra_fields = [Field(*pair, "string") for pair in zip(extra_headers, extra_names)]
    layout = replace(
        known,
        fields=(*selected_fields, *extra_fields),
        telltale=fields[store_idx].header,
    )
    write_records(parse_records(spark, delivery, layout), folder)
    return _cast_numeric_columns(read_accepted(spark, [folder], layout), extra_names)


def _cast_numeric_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    if not columns:
        return df
    parsed_cols = {name: parse_value(named(name), "double") for name in columns}
    numeric_flags = df.agg(
        *[F.count(col) == F.count(named(name)) for name, col in parsed_cols.items()]
    ).first()
    return df.withColumns(
        {
            name: parsed_cols[name]
            for name, is_numeric in zip(columns, numeric_flags)
            if is_numeric
        }
    )
