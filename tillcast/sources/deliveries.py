"""Read CSV deliveries as numbered lines and parse them into typed records.

A delivery is either a DataFrame of whole files (`file_id`, `file_name`, `csv_text`) or a file or directory
path. Both are read into rows of `file_id`, `file_name`, `line_no`, `line_text` and `header`, which holds the
positions of the layout's columns in the file. LF or CRLF always ends a line, even inside quotes, so an unclosed
quote corrupts only one line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.text import parse_value, split_fields
from tillcast.layouts import Layout
from tillcast.operators.columns import align_columns
from tillcast.operators.joins import join_lookup
from tillcast.operators.ranking import with_rank
from tillcast.session import with_session_conf
from tillcast.sources.listings import list_files
from tillcast.sources.scratch import stored
from tillcast.sources.tables import read_folders, write_table

LINES_PER_BLOCK = 1000
# Files in a DataFrame are split across tasks above the first limit. Files at a path are read whole up to the second.
LARGE_FILE_THRESHOLD_BYTES = 1 << 15
MAX_WHOLE_FILE_BYTES = 1 << 24
# The number of statuses plus one, because a task falls back to sorting once it has this many open writers.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 4}
QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, line_no bigint, line_text string, reason string"
)
_FILE_COLUMNS = ("file_id", "file_name", "header")


@dataclass(frozen=True)
class OpenFolder:
    """The files at a path, with assigned IDs. Small files are read directly into `whole`, one row per file.

    Spark reads a large file in multiple splits, so line numbers depend on the preceding splits. Only large files
    are materialized in `staged` before their lines are counted, because a rescan could use different split boundaries.
    """

    whole: DataFrame
    staged: DataFrame | None = None
    numbering: DataFrame | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, loaded: DataFrame | None = None
    ) -> "OpenFolder":
        """Open the files not in `loaded`, assigning the next IDs in name order. Nothing is read if there are none."""
        new_files_df = _list_new_files(spark, path, loaded)
        max_bytes = min(
            MAX_WHOLE_FILE_BYTES,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        size_conditions = (
            F.col("length").between(1, max_bytes),
            F.col("length") > max_bytes,
        )
        min_small_mtime, min_large_mtime = new_files_df.agg(
            *[
                F.min(F.when(condition, F.col("modified")))
                for condition in size_conditions
            ]
        ).first()
        file_ids_df = new_files_df.select("file_id", "file_name")
        is_small = F.col("_metadata.file_size") <= max_bytes

        def is_modified_since(min_mtime: int) -> Column:
            return F.col("_metadata.file_modification_time") >= F.timestamp_micros(
                F.lit(min_mtime)
            )

        whole_files_df = new_files_df.filter(F.col("length") == 0).select(
            *file_ids_df.columns, F.lit("").alias("csv_text")
        )
        if min_small_mtime is not None:
            contents_df = spark.read.text(path, wholetext=True).filter(
                is_small & is_modified_since(min_small_mtime)
            )
            text = F.when(
                F.col("value").startswith("\ufeff"), F.substr("value", F.lit(2))
            ).otherwise(F.col("value"))
            contents_df = contents_df.select(
                F.col("_metadata.file_path").alias("file_name"), text.alias("csv_text")
            )
            whole_files_df = whole_files_df.unionByName(
                contents_df.join(file_ids_df, "file_name")
            )
        if min_large_mtime is None:
            return cls(whole_files_df)
        lines_df = spark.read.text(path, lineSep="\n").filter(
            ~is_small & is_modified_since(min_large_mtime)
        )
        staged_df = stored(_add_line_positions(lines_df), "lines")
        return cls(
            whole_files_df,
            staged_df,
            stored(_compute_line_offsets(staged_df, file_ids_df), "numbering"),
        )

    def first_lines(self) -> DataFrame:
        headers_df = _extract_header_lines(self.whole)
        return (
            headers_df
            if self.numbering is None
            else headers_df.union(self.numbering.select("header"))
        )

    def lines(self, layout: Layout) -> DataFrame:
        lines_df = _explode_numbered_lines(_to_single_block(self.whole, layout))
        if self.staged is None:
            return lines_df
        offsets_df = self.numbering.withColumn(
            "header", _parse_header(F.col("header"), layout)
        )
        staged_df = join_lookup(self.staged, offsets_df, ["file_name", "split"])
        return lines_df.union(
            staged_df.select(
                *_FILE_COLUMNS, F.col("position") + F.col("shift"), "line_text"
            )
        )


Delivery = DataFrame | str | OpenFolder


def open_delivery(
    spark: SparkSession, delivery: Delivery, loaded: DataFrame | None = None
) -> DataFrame | OpenFolder:
    """Open a delivery for repeated reads, excluding the files that `loaded` lists by `file_id` and `file_name`."""
    if isinstance(delivery, str):
        return OpenFolder.at(spark, delivery, loaded)
    return delivery if loaded is None else delivery.join(loaded, "file_id", "left_anti")


def read_lines(
    spark: SparkSession,
    delivery: Delivery,
    layout: Layout,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Read all lines of a delivery, skipping files in `loaded`. Every file yields a line 1, even if it is empty."""
    delivery = open_delivery(spark, delivery, loaded)
    return (
        delivery.lines(layout)
        if isinstance(delivery, OpenFolder)
        else split_into_lines(delivery, layout)
    )


def split_into_lines(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Split a DataFrame of whole files into numbered lines.

    Small files are parsed without a shuffle. Large files are split into blocks of lines, which adaptive query
    execution rebalances across tasks according to their size.
    """

    def slice_block(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.slice("block", start, LINES_PER_BLOCK).alias("block"),
        )

    is_large = (
        F.coalesce(F.octet_length("csv_text"), F.lit(0)) > LARGE_FILE_THRESHOLD_BYTES
    )
    block_starts = F.sequence(F.lit(1), F.size("block"), F.lit(LINES_PER_BLOCK))
    rebalanced_df = (
        _to_single_block(files_df.filter(is_large), layout)
        .select(*_FILE_COLUMNS, F.inline(F.transform(block_starts, slice_block)))
        .hint("rebalance", "file_id", "start")
    )
    return _explode_numbered_lines(
        _to_single_block(files_df.filter(~is_large), layout).unionByName(rebalanced_df)
    )


def extract_header_names(
    delivery: DataFrame | OpenFolder, header_markers: list[str]
) -> DataFrame:
    """Return each distinct header `name`. A first line counts as a header if it contains one of `header_markers`."""
    first_lines_df = (
        delivery.first_lines()
        if isinstance(delivery, OpenFolder)
        else _extract_header_lines(delivery)
    )
    headers_df = first_lines_df.select(split_fields(F.col("header")).alias("names"))
    headers_df = headers_df.filter(F.arrays_overlap("names", F.lit(header_markers)))
    return headers_df.select(F.explode("names").alias("name")).distinct()


def read_quarantined_lines(
    spark: SparkSession, rejected: DataFrame, folders: list[str], layout: Layout
) -> DataFrame:
    """Return the raw rejected lines, each joined to its file's header as saved by `write_records`."""
    headers_df = _read_status_partition(
        spark, folders, "header", "file_id bigint, line_text string"
    )
    headers_df = headers_df.select(
        "file_id", _parse_header(F.col("line_text"), layout).alias("header")
    )
    return join_lookup(rejected, headers_df, ["file_id"]).select(
        *_FILE_COLUMNS, "line_no", "line_text"
    )


def _to_single_block(files_df: DataFrame, layout: Layout) -> DataFrame:
    lines = F.split(_normalize_line_endings("csv_text"), "\n")
    blocks_df = files_df.select(
        "file_id", "file_name", F.lit(1).alias("start"), lines.alias("block")
    )
    return blocks_df.withColumn("header", _parse_header(F.get("block", 0), layout))


def _explode_numbered_lines(blocks_df: DataFrame) -> DataFrame:
    lines_df = blocks_df.select(
        *_FILE_COLUMNS,
        "start",
        F.posexplode_outer("block").alias("offset", "line_text"),
    )
    return lines_df.select(
        *_FILE_COLUMNS,
        (F.col("start") + F.col("offset")).cast("bigint").alias("line_no"),
        "line_text",
    )


def _extract_header_lines(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.substring_index(_normalize_line_endings("csv_text"), "\n", 1).alias("header")
    )


def _normalize_line_endings(text: str) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))


def _add_line_positions(text: DataFrame) -> DataFrame:
    """Tag each line of a text scan with its file, its split and a position that is consecutive within the split."""
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def _compute_line_offsets(staged_df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    """Return each split's `file_id`, `header` (the file's first line) and `shift` from position to line number.

    First lines are looked up by position, because aggregating strings would sort all of a task's lines.
    """
    agg_exprs = [
        F.count("*").alias("n_lines"),
        F.min("position").alias("first_position"),
    ]
    splits_df = stored(
        staged_df.groupBy("file_name", "split").agg(*agg_exprs), "splits"
    )
    header_positions_df = splits_df.filter("split = 0").select(
        F.col("first_position").alias("position")
    )
    first_lines_df = join_lookup(
        staged_df.filter("split = 0"),
        header_positions_df,
        ["position"],
        "left_semi",
        hot_keys={},
    )
    headers_df = first_lines_df.select("file_name", F.col("line_text").alias("header"))
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("n_lines")
    return (
        splits_df.join(file_ids_df, "file_name")
        .join(headers_df, "file_name")
        .select(
            "file_name",
            "split",
            "file_id",
            "header",
            (n_preceding_lines + 1 - F.col("first_position")).alias("shift"),
        )
    )


def _list_new_files(
    spark: SparkSession, path: str, loaded: DataFrame | None
) -> DataFrame:
    """List the files that have not been loaded and assign each a new `file_id`, without reading their contents."""
    listing_df = list_files(spark, path)
    last_id = 0
    if loaded is not None:
        listing_df = listing_df.join(loaded, "file_name", "left_anti")
        last_id = loaded.agg(F.max("file_id")).first()[0] or 0
    return stored(
        with_rank(listing_df, ["file_name"], "file_id", start=last_id + 1), "new-files"
    )


def _parse_header(line: Column, layout: Layout) -> Column:
    """Parse a header into `n_fields` (null if malformed) and the `positions` of the layout's fields (-1 if missing)."""
    column_names = split_fields(line)

    def find_position(header: Column) -> Column:
        return (
            F.coalesce(F.array_position(column_names, header), F.lit(0)).cast("int") - 1
        )

    positions = F.transform(F.lit(layout.headers), find_position)
    return F.struct(
        F.array_size(column_names).alias("n_fields"), positions.alias("positions")
    )


def _is_header_missing(layout: Layout) -> Column:
    return (
        F.get("header.positions", layout.headers.index(layout.telltale)) < 0
        if layout.telltale
        else F.lit(False)
    )


def is_data_line() -> Column:
    """Return a condition that excludes the header and empty lines."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's typed columns to each line, plus a rejection `reason` that is null for valid lines.

    Missing columns and empty fields become null. The reason is the first match among 'no_header', 'bad_shape'
    (malformed quoting in the line or header, or a field count that differs from the header's), 'bad_date',
    'bad_number' and 'no_<name>' for a missing required field.
    """
    ordered_fields = F.transform(
        "header.positions",
        lambda position: F.nullif(F.get("_fields", position), F.lit("")),
    )
    raw_values = {
        field: F.get("_texts", index) for index, field in enumerate(layout.fields)
    }
    parsed_df = (
        lines_df.withColumn("_fields", split_fields(F.col("line_text")))
        .withColumn("_texts", ordered_fields)
        .withColumns(
            {
                field.name: parse_value(raw_values[field], field.type, layout.dates)
                for field in layout.fields
            }
        )
    )
    is_well_formed = F.coalesce(
        F.array_size("_fields") == F.col("header.n_fields"), F.lit(False)
    )
    reason = F.when(_is_header_missing(layout), "no_header").when(
        ~is_well_formed, "bad_shape"
    )
    for reason_code, data_types in (
        ("bad_date", {"date"}),
        ("bad_number", {"int", "bigint", "double"}),
    ):
        for field in layout.fields:
            if field.type in data_types:
                reason = reason.when(
                    raw_values[field].isNotNull() & F.col(field.name).isNull(),
                    reason_code,
                )
    for name in layout.required:
        reason = reason.when(F.col(name).isNull(), f"no_{name}")
    return align_columns(
        parsed_df.withColumn("reason", reason),
        [*lines_df.columns, *layout.names, "reason"],
    )


def parse_records(
    spark: SparkSession,
    delivery: Delivery,
    layout: Layout,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Read a delivery and parse its lines with `lines_to_records`."""
    return lines_to_records(read_lines(spark, delivery, layout, loaded), layout)


def lines_to_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into typed records with a `status` of 'header', 'accepted' or 'rejected'.

    Empty lines are skipped. Only headers and rejected lines retain their raw text.
    """
    is_first_line = F.col("line_no") == 1
    is_header = is_first_line & (
        (F.col("line_text") == "") | ~_is_header_missing(layout)
    )
    status = (
        F.when(is_header, "header")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    records_df = (
        parse_lines(lines_df.filter(is_first_line | is_data_line()), layout)
        .withColumn("status", status)
        .drop("header")
    )
    return records_df.withColumn(
        "line_text", F.when(F.col("status") != "accepted", F.col("line_text"))
    )


def write_records(records_df: DataFrame, folder: str) -> DataFrame:
    """Write typed rows and quarantined lines together, partitioned by status, so that each line is parsed once.

    Concurrent writers keep one file open per status. Otherwise Spark would buffer and sort each task's lines first.
    """
    return write_table(
        with_session_conf(records_df, _CONCURRENT_WRITERS_CONF), folder, ["status"]
    )


def read_accepted(spark: SparkSession, folders: list[str], layout: Layout) -> DataFrame:
    """Read the accepted, typed rows that `write_records` wrote to `folders`."""
    return _read_status_partition(
        spark, folders, "accepted", f"file_id bigint, line_no bigint, {layout.schema}"
    )


def read_quarantine(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the rejected lines that `write_records` wrote to `folders`, with their file, line number and reason."""
    return _read_status_partition(spark, folders, "rejected", QUARANTINE_SCHEMA)


def _read_status_partition(
    spark: SparkSession, folders: list[str], status: str, schema: str
) -> DataFrame:
    return read_folders(
        spark, [f"{folder}/status={status}" for folder in folders], schema
    )
