"""Read and write WARC 1.1 files (ISO 28500) as DataFrames of records, each with a header `fields` map and a `block`.

All I/O goes through Spark's text data source, which preserves raw bytes. Archives can therefore be stored on any file
system that Spark can access, using its credentials and commit protocol.
"""

import gzip
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.arrays import from_bytes, find_runs
from tillcast.session import map_concurrently
from tillcast.sources import files
from tillcast.sources.scratch import releases_scratch, new_temp_folder
from tillcast.sources.tables import create_small_df, write_table

MANIFEST = "manifest"
BATCH_BYTES = 4 << 20
START_OF_RECORD = "WARC/"
END_OF_RECORD = b"\r\n\r\n"
# A gzip member ends with its uncompressed size, so below 16 MB its last byte is zero and doubles as the line separator.
MEMBER_BYTES = 1 << 23
RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("block", pa.binary()),
    ]
)
_MEMBER_SCHEMA = pa.schema(
    [("name", pa.string()), ("offset", pa.int64()), ("data", pa.binary())]
)
_MANIFEST_SCHEMA = "name string, n_records long, n_bytes long"


@releases_scratch
def write_archives(
    records: DataFrame,
    folder: str,
    date: str,
    max_file_bytes: int = 1 << 28,
    level: int = 4,
) -> DataFrame:
    """Write `.warc.gz` files with per-record compression and return their manifest: `name`, `n_records`, `n_bytes`.

    Each task writes its own partition and rolls over to a new file after `max_file_bytes`. Spark commits the files of
    successful attempts, which are then renamed. They become part of the archive only once `<folder>/manifest` exists,
    which excludes orphaned files from lost executors or aborted runs. Raises `FileExistsError` if it already exists.
    """
    spark = records.sparkSession
    run_id = uuid.uuid4().hex
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder}/{MANIFEST} already exists")

    def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["fields"].to_pylist(), batch["block"])
        )
        serialized = (format_record(fields, block.as_py()) for fields, block in rows)
        for file_index, first_record in zip(count(), serialized):
            name = f"{run_id}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            n_bytes = 0
            for n_records, record in enumerate(
                chain([_format_warcinfo_record(name, date), first_record], serialized)
            ):
                for start in range(0, len(record), MEMBER_BYTES):
                    member = gzip.compress(
                        record[start : start + MEMBER_BYTES], level, mtime=0
                    )
                    yield name, n_bytes, member[:-1]
                    n_bytes += len(member)
                if n_records and n_bytes >= max_file_bytes:
                    break
            yield MANIFEST, file_index, json.dumps(
                {"name": name, "n_records": n_records, "n_bytes": n_bytes}
            ).encode()

    def rename_part_file(path: str) -> None:
        files.move_file(
            spark, path, f"{folder}/{path.split('/')[-2].removeprefix('name=')}"
        )

    staging = new_temp_folder(spark, "staging", beside=folder)
    lines = records.select("fields", "block").mapInArrow(
        lambda batches: _to_record_batches(compress_records(batches), _MEMBER_SCHEMA),
        from_arrow_schema(_MEMBER_SCHEMA),
    )
    sorted_df = lines.sortWithinPartitions("name", "offset").select(
        "name", F.col("data").cast("string")
    )
    sorted_df.write.partitionBy("name").option("maxRecordsPerFile", 0).text(
        staging, compression="none", lineSep="\0"
    )
    part_files = files.glob_paths(spark, staging, "name=*.warc.gz/part-*")
    map_concurrently(spark, rename_part_file, part_files)
    manifest = (
        spark.read.json(f"{staging}/name={MANIFEST}", _MANIFEST_SCHEMA, lineSep="\0")
        if part_files
        else None
    )
    return write_table(
        manifest or create_small_df(spark, [], _MANIFEST_SCHEMA), f"{folder}/{MANIFEST}"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in a folder as rows of `archive`, `fields` (with lowercase names) and `block`.

    If a manifest exists, only files from its run are read. Each `.warc.gz` file is streamed by one task. Uncompressed
    `.warc` files are loaded whole, since Spark would otherwise split them at arbitrary offsets. A truncated or invalid
    file fails the job with an error that includes its path.
    """

    def iter_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, memoryview]]:
        for batch in batches:
            for start, n_rows in zip(
                *find_runs(batch["path"].dictionary_encode().indices.to_numpy())
            ):
                yield batch["path"][start].as_py(), from_bytes(
                    batch["data"].slice(start, n_rows)
                ).values.data

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for path, file_chunks in groupby(iter_chunks(batches), itemgetter(0)):
            stream = io.BufferedReader(
                _ChunkStream(map(itemgetter(1), file_chunks)), 1 << 20
            )
            stream.read(len(START_OF_RECORD))
            yield from (
                (path, list(fields.items()), block)
                for fields, block in parse_records(stream, path)
            )

    pattern = "*.warc"
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        manifest_entry = spark.read.parquet(f"{folder}/{MANIFEST}").first()
        pattern = f"{manifest_entry.name.split('-')[0] if manifest_entry else MANIFEST}-{pattern}"
    compressed = spark.read.text(
        folder, lineSep=START_OF_RECORD, pathGlobFilter=f"{pattern}.gz"
    )
    uncompressed = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    # Restore the separator before every chunk. `iter_records` skips the extra one at the start of each file.
    data = F.concat(
        F.lit(START_OF_RECORD.encode()), F.col("value").cast("binary")
    ).alias("data")
    chunk_dfs = [
        df.select(F.col("_metadata.file_path").alias("path"), data)
        for df in (compressed, uncompressed)
    ]
    return DataFrame.union(*chunk_dfs).mapInArrow(
        lambda batches: _to_record_batches(iter_records(batches), RECORD_SCHEMA),
        from_arrow_schema(RECORD_SCHEMA),
    )


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding `Content-Length`."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            END_OF_RECORD,
        ]
    )


def parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline(64):
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has something other than a WARC record where one should start"
            )
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        block = stream.read(int(length)) if length.isdigit() else None
        if block is None or stream.read(len(END_OF_RECORD)) != END_OF_RECORD:
            raise ValueError(
                f"{path} has a record that is cut short or states no length"
            )
        yield fields, block


def _format_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields.items(), b"software: tillcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about `BATCH_BYTES`, estimating each row's size from its last value."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1]) + 1024
        if n_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema)


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte chunks."""

    def __init__(self, chunks: Iterator[memoryview]):
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._chunks, self._rest)
        data, self._rest = chunk[: len(buffer)], chunk[len(buffer) :]
        buffer[: len(data)] = data
        return len(data)
