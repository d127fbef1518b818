"""Deduplicated web archives. Each payload is stored once; duplicates are revisit records that reference the response.

Only headers are shuffled by payload digest, and the original for each digest is selected by partial aggregation, so
skew adds no cost, even when a third of all pages share one payload.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.documents import materialize_lookup, broadcast_if_small
from tillcast.llm.warc_files import read_archives, write_archives
from tillcast.sources.scratch import releases_scratch, stored

# The RFC 4648 base32 alphabet, and the WARC 1.1 revisit profile for identical payloads.
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_HTTP_HEADER = b"\r\n\r\n"


@releases_scratch
def write_deduplicated(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
    **file_options,
) -> DataFrame:
    """Write a record with new headers for each row of `page_id`, `url` and `html`, and return the manifest.

    The payload is `html`, as UTF-8 text or bytes; null is treated as empty. Among pages with identical payloads of at
    least `min_payload_bytes`, the one with the largest ID becomes the response and the rest become revisits. Null IDs
    sort lowest, and ties produce exactly one response. A null URL becomes `about:blank`, and tabs, line breaks and
    spaces in URLs are percent-encoded. Other columns are ignored, and empty input produces no archive files.
    Payloads are never truncated.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _with_digests(pages)
    is_dedup_eligible = F.col("payload_bytes") >= min_payload_bytes
    revisits = stored(
        _filter_revisits(captures.filter(is_dedup_eligible).drop("payload")), "revisits"
    )

    revisit_keys = revisits.select(
        "capture",
        (F.col("capture") == F.col("original.capture")).alias("is_also_original"),
    )
    revisit_keys = stored(revisit_keys.distinct(), "revisiting-captures")
    responses = captures.join(
        broadcast_if_small(revisit_keys, 32), "capture", "left_anti"
    )
    # Identical rows share a join key, so the anti join also drops originals with exact duplicates. Restore one of each.
    duplicate_keys = revisit_keys.filter("is_also_original")
    if not duplicate_keys.isEmpty():
        originals = captures.join(
            broadcast_if_small(duplicate_keys, 32), "capture", "left_semi"
        ).dropDuplicates(["capture"])
        responses = responses.union(originals)

    def build_record_id(*parts: Column) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(date), *parts))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    response_fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": build_record_id(
            F.when(is_dedup_eligible, F.col("capture")).otherwise(F.expr("uuid()"))
        ),
    }
    revisit_fields = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Record-ID": build_record_id(F.col("capture"), F.col("serial")),
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(F.col("original.capture")),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.lit(date),
    }
    records = _records(responses, response_fields, date, F.col("payload")).union(
        _records(revisits, revisit_fields, date, F.lit(b""))
    )
    return write_archives(records, folder, date, **file_options)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of archives.

    Each row has `archive`, `record_id`, `record_type`, `page_id`, `url` and `payload_digest`. Responses include a
    `payload`, from which the digest is recomputed. Revisits have no payload and may set `refers_to_record`.
    """
    fields, block = F.col("fields"), F.col("block")
    is_response = F.col("record_type") == "response"
    # Latin-1 maps each byte to one character, so character positions equal byte positions.
    header_end = F.instr(F.decode(block, "ISO-8859-1"), END_OF_HTTP_HEADER.decode())
    body = F.substr(block, F.nullif(header_end, F.lit(0)) + len(END_OF_HTTP_HEADER))
    is_http = fields["content-type"].startswith("application/http")
    payload = F.when(is_http, F.coalesce(body, F.lit(b""))).otherwise(block)
    declared_digest = F.upper(F.substring_index(fields["warc-payload-digest"], ":", -1))
    return (
        read_archives(spark, folder)
        .withColumn("record_type", fields["warc-type"])
        .filter(F.col("record_type").isin("response", "revisit"))
        .withColumn("payload", F.when(is_response, payload))
        .withColumn("sha1", F.sha1("payload"))
        .select(
            "archive",
            fields["warc-record-id"].alias("record_id"),
            "record_type",
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            F.when(is_response, _hex_to_base32(F.col("sha1")))
            .otherwise(declared_digest)
            .alias("payload_digest"),
            fields["warc-refers-to"].alias("refers_to_record"),
            "payload",
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return the headers from `read_captures`, with each revisit joined to the response that holds its payload.

    `payload_bytes` is the full payload size for both record types. A revisit gets the response's page ID as
    `refers_to`, its record ID as `refers_to_record` and its file as `refers_to_archive`. If several responses match
    the digest, the one with the largest page ID is used; if none match, these columns are null.
    """
    headers = stored(
        captures.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        ),
        "headers",
    )
    is_revisit = F.col("record_type") == "revisit"
    response = F.when(
        ~is_revisit, F.struct("page_id", "record_id", "archive", "payload_bytes")
    )
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.max(response).alias("original"), F.max(is_revisit).alias("is_revisited"))
        .filter(F.col("is_revisited") & F.col("original").isNotNull())
    )
    string_bytes = F.octet_length(
        F.concat_ws("", "payload_digest", "original.record_id", "original.archive")
    )
    original = F.when(is_revisit, F.col("original"))
    return (
        headers.join(
            materialize_lookup(originals, "revisited-responses", string_bytes + 48),
            "payload_digest",
            "left",
        )
        .withColumns(
            {
                "payload_bytes": F.coalesce("payload_bytes", original["payload_bytes"]),
                "refers_to": original["page_id"],
                "refers_to_record": original["record_id"],
                "refers_to_archive": original["archive"],
            }
        )
        .drop("original", "is_revisited")
    )


def restore_pages(captures: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the full payload as `html` for every capture, for text extraction or re-archiving.

    The payload is null for revisits with no matching response in `captures`.
    """
    responses = captures.filter(F.col("record_type") == "response")
    payloads = stored(
        responses.groupBy("payload_digest").agg(F.first("payload").alias("html")),
        "payloads",
    )
    return captures.join(payloads, "payload_digest", "left").select(
        "page_id", "url", "html"
    )


def _with_digests(pages: DataFrame) -> DataFrame:
    """Normalize the pages and add payload digests. Only identical rows share a `capture` hash."""
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    return (
        pages.select(
            F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        .withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.length("payload")})
        .withColumn("capture", F.md5(F.concat_ws(" ", "sha1", "url", "page_id")))
    )


def _filter_revisits(headers: DataFrame) -> DataFrame:
    """Return the headers of duplicate captures, excluding the `original` of each payload."""
    headers = stored(
        headers.withColumn("serial", F.monotonically_increasing_id()), "capture-headers"
    )
    sort_key = F.struct("page_id", "url", "capture", "serial")
    originals = headers.groupBy("sha1").agg(
        F.max(sort_key).alias("original"), F.count("*").alias("n_captures")
    )
    originals = materialize_lookup(
        originals.filter(F.col("n_captures") > 1),
        "originals",
        128 + F.octet_length("original.url"),
    )
    return headers.join(originals, "sha1").filter(
        F.col("serial") != F.col("original.serial")
    )


def _records(
    captures: DataFrame, type_fields: dict[str, Column], date: str, payload: Column
) -> DataFrame:
    fields = type_fields | {
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        "payload_bytes",
    )
    return captures.select(
        F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())).alias(
            "fields"
        ),
        F.concat(http_header.cast("binary"), F.lit(END_OF_HTTP_HEADER), payload).alias(
            "block"
        ),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex digest to base32. Each group of ten hex digits maps to eight base32 digits."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET
    )
