"""Archive web pages with payload deduplication, and read them back."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    expr,
    format_string,
    lit,
    lpad,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    substring,
    to_json,
    translate,
    when,
)

from tidyroll.llm.common.columns import digest, coalesce_empty
from tidyroll.llm.warc.source import read_warc, write_warc
from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise, temporary_scratch

_PAGE_ID_FIELD = "X-Page-ID"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets of Spark and RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CAPTURE_COLUMNS = ["page_id", "url", "digest"]


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html`, dated `captured_at` (default: now).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest ID is
    written as a response and the others as revisits that refer to it. Smaller payloads are always responses.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL is written as
    `about:blank`. Null IDs sort last, ties are broken by URL, and a duplicate row becomes a revisit of
    its first copy. Other columns are ignored, and empty input produces an empty folder.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumn("digest", F.sha1("payload"))
    with temporary_scratch(pages.sparkSession):
        records = _records(
            _with_originals(hashed),
            min_revisit_bytes,
            captured_at or datetime.now(timezone.utc),
        )
        write_warc(records, folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by one `archive_pages` call, resolving each revisit to its original response.

    Returns `page_id`, `url`, `record_type`, the original response's page ID as `refers_to`, the full
    `payload`, and its `payload_bytes` and base-32 SHA-1 `payload_digest`, both computed from the bytes
    read. Payloads are not shuffled unless `payload` is selected.
    """
    page_id = col("headers")[_PAGE_ID_FIELD.lower()].cast("bigint")
    responses = read_warc(
        spark,
        folder,
        "record_type = 'response'",
        ["record_type", "record_id", "headers", "payload"],
    )
    payloads = responses.select(
        col("record_id").alias("response"),
        page_id.alias("response_page"),
        "payload",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("digest"),
    )
    columns = ["record_type", "record_id", "refers_to", "target_uri", "headers"]
    records = read_warc(
        spark, folder, "record_type IN ('response', 'revisit')", columns
    ).select(
        page_id.alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        "record_id",
        coalesce("refers_to", "record_id").alias("response"),
    )
    return look_up(
        materialise(records, "records"), payloads, ["response"], ["record_id"], "left"
    ).select(
        "page_id",
        "url",
        "record_type",
        expr("if(record_type = 'revisit', response_page, NULL) AS refers_to"),
        "payload",
        "payload_bytes",
        _hex_to_base32(col("digest")).alias("payload_digest"),
    )


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add the `original` page for each payload, and a `copy` number that distinguishes duplicate rows."""
    captures = materialise(pages.select(_CAPTURE_COLUMNS).distinct(), "captures")
    original_expr = "min(struct(page_id IS NULL AS nameless, page_id, url))"
    originals = materialise(
        summarise(captures, ["digest"], original=original_expr, size="count(*)"),
        "originals",
    )
    resolved_captures = look_up(
        captures, originals, ["digest"], ["page_id", "url"], size="size"
    )

    # Count duplicate rows before the only payload shuffle. The join uses the same key, so it reuses that partitioning.
    capture_key = digest(_serialise_key(*map(col, _CAPTURE_COLUMNS))).alias("capture")
    first_value_aggs = {name: f"first({name})" for name in pages.columns}
    deduplicated = summarise(
        pages.select(capture_key, "*"),
        ["capture"],
        copies="count(*)",
        **first_value_aggs,
    )
    joined = deduplicated.join(
        resolved_captures.select(capture_key, "original"), "capture"
    )
    return joined.selectExpr("*", "explode(sequence(1, copies)) AS copy")


def _records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    is_original = expr(
        "page_id <=> original.page_id AND url <=> original.url AND copy = 1"
    )
    payload_bytes = octet_length("payload")
    original = col("original")
    is_revisit = ~is_original & (payload_bytes >= min_revisit_bytes)
    date = lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    extra_headers = {
        _PAGE_ID_FIELD: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(original.url)),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    http_header = format_string(_HTTP_HEADER, payload_bytes).cast("binary")
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id"), col("url"), col("copy")).alias("record_id"),
        date.alias("date"),
        _target_uri(col("url")).alias("target_uri"),
        concat(lit("sha1:"), _hex_to_base32(col("digest"))).alias("payload_digest"),
        when(is_revisit, _record_id(original.page_id, original.url, lit(1))).alias(
            "refers_to"
        ),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )


def _target_uri(url: Column) -> Column:
    return coalesce(url, lit("about:blank"))


def _serialise_key(*parts: Column) -> Column:
    return to_json(array(*(part.cast("string") for part in parts)))


def _record_id(page_id: Column, url: Column, copy_number: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without coordination between tasks."""
    name = _serialise_key(page_id, url, col("digest"), copy_number)
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base 32, mapping each group of ten hex digits to eight base-32 digits."""
    groups = (
        lpad(conv(substring(sha1, offset + 1, 10), 16, 32), 8, "0")
        for offset in range(0, 40, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
