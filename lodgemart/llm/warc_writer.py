"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm import storage
from lodgemart.llm.sidecars import left_join_without_shuffle
from lodgemart.llm.tasks import Columns, map_batches, text_or_empty
from lodgemart.sources.filesystem import FileSystem
from lodgemart.sources.scratch import materialize, scratch_scope

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 1000
# Extension field (permitted by the WARC spec) that holds the page key.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3

_CRLF = "\r\n"


def _record_id(page: Column, digest: Column) -> Column:
    """Build a deterministic name-based UUID, so revisits can reference their response and retries are idempotent."""
    name_hash = F.md5(F.concat(F.to_json(page), digest))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_target_uri(url_col: str) -> Column:
    """Percent-encode CR and LF in a URL to prevent header injection. Null or empty URLs become `about:blank`."""
    escaped = F.replace(
        F.replace(text_or_empty(url_col), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    return F.when(escaped == "", "about:blank").otherwise(escaped)


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize the non-null fields as a header terminated by a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF)).cast("binary")


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    page, original, payload, digest = (
        F.col(name) for name in ("page", "original", "payload", "digest")
    )
    is_revisit = original.isNotNull() & ~page["id"].eqNullSafe(original["id"])
    warc_date = F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(payload),
    }
    block = F.concat(
        _header("HTTP/1.1 200 OK", http_headers),
        F.when(is_revisit, b"").otherwise(payload),
    )
    warc_headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["uri"],
        PAGE_ID_FIELD: page["id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, digest)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _header("WARC/1.1", warc_headers), "block", F.lit(2 * _CRLF.encode())
    )
    return pages.withColumn("block", block).select(record.alias("record"))


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    key: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> None:
    """Write one WARC record per row to a new folder, with one archive per task and one gzip member per record.

    Among identical payloads of at least `min_revisit_bytes`, the row with the largest integer `key` is written as
    a response and the rest as revisits; null keys sort lowest. Rows tied on the largest key are all responses, and
    duplicate rows produce duplicate records. Null payloads are written as empty, null or empty URLs become
    `about:blank`, and line breaks in URLs are percent-encoded. `captured_at` must be in UTC. A `_SUCCESS` marker
    is written on completion.

    Payloads are compared by SHA-1 digest and are never shuffled, regardless of the number of duplicates.
    """
    spark = pages.sparkSession
    folder = storage.resolve_new_folder(spark, folder)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for first_batch in batches:
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
            with storage.new_file(path) as file:
                for record in chain.from_iterable(
                    batch["record"] for batch in chain([first_batch], batches)
                ):
                    file.write(
                        gzip.compress(record.as_py(), GZIP_LEVEL, mtime=0)
                        if compress
                        else record.as_py()
                    )
            yield [[path]]

    page = F.struct(
        F.col(key).cast("long").alias("id"), _escape_target_uri(url_col).alias("uri")
    )
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    large_pages = hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    with scratch_scope(spark):
        duplicate_digests = materialize(digest_groups.filter("pages > 1").drop("pages"))
        records = _build_records(
            left_join_without_shuffle(hashed_pages, duplicate_digests, ["digest"]),
            captured_at,
        )
        map_batches(records, write_archive, "archive string").write.format("noop").mode(
            "append"
        ).save()
    FileSystem(spark, folder).create_text(f"{folder}/_SUCCESS", "")
