"""Read WARC archives of any size in parallel splits, ignoring false record boundaries inside payloads.

A task that starts mid-file cannot identify record boundaries reliably, because a payload may embed a record or a
whole archive. Tasks therefore emit every candidate with the offset of its successor, and only candidates reachable
from the start of the file through this chain are records. Pointer jumping finds them in a logarithmic number of
iterations. To reduce the data per iteration, each task first merges contiguous candidates into runs, and the
pointers link runs instead of individual records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm import ragged, storage
from lodgemart.llm.tasks import Columns, map_batches
from lodgemart.llm.warc_writer import PAGE_ID_FIELD, RESPONSE, REVISIT
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.skew import get_shuffle_partitions
from lodgemart.sources.scratch import materialize, temporarily_stored

SPLIT_BYTES = 4 * 1024**2

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Real headers have about a dozen lines. The line limit avoids quadratic time on payloads that look like one huge header.
_HEADER_LINES = re.compile(
    rb"WARC/1\.\d\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n){0,500}+"
)
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HOLDS_HTTP = re.compile(rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_STEP_BYTES = 8192


class CorruptArchiveError(Exception):
    """Raised when the record chain ends before EOF or a gzip member does not contain exactly one record."""


class _FileSplit:
    """A byte range of a file, buffered in memory. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._data = file.read_at(min(stop + _STEP_BYTES, self._size) - start, start)
        self._is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each complete candidate record that starts in this split."""
        magic, find_end = (
            (_GZIP_MAGIC, self._member_end)
            if self._is_compressed
            else (_PLAIN_MAGIC, self._record_end)
        )
        for match in re.finditer(re.escape(magic), self._data):
            offset = self._start + match.start()
            if offset < self._stop and (next_offset := find_end(offset)):
                yield offset, next_offset

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if offset + length <= self._start + len(self._data):
            return self._data[offset - self._start : offset - self._start + length]
        return self._file.read_at(length, offset) if length > 0 else b""

    def _record_end(self, offset: int) -> int | None:
        header = self._header(offset)
        length_match = _CONTENT_LENGTH.search(header)
        if not length_match:
            return None
        block_end = offset + len(header) + int(length_match[1])
        return (
            block_end + len(_BLANK_LINE)
            if self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _header(self, offset: int, length: int = 1024) -> bytes:
        """Read the header at `offset`, including its trailing blank line. Return empty bytes if it is malformed."""
        buffer = self._read(offset, length)
        header_match = _HEADER_LINES.match(buffer)
        if not header_match:
            return b""
        line_end = buffer.find(b"\r\n", header_match.end())
        if line_end < 0 and len(buffer) == length:
            return self._header(offset, 8 * length)
        return buffer[: line_end + 2] if line_end == header_match.end() else b""

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        try:
            while not decompressor.eof and (
                compressed := self._read(offset, _STEP_BYTES)
            ):
                decompressor.decompress(compressed)
                offset += len(compressed)
        except zlib.error:
            return None
        return offset - len(decompressor.unused_data) if decompressor.eof else None


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for split in _iter_rows(batches):
        with storage.open_file(split["path"]) as file:
            candidates = list(
                _FileSplit(file, split["start"], split["stop"]).candidates()
            )
        if candidates:
            offsets, next_offsets = np.array(candidates).T
            run_bounds = np.flatnonzero(
                np.concatenate([[True], offsets[1:] != next_offsets[:-1], [True]])
            )
            run_starts = offsets[run_bounds[:-1]]
            run_ends = next_offsets[run_bounds[1:] - 1]
            yield [split["path"]] * len(run_starts), run_starts, ragged.to_lists(
                offsets, run_bounds
            ), run_ends


def _find_reachable_runs(runs: DataFrame) -> DataFrame:
    """Return the `path` and `head` of each run reachable from offset 0, and its first reachable offset as `entry`.

    Uses pointer jumping: each run points 1, 2, 4, ... runs ahead in the chain. In each iteration, runs known to be
    reachable mark their targets as reachable, and then every pointer doubles its distance.
    """
    spark = runs.sparkSession
    run_by_offset = runs.select(
        "path", F.col("head").alias("target"), F.explode("offsets").alias("exit")
    )
    edges = runs.select("path", "head", "exit").join(
        run_by_offset, ["path", "exit"], "left"
    )
    initial_entry = F.when(F.col("head") == 0, F.col("head"))
    pointers = edges.select(
        "path",
        "head",
        initial_entry.alias("entry"),
        "target",
        F.col("exit").alias("landing"),
    )
    with ExitStack() as stack:
        while True:
            pointers = stack.enter_context(temporarily_stored(pointers, spark))
            if pointers.filter("head = 0 AND target IS NOT NULL").isEmpty():
                return materialize(
                    pointers.filter("entry IS NOT NULL").select("path", "head", "entry")
                )
            reached = pointers.filter("entry IS NOT NULL").selectExpr(
                "path", "target AS head", "landing AS marked"
            )
            next_hops = pointers.selectExpr(
                "path",
                "head AS target",
                "target AS next_target",
                "landing AS next_landing",
            )
            # Join runs without a target to themselves to avoid skew from null join keys.
            marked = pointers.join(reached, ["path", "head"], "left").withColumn(
                "target", F.coalesce("target", "head")
            )
            pointers = marked.join(next_hops, ["path", "target"]).selectExpr(
                "path",
                "head",
                "coalesce(entry, marked) AS entry",
                "next_target AS target",
                "next_landing AS landing",
            )


def _find_verified_runs(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return runs of verified records with their `path`, record `offsets` and end offset (`exit`)."""
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.select("path", starts.alias("start")).withColumn(
        "stop", F.col("start") + split_bytes
    )
    schema = "path string, head long, offsets array<long>, exit long"
    candidate_runs = map_batches(
        splits.repartition(get_shuffle_partitions(splits)), _find_runs, schema
    )
    with temporarily_stored(candidate_runs, files.sparkSession) as runs:
        reachable_offsets = F.filter("offsets", lambda offset: offset >= F.col("entry"))
        return materialize(
            runs.join(_find_reachable_runs(runs), ["path", "head"]).select(
                "path", reachable_offsets.alias("offsets"), "exit"
            )
        )


def _parse_record(record: bytes, location: str) -> tuple[str, str | None, bytes]:
    """Parse a record into its WARC header, optional HTTP header and payload."""
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, _GZIP_FORMAT)
    header, _, rest = record.partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(header + b"\r\n")
    if (
        not header.startswith(_PLAIN_MAGIC)
        or not length_match
        or rest[int(length_match[1]) :] != _BLANK_LINE
    ):
        raise CorruptArchiveError(
            f"the gzip member at {location} doesn't hold exactly one record"
        )
    block = rest[: int(length_match[1])]
    if not _HOLDS_HTTP.search(header):
        return header.decode(errors="replace"), None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return header.decode(errors="replace"), http_header.decode("latin-1"), payload


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for run in _iter_rows(batches):
        path, offsets = run["path"], run["offsets"]
        with storage.open_file(path) as file:
            data = file.read_at(run["exit"] - offsets[0], offsets[0])
        records = (
            _parse_record(
                data[start - offsets[0] : end - offsets[0]], f"{path}, byte {start}"
            )
            for start, end in pairwise(chain(offsets, [run["exit"]]))
        )
        yield [path] * len(offsets), offsets, *map(list, zip(*records))


def header_field(name: str, header: str = "header") -> Column:
    """Extract the value of the first header field called `name` (case-insensitive), or null if missing or empty."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read all records from the `.warc` and per-record compressed `.warc.gz` files in a folder.

    The columns are `path`, `offset`, `record_type`, `record_id`, `url`, `page_id`, `refers_to_record`, the full
    `header`, `http_header` and `payload`. Missing fields are null, and empty files are skipped. A broken record
    chain raises `CorruptArchiveError`, unless `salvage` is set, which returns the records before the break.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files = listing.select("path", "length").filter("length > 0")
    runs = _find_verified_runs(files, split_bytes)
    if not salvage:
        run_ends = runs.select("path", F.col("exit").alias("length"))
        for corrupt_file in files.join(run_ends, ["path", "length"], "left_anti").take(
            1
        ):
            raise CorruptArchiveError(
                f"the records of {corrupt_file.path} end before the file does"
            )

    schema = (
        "path string, offset long, header string, http_header string, payload binary"
    )
    return map_batches(
        runs.repartition(get_shuffle_partitions(runs)), _read_runs, schema
    ).select(
        "path",
        "offset",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Target-URI").alias("url"),
        header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        header_field("WARC-Refers-To").alias("refers_to_record"),
        "header",
        "http_header",
        "payload",
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response and revisit.

    The size and hex SHA-1 digest are computed from the stored payload. A revisit takes both from its original
    response, whose page id is `refers_to`. All three are null if that response is missing from `records`.
    """
    metadata_cols = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    metadata = materialize(
        records.select(
            "page_id", *metadata_cols, "record_type", "record_id", "refers_to_record"
        )
    )
    responses, revisits = (
        metadata.filter(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = revisits.select("page_id", "record_type", "refers_to_record")
    resolved_revisits = lookup_join(
        revisits, originals.distinct(), ["refers_to_record"], spread_by=["page_id"]
    )
    payload_index = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return payload_index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
