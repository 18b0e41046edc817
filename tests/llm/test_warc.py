"""WARC reader and writer tests. All pages and archives are synthetic, including adversarial and corrupt ones."""

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from lodgemart.llm import storage
from lodgemart.llm.warc_reader import (
    CorruptArchiveError,
    build_payload_index,
    read_warc,
)
from lodgemart.llm.warc_writer import write_warc
from tests.support import assert_rows, make_df, values

NOON = datetime(2026, 5, 1, 12)
PAGES_SCHEMA = "page_id long, url string, html string"


def record(block, declared=None):
    length = len(block) if declared is None else declared
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %06d\r\n\r\n%s\r\n\r\n"
        % (length, block)
    )


def read_payloads(spark, archive_dir, **options):
    return [
        row.payload
        for row in read_warc(spark, str(archive_dir), **options)
        .orderBy("path", "offset")
        .collect()
    ]


@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_records_embedded_in_payloads_are_not_parsed_as_records(
    spark, as_if_huge, tmp_path, split_bytes
):
    embedded_records = record(b"one") + record(b"two")
    last_block = b"the last"
    record_sharing_outer_trailer = record(b"stowaway")[:-4]
    header_spanning_next_record = record(b"", declared=len(record(last_block)))[:-4]
    blocks = [
        embedded_records,
        b"",
        record_sharing_outer_trailer,
        b"WARC/1.0\r\n" * 300,
        record(b"", 999_999),
        header_spanning_next_record,
        last_block,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, blocks)))
    # At compression level 0, a gzip member stores its payload verbatim, so it can contain whole members of another archive.
    gzip_blocks = [
        gzip.compress(record(b"one")) + gzip.compress(record(b"two")),
        b"\x1f\x8b\x08" * 50,
        b"x" * 30_000,
    ]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in gzip_blocks)
    )
    (tmp_path / "empty.warc").touch()
    assert (
        read_payloads(spark, tmp_path, split_bytes=split_bytes) == blocks + gzip_blocks
    )


def test_reads_huge_header_and_payload_resembling_unterminated_header(spark, tmp_path):
    url = "http://a.example/" + "x" * 3_000_000
    unterminated_header = "Field: WARC/1.0\r\n" * 20_000
    write_warc(
        make_df(PAGES_SCHEMA, [(1, url, unterminated_header)]),
        f"{tmp_path}/archives",
        NOON,
        compress=False,
    )
    assert values(read_warc(spark, f"{tmp_path}/archives"), "url", "payload") == [
        (url, unterminated_header.encode())
    ]


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(b"cut short")[:-9] + record(b"unreachable")
    )
    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        read_warc(spark, str(tmp_path))
    assert read_payloads(spark, tmp_path, salvage=True) == [b"whole"]


def test_file_writes_are_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(ConnectionError), storage.new_file(f"{tmp_path}/a.warc") as file:
        file.write(record(b"half")[:20])
        raise ConnectionError("lost on purpose")
    for _ in range(2):
        with storage.new_file(f"{tmp_path}/b.warc") as file:
            file.write(record(b"whole"))
    assert read_payloads(spark, tmp_path) == [b"whole"]


def test_written_archive_conforms_to_warc_spec(tmp_path):
    pages_df = make_df(PAGES_SCHEMA, [(1, "http://a.example/\r\nWARC-Type: x", "é")])
    archive_dir = tmp_path / "archives"
    write_warc(pages_df, str(archive_dir), NOON)
    (archive,) = archive_dir.glob("*.warc.gz")
    header, http_header, payload, trailing_bytes = gzip.decompress(
        archive.read_bytes()
    ).split(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, payload, trailing_bytes) == ("WARC/1.1", "é".encode(), b"")
    assert fields.pop("WARC-Record-ID").startswith("<urn:uuid:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2026-05-01T12:00:00Z",
        "WARC-Target-URI": "http://a.example/%0D%0AWARC-Type: x",
        "WARC-Page-ID": "1",
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http_header) + 4 + len(payload)),
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir), NOON)


@pytest.mark.parametrize("compress", [True, False])
def test_large_payloads_are_deduplicated(spark, as_if_huge, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = record(b"quoted").decode() * 20_000
    rows = [
        (1, "u", large_html),
        (9, None, large_html),
        (None, "u", large_html),
        (2, "u", small_html),
        (3, "u", small_html),
        (4, "", None),
    ]
    archive_dir = f"{tmp_path}/web archives"
    write_warc(
        make_df(
            PAGES_SCHEMA, [*rows, rows[0], rows[1], (5, "u", huge_html)]
        ).repartition(2),
        archive_dir,
        NOON,
        compress=compress,
    )
    records_df = read_warc(spark, archive_dir, split_bytes=500_000)
    assert Path(archive_dir, "_SUCCESS").exists()
    assert (
        values(records_df.filter("record_type = 'revisit'"), "payload") == [(b"",)] * 3
    )
    revisits = [(page_id, 1000, "revisit", 9) for page_id in (1, 1, None)]
    sizes = [(9, 1000), (9, 1000), (2, 999), (3, 999), (4, 0), (5, len(huge_html))]
    responses = [(page_id, size, "response", None) for page_id, size in sizes]
    assert_rows(
        build_payload_index(records_df),
        "page_id payload_bytes record_type refers_to",
        revisits + responses,
    )


def test_pages_stay_in_scan_partitions_when_duplicates_exceed_broadcast_limit(
    spark, as_if_huge, tmp_path
):
    pages_df = spark.range(0, 90, 1, 3).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(string(id % 30), 1000) AS html"
    )
    pages_df.write.parquet(f"{tmp_path}/pages")
    write_warc(spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/archives", NOON)
    records_df = read_warc(spark, f"{tmp_path}/archives")
    written_page_ids = [
        page_id
        for (page_id,) in values(records_df.orderBy("path", "offset"), "page_id")
    ]
    assert [page_id % 30 for page_id in written_page_ids] == list(range(30)) * 3
    expected = [
        (page_id, 60 + page_id % 30 if page_id < 60 else None) for page_id in range(90)
    ]
    assert_rows(build_payload_index(records_df), "page_id refers_to", expected)
