"""Tests for the content-addressed archive and WARC file I/O."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from fleetmart.llm import queries
from fleetmart.llm.warc_files import parse_records, read_warc_files, write_warc_files
from fleetmart.llm.web_archive import (
    archive_pages,
    archive_records,
    parse_page_records,
    restore_records,
)
from tests.llm.corpus import assert_matches_sql, sorted_rows, with_conflicting_columns

HUNDRED_BYTES, SMALL = "é" * 50, "x" * 99
# This payload mimics WARC record framing, and one URL below attempts header injection.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 50_000
PAGES = [
    (7, "http://example.org/a", HUNDRED_BYTES, "revisit", 3),
    (3, "http://example.org/ü b", HUNDRED_BYTES, "response", None),
    (3, "http://example.org/ü b", HUNDRED_BYTES, "response", None),
    (None, "", HUNDRED_BYTES, "revisit", 3),
    (4, None, SMALL, "response", None),
    (5, "http://example.org/\r\nRefers-To-Page-ID: 1", SMALL, "response", None),
    (8, "http://example.org/c", None, "response", None),
    (9, "http://example.org/d", "", "response", None),
    (10, "http://example.org/e", WARC_LIKE_PAYLOAD, "response", None),
]


def make_pages_df(spark, rows):
    schema = "page_id long, url string, html string"
    pages_df = spark.createDataFrame([row[:3] for row in rows], schema)
    return with_conflicting_columns(pages_df)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    archive_pages(make_pages_df(spark, PAGES), archive_dir)
    return archive_dir


def test_restores_record_types_and_deduplicates_payloads(spark, archive):
    expected = []
    for page_id, _, html, record_type, original_page_id in PAGES:
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, original_page_id))
    parsed_df = parse_page_records(restore_records(spark, archive))
    assert sorted_rows(parsed_df.drop("url", "record_bytes")) == sorted_rows(expected)
    assert spark.read.parquet(f"{archive}/payloads").count() == 4


def test_records_round_trip_through_warc_files_byte_for_byte(spark, archive, tmp_path):
    records_df = restore_records(spark, archive)
    warc_dir = tmp_path / "a b"
    second_archive = str(tmp_path / "c")
    write_warc_files(records_df, str(warc_dir), file_bytes=600)
    archive_records(read_warc_files(spark, str(warc_dir)), second_archive)
    assert sorted_rows(
        restore_records(spark, second_archive).select("record")
    ) == sorted_rows(records_df.select("record"))

    parsed_records = [
        record
        for file in warc_dir.glob("*.gz")
        for record in parse_records(gzip.open(file))
    ]
    headers = [
        dict(
            line.split(": ", 1)
            for line in header.decode().split("\r\n\r\n")[0].split("\r\n")[1:]
        )
        for header, _ in parsed_records
    ]
    response_ids = {
        fields["WARC-Record-ID"] for fields in headers if fields.get("Page-ID") == "3"
    }
    assert {fields.get("WARC-Refers-To") for fields in headers} == {None, *response_ids}


def test_archives_records_with_duplicates_and_nulls(spark, output):
    rows = [(b"head", b"body"), (b"head", b"body"), (b"head", None), (None, b"body")]
    records_df = spark.createDataFrame(rows, "header binary, payload binary")
    archive_records(with_conflicting_columns(records_df), output)
    assert sorted_rows(
        restore_records(spark, output).select("payload", "record")
    ) == sorted_rows(
        [(b"body", b"headbody\r\n\r\n")] * 2 + [(b"", b"head\r\n\r\n"), (b"body", None)]
    )


def test_reads_third_party_warc_files_and_rejects_truncated_file(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  3\r\n\r\n"
    Path(tmp_path, "crawl.warc").write_bytes((header + b"\xff\0\n\r\n\r\n") * 2)
    assert (
        sorted_rows(read_warc_files(spark, str(tmp_path)))
        == [(header, b"\xff\0\n")] * 2
    )
    Path(tmp_path, "cut.warc.gz").write_bytes(gzip.compress(header + b"\xff"))
    with pytest.raises(PySparkException, match="cut short"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_restore_fails_on_tampered_payload(spark, archive, output):
    spark.read.parquet(f"{archive}/headers").write.parquet(f"{output}/headers")
    tampered_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", lit(b"forged")
    )
    tampered_df.write.parquet(f"{output}/payloads")
    with pytest.raises(PySparkException, match="altered payload"):
        restore_records(spark, output).collect()


def test_empty_input_writes_empty_archive(spark, output):
    archive_pages(make_pages_df(spark, []), output)
    assert parse_page_records(restore_records(spark, output)).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    result = queries.warc_archive(spark, sample)
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, sample, "pages")
