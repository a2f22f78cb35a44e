"""Web archives by an exact round trip of made-up pages with odd rows."""

import gzip
import hashlib

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from txnrisk.llm import web_archives
from txnrisk.llm.tables import share_package
from txnrisk.runtime import fresh_dir

LONG = "<p>" + "The mill by the river was sold. " * 5
PAGES = [
    (5, "http://a.example/1?q=ü#x", LONG), (3, None, LONG), (9, "line\r\nbreak", LONG), (None, "http://a.example/2", LONG),
    (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (10, "u", "é" * 49), (11, "u", "é" * 49), (12, "u", "é" * 50),
    (13, "u", "é" * 50), (14, "u", "WARC/1.1\r\n\r\n\x1f\x00" * 20_000), (15, "u", "text\r\n\r\nafter a blank line"),
]


@pytest.fixture(scope="module")
def archives(spark):
    share_package(spark)
    pages = spark.createDataFrame([(*p, "x", "x") for p in PAGES], "page_id long, url string, html string, digest string, first_id string")
    return web_archives.write_archives(pages.repartition(3), fresh_dir(spark, "archives")).cache()


@pytest.mark.parametrize("range_bytes", [37, 1_000, 1 << 25])
def test_pages_come_back_whole_from_ranges_of_any_size(archives, range_bytes):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, h in PAGES if h == html and i is not None)
        revisit = len(payload) >= 100 and first != page_id
        kind = ("revisit", first) if revisit else ("response", None)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    found = web_archives.read_pages(archives, range_bytes=range_bytes).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_records_hold_payloads_and_standard_fields(spark, archives):
    records = {r["record_id"]: r for r in web_archives.read_records(archives).collect()}
    assert len(records) == len(PAGES) == archives.agg({"records": "sum"}).first()[0]
    responses = [r["payload"].decode() for r in records.values() if r["record_type"] == "response"]
    repeated = [LONG] * 3 + ["é" * 50]
    assert sorted(responses + repeated) == sorted(html or "" for _, _, html in PAGES)
    assert all(r["payload"] is None and records[r["refers_to"]]["payload"] for r in records.values() if r["record_type"] == "revisit")
    assert {r["target_uri"] for r in records.values()} >= {None, "http://a.example/1?q=%C3%BC#x", "line%0D%0Abreak"}
    folder = archives.first()["path"].rsplit("/", 1)[0]
    listed = {(r["path"].removeprefix("file:"), r["length"]) for r in web_archives.list_archives(spark, folder).collect()}
    assert listed == {(r["path"].removeprefix("file:"), r["length"]) for r in archives.collect()}


def test_empty_tables(spark, archives):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.write_archives(none, fresh_dir(spark, "archives")).count() == 0
    assert web_archives.read_pages(archives.limit(0)).count() == 0


def test_other_members_and_bytes_between_records(tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    parts = [b"\x1f\x8b\x08 not a member", gzip.compress(record), b"\x00" * 9, gzip.compress(b"no record"), gzip.compress(record)]
    path = tmp_path / "made-up.warc.gz"
    path.write_bytes(b"".join(parts))
    with LocalFileSystem().open_input_file(str(path)) as file:
        assert list(web_archives.records_from(file, 0, path.stat().st_size)) == [record] * 2
        first = len(parts[0])
        assert list(web_archives.records_from(file, first, first + 1)) == [record]
        assert list(web_archives.records_from(file, first + 1, first + len(parts[1]))) == []
    assert web_archives.decode_record(record)["payload"] == b"abcd"
    with pa.BufferReader(parts[1][:-9]) as cut_off, pytest.raises(ValueError, match="inside the record"):
        list(web_archives.records_from(cut_off, 0, len(parts[1]) - 9))
