"""Web archives: exact round trips of pages made up for the test."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from panelcast.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>same</p>", 1), (5, "http://a.example/5", "<p>same</p>", 1), (3, None, "<p>same</p>", 1),
    (5, "http://a.example/5", "<p>same</p>", 1), (2, "http://b.example/x y\r\nWARC-Type: fake", "", 1), (4, "", None, 1),
    (6, "http://é.example/", "WARC/1.1\r\n\r\n" * 50, 1), (7, "u", "é中\x00\r\n" * 20_000, 1),
    (None, "u", "<p>same</p>", 1), (None, None, "alone", 1), (-8, "u", "<p>small", 1), (9, "u", "<p>small", 1),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(least: int) -> list[tuple]:
    newest: dict = {}
    for page, _, html, _ in PAGES:
        if page is not None:
            newest[html or ""] = max(page, newest.get(html or "", page))
    out = []
    for page, _, html, _ in PAGES:
        size = len((html or "").encode())
        revisit = page is not None and size >= least and page != newest[html or ""]
        out.append((page, size, digest(html), "revisit" if revisit else "response", newest[html or ""] if revisit else None))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, payload int")


@pytest.mark.parametrize("compression, least, broadcast", [("none", 0, 100), ("gzip", 9, 0), ("none", 0, 0)])
def test_archives_give_back_every_page(spark, pages, tmp_path, monkeypatch, compression, least, broadcast):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", broadcast)
    warc.write_warc(warc.page_records(pages, least), str(tmp_path / "a"), compression)
    assert sorted(map(tuple, warc.archived_pages(spark, str(tmp_path / "a")).collect()), key=str) == expected(least)
    stored = warc.read_warc(spark, str(tmp_path / "a")).where(F.col("record_id") == "urn:page:7").collect()
    assert [bytes(r.payload) for r in stored] == [PAGES[7][2].encode()]


def test_common_payloads_are_dealt_by_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", 0)
    rows = [(i, None, "x" if i % 2 else f"{i // 4}") for i in range(4000)]
    records = warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.record_id: r.refers_to for r in records.collect()}
    last = {html: i for i, _, html in rows}
    assert got == {f"urn:page:{i}": None if last[h] == i else f"urn:page:{last[h]}" for i, _, h in rows}


def test_filters_reach_the_reader_and_unlisted_files_are_ignored(spark, pages, tmp_path):
    path = str(tmp_path / "a")
    warc.write_warc(warc.page_records(pages), path)
    (tmp_path / "a" / "left-by-a-lost-task.warc").write_bytes(b"WARC/1.1\r\nbroken")
    found = warc.read_warc(spark, path, ["record_id"]).where("record_id = 'urn:page:7' AND record_id LIKE 'urn:%'")
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter" not in plan.split("BatchScan")[0]


class Counting(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def record(kind: str, payload: bytes) -> bytes:
    return warc.record_bytes(
        {"record_id": "urn:x:1", "record_type": kind, "target_uri": None, "date": "2031-01-01T00:00:00Z", "content_type": None,
         "payload_digest": digest(payload.decode()), "refers_to": None, "payload_bytes": None, "payload": payload}
    )


def test_unwanted_payloads_are_not_read():
    stream = Counting(record("response", b"x" * 1000) + record("resource", b"y" * 10) + record("response", b""))
    kept = list(warc.read_records(stream, lambda r: r["record_type"] == "resource", True, True))
    assert [r["payload"] for r in kept] == [b"y" * 10] and stream.taken == 10
    assert [r["payload_bytes"] for r in warc.read_records(io.BytesIO(stream.getvalue()), lambda r: True, False, False)] == [1000, 10, 0]


def test_foreign_archives_and_damage(spark, tmp_path):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:0>\r\nContent-Length: 4\r\nX-Long: a\r\n b\r\n\r\nk: v\r\n\r\n"
    with gzip.open(tmp_path / "one.warc.gz", "wb") as out:
        out.write(info + record("response", b"good"))
    rows = warc.read_warc(spark, str(tmp_path / "one.warc.gz")).collect()
    assert [(r.record_type, bytes(r.payload)) for r in rows] == [("warcinfo", b"k: v"), ("response", b"good")]
    damaged = io.BytesIO(record("response", b"good").replace(b"good", b"gone"))
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(damaged, lambda r: True, False, True))


def test_no_pages(spark, pages, tmp_path):
    warc.write_warc(warc.page_records(pages.limit(0)), str(tmp_path / "empty"))
    assert warc.archived_pages(spark, str(tmp_path / "empty")).isEmpty()
