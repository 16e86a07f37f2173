import hashlib
import io
from collections import Counter

import pytest

from creditmart.llm import warc

LONG = "<p>größer</p>" * 100


def test_pages_come_back_from_their_archives(spark):
    rows = [(i, f"https://example.org/{i}", LONG) for i in range(5)]
    rows += [(5, None, None), (6, "https://example.org/ä b\r\nX: y", ""), (7, "u", "short"), (8, "u", "short"), (9, "u", "\r\n\r\n" + "x" * 3_000_000), (9, "u", LONG), (4, "again", LONG), (None, "u", "no identifier")]
    rows += [(100 + i, f"https://example.org/{i}", f"<html>page {i} " + "text " * i) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).collect()

    response = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 1000:
            response[html] = max(page, response.get(html, page))
    expected = Counter()
    for page, _, html in rows:
        revisits = response.get(html, page) != page
        payload = (html or "").encode()
        expected[(None if page is None else str(page), None if revisits else html or "", len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisits else "response", str(response[html]) if revisits else None)] += 1
    assert Counter((r.page_id, r.payload, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).count() == 0


def one(payload=b"payload"):
    return warc.record(1, "https://example.org", payload, hashlib.sha1(payload).hexdigest())


def test_damaged_records_are_refused():
    good = one()
    assert warc.parse(good)["payload"] == "payload"
    for bad in (good[:-1], good.replace(b"payload\r\n", b"Payload\r\n"), good.replace(b"WARC/1.1", b"WARC/9"), good + b"x"):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_archives_that_end_early_are_refused():
    out = io.BytesIO()
    records = [one(f"payload {i} ".encode() * 50) for i in range(100)]
    assert warc.write_archive(out, iter(records)) == 100
    assert list(warc.read_archive(io.BytesIO(out.getvalue()))) == records
    for size in (20, len(out.getvalue()) - 3):
        with pytest.raises(ValueError, match="ends within"):
            list(warc.read_archive(io.BytesIO(out.getvalue()[:size])))


def test_archives_are_read_in_many_tasks(spark):
    archives = spark.range(400).selectExpr("concat('file:///none/', id) AS path", "1 AS records")
    assert warc.read_archives(archives).rdd.getNumPartitions() == 400


def test_records_of_other_writers():
    def raw(kind, content_type, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:12>", f"Content-Type:{content_type}", f"content-length: {len(block)}", *more]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    info = warc.parse(raw("warcinfo", "application/warc-fields", b"software: made up\r\n"))
    assert (info["record_type"], info["page_id"], info["payload"]) == ("warcinfo", "urn:uuid:12", "software: made up\r\n")
    request = warc.parse(raw("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n"))
    assert (request["record_type"], request["payload"]) == ("request", "")
    response = warc.parse(raw("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n<p>\xff</p>", "WARC-Target-URI: https://example.org"))
    assert (response["url"], response["payload"], response["payload_bytes"]) == ("https://example.org", "<p>\ufffd</p>", 8)
