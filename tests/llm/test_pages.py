"""Archives and URL verdicts on small tables made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from blotter.llm import url_filter, warc

PAGE = "<p>" + "x" * 200
ROWS = [(3, "http://a.example/é\r\n", PAGE), (1, None, PAGE), (2, "u", "short"), (4, "u", "short"), (5, "u", None),
        (6, "u", ""), (7, "u", "long" * 200_000), (None, "u", PAGE)]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, "page_id", "url", "html", str(tmp_path / "archives"))
    got = {r["record_id"]: r for r in warc.read_archives(manifest).collect()}
    assert len(got) == len(ROWS) == manifest.selectExpr("sum(records)").first()[0]
    for page_id, _, html in ROWS:
        r, payload = got[page_id], (html or "").encode()
        revisit = html == PAGE and page_id != 1
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert r["verified"] and r["payload"] == (None if revisit else payload)
    empty = warc.write_archives(pages.limit(0), "page_id", "url", "html", str(tmp_path / "none"))
    assert warc.read_archives(empty).count() == 0


def test_reader_notices_damage():
    record = warc.record_bytes(1, "u", b"payload", b"d" * 32, None, "2024-01-01T00:00:00Z")
    assert gzip.decompress(record).startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError):
        for pieces in warc.members(io.BytesIO(record[:-12])):
            warc.parse_record(pieces)
    longer = gzip.compress(gzip.decompress(record).replace(b"payload\r\n", b"payload and more\r\n"))
    with pytest.raises(ValueError):
        warc.parse_record(next(warc.members(io.BytesIO(longer))))


def test_url_verdicts(spark):
    cases = [("https://Sub.Example.NET/en/1?x", "sub.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://other.net/a#b", "other.net", "/a", "net/", "block"), ("http://x.net", "x.net", "", None, "allow"),
             ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
             ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
             ("a://b.org/fr/x://y", "b.org", "/fr/x://y", "org/fr/", "allow"),
             ("no scheme", "", "", None, None), (None, "", "", None, None),
             ("https://royal-casino-club.example.org/en/5", "royal-casino-club.example.org", "/en/5", None, "block"),
             ("https://www.gardens.example.org/en/5", "www.gardens.example.org", "/en/5", None, "allow")]
    urls = spark.createDataFrame([(i, c[0], "kept") for i, c in enumerate(cases)], "page_id long, url string, host string")
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    got = url_filter.judge_urls(urls, "url", model).orderBy("page_id").collect()
    for r, (_, host, path, rule, verdict) in zip(got, cases, strict=True):
        assert (r["host"], r["_host"], r["path"], r["rule"]) == ("kept", host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_character_grams(spark):
    texts = spark.createDataFrame([("casino7",), ("",)], "t string")
    got = [r[0] for r in texts.select(url_filter.character_grams(F.col("t"), 3)).collect()]
    assert got == [["^ca", "cas", "asi", "sin", "ino", "no0", "o0$"], ["^$"]]
    none = url_filter.judge_urls(texts.limit(0), "t", ([0.0] * url_filter.BUCKETS, 0.0))
    assert none.count() == 0 and set(none.columns) == {"t", "host", "path", "rule", "verdict", "score"}
