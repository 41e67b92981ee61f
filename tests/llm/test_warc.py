"""WARC archives as an exact round trip."""

from __future__ import annotations

import base64
import hashlib

from biocatalog.llm import warc

PAGES = "page_id bigint, url string, html string, record_id string"


def test_archives_give_every_payload_back(spark, scratch):
    html = [None, "", "same", "same", "sa\r\n\r\nWARC/1.1\r\nme", "é" * 70_000, "same", "x" * 65_536, "y" * 65_537, ""]
    rows = [(i, f"http://a.example/{i} \n" if i else None, text, "r") for i, text in enumerate(html)] + [(None, "u", "alone", "r")]
    pages = spark.createDataFrame(rows, PAGES).repartition(4)
    archives = warc.write_archives(warc.mark_revisits(pages), f"file://{scratch}/archives")
    found: dict[str, list] = {}
    for r in warc.read_archives(spark, archives).collect():
        found.setdefault(r.record_id, []).append(r)
    assert len(found) == len(rows) == sum(r.records for r in archives.collect())
    largest = {text or "": max(i for i, t in enumerate(html) if (t or "") == (text or "")) for text in html}
    for i, text in enumerate(html):
        chunks = sorted(found[f"urn:page:{i}"], key=lambda r: r.chunk)
        payload, last, first = (text or "").encode(), chunks[-1], largest[text or ""]
        assert [r.chunk for r in chunks] == list(range(len(chunks))) and [r.last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert last.intact and last.payload_bytes == len(payload)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (last.record_type, last.refers_to) == (("response", None) if i == first else ("revisit", f"urn:page:{first}"))
        if i == first:
            assert b"".join(r.data for r in chunks) == payload
        assert max(len(r.data) for r in chunks) <= warc.CHUNK_BYTES
    assert found["urn:page:"][0].record_type == "response"


def test_small_payloads_are_never_revisits_and_empty_tables(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "aa", ""), (2, "u", "aa", ""), (3, "u", "aaa", ""), (4, "u", "aaa", "")], PAGES)
    got = {r.record_id[-1]: r.refers_to for r in warc.mark_revisits(pages, least_bytes=3).collect()}
    assert got == {"1": None, "2": None, "3": "urn:page:4", "4": None}
    archives = warc.write_archives(warc.mark_revisits(pages.limit(0)), f"file://{scratch}/none")
    assert warc.read_archives(spark, archives).count() == 0
