"""Web archives: what is read back equals what was written."""

from __future__ import annotations

import base64
import hashlib

from pulsekit.llm import warc

from .rows import prose


def test_round_trip(spark):
    pages = [(i, f"http://site.example/{i}", f"<html><p>{prose(i % 40, 60)}</p></html>") for i in range(120)]
    pages += [(200, None, None), (201, "http://a b/", ""), (-5, "u", "x"), (202, "u", "x"), (203, "u", "é\u0000\r\n\r\n" * 9)]
    table = spark.createDataFrame([p + (1,) for p in pages], "page_id long, url string, html string, digest int")
    folder = warc.archive_folder(table)
    archives = warc.write_archives(table.repartition(3), folder)
    rows = {r["page_id"]: r for r in warc.read_archives(archives, folder).collect()}
    assert len(rows) == len(pages)
    first: dict[str, int] = {}
    for page_id, _, html in sorted(pages):
        first.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload, row, stored = (html or "").encode(), rows[page_id], first[html or ""]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (
            ("response", None) if stored == page_id else ("revisit", stored))


def test_small_payloads_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "u", "x"), (2, "u", "x"), (3, "u", "long"), (4, "u", "long")],
                                  "page_id long, url string, html string")
    folder = warc.archive_folder(table)
    rows = warc.read_archives(warc.write_archives(table, folder, min_revisit_bytes=2), folder).collect()
    assert {r["page_id"]: r["refers_to"] for r in rows} == {1: None, 2: None, 3: None, 4: 3}
    assert warc.read_archives(warc.write_archives(table.limit(0), folder), folder).count() == 0


def test_records_read_alone_from_the_dictionary(tmp_path, spark):
    table = spark.createDataFrame([(i, "u", prose(i, 300)) for i in range(60)], "page_id long, url string, html string")
    (archive,) = warc.write_archives(table.coalesce(1), f"file://{tmp_path}").collect()
    data = open(archive["path"], "rb").read()
    assert len(data) == archive["bytes"] and int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    whole = [h["WARC-Record-ID"] for h, _ in warc.read_records(iter([data]))]
    pieces = [h["WARC-Record-ID"] for h, _ in warc.read_records(data[i:i + 100] for i in range(0, len(data), 100))]
    assert len(whole) == archive["records"] == 60 and whole == pieces
