"""Web archives: round trips, revisits, and archives damaged for the test."""

from __future__ import annotations

import gzip

import pytest

from strandline.llm import queries, warc

SCHEMA = "page_id long, url string, html string, record_type string, digest int"
ODD = [(4, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b.example/", None), (3, "", ""), (None, "u", "<p>same</p>"), (7, "http://ü.example", "WARC/1.1\r\n\r\nü" * 900)]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_come_back(spark, tmp_path, compress):
    pages = spark.createDataFrame([(*row, "x", 1) for row in ODD], SCHEMA)
    warc.write_archives(pages, str(tmp_path / "w"), compress=compress)
    got = {r["record_id"].removeprefix(warc.ID_PREFIX): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        "4": ("revisit", warc.ID_PREFIX + "2"), "2": ("response", None), "9": ("revisit", warc.ID_PREFIX + "3"), "3": ("response", None), "": ("response", None), "7": ("response", None)
    }
    assert bytes(got["7"]["payload"]).decode() == ODD[5][2] and got["7"]["payload_bytes"] == len(ODD[5][2].encode())
    assert got["4"]["payload_digest"] == got["2"]["payload_digest"] == warc.digest(b"<p>same</p>") and got["4"]["payload_bytes"] == 11
    assert got["4"]["target_uri"] == "http://a.example/x%20y" and got["2"]["target_uri"] is None


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(*row, "x", 1) for row in ODD], SCHEMA)
    warc.write_archives(pages, str(tmp_path / "w"), least_bytes=12)
    assert {r["record_type"] for r in warc.read_archives(spark, str(tmp_path / "w")).collect()} == {"response"}


def test_archived_pages_by_hand(spark, tmp_path):
    spark.createDataFrame([(*row, "x", 1) for row in ODD], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r["page_id"]: tuple(r)[1:5] for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    empty = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of no bytes
    assert rows[3] == (0, empty, "response", None) and rows[9] == (0, empty, "revisit", 3) and rows[4][2:] == ("revisit", 2)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path / "none")).count() == 0


def records(compress: bool) -> list[bytes]:
    made = [warc.record_bytes(str(i), (f"<p>{i}</p>" * 50).encode(), None, None, "2026-01-01T00:00:00Z") + warc.RECORD_END for i in range(6)]
    return [gzip.compress(r) for r in made] if compress else made


def ids(found) -> list[str]:
    return [x.fields["warc-record-id"][-2] if isinstance(x, warc.Record) else x for _, _, x in found]


@pytest.mark.parametrize("compress", [True, False])
def test_later_records_survive_damage(compress):
    whole = records(compress)
    flipped = whole[2][:-30] + bytes([whole[2][-30] ^ 255]) + whole[2][-29:]
    for place, (bad, problem) in enumerate([(whole[2][:-40], None), (flipped, None), (b"junk" * 9, "no version line"), (b"WARC/1.0\r\nContent-Length: 999999\r\n\r\n", "cut off")]):
        data = b"".join([*whole[:2], bad, *whole[3:]])
        found = list(warc.scan(data))
        got = ids(found)
        assert got[:2] == ["0", "1"] and got[-3:] == ["3", "4", "5"] and len(got) == 6, place
        assert problem in (None, got[2])
        # The gap covers exactly what isn't part of a record.
        assert found[2][:2] == (len(whole[0] + whole[1]), len(whole[0] + whole[1] + bad))
    assert ids(warc.scan(b"".join(whole)[:-1]))[:5] == list("01234")
    assert ids(warc.scan(gzip.compress(b"".join(records(False))))) == list("012345")
    assert list(warc.scan(b"")) == []
