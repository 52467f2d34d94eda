import base64
import hashlib
from collections import defaultdict

import pytest

from stockwise.llm.warc import read_archives, write_archives

PAGES = "page_id bigint, url string, html string, body string, digest string"


def _pages(spark):
    tricky = "\r\n\r\nWARC/1.1\r\n\r\n\r\n"
    texts = ["<p>a</p>", "<p>a</p>", None, "", "é" * 5000, tricky * 30, "x\r\n", "x\r", "\r\n\r\n", "é" * 5000]
    rows = [(i, None if i == 3 else f"http://example.com/{i}", t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, PAGES).repartition(2), {i: (t or "").encode() for i, t in enumerate(texts)}


@pytest.mark.parametrize("chunk_bytes, min_revisit_bytes", [(64, 0), (1 << 20, 9)])
def test_payloads_come_back_whole(spark, tmp_path, chunk_bytes, min_revisit_bytes):
    pages, payloads = _pages(spark)
    path = str(tmp_path / "archives")
    write_archives(pages, path, min_revisit_bytes=min_revisit_bytes, chunk_bytes=chunk_bytes)
    records = defaultdict(list)
    for row in read_archives(spark, path).collect():
        records[int(row["record_id"])].append(row)
    assert records.keys() == payloads.keys()
    for key, payload in payloads.items():
        first = min(k for k, p in payloads.items() if p == payload)
        chunks = sorted(records[key], key=lambda r: r["chunk_no"])
        last = chunks[-1]
        assert [c["is_last"] for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert last["payload_bytes"] == len(payload)
        assert last["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert last["uri"] == (None if key == 3 else f"http://example.com/{key}")
        if first == key or len(payload) < min_revisit_bytes:
            assert (last["record_type"], last["refers_to"]) == ("response", None)
            assert b"".join(c["data"] for c in chunks) == payload
            assert all(len(c["data"]) <= chunk_bytes for c in chunks)
        else:
            assert (last["record_type"], last["refers_to"], last["data"]) == ("revisit", str(first), b"")


def test_running_digests_follow_the_payload(spark, tmp_path):
    pages, payloads = _pages(spark)
    write_archives(pages.filter("page_id = 4"), str(tmp_path / "one"), chunk_bytes=3000)
    rows = sorted(read_archives(spark, str(tmp_path / "one")).collect(), key=lambda r: r["chunk_no"])
    assert len(rows) == 4
    for r in rows:
        upto = payloads[4][: r["payload_bytes"]]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(upto).digest()).decode()


def test_empty_table_repeated_rows_and_missing_ids(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
    rows = [(1, "u", "a", "", ""), (1, "u", "a", "", ""), (None, "u", "a", "", ""), (2, "u", "a", "", "")]
    write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "odd"))
    found = sorted((r["record_id"] or "", r["record_type"]) for r in read_archives(spark, str(tmp_path / "odd")).collect())
    assert found == [("", "response"), ("1", "response"), ("1", "response"), ("2", "revisit")]
