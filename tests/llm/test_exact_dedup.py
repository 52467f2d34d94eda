import hashlib
from collections import defaultdict

import pytest

from stockwise.llm.exact_dedup import duplicate_groups, settle
from tests.llm.samples import DOCUMENTS, odd_documents, texts_of, with_clashing_columns


def _check(docs, found):
    texts = texts_of(docs)
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    for i, t in texts.items():
        r = rows[i]
        assert (r["keep_id"], r["group_size"]) == (max(groups[t]), len(groups[t]))
        assert r["kept"] == (i == max(groups[t]))
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


@pytest.mark.parametrize("table_bytes", [64, 48 << 20])
def test_groups_equal_texts_with_any_table_size(spark, table_bytes):
    docs = odd_documents(spark)
    _check(docs, duplicate_groups(with_clashing_columns(docs), table_bytes=table_bytes))


def test_spilled_records_are_settled_like_held_ones():
    records = [(hashlib.sha256(t).hexdigest().encode(), t, i, 1) for i, t in enumerate([b"%d" % (i % 40) * 9 for i in range(400)])]
    expected = {hashlib.sha256(b"%d" % k * 9).hexdigest().encode(): (360 + k, 10) for k in range(40)}
    found = list(settle(records, table_bytes=50))
    assert len(found) == 40
    assert {d: (i, n) for d, i, n in found} == expected


def test_equal_digests_of_different_texts_stop_the_job():
    with pytest.raises(ValueError, match="share one"):
        list(settle([(b"ab", b"x", 1, 1), (b"ab", b"y", 2, 1)]))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    rows = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in duplicate_groups(docs).collect())
    assert rows == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0
