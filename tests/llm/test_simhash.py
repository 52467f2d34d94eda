import numpy as np
import pytest
import xxhash

from stockwise.llm.components import connected_components
from stockwise.llm.simhash import Shard, fingerprint, near_duplicates
from tests.llm.samples import DOCUMENTS, odd_documents, texts_of, with_clashing_columns, words


def _labels(count: int, near) -> list[int]:
    """The smallest member of each point's component, by search from every point."""
    label = [None] * count
    for start in range(count):
        if label[start] is None:
            label[start], queue = start, [start]
            while queue:
                i = queue.pop()
                for j in np.flatnonzero(near[i]):
                    if label[j] is None:
                        label[j] = start
                        queue.append(j)
    return label


def _plain_fingerprint(text: str) -> int:
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        plain = plain.replace(c, " ")
    found = [w for w in plain.split(" ") if w]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "a", "A b", "A b c", "É x y\tz\x0b w v " * 3, words(5, 400), "x y " * 50])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == _plain_fingerprint(text)


def test_groups_equal_a_search_over_all_pairs(spark):
    texts = [words(i % 40, 60) + (" " + words(i, 1 + i % 3) if i % 3 else "") for i in range(240)] + [None, "", " "]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    prints = np.array([fingerprint((t or "").encode()) % 2**64 for t in texts], np.uint64)
    for bits in (3, 9):
        expected = _labels(len(texts), np.bitwise_count(prints[:, None] ^ prints) <= bits)
        rows = {r["doc_id"] - 5: r for r in near_duplicates(docs, max_bits=bits).collect()}
        assert [rows[i]["component_id"] - 5 for i in range(len(texts))] == expected
        assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints.tolist()]


def test_vantage_tree_finds_every_component_of_a_dense_shard():
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**64, 30, dtype=np.uint64)
    points = centres[random.integers(0, 30, 2500)]
    for _ in range(6):
        points = points ^ np.uint64(1) << random.integers(0, 64, len(points)).astype(np.uint64)
    points = np.unique(points)
    shard = Shard(points, 5)
    shard.within(np.arange(len(points)))
    expected = _labels(len(points), np.bitwise_count(points[:, None] ^ points) <= 5)
    assert len(shard.links) == len(points) - len(set(expected))
    assert all(expected[i] == expected[j] for i, j in shard.links)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (7, 5), (300, 299)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {299: 299, 300: 299}
    assert dict(map(tuple, rows)) == expected and len(rows) == len(expected)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(with_clashing_columns(docs)).collect()}
    assert found.keys() == texts_of(docs).keys()
    assert [found[i] for i in (1, 2, 3)] == [1, 1, 1] and [found[i] for i in (4, 5, 6)] == [4, 4, 4]
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
    repeated = spark.createDataFrame([(2, "a"), (2, "a"), (None, "b")], "doc_id bigint, text string")
    assert sorted((r[0] or 0, r[2] or 0) for r in near_duplicates(repeated).collect()) == [(0, 0), (2, 2), (2, 2)]
