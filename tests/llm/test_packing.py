import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockwise.llm.packing import Packer, pack_documents
from tests.llm.samples import DOCUMENTS, odd_documents, texts_of, with_clashing_columns


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _rebuilt(pieces) -> dict:
    """Each document's ids from its pieces, after checks of their places in the sequences."""
    docs, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        docs.setdefault(p["doc_id"], []).append((p["start"], ids, p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(ids)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    out = {}
    for key, parts in docs.items():
        parts.sort()
        out[key] = [i for _, ids, _ in parts for i in ids]
        assert {n for *_, n in parts} == {len(out[key])}
        assert [s for s, *_ in parts] == np.cumsum([0, *[len(ids) for _, ids, _ in parts[:-1]]]).tolist()
    return out


def test_pieces_rebuild_every_document(spark, tokenizer):
    docs = odd_documents(spark)
    pieces = pack_documents(with_clashing_columns(docs)).collect()
    expected = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in texts_of(docs).items()}
    assert _rebuilt(pieces) == expected
    tokens = sum(map(len, expected.values()))
    assert len({p["sequence_id"] for p in pieces}) <= tokens // 1024 + 3


def test_white_space_and_special_tokens_are_encoded_as_in_the_whole_text(spark, tokenizer):
    texts = ["a  b", " a", "a \n b", "x ", "  ", "\n \n x", "a's  's", "<|endoftext|> b <|endoftext|>", "é  x", "a  b  c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = _rebuilt(pack_documents(docs).collect())
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_very_long_runs_of_white_space(spark, tokenizer):
    texts = [f"a{c * 2_000_000}b c" for c in "\n\t \u3000"] + ["x" * 300_000 + " y", "\n" * 12_000 + " z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = _rebuilt(pack_documents(docs).collect())
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_a_piece_goes_where_the_sum_of_squares_stays_smallest():
    def levels(packer):
        return {h: int(n) for h, n in enumerate(packer.counts) if n}

    packer = Packer(10, 0)
    for length in (6, 6, 3, 4):
        before = levels(packer)
        options = {}
        for level in [0, *before]:
            if level + length <= 10:
                after = dict(before)
                if level:
                    after[level] -= 1
                if level + length < 10:
                    after[level + length] = after.get(level + length, 0) + 1
                options[level] = sum(n * n for n in after.values())
        packer.add((length,), bytes(4 * length))
        assert sum(n * n for n in levels(packer).values()) == min(options.values())


def test_empty_table_and_repeated_rows(spark):
    assert pack_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id bigint, text string")
    assert sorted((p["doc_id"] or 0, p["doc_tokens"]) for p in pack_documents(docs).collect()) == [(0, 1), (1, 3), (1, 3)]
