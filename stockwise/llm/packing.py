"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

A document's full windows become sequences of their own. Its rest goes, as it arrives, to
the fill level that keeps the sum of squared counts of partly filled windows smallest; the
counts live in an array indexed by fill level. Such a mix of levels leaves a fitting gap for
nearly every later piece. What is still open at the end of a task is cut to fill the gaps,
so a task leaves at most one window short of full.

Every task packs the rows it reads, so no text is shuffled and no window waits for another
task. Tokenizing dominates; pieces of text between spaces are encoded once and remembered.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 1024
END_TOKEN = 0
REMEMBERED = 600_000
#: Longer pieces, such as huge runs of line breaks, are more than the fast encoder's pattern can take.
LONG_PIECE = 10_000
#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before another white-space character: there a token may span the cut at a space.
SPACES = (
    r" [\s\x0B\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]| $"
)


def _byte_ranks(vocabulary: dict[str, int], special: set[str]) -> dict[bytes, int]:
    """The vocabulary by the bytes its entries stand for.

    Byte-level vocabularies write printable Latin-1 bytes as themselves and the other bytes,
    in order, as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}


class Pieces(dict):
    """Encoded ids by piece of text, each piece being what follows ``lead``."""

    def __init__(self, encode, encode_long, lead: str):
        super().__init__()
        self.encode, self.encode_long, self.lead = encode, encode_long, lead

    def __missing__(self, piece: str) -> bytes:
        ids = (self.encode if len(piece) < LONG_PIECE else self.encode_long)(self.lead + piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED:
            self[piece] = packed
        return packed


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A byte-level BPE never merges across a space that a visible character follows, so a text
    is cut there and each distinct piece is encoded once. Texts with special tokens, or with
    other white space after a space, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = _byte_ranks(self.tokenizer.get_vocab(with_added_tokens=False), special)
        encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.later = Pieces(encode, self._encode_whole, ""), Pieces(encode, self._encode_whole, " ")
        self.whole = "|".join([SPACES, *map(re.escape, special)])

    def _encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, column: pa.Array) -> list[bytes]:
        out = []
        for text, whole in zip(column.to_pylist(), pc.match_substring_regex(column, self.whole).to_pylist()):
            if whole:
                ids = self._encode_whole(text)
                out.append(struct.pack(f"<{len(ids)}I", *ids))
            else:
                first, *others = text.split(" ")
                out.append(self.first[first] + b"".join(map(self.later.__getitem__, others)))
        return out


class Packer:
    """Open windows by fill level, and the sum-of-squares choice among them."""

    def __init__(self, size: int, first_sequence: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]
        self.numbers = itertools.count(first_sequence)
        self.done: list[tuple] = []

    def add(self, doc: tuple, ids: bytes) -> None:
        """doc: what each piece's row repeats; ids: 4 bytes a token."""
        full = len(ids) // 4 // self.size * self.size
        for start in range(0, full, self.size):
            self._close([(doc, start, ids[4 * start : 4 * (start + self.size)])])
        if len(ids) > 4 * full:
            self._place((doc, full, ids[4 * full :]))

    def _place(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        # The change of the sum of squares, halved, when a window goes from level h to h + length.
        after = self.counts[length:].astype(float)
        after[-1] = -0.5  # full windows are closed, so they count for nothing
        change = after - self.counts[: self.size + 1 - length] + 1
        change[self.counts[: len(change)] == 0] = np.inf
        change[0] = after[0] + 0.5
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            self._close(window)
        else:
            self.open[level + length].append(window)
            self.counts[level + length] += 1

    def _close(self, window: list[tuple]) -> None:
        number, offset = next(self.numbers), 0
        for doc, start, ids in window:
            self.done.append((*doc, start, len(ids) // 4, ids, number, offset))
            offset += len(ids) // 4

    def finish(self) -> None:
        """Fill the fullest open windows with pieces of the emptiest, cut to fit."""
        windows = [w for level in self.open for w in level]
        pieces = [p for w in windows for p in w]
        window, room = [], self.size
        for doc, start, ids in pieces:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                window.append((doc, start, part))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(window)
                    window, room = [], self.size
        if window:
            self._close(window)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece of a document: ``id_col``, start, length, ids, doc_tokens,
    sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers, ``start``
    the ids of the document before it, ``offset`` its place in the sequence. Every document
    ends with ``end_token``; NULL and empty texts are that token alone. Repeated rows are
    packed each on its own, NULL ids are kept, other columns are ignored, and an empty table
    gives no rows. The tokenizer file (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``)
    is read where the job is planned and travels with the tasks.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches):
        encoder = Encoder(shared.value)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        kind = pa.int64()

        def rows():
            columns = list(zip(*packer.done)) or [[]] * 7
            types = [kind, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            packer.done = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=[id_col, "doc_tokens", "start", "length", "ids", "sequence_id", "offset"],
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                for ident, ids in zip(part.column(0).to_pylist(), encoder(part.column(1))):
                    packer.add((ident, len(ids) // 4 + 1), ids + end)
                yield rows()
        packer.finish()
        yield rows()

    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, doc_tokens bigint, start bigint, "
        "length bigint, ids binary, sequence_id bigint, offset bigint"
    )
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    return texts.mapInArrow(pack, schema).select(
        id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )
