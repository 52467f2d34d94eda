"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of eight bytes decides where a text is cut, so cuts follow the content and come
back into step after an edit. Each piece gives one character of the signature. A fingerprint is
``size:signature:signature``, with cuts on average every ``size`` and every ``2 * size`` bytes;
longer texts have larger sizes, so signatures stay around 32 to 64 characters. Fingerprints
whose sizes are equal or differ by a factor of two are compared by edit distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST = 4
LONGEST = 64
#: Signatures of unrelated texts rarely share a run of so many characters.
COMMON_RUN = 4
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def signature(text: bytes) -> str:
    """The fingerprint of one text; equal texts have equal ones, the empty text ``4::``."""
    size = SMALLEST
    while size * LONGEST < len(text):
        size *= 2
    if not text:
        return f"{size}::"
    window = np.ndarray(len(text), "<u8", text + bytes(7), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    window ^= window >> np.uint64(32)
    parts = [str(size)]
    for spacing in (size, 2 * size):
        cuts = np.flatnonzero((window & np.uint64(spacing - 1)) == spacing - 1) + 1
        starts = np.append(0, cuts[cuts < len(text)])
        pieces = np.add.reduceat(window * np.uint64(0xC2B2AE3D27D4EB4F), starts) * np.uint64(0x9E3779B97F4A7C15)
        parts.append(ALPHABET[(pieces >> np.uint64(58)).astype(int)].tobytes().decode())
    return ":".join(parts)


def _common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, with a row of the table in one integer."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over both lengths; 0 without a common run."""
    runs = {a[i : i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i : i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    return 2 * _common_length(a, b) / (len(a) + len(b))


def likeness(first: str | None, second: str | None) -> float | None:
    """0 to 1 for two fingerprints; None if one is missing. Sizes that don't fit give 0."""
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    (size, fine, coarse), (other, other_fine, other_coarse) = first.split(":"), second.split(":")
    if size == other:
        return signature_likeness(fine, other_fine)
    if int(size) == 2 * int(other):
        return signature_likeness(fine, other_coarse)
    if int(other) == 2 * int(size):
        return signature_likeness(coarse, other_fine)
    return 0.0


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of each whole text; NULL counts as the empty text."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(signature)

    column = F.col(text) if isinstance(text, str) else text
    return run(F.coalesce(column, F.lit("")).cast("binary"))


def fingerprint_likeness(first: str | Column, second: str | Column) -> Column:
    """The likeness of two fingerprints, 0 to 1; NULL if either is NULL."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return run(first, second)
