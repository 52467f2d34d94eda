"""Strict readers for the text fields of the legacy exports.

Every field of the legacy system arrives as text. These expressions accept only the
forms the star schema allows and give NULL for anything else, so callers can tell a
missing value from an unreadable one by checking the raw field too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z hold the whole text; $ would also match before a last line break.
# An optional minus sign, digits, and an optional dot followed by digits.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# An optional minus sign and digits.
PLAIN_INTEGER = r"\A-?[0-9]+\z"
ISO_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Read a plain dot decimal, rounded half away from zero to ``scale`` places.

    NULL when the text is not a plain decimal or does not fit ``decimal(precision, scale)``.
    ``45,90`` and `` 45.9`` are not plain decimals.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def plain_integer(c: Column | str) -> Column:
    """Read an optional minus sign and digits as an int; NULL otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def date_text(c: Column | str, date_format: str = ISO_FORMAT) -> Column:
    """Read a valid date in a layout like ``dd/MM/yyyy``, with a digit for every letter.

    NULL for other layouts and impossible dates.
    """
    c = _col(c)
    digits = re.sub(r"[A-Za-z]+", lambda m: f"[0-9]{{{len(m[0])}}}", re.escape(date_format))
    # A cast reads the ISO layout alike and takes half the time.
    read = c.try_cast("date") if date_format == ISO_FORMAT else F.try_to_date(c, date_format)
    return F.when(c.rlike(rf"\A{digits}\z"), read)


def iso_date(c: Column | str) -> Column:
    """Read a valid ``yyyy-MM-dd`` date; NULL for other layouts and impossible dates."""
    return date_text(c)


def fold_code(c: Column | str) -> Column:
    """Fold a part code for fuzzy matching: trim Unicode white space, then upper-case.

    Java's ``\\s`` with UNICODE_CHARACTER_CLASS matches the Unicode White_Space set, and
    ``upper`` applies the full Unicode case mapping.
    """
    c = _col(c)
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
