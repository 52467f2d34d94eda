"""Replacing personal data by keyed surrogates of the same kind and format.

Detected entities are brought to one spelling (a phone number's digits, a lower-case name), and
each spelling gets a surrogate derived from a secret key. So every mention of an entity, in any
format and any document, gets the same replacement. A collision check over all entities gives
another surrogate to those that would share one, or would get a value that really occurs, until
all are distinct. Surrogates keep the form of each mention: digits for digits, capitals for
capitals, a name's script and gender, a card number's check digit.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
import string
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Titles before names, by the gender they tell.
TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Don", "господин", "г-н"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Señorita", "Sra", "Srta", "Doña", "госпожа", "г-жа"),
    "n": ("Dr", "Prof"),
}
GENDERS = {title: gender for gender, titles in TITLES.items() for title in titles}
#: Words before credentials, in any case, also Turkish capitals.
SECRET_WORDS = r"ap[iİ][_-]?key|access[_-]?key|secret|token|passw(?:or)?d|pwd"
#: Access keys that show by their own form: cloud key ids, repository and API tokens, signed web tokens.
ACCESS_KEY = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9_-]{20,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}"
)
#: Every entity holds one of these: a digit of any script, an at sign, a word before credentials, the
#: start of an access key, or a title. Texts without any are not searched.
HINT = r"\p{Nd}|@|(?i:" + SECRET_WORDS + ")|AKIA|ASIA|gh[opsru]_|sk-|eyJ|" + "|".join(GENDERS)
ENTITY = regex.compile(
    r"(?P<email>[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,})"
    r"|(?P<secret>(?i:\b(?:" + SECRET_WORDS + r"))\b\s*[:=]\s*[\"']?)(?P<value>[^\s\"']{8,})"
    r"|(?<![\w-])(?P<key>" + ACCESS_KEY + r")(?![\w-])"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w.+-])(?P<card>\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5})(?![\w-])"
    r"|(?<![\w.])(?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d[\d ().-]{6,18}\d|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w|\.\d)"
    r"|(?<![\w-])(?P<id>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|\b(?P<title>" + "|".join(GENDERS) + r")\b\.? (?P<name>\p{Lu}[\p{L}'’-]*(?: \p{Lu}[\p{L}'’-]*)?)"
)
#: A capitalised word without its possessive ending, and the parts of a compound.
NAME_WORD = regex.compile(r"(?<!\p{L})(?P<word>\p{Lu}\p{L}*+(?:(?!['’][sS]\b)['’-]\p{L}+)*+)(?:['’][sS]\b)?")
PART = regex.compile(r"\p{L}+")
#: Words that may open a sentence after "Smith Sr."; where the text also has them in small letters,
#: only those directly after a title are taken for names.
OPENERS = frozenset(
    "a after all an and as at but by for from he her his how i if in it its my no not of on or our she so that the their "
    "then there these they this to we what when who with you your "
    "aber als am auf aus bei da das der die ein eine er es für ich ihr im ist mit nach sie sein und von was wenn wer wie wir zu "
    "au avec ce ces dans de des elle en et il ils je la le les mais nous on ou par pour qui sa ses si son sur un une vous "
    "al con cuando del el ella ellos entre era este esta lo los las más muy nos para pero por que se sin su sus una uno y yo "
    "а без был в вы где да для до его если ее её и из к как когда мы на но о он она они от по с так то ты у что это я".split()
)
#: Syllables and endings that names are made of, by script.
SYLLABLES = {
    "latin": ("ba be bo da de do fa fe ga ka ke la le li lo ma me mi mo na ne ni no ra re ri ro sa se ta te ti to va ve vi".split()),
    "cyrillic": ("ба бе бо да де до га ка ке ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се та те ти то ва ве ви".split()),
}
ENDINGS = {
    ("latin", "m"): ("n", "rd", "s", "rt"),
    ("latin", "f"): ("na", "ra", "lia", "sa"),
    ("latin", "n"): ("l", "x", "y", "m"),
    ("cyrillic", "m"): ("н", "р", "м", "й"),
    ("cyrillic", "f"): ("на", "ра", "лия", "са"),
    ("cyrillic", "n"): ("ль", "х", "ш", "к"),
}


def _digits(text: str) -> str:
    """The digits of a number in any script, as ASCII digits."""
    return "".join(str(int(c)) for c in text if c.isdecimal())


def _name(word: str) -> str:
    return word.lower().replace("’", "'")


def find(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, common spelling) of each entity; a name's words are entities each.

    A name found after a title is also found wherever else the text has it with a capital. The
    kind of a given name ends in the gender that its title tells, that of other names in n.
    """
    names, rest, end = set(), [], 0
    for m in ENTITY.finditer(text):
        rest.append((end, m.start()))
        end = m.end()
        kind = m.lastgroup
        if kind == "name":
            words = list(NAME_WORD.finditer(text, *m.span("name")))
            for word in words:
                value = _name(word["word"])
                names.add(value)
                yield *word.span("word"), f"name-{'n' if word is words[-1] else GENDERS[m['title']]}", value
        elif kind in ("value", "key"):
            yield *m.span(kind), "secret", m[kind]
        elif kind in ("card", "phone", "id"):
            yield *m.span(), kind, _digits(m[0])
        else:
            yield *m.span(), kind, m[0].lower()
    if names & OPENERS:
        names -= OPENERS.intersection(PART.findall(text))
    if not names:
        return
    for start, stop in [*rest, (end, len(text))]:
        for m in NAME_WORD.finditer(text, start, stop):
            whole = _name(m["word"]) in names
            for word in [m] if whole else PART.finditer(text, *m.span("word")):
                at = word.span("word" if whole else 0)
                value = _name(text[slice(*at)])
                if value in names and text[at[0]].isupper():
                    yield *at, "name-n", value


def _choices(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """An endless keyed stream of numbers below 2**32."""
    for block in itertools.count():
        message = f"{kind}\0{value}\0{attempt}\0{block}".encode()
        digest = hmac.new(key, message, hashlib.sha256).digest()
        yield from (int.from_bytes(digest[i : i + 4]) for i in range(0, 32, 4))


def _has_valid_check_digit(number: str) -> bool:
    """The check digit that card numbers carry."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _same_form(value: str, numbers: Iterator[int], letters: str = string.ascii_lowercase) -> str:
    """Digits for digits and letters for letters; other characters stay."""
    out = []
    for c in value:
        pool = string.digits if c.isdigit() else letters if c.isalpha() else c
        drawn = pool[next(numbers) % len(pool)]
        out.append(drawn.upper() if c.isupper() else drawn)
    return "".join(out)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a common spelling; ``attempt`` asks for another one."""
    numbers = _choices(key, kind, value, attempt)
    if kind == "email":
        local, host = value.split("@")
        domain = _same_form(host.rpartition(".")[0], _choices(key, "host", host, 0))
        return f"{_same_form(local, numbers)}{'x' * (attempt // 4)}@{domain}.example"
    if kind == "ip":  # a reserved range, as long as it has room
        first = 240 + next(numbers) % 15 if attempt < 8 else next(numbers) % 256
        return ".".join(map(str, [first, *(next(numbers) % 256 for _ in range(3))]))
    if kind == "secret":
        plain = set(value.lower()) <= set(string.hexdigits)
        return _same_form(value, numbers, "abcdef" if plain else string.ascii_lowercase)
    if kind.startswith("name"):
        script = "cyrillic" if any("\u0400" <= c <= "\u04ff" for c in value) else "latin"
        pool, ends = SYLLABLES[script], ENDINGS[script, kind[-1]]
        count = max(1, min(4, len(value) // 3)) + attempt
        return "".join(pool[next(numbers) % len(pool)] for _ in range(count)) + ends[next(numbers) % len(ends)]
    keep = 1 if kind == "phone" else 0  # the country code's first digit
    number = value[:keep] + _same_form(value[keep:], numbers)
    if kind == "card":
        number = next(n for d in range(10) if _has_valid_check_digit(n := number[:-1] + str(d)))
        if not _has_valid_check_digit(value):
            number = number[:-1] + str((int(number[-1]) + 1 + next(numbers) % 9) % 10)
    return number


def in_form_of(mention: str, kind: str, replacement: str) -> str:
    """The replacement written as the mention is: its separators, its capitals."""
    if kind in ("card", "phone", "id"):
        digits = map(int, replacement)
        # The ten digits of each script follow one another.
        return "".join(chr(ord(c) - int(c) + next(digits)) if c.isdecimal() else c for c in mention)
    if kind in ("secret", "ip"):
        return replacement
    if len(mention) > 1 and mention.isupper():
        return replacement.upper()
    return replacement[0].upper() + replacement[1:] if mention[0].isupper() else replacement


def _sort() -> Column:
    return F.substring_index("kind", "-", 1)


def with_one_gender(found: DataFrame) -> DataFrame:
    """Distinct (kind, value); a name has the gender that titles tell anywhere, or n if they differ."""
    told = F.when(F.col("kind") != "name-n", F.col("kind"))
    kind = F.coalesce(F.when(F.min(told) == F.max(told), F.min(told)), F.lit("name-n"))
    return found.groupBy("sort", "value").agg(kind.alias("kind")).select("kind", "value")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(sort, value, surrogate) for distinct (kind, value), all surrogates of a sort distinct
    and none a value that occurs. Of entities that would share one, the first in order keeps
    it; the others draw again. Names are one sort, whatever gender their kind tells."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, value, attempt)], dtype=object)

    entities = entities.withColumn("sort", _sort())
    drawn = entities.select("sort", "kind", "value", F.lit(0).alias("attempt"))
    while True:
        drawn = drawn.withColumn("surrogate", draw("kind", "value", "attempt")).checkpoint()
        first = drawn.groupBy("sort", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        real = entities.select("sort", F.col("value").alias("surrogate"), F.lit(True).alias("occurs"))
        checked = drawn.join(first, ["sort", "surrogate"]).join(real, ["sort", "surrogate"], "left")
        clash = F.col("occurs").isNotNull() | (F.struct("attempt", "value") != F.col("first"))
        checked = checked.withColumn("clash", clash)
        if checked.filter("clash").isEmpty():
            return drawn.select("sort", "value", "surrogate")
        drawn = checked.select("sort", "kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``text_col`` with surrogates, n_entities.

    Finds e-mail addresses, phone, card and identity numbers, IPv4 addresses, credentials, and
    names after a title with their other mentions in the text. Other text stays as it is; a NULL text stays NULL with 0 entities.
    The same key gives the same surrogates for the same corpus. Repeated rows and NULL ids are
    kept; other columns are ignored; an empty table gives no rows.
    """
    secret = hashlib.sha256(key.encode()).digest()
    texts = docs.select(F.col(id_col).alias("ident"), F.col(text_col).alias("body")).withColumn(
        "hash", F.xxhash64("ident", "body")
    )

    def detect(batches):
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch.column(1), HINT))
            rows = [
                (mark, ident, *found)
                for ident, body, mark in zip(*(batch.column(i).to_pylist() for i in range(3)))
                for found in find(body)
            ]
            types = [pa.int64(), batch.schema.field(0).type, pa.int32(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                names=["mark", "owner", "start", "end", "kind", "value"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    found = texts.filter("body IS NOT NULL").mapInArrow(
        detect, f"mark bigint, owner {kind}, start int, end int, kind string, value string"
    ).withColumn("sort", _sort()).checkpoint()
    named = assign_surrogates(with_one_gender(found), secret)
    spans = found.join(named, ["sort", "value"]).groupBy("mark", "owner").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "kind", "surrogate"))).alias("spans")
    )

    def rewrite(batches):
        for batch in batches:
            out = []
            for body, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                parts, end = [], 0
                for x in marks or ():
                    mention = body[x["start"] : x["end"]]
                    parts += [body[end : x["start"]], in_form_of(mention, x["kind"], x["surrogate"])]
                    end = x["end"]
                out.append("".join([*parts, body[end:]]) if marks else body)
            count = pc.fill_null(pc.list_value_length(batch.column(2)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out, pa.string()), count], names=[id_col, text_col, "n_entities"]
            )

    same = (F.col("hash") == F.col("mark")) & F.col("ident").eqNullSafe(F.col("owner"))
    return texts.join(spans, same, "left").select("ident", "body", "spans").mapInArrow(
        rewrite, f"`{id_col}` {kind}, `{text_col}` string, n_entities bigint"
    )
