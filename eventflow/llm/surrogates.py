"""Replacing personal data by keyed surrogates of the same type and format.

Every entity is read as a row of symbols, each from an alphabet of its own: a
digit, a vowel or a consonant of its script, a byte of an address.  A keyed
permutation of all rows over the same alphabets gives the surrogate.  So equal
entities get equal surrogates everywhere, different ones of a format never
collide, and none stays as it was, without a table that tasks would share.

Names follow a title.  Titles stay, and so does the last letter of a name, which
marks the gender in many languages; later mentions of the name without
a title get the same surrogate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b, shake_256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 3

#: Alphabets within which letters are exchanged: vowels and consonants of a script.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "äöü", "áéíóú", "àèêîôû", "αειου", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")
ALPHABETS += tuple(a.upper() for a in ALPHABETS)
DIGITS, LEADING = "0123456789", "23456789"

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа"
NAMED = re.compile(rf"(?<!\w)(?:{TITLES})\.?\x20([^\W\d_]{{2,}}(?:[-\x20][^\W\d_]{{2,}}){{0,2}})")
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}", re.ASCII)
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
NUMBER = re.compile(
    rf"(?<![\w.])(?P<address>(?:{OCTET}\.){{3}}{OCTET})(?![\w]|\.[0-9])"
    r"|(?<![\w.])(?P<phone>\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20.-]?[0-9]{2,4}){2,4}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4})(?!\w)"
    r"|(?<![\w.])(?P<social>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w)"
    r"|(?<![\w.])(?P<card>[0-9](?:[\x20-]?[0-9]){12,18})(?!\w)")


def _offset(key: bytes, *parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode(), key=key, digest_size=8).digest(), "little")


def permuted(symbols: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation without fixed points of all rows of symbols with ``0 <= symbols[i] < sizes[i]``.

    Each step adds to the symbols of one half offsets that depend on the other half,
    which can be undone.  Doing the steps, moving one symbol on, and undoing them can
    be undone too and never gives the row itself.  The time grows with the row's length.
    """
    row, middle = list(symbols), len(symbols) // 2
    halves = slice(0, middle), slice(middle, None)
    steps = [(r, i) for r in range(ROUNDS) for i in (0, 1)]

    def turn(r: int, i: int, sign: int) -> None:
        seed = blake2b(repr((kind, sizes, r, i, row[halves[1 - i]])).encode(), key=key).digest()
        own, own_sizes = row[halves[i]], sizes[halves[i]]
        offsets = memoryview(shake_256(seed).digest(4 * len(own))).cast("I")
        row[halves[i]] = [(x + sign * offset) % size for x, offset, size in zip(own, offsets, own_sizes, strict=True)]

    for r, i in steps:
        turn(r, i, 1)
    widest = max(range(len(row)), key=sizes.__getitem__)
    row[widest] = (row[widest] + 1 + _offset(key, kind, sizes) % (sizes[widest] - 1)) % sizes[widest]
    for r, i in reversed(steps):
        turn(r, i, -1)
    return row


def _exchanged(text: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """``text`` with the characters that have an alphabet permuted; the others stay."""
    at = [i for i, a in enumerate(alphabets) if a]
    if not at:
        return text
    row = permuted([alphabets[i].index(text[i]) for i in at], [len(alphabets[i]) for i in at], key, kind)
    out = list(text)
    for i, symbol in zip(at, row, strict=True):
        out[i] = alphabets[i][symbol]
    return "".join(out)


def _letter(c: str) -> str:
    return next((a for a in ALPHABETS if c in a), "")


def _luhn(digits: str) -> int:
    """The check sum of card numbers; 0 for valid ones."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


@lru_cache(maxsize=100_000)
def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of an entity; kind is email, address, phone, social, card or name."""
    if kind == "address":
        return ".".join(map(str, permuted([int(x) for x in entity.split(".")], [256] * 4, key, kind)))
    if kind == "email":
        entity = entity.lower()
        last = entity.rindex(".")
        return _exchanged(entity[:last], [DIGITS if c in DIGITS else _letter(c) for c in entity[:last]], key, kind) + entity[last:]
    if kind == "name":
        kept = entity[-1]
        return _exchanged(entity[:-1], [_letter(c) for c in entity[:-1]], key, kind) + kept
    digits = re.sub(r"\D", "", entity)
    fixed = {"card": 1, "phone": len(re.match(r"\+?(\d*)", entity)[1]) if entity[0] == "+" else 0}.get(kind, 0)
    free = digits[fixed:-1] if kind == "card" else digits[fixed:]
    alphabets = [LEADING if kind == "phone" and i == 0 and c in LEADING else DIGITS for i, c in enumerate(free)]
    # Check sum and fixed digits are part of the key, so that numbers which differ in them stay apart.
    rest = f"{kind}{digits[:fixed]}{_luhn(digits) if kind == 'card' else ''}"
    new = digits[:fixed] + _exchanged(free, alphabets, key, rest)
    if kind == "card":
        new += next(d for d in DIGITS if _luhn(new + d) == _luhn(digits))
    put = iter(new)
    return re.sub(r"\d", lambda _: next(put), entity)


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many entities were replaced."""
    count = 0

    def put(kind: str, entity: str) -> str:
        nonlocal count
        count += 1
        return surrogate(kind, entity, key)

    if "@" in text:
        text = EMAIL.sub(lambda m: put("email", m[0]), text)
    text = NUMBER.sub(lambda m: put(m.lastgroup, m[0]), text)
    named = {part for m in NAMED.finditer(text) for part in re.split(r"[-\x20]", m[1]) if part[0].isupper()}
    if names := named.difference(TITLES.split("|")):
        initials = "".join(sorted({name[0] for name in names}))
        text = re.sub(rf"(?<!\w)[{initials}][^\W\d_]+(?!\w)", lambda m: put("name", m[0]) if m[0] in names else m[0], text)
    return text, count


def _replace(key: bytes, at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, 0) if (text := value.as_py()) is None else replace_entities(text, key) for value in batch.column(at)]
            columns = [*batch.columns, pa.array([n for _, n in found], pa.int64())]
            columns[at] = pa.array([text for text, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "n_replaced"])

    return replace


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and n_replaced, the number of replacements.

    Replaces e-mail and IPv4 addresses, phone, social security and card
    numbers, and names after a title.  ``key`` (up to 64 bytes) decides the surrogates;
    keep it secret.  All columns stay, but a column called n_replaced is
    replaced.  A null text stays null.  Equal rows give equal rows.
    """
    docs = docs.drop("n_replaced").withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_replaced", T.LongType())])
    return docs.mapInArrow(_replace(key, docs.columns.index("text")), schema)
