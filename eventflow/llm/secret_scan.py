"""Secrets in plain and in nested encoded text.

A worklist holds the layers of a text: first the text itself, then what its
URL escapes, Unicode escapes, base64 runs and compressed data turn into.  Each
layer is scanned and unwrapped again until nothing new appears; a layer met
before is skipped, which ends cycles.  Every part of a layer remembers what it comes
from in the original text, so findings are spans of that.  Compressed data is
unpacked to its end, a piece at a time, and each piece is a layer.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import inf
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
FEWEST_ASSIGNED = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines, which may be indented; WRAPPED_LINE finds the lines of a match.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
WRAPPED_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
#: ASCII text in UTF-16, at any offset and in either byte order.
WIDE = re.compile(rb"(?:[\x01-\x7f]\x00){4,}")
#: Any part of a secret, or of an encoded one, has so many ASCII characters in a row; other data is left encoded.
ASCII_RUN = re.compile(rb"[\t\n\r -~]{6}")
#: Compressed data in a URL, whose printable bytes aren't escaped.
PACKED_URL = re.compile(r"(?:%1[Ff]%8[Bb]|(?:%78|x)%(?:01|5[Ee]|9[Cc]|[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[!'()*+,./\w~-])+", re.ASCII)
#: Bytes of unpacked data that are scanned at a time, and how many of them are seen again with the next ones.
PIECE, OVERLAP = 1 << 22, 1 << 12

SPANS = "array<struct<kind:string,start:long,end:long,layer:int>>"


class Part(NamedTuple):
    """Characters of a layer from ``at`` on.  They are the original's from ``start`` on, or all stand for ``start`` to ``end``."""

    at: int
    start: int
    end: int | None = None


class Layer(NamedTuple):
    """A decoded text and the parts that it is made of."""

    text: str
    parts: list[Part]
    depth: int = 0

    def _part(self, at: int) -> int:
        return bisect_right(self.parts, (at, inf)) - 1

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Where characters ``start`` to ``end`` come from."""
        first, last = self.parts[self._part(start)], self.parts[self._part(end - 1)]
        return (first.start + start - first.at if first.end is None else first.start, last.start + end - last.at if last.end is None else last.end)

    def copied(self, start: int, end: int, at: int) -> Iterator[Part]:
        """The parts of characters ``start`` to ``end``, for a layer where they begin at ``at``."""
        for p in self.parts[self._part(start):self._part(end - 1) + 1] if end > start else ():
            skipped = max(start - p.at, 0)
            yield Part(at + p.at + skipped - start, p.start + (skipped if p.end is None else 0), p.end)


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """The secrets of one layer, as (kind, start, end)."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= FEWEST_ASSIGNED:
            yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Data in pieces, after decompression if it is compressed; what can't be unpacked stays as it is."""
    before = b""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] << 8 | data[1]) % 31 == 0:
        packed, started = zlib.decompressobj(zlib.MAX_WBITS | 32), False
        while not packed.eof:
            try:
                piece = packed.decompress(data, PIECE)
            except zlib.error:
                break
            if not piece:
                break
            started, data = True, packed.unconsumed_tail
            yield before + piece
            before = piece[-OVERLAP:]
        if not started:
            break
        data = packed.unused_data  # another compressed file may follow
    if data:
        yield data


def _readable(data: bytes) -> Iterator[str]:
    """Data as texts, without pieces in which nothing can belong to a secret.

    Secrets are ASCII, so they are readable whatever bytes stand around them.
    """
    for piece in _unpacked(data):
        if b"\0" in piece:
            piece = WIDE.sub(lambda m: m[0][::2], piece)
        if ASCII_RUN.search(piece):
            try:
                yield piece.decode()
            except UnicodeDecodeError:
                yield piece.decode("latin-1")


def _unescape_unicode(run: str) -> Iterator[str]:
    units = [int(x[2:], 16) for x in re.findall(r"\\u.{4}|\\x.{2}", run)]
    yield b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _from_base64(run: str) -> Iterator[str]:
    core = run.rstrip("=")
    # What stands before the data, such as a path, may look like a part of it; then it starts at another multiple of four.
    for first in range(4 if re.search("[/_-]", core) else 1):
        data = core[first:]
        if len(data) % 4 == 1:
            if first == 0 and len(core) == len(data) and not re.search("[/_-]", core):
                return
            data = data[:-1]
        yield from _readable(base64.b64decode(data.replace("-", "+").replace("_", "/") + "=" * (-len(data) % 4)))


def _each(pattern: re.Pattern, decode: Callable[[str], Iterator[str]]) -> Callable[[str], Iterator[tuple[tuple[int, int], Iterator[str]]]]:
    return lambda text: ((m.span(), decode(m[0])) for m in pattern.finditer(text))


def _wrapped_base64(text: str) -> Iterator[tuple[tuple[int, int], Iterator[str]]]:
    """Runs of lines of one length, with the shorter line that ends them, decoded as one."""
    for m in WRAPPED.finditer(text):
        lines = list(WRAPPED_LINE.finditer(text, *m.span()))
        first = 0
        while first < len(lines):
            size, last = len(lines[first][0]), first
            while last + 1 < len(lines) and len(lines[last][0]) == size >= len(lines[last + 1][0]):
                last += 1
            if last > first:
                core = "".join(line[0] for line in lines[first:last + 1]).rstrip("=")
                # The last line may be a word that follows the run; a character too many is part of it.
                yield (lines[first].start(), lines[last].end()), _from_base64(core[:-1] if len(core) % 4 == 1 else core)
            first = last + 1


#: For each encoding, a character that it needs and what finds its runs: ((start, end), texts).  The first text takes the run's place; others are layers of their own.
DECODERS: tuple[tuple[str, Callable[[str], Iterator[tuple[tuple[int, int], Iterator[str]]]]], ...] = (
    ("%", _each(URL_ESCAPES, lambda run: iter([unquote_to_bytes(run).decode("utf-8", "replace")]))),
    ("%", _each(PACKED_URL, lambda run: _readable(unquote_to_bytes(run)))),
    ("\\", _each(UNICODE_ESCAPES, _unescape_unicode)),
    ("", _each(BASE64, _from_base64)),
    ("\n", _wrapped_base64),
)


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layer with all runs of one encoding decoded, for each encoding that it has."""
    for sign, runs in DECODERS:
        if sign not in layer.text:
            continue
        texts, parts, size, at, further = [], [], 0, 0, []

        def keep(until: int) -> None:
            parts.extend(layer.copied(at, until, size))
            texts.append(layer.text[at:until])

        for (a, b), decoded in runs(layer.text):
            text = next(decoded, None)
            if text is None:
                continue
            keep(a)
            size += a - at
            if text:
                parts.append(Part(size, *layer.span(a, b)))
                texts.append(text)
                size += len(text)
            at = b
            further.append(((a, b), decoded))
        if further:
            keep(len(layer.text))
            yield Layer("".join(texts), parts, layer.depth + 1)
        for span, decoded in further:
            for text in decoded:
                yield Layer(text, [Part(0, *layer.span(*span))], layer.depth + 1)


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, layer) of every secret, by start, then kind; layer 0 is the text as it stands."""
    found: dict[tuple[str, int, int], int] = {}
    seen: set[bytes] = set()
    # Layers are made when their turn comes, so only those on the way to the present one are held.
    work = [iter([Layer(text, [Part(0, 0)])])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if digest in seen:
            continue
        seen.add(digest)
        for kind, start, end in scan(layer.text):
            span = (kind, *layer.span(start, end))
            found[span] = min(found.get(span, layer.depth), layer.depth)
        work.append(unwrapped(layer))
    return sorted(((*span, depth) for span, depth in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int32())]))
    names = ("kind", "start", "end", "layer")
    for batch in batches:
        spans = [[dict(zip(names, s, strict=True)) for s in find_secrets(text.as_py() or "")] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"])


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document's text: doc_id and an array of (kind, start, end, layer).

    Positions count characters of the original text, the end exclusive; layer says
    how many encodings were unwrapped.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Null and empty texts have no secrets;
    rows that repeat an id, or have none, are scanned like any other.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan_texts, f"doc_id long, secrets {SPANS}")
