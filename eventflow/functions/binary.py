"""Big-endian integer payloads, decoded and encoded with column expressions.

A 4-byte value is a two's-complement int, an 8-byte value a two's-complement
long, as written by the broker's primitive serializers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_31 = 2**31
_TWO_POW_32 = 2**32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_int32(value: str | Column) -> Column:
    """Int of a 4-byte big-endian value; null for null or any other length."""
    v = _col(value)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(_TWO_POW_31), unsigned - F.lit(_TWO_POW_32)).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def decode_int64(value: str | Column) -> Column:
    """Long of an 8-byte big-endian value; null for null or any other length."""
    v = _col(value)
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def encode_big_endian(number: str | Column, width: int | Column) -> Column:
    """Two's-complement big-endian bytes of ``number`` in 4 or 8 bytes."""
    n = _col(number).cast("bigint")
    w = width if isinstance(width, Column) else F.lit(width)
    full = F.lpad(F.hex(n), 16, "0")  # hex of a negative long is its 64-bit two's complement
    return F.when(w == 8, F.unhex(full)).when(w == 4, F.unhex(F.substring(full, 9, 8)))
