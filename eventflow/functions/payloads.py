"""JSON payload decoding with declared schemas (never inferred)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_json(text: str | Column) -> Column:
    """``text`` if it is one JSON object and nothing else, otherwise null.

    Spark's JSON reader ignores what follows the first value, so the text is
    counted as the elements of an array.
    """
    c = _col(text)
    return F.when((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1) & c.rlike(r"\A\s*\{(?s:.*)\}\s*\z"), c)


def json_field_text(payload: str | Column, field: str) -> Column:
    """Field ``field`` of a JSON object payload as raw text.

    Numbers keep their written form (``12.5``), strings lose their quotes, and
    a repeated field takes its last value.  Null for a null, empty, truncated
    or non-object payload, and for a missing or null field.
    """
    parsed = F.from_json(whole_json(payload), f"`{field}` string")
    return parsed[field]


def _bounded_int(text: Column, pattern: str) -> Column:
    """Int of ``text`` when it matches ``pattern`` (sign and digits) and fits."""
    ok = text.rlike(pattern)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # Leading zeros are dropped so that the length guard keeps the cast within a long.
    magnitude = F.regexp_replace(F.regexp_replace(text, "^[+-]", ""), "^0+(?=[0-9])", "")
    as_long = F.when(ok & (F.length(magnitude) <= 10), F.concat(sign, magnitude).cast("bigint"))
    return F.when(as_long.between(_INT_MIN, _INT_MAX), as_long.cast("int"))


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; the optimiser would copy it into every place that uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def int_id(payload: str | Column, field: str = "id") -> Column:
    """An id that is a JSON integer or a string of ASCII digits, as int.

    The payload must be one JSON object and nothing else.  Surrounding spaces of a
    string id are ignored, and a repeated field takes its last value; any other form
    (``123x``, ``12.5``, a string with a sign, a nested value) and values outside the
    int range give null.
    """
    def number(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        whole = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        text = F.trim(F.when(kind == "STRING", F.try_variant_get(value, "$", "string")))
        return F.when(whole.between(_INT_MIN, _INT_MAX), whole.cast("int")).otherwise(_once(text, lambda t: _bounded_int(t, "\\A[0-9]+\\z")))

    # As an array, an object with anything after it has two elements or can't be read.
    parsed = F.from_json(F.concat(F.lit("["), _col(payload), F.lit("]")), f"array<struct<`{field}`:variant>>")
    return _once(_once(parsed, lambda p: F.when(F.size(p) == 1, F.get(p, F.lit(0))[field])), number)


def parse_int_strict(text: str | Column) -> Column:
    """``Integer.parseInt`` rules: optional sign then ASCII digits, int range."""
    return _bounded_int(_col(text), "\\A[+-]?[0-9]+\\z")
