"""Conversations as training texts, with the place of every turn in them.

A template is any function from turns to text.  It is only called, never read: the
rendering of each beginning of a conversation is compared with the one before it, and what is
new belongs to the last turn.  A text of one letter in that turn's place shows where in
it the turn's own text lies.  A template that changes earlier turns when
a new one follows, as some do to drop what was thought before an answer, is found out
the same way.

``chat_markup`` is a template whose result can be read back.  Its control strings start
with ``<|``, and where a turn has ``<``, any backslashes and ``|``, one more backslash is put
before the ``|``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn's role and text.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

START, END, LINE_END = "<|im_start|>", "<|im_end|>", "<|line|>"
_OPENING = re.compile(r"<(\\*)\|")
#: Turns whose beginnings are all rendered. Longer conversations are put together from such parts and compared with one rendering of the whole.
MOST_TURNS = 32


def escaped(text: str) -> str:
    """``text`` without control strings."""
    return _OPENING.sub(r"<\1\\|", text)


def unescaped(text: Column) -> Column:
    """The column ``text`` as it was before ``escaped``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def chat_markup(turns: Sequence[Turn]) -> str:
    """Each turn as start mark, role, line end, text, end mark and line end."""
    return "".join(START + escaped(role).replace("\n", LINE_END) + "\n" + escaped(text) + END + "\n" for role, text in turns)


def read_turns(formatted: Column) -> Column:
    """The turns that ``chat_markup`` rendered, as an array of (role, text)."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(1), line - 1), F.lit(LINE_END), F.lit("\n"))
        text = F.substring(part, line + 1, F.length(part) - line - len(END) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, re.escape(START))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def _new_parts(template: Template, turns: Sequence[Turn]) -> list[tuple[str, int, int]] | None:
    """What each turn adds to the rendering of those before it, and where its text begins and ends there.

    None if a turn changes what stands before it.
    """
    before, found = "", []
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            return None
        new, (a, b) = now[len(before):], (template([*turns[:k], (role, letter)])[len(before):] for letter in "ab")
        begin = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        found.append((new, begin, max(begin, len(new) - (len(a) - begin - 1))))
        before = now
    return found


def turn_spans(template: Template, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]] | None]:
    """(rendering, where each turn's text begins and ends in it); no places if the template rewrites earlier turns."""
    whole, parts = template(turns), []
    for first in range(0, len(turns), MOST_TURNS):
        lead = min(first, 1)  # what starts a conversation is then no part of later turns
        new = _new_parts(template, turns[first - lead:first + MOST_TURNS])
        if new is None:
            break
        parts += new[lead:]
    if "".join(p[0] for p in parts) != whole:
        # Turns depend on more than the one before them, so every beginning counts.
        parts = _new_parts(template, turns) if len(turns) > MOST_TURNS else None
    if parts is None:
        return whole, None
    spans, at = [], 0
    for new, begin, end in parts:
        spans.append((at + begin, at + end))
        at += len(new)
    return whole, spans


FORMATTED = "conv_id long, formatted string, rewrites boolean, learnt array<struct<start:int,end:int>>"


def _formatted(template: Template, learnt_roles: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id, _), group in groupby(rows(batches), key=lambda r: r[:2]):
            turns = [r[2:] for r in group]
            whole, spans = turn_spans(template, turns)
            learnt = [{"start": a, "end": b} for (a, b), (role, _) in zip(spans or [], turns, strict=False) if role in learnt_roles]
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([whole]), pa.array([spans is None]), pa.array([learnt], pa.list_(types))],
                                             names=["conv_id", "formatted", "rewrites", "learnt"])

    return run


def formatted_conversations(rows: DataFrame, template: Template = chat_markup, learnt_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One training text for each conversation, and the parts of it to learn from.

    ``rows`` has one turn in each row: ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A conversation's rows are ordered by turn, those without one first, and equal
    turns by role and text.  Repeated rows stay.  A null role or text counts as empty.
    Each row without a conv_id is a conversation of its own.

    Returns conv_id, formatted, ``learnt`` with start and end of the texts of
    ``learnt_roles`` (in code points, end exclusive), and ``rewrites``: whether the template changes
    earlier turns.  Such a conversation has nothing to learn, because what the
    model would see before an answer isn't what stands there.
    """
    empty = F.lit("")
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"), "turn",
                        F.coalesce(F.col("role").cast("string"), empty).alias("role"), F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    dealt = turns.repartition("conv_id", "alone").sortWithinPartitions("conv_id", "alone", "turn", "role", "text")
    return dealt.select("conv_id", "alone", "role", "text").mapInArrow(_formatted(template, learnt_roles), FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of all turns and of the learnt texts, from the result of ``formatted_conversations`` by ``chat_markup``."""
    turns = read_turns(F.col("formatted"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("learnt", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    return (formatted.select("conv_id", "formatted", turns.alias("turns"), learnt.alias("learnt"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
