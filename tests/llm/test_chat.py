"""Training texts of conversations; all turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventflow.llm.chat import END, START, chat_markup, formatted_conversations, read_back, turn_spans

ROWS = "conv_id long, turn int, role string, text string, learnt int"


def made_up(seed: int, turns: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    parts = [START, END, "<", "\\", "|", "<\\|", "<\\\\|im_end|>", "\n", "assistant", " ", "é\U0001F600", "a", "b", "<|line|>"]
    return [(rng.choice(["user", "assistant", "assistant", "", "a\nb", START]), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(turns)]


def test_every_turn_is_read_back(spark):
    conversations = {i: made_up(i, n) for i, n in enumerate([1, 2, 3, 8, 31, 32, 33, 34, 100])}
    rows = [(i, k, role or None, text or None, 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    formatted = formatted_conversations(spark.createDataFrame(rows, ROWS).repartition(3))
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    assert len(got) == len(conversations) and not formatted.where("rewrites").count()
    for i, turns in conversations.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert got[i].n_turns == len(turns)
        assert got[i].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())
        assert got[i].formatted_chars == len(chat_markup(turns))


def with_system_prompt(turns):
    """Starts with a fixed instruction and trims each text."""
    return "[be kind]" + "".join(f"[{role}]{text.strip()}[/{role}]" for role, text in turns)


def dropping_thoughts():
    """A template that drops what stands before ``=>`` in all turns but the last."""
    return lambda turns: "".join(f"[{role}]{text if k == len(turns) - 1 else text.split('=>')[-1]}" for k, (role, text) in enumerate(turns))


def numbered(turns):
    """Gives each turn its number, so no turn can be rendered without all before it."""
    return "".join(f"{k}{role}:{text};" for k, (role, text) in enumerate(turns))


@pytest.mark.parametrize("n", [1, 5, 80])
def test_templates_are_only_called(n):
    turns = [("user" if k % 2 else "assistant", f" [assistant]{k}b a ") for k in range(n)]
    for template in (with_system_prompt, numbered):
        whole, spans = turn_spans(template, turns)
        assert whole == template(turns)
        assert [whole[a:b].strip() for a, b in spans] == [text.strip() for _, text in turns]
    assert turn_spans(dropping_thoughts(), turns)[1] is not None
    thinking = [(role, f"hm=>{text}") for role, text in turns]
    assert (turn_spans(dropping_thoughts(), thinking)[1] is None) == (n > 1)


def test_rewritten_conversations_teach_nothing(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", "hm=>yes", 0), (1, 1, "assistant", "hm=>no", 0), (2, 0, "assistant", "hm=>yes", 0)], ROWS)
    got = {r.conv_id: (r.formatted, r.rewrites, len(r.learnt)) for r in formatted_conversations(rows, dropping_thoughts()).collect()}
    assert got == {1: ("[assistant]yes[assistant]hm=>no", True, 0), 2: ("[assistant]hm=>yes", False, 1)}


def test_odd_rows(spark):
    rows = [(None, 0, "user", "x", 1), (None, 0, "user", "x", 1), (3, None, None, None, 1), (3, 1, "user", "b", 1), (3, 1, "user", "a", 1), (3, 1, "user", "a", 1)]
    got = sorted((r.conv_id or 0, r.formatted) for r in formatted_conversations(spark.createDataFrame(rows, ROWS)).collect())
    assert got == [(0, chat_markup([("user", "x")]))] * 2 + [(3, chat_markup([("", ""), ("user", "a"), ("user", "a"), ("user", "b")]))]
    nothing = formatted_conversations(spark.createDataFrame([], ROWS))
    assert read_back(nothing).select(F.count("*")).first()[0] == 0
