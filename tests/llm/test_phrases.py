"""Phrases against counts of all word sequences in plain Python."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from eventflow.llm.phrases import collocations, frequent_phrases


def expected(rows, least, most, percent):
    found, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            n[lang] += len(words)
            found.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = {}
    for (lang, *words), a in found.items():
        if len(words) == 1 or a < least:
            continue
        inside = any(len(o) - 1 > len(words) and o[0] == lang and 100 * b >= percent * a and any(list(o[i:i + len(words)]) == words for i in range(1, len(o)))
                     for o, b in found.items())
        if not inside:
            cuts = [(2_000_000 * a // (found[lang, *words[:k]] + found[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), found[lang, *words[:k]], found[lang, *words[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, n[lang], -score) for lang, all_ in out.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(all_)[:most], 1))


def random_texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["a", "B", "c", "dé", "e\x1cf", "É", "new york", "new york city hall", "\x00", "G-h"]
    marks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", "!?"]
    return [(rng.choice(["en", "en", "en", None, "und", "fr"]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60)))) for _ in range(60)]


@pytest.mark.parametrize(("seed", "parts"), [(1, 1), (2, 3), (3, 20)])
def test_phrases_equal_counts_of_all_sequences(spark, seed, parts):
    rows = [*random_texts(seed), ("en", None), (None, ""), ("fr", " ., ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(parts)
    got = sorted(map(tuple, collocations(docs, least=4, most=15, percent=80).collect()))
    assert got == expected(rows, 4, 15, 80) and len(got) > 20


def test_no_phrases(docs, empty):
    assert collocations(empty).count() == 0
    assert collocations(docs.limit(3)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_finished_steps_leave_no_shuffle_files(spark, docs):
    def files() -> set[str]:
        paths = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {p for p in paths.split("\n") if "/shuffle_" in p}

    before = files()
    frequent_phrases(docs, least=4)
    end = time.monotonic() + 10
    while files() - before and time.monotonic() < end:  # they are removed in the background
        time.sleep(0.1)
    assert not files() - before
