"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from eventflow.llm.spelling import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, letters, least, times):
    seen = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in seen.items() if len(w) >= letters and n >= least}
    forms, rows = {}, {}
    for w, n in words.items():
        others = sorted((-m, o) for o, m in words.items() if near(w, o))
        form = others[0][1] if others and -others[0][0] >= times * n else None
        forms[w], rows[w] = form, (n, len(others), words.get(form))
    def root(w):
        return w if forms[w] is None else root(forms[w])
    return sorted((w, str(forms[w]), root(w), *r) for w, r in rows.items())


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    texts = [None, "", "123 -- 456", "x" * 5000 + " " + "x" * 5001, "x" * 5000 + "." + "X" * 5001]
    for base in ["aaaaaaa", "abcabcabc", "Éléphant", "ÉLÉPHANTS", "aabbaabbaabbaabbaabbaabb", "bababab"]:
        word, uses = base, 400
        for _ in range(4):  # each form is misspelt once more, and more rarely
            texts += [f"{word}, {word.upper()}"] * (uses // 2)
            at = rng.randrange(len(word))
            word, uses = rng.choice([word[:at] + word[at + 1:], word[:at] + "aé"[at % 2] + word[at:], word[:at] + "b" + word[at + 1:]]), uses // 10 + 1
    texts += ["".join(rng.choices("aab", k=rng.randint(6, 9))) for _ in range(1500)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long").repartition(3)
    got = sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect())
    want = expected(texts, 7, 2, 10)
    assert got == want
    assert any(r[1] != "None" and r[1] != r[2] for r in want)
    for letters in (1, 3):
        got = sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, letters, 1, 3).where("length(word) < 6000").collect())
        assert got == expected(texts, letters, 1, 3)


def test_empty_and_odd_rows(empty, odd_rows):
    assert spelling_variants(empty).count() == 0
    assert [tuple(r) for r in spelling_variants(odd_rows).collect()] == [("document", None, "document", 2, 0, None)]
