"""Fingerprints, quality rules and near duplicates against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from eventflow.llm.fingerprints import as_text, containment, likeness, sketch
from eventflow.llm.near_duplicates import near_duplicate_groups
from eventflow.llm.quality import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if (union := len(sets[a] | sets[b])) and 100 * len(sets[a] & sets[b]) >= percent * union and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, texts, percent):
    found = near_duplicate_groups(docs, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(texts, percent)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_a_chain_of_copies(spark):
    # Each text differs from the next by a word, and the first from the last by all: one group through links.
    words = [f"w{i}" for i in range(120)]
    texts = {i: " ".join([f"x{k}" if k < i else w for k, w in enumerate(words)]) for i in range(121)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(docs, 85).collect()} == {0}


def test_near_duplicates_of_odd_rows(odd_rows, empty):
    found = near_duplicate_groups(odd_rows).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == [(1, 1, True), (1, 1, True), (2, 2, True), (None, None, True)]
    assert near_duplicate_groups(empty).count() == 0


def test_quality_measures_match_plain_python(docs, texts, empty, odd_rows):
    for r in clean_lines(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert clean_lines(empty).count() == 0
    assert clean_lines(odd_rows).count() == 4


def test_failing_lines_are_removed_and_junk_is_rejected(spark):
    prose = "This line is plain prose with more than ten words in it, and it ends."
    more = "Another one follows here, which says something else about its own subject."
    cases = {1: f"{prose}\nHome | About | Contact\nLicensed under some licence or other.\n{more}", 2: f"{prose}\n" + "BUY!! NOW!! CHEAP!! " * 9,
             3: "a### b$$$ c%%% d&&& e*** f### g$$$ h%%% i&&& j*** k###", 4: "again again again again " * 6, 5: "short text."}
    found = {r.doc_id: r.quality for r in clean_lines(spark.createDataFrame(list(cases.items()), "doc_id long, text string")).collect()}
    assert found[1].clean_text == f"{prose}\n{more}"
    assert {i for i, q in found.items() if q.kept} == {1}


