"""Source mix, toxicity, secrets and surrogates. Credentials and personal data are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import io
import random
import re
import tarfile
from collections import Counter, defaultdict
from itertools import product
from urllib.parse import quote

import numpy as np
import pytest

from eventflow.llm.mixing import mixed_documents, mixed_rows
from eventflow.llm.secret_scan import find_secrets, secrets
from eventflow.llm.shingles import word_hashes
from eventflow.llm.surrogates import permuted, replace_entities, surrogate, with_surrogates
from eventflow.llm.toxicity import _asked, toxicity_scores


def test_sources_come_near_their_targets(spark, empty, odd_rows):
    rng = random.Random(3)
    sizes = {i: rng.randint(1, 60) for i in range(3000)}
    source = {i: ("a" if i % 2 else "b" if i % 4 else "c" if i % 16 else None) for i in sizes}
    rows = [(i, "w " * n, source[i]) for i, n in sizes.items()]
    found = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.size == sizes[r.doc_id] and 0 <= r.copies <= 3
        total[r.source] += r.size
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    # Weights 1, 2, 3 and 1 in the order a, b, c, null; a source stops at three times its size.
    left, open_ = sum(total.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    expected = {}
    while stopped := [s for s, w in open_.items() if left * w / sum(open_.values()) > 3 * total[s]]:
        expected |= {s: 3 * total[s] for s in stopped}
        left = sum(total.values()) - sum(expected.values())
        open_ = {s: w for s, w in open_.items() if s not in expected}
    expected |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    assert mixed_documents(empty).count() == 0
    assert mixed_documents(odd_rows).count() == 4


def test_mixed_rows_need_no_id_of_their_own(spark):
    rows = [(None, "one two three", "a", 1), (7, "four five", "a", 2), (7, "six", "b", 3), (8, "seven eight", "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    taken = Counter(tuple(r) for r in mixed_rows(docs, weights=(1,), most_copies=1).collect())
    assert taken == Counter(rows)


def test_words_are_shuffled_with_their_place_last(spark):
    asked = _asked(spark.createDataFrame([(7, [30, 10])], "block long, words array<long>"))
    assert sorted(asked.collect()) == [(7, 10, 1), (7, 30, 0)]
    ratios = spark.createDataFrame([(10, 0.5)], "word long, ratio float").hint("merge")
    plan = asked.join(ratios, "word")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(word[^\n]*\n[^\n]*Project \[block#\d+L?, word#\d+L?, cast\(at", plan), plan


def test_toxic_words_are_learnt(spark, empty):
    rng = random.Random(5)
    plain, bad = [f"plain{i}" for i in range(300)], ["vileword", "nastyword", "foulword"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=50)
        if i % 5 == 0:
            words[10:13] = rng.choices(bad, k=3)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (601, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, docs.where("doc_id < 400")).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[400:])
    assert scores[601] < 0.3
    assert {r.score for r in toxicity_scores(docs, docs.where("toxic = 1")).collect()} == {1.0}
    assert toxicity_scores(empty, docs).count() == 0


def test_words_with_partly_equal_hashes_stay_apart(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(w) for w in product(letters, letters, letters)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    by_end = defaultdict(list)
    for word, h in zip(words, word_hashes(data, np.array([0, len(data)]))[0].tolist(), strict=True):
        by_end[h % (1 << 20)].append(word)
    pairs = [p[:2] for p in by_end.values() if len(p) > 1][:40]
    toxic, ordinary = [p[0] for p in pairs], [p[1] for p in pairs]
    rng = random.Random(7)
    rows = [(i, " ".join(rng.sample(ordinary, 20) + (rng.sample(toxic, 3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, docs.where("doc_id < 400")).collect()}
    assert all((scores[i] >= 0.3) == bool(is_toxic) for i, _, is_toxic in rows[400:])


def test_secrets_in_nested_layers():
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode(), mtime=0)).decode()
    for text, layer in ((secret, 0), (quote(secret, safe=""), 1), (quote(quote(secret, safe="")), 2), (packed, 1),
                        (base64.b64encode(packed.encode()).decode(), 2), ("\\u0070assword=hunter2hunter2", 1)):
        assert ("assign", 3, 3 + len(text), layer) in find_secrets(f"ab {text} cd")
    assert find_secrets("%25" * 9 + " password=short token: x AKIA123 " + "a" * 31) == []
    assert [s[:3] for s in find_secrets("secret = secret=abc token=" + "0f" * 16)] == [("assign", 0, 19), ("assign", 20, 58), ("hex", 26, 58)]


def test_secrets_deep_in_compressed_data():
    secret = b"password=hunter2hunter2"
    late = gzip.compress(b"x" * (80 << 20) + secret + b" y", mtime=0)
    two = gzip.compress(b"nothing here", mtime=0) + gzip.compress(secret, mtime=0)
    for data in (late, two):
        text = base64.b64encode(data).decode()
        assert ("assign", 3, 3 + len(text), 1) in find_secrets(f"ab {text} cd")
        escaped = quote(data)
        assert any(s[:3] == ("assign", 3, 3 + len(escaped)) for s in find_secrets(f"ab {escaped} cd"))


def test_base64_after_a_path():
    packed = base64.b64encode(b"my password=hunter2hunter2 is").decode()
    for path in ("https://host/a/", "https://host/ab/", "https://host/abc/", "https://host/abcd/", "x_", "x-y-"):
        assert any(kind == "assign" and end == len(path + packed) for kind, _, end, _ in find_secrets(path + packed)), path


def test_plain_secrets_equal_a_plain_search():
    rng = random.Random(8)
    parts = ["password", "SECRET", "api_key", "token", "=", ": ", "'", '"', " ", "AKIA", "A0B1C2D3E4F5", "0123456789abcdef", "hunter2", "ab/cd+", "\n", "é", "%41", "K\u212a"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        spans = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
        spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert {s[:3] for s in find_secrets(text) if s[3] == 0} == set(spans)


def test_secrets_among_unprintable_characters():
    secret = "password=hunter2hunter2"
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        info = tarfile.TarInfo("settings")
        info.size = len(secret)
        tar.addfile(info, io.BytesIO(secret.encode()))
    for data in (archive.getvalue(), f"\x1b[31m{secret}\x1b[0m".encode(), secret.encode("utf-16"), secret.encode("utf-16-le"), secret.encode("utf-16-be"),
                 f"\ufeff{secret}".encode(), f"soft\xadhyphen {secret}\u200b".encode(), f"caf\xe9 {secret}".encode("latin-1")):
        text = base64.b64encode(data).decode()
        assert ("assign", 3, 3 + len(text), 1) in find_secrets(f"ab {text} cd")


def test_secrets_in_wrapped_base64():
    noise = random.Random(2).randbytes(300).hex(" ", 1)
    plain = f"{'x ' * 25}password=hunter2hunter2 {'y ' * 40}".encode()
    for data in (plain, gzip.compress(f"{noise} password=hunter2hunter2".encode(), mtime=0)):
        lines = base64.encodebytes(data).decode().strip()
        for text in (lines, lines.replace("\n", "\r\n"), lines.replace("\n", "\n    ")):
            assert ("assign", 4, 4 + len(text), 1) in find_secrets(f"ab:\n{text}\ncd")
    # Lines that were encoded one by one keep their own findings.
    one_by_one = [base64.b64encode(f"secret={c * 11}".encode()).decode() for c in "ab"]
    assert [s[:3] for s in find_secrets("\n".join(one_by_one))][-1] == ("assign", 25, 49)


def test_secrets_of_odd_rows(empty, odd_rows):
    assert [r.secrets for r in secrets(odd_rows).collect()] == [[]] * 4
    assert secrets(empty).count() == 0


def test_permutation_has_no_collisions_or_fixed_points():
    rows = [[a, b, c] for a in range(5) for b in range(3) for c in range(7)]
    images = [permuted(row, [5, 3, 7], b"key", "kind") for row in rows]
    assert sorted(images) == rows
    assert all(a != b for a, b in zip(rows, images, strict=True))


def test_surrogates_keep_type_format_and_identity():
    text = "Mrs. Vera Lindt (vera@mail.example) called +1 (212) 555-0147 from 10.1.2.3, card 4111 1111 1111 1111. Lindt paid 42."
    new, count = replace_entities(text, b"key")
    assert count == 7
    assert not any(x in new for x in ("Vera", "Lindt", "vera@", "555-0147", "10.1.2.3", "4111 1111"))
    assert new.startswith("Mrs. ") and new.endswith(" paid 42.") and new.count(surrogate("name", "Lindt", b"key")) == 2
    assert surrogate("name", "Vera", b"key")[-1] == "a"
    assert replace_entities(text, b"key")[0] == new != replace_entities(text, b"other")[0]
    assert len({surrogate("card", f"411111111111{i:04}", b"key") for i in range(2000)}) == 2000


def test_long_entities_and_many_names_are_replaced():
    text = "x" * 50_000 + "@mail.org, Mr " + "Ab" * 20_000 + " ".join(f" Ms Q{'abcdefghij'[i % 10] * (2 + i // 10)}" for i in range(500))
    new, count = replace_entities(text, b"key")
    assert count == 502 and len(new) == len(text) and new.endswith("j") and new != text


def test_surrogates_keep_all_columns(odd_rows, empty):
    out = with_surrogates(odd_rows, b"key")
    assert out.columns == [*odd_rows.columns, "n_replaced"]
    assert out.drop("n_replaced").exceptAll(odd_rows).count() == 0
    assert with_surrogates(empty, b"key").count() == 0
