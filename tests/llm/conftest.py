"""Small documents for the corpus operators; all texts are invented for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, extra string"


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def bytes_vocabulary(vocabulary):
    return os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ke", "lu", "mi", "ro", "tá"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="session")
def texts():
    """Null, empty, blank, short, equal, nearly equal and long texts, by id."""
    base = prose(1, 300)
    changed = [[w if i not in at else "new" for i, w in enumerate(base)] for at in ((5,), (5, 200), range(0, 300, 20))]
    found = [None, "", " \t\n", "one", "One", "two words here", " ".join(base), " ".join(base).upper(), *map(" ".join, changed), " ".join(prose(2, 9000)),
             "a  b\n\nc\x0bd", "é́ İß <|endoftext|> <|ENDOFTEXT|>", *(" ".join(prose(s, 40 * s)) for s in range(3, 12))]
    return dict(enumerate(found, 10))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "en", None if i % 7 == 0 else f"s{i % 4}", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Repeated rows, a missing id, and columns that are called like results."""
    rows = [(1, "same text in two rows of one document", None, 1, 2.0), (1, "same text in two rows of one document", None, 1, 2.0),
            (None, "a row without an id has these words", "s", None, None), (2, None, None, 3, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, score double")
