import pytest

from eventflow.functions.text import tokens
from eventflow.plans import words
from oracle import assert_same

CASES = [
    (words.tokenize_words, words.TOKENIZE_WORDS_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    (words.word_count_relay_queue, words.WORD_COUNT_RELAY_QUEUE_SQL),
    (words.branch_language_words, words.BRANCH_LANGUAGE_WORDS_SQL),
    (words.late_data_window_count, words.LATE_DATA_WINDOW_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_token_edge_cases(spark):
    rows = [("Hi, there!",), (" a",), ("",), ("!!",), ("café au",), (None,), ("A_b 9\t",), ("x\n",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(tokens("text")).collect()]
    assert got == [["hi", "there"], ["", "a"], [""], [], ["caf", "au"], None, ["a_b", "9"], ["x"]]
