"""Word counts over the sentence topic.

Text is lower-cased and split into tokens (see ``eventflow.functions.text``);
tokens are counted per word in epoch-aligned tumbling windows of the record
time stamp.  Late records count in their own window unless the late-data
form is used, which drops what arrives after its window's grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import tokens
from eventflow.operators.windows import prior_max, window_counts
from eventflow.sources.topics import read_topic

# Words the branching job routes, in the order its predicates are tried.
BRANCH_WORDS = ("english", "french", "spanish")
DEFAULT_GRACE_SECONDS = 24 * 60 * 60


def _sentences(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, "sentences", columns=["ts", "text"])


def token_rows(sentences: DataFrame) -> DataFrame:
    """One row per token: partition, offset, ts, position, token."""
    return sentences.where(F.col("text").isNotNull()).select(
        "partition", "offset", "ts", F.posexplode(tokens("text")).alias("position", "token"))


def word_window_counts(sentences: DataFrame, size: str) -> DataFrame:
    """Tokens per (word, tumbling window): word, count, start, end."""
    words = sentences.where(F.col("text").isNotNull()) \
        .select("ts", F.explode(tokens("text")).alias("word"))
    return window_counts(words, time="ts", size=size, keys=["word"]) \
        .select("word", "count", "start", "end")


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sentence split into lower-case tokens with their positions."""
    return token_rows(_sentences(spark, root)).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), "token")


def windowed_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts in 30-second tumbling windows."""
    return word_window_counts(_sentences(spark, root), "30 seconds")


def word_count_relay_queue(spark: SparkSession, root: str) -> DataFrame:
    """Word counts in 20-second windows, the messages relayed to a queue."""
    return word_window_counts(_sentences(spark, root), "20 seconds")


def branch_counts(counts: DataFrame, words=BRANCH_WORDS) -> DataFrame:
    """Route each (word, window) count to the first branch whose word it equals;
    counts of other words are dropped."""
    branch = None
    for w in words:
        cond = F.col("word") == F.lit(w)
        branch = F.when(cond, F.lit(w)) if branch is None else branch.when(cond, F.lit(w))
    return counts.withColumn("branch", branch).where(F.col("branch").isNotNull())


def branch_language_words(spark: SparkSession, root: str) -> DataFrame:
    """Counts of english, french and spanish in 6-second windows, one branch each."""
    sentences = _sentences(spark, root).where(F.col("text").isNotNull())
    words = sentences.select("ts", F.explode(tokens("text")).alias("word")) \
        .where(F.col("word").isin(*BRANCH_WORDS))
    counts = window_counts(words, time="ts", size="6 seconds", keys=["word"])
    return branch_counts(counts).select("branch", "word", "count", "start", "end")


def on_time_sentences(sentences: DataFrame, size_seconds: int, grace_seconds: int = DEFAULT_GRACE_SECONDS,
                      reached: DataFrame | None = None) -> DataFrame:
    """Sentences that are not late under per-partition stream time.

    The stream time seen by a record is the largest time stamp among records
    of its partition with a smaller offset; the record is dropped when that
    is at or after its window start plus ``grace_seconds``.  ``reached`` has the stream
    time (``reached``) that earlier sentences of a ``partition`` left behind.
    """
    seen = prior_max(sentences, group="partition", order="offset", value="ts", name="_stream_time")
    if reached is not None:
        # One row for each topic partition.
        seen = seen.join(F.broadcast(reached), "partition", "left").withColumn("_stream_time", F.greatest("_stream_time", "reached")).drop("reached")
    start_us = F.floor(F.unix_micros("ts") / F.lit(size_seconds * 1_000_000)) * F.lit(size_seconds * 1_000_000)
    closes = F.timestamp_micros(start_us + F.lit(grace_seconds * 1_000_000))
    return seen.where(F.col("_stream_time").isNull() | (F.col("_stream_time") < closes)).drop("_stream_time")


def late_data_window_count(spark: SparkSession, root: str) -> DataFrame:
    """30-second word counts without the records that arrive after their
    window closed under the default 24-hour grace."""
    kept = on_time_sentences(_sentences(spark, root), 30)
    return word_window_counts(kept, "30 seconds")


# ------------------------------------------------ reference SQL (DuckDB)
# DuckDB's regexp_split_to_array keeps trailing empty strings, so the token
# rules (no trailing empty token, none for separator-only text) are spelled
# out here; its lower() maps the dotted capital I to a plain i, where full
# Unicode lower-casing gives i followed by a combining dot.
_DISTINCT_SENTENCES = 'SELECT DISTINCT "partition", "offset", ts, text FROM sentences'


def _tokens_cte(source: str = _DISTINCT_SENTENCES) -> str:
    return f"""
WITH s AS ({source}),
l AS (SELECT *, lower(replace(text, 'İ', 'i̇')) AS lt FROM s WHERE text IS NOT NULL),
st AS (SELECT *, regexp_replace(lt, '[^A-Za-z0-9_]+$', '') AS stripped FROM l),
arr AS (SELECT "partition", "offset", ts,
               CASE WHEN lt <> '' AND stripped = '' THEN []::VARCHAR[]
                    ELSE regexp_split_to_array(stripped, '[^A-Za-z0-9_]+') END AS toks FROM st),
t AS (SELECT "partition", "offset", ts, generate_subscripts(toks, 1) - 1 AS position,
             unnest(toks) AS token FROM arr)
"""


TOKENIZE_WORDS_SQL = _tokens_cte() + 'SELECT "partition", "offset", position::INT, token FROM t'


def window_count_sql(size_seconds: int, source: str = _DISTINCT_SENTENCES) -> str:
    """DuckDB statement of the word counts in ``size_seconds`` windows over ``source``."""
    return _tokens_cte(source) + f"""
SELECT token AS word, count(*)::BIGINT AS count,
       to_timestamp(floor(epoch_us(ts) / {size_seconds * 1_000_000}) * {size_seconds}) AS start,
       to_timestamp(floor(epoch_us(ts) / {size_seconds * 1_000_000}) * {size_seconds} + {size_seconds}) AS "end"
FROM t GROUP BY ALL"""


WINDOWED_WORD_COUNT_SQL = window_count_sql(30)
WORD_COUNT_RELAY_QUEUE_SQL = window_count_sql(20)

BRANCH_LANGUAGE_WORDS_SQL = f"""
WITH w AS ({window_count_sql(6)})
SELECT word AS branch, word, count, start, "end" FROM w WHERE word IN ('english', 'french', 'spanish')"""

LATE_DATA_WINDOW_COUNT_SQL = window_count_sql(30, source="""
SELECT "partition", "offset", ts, text FROM (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM (SELECT DISTINCT "partition", "offset", ts, text FROM sentences))
WHERE stream_time IS NULL
   OR stream_time < to_timestamp(floor(epoch_us(ts) / 30000000) * 30 + 86400)""")
