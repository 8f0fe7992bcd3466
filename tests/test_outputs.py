"""Error outputs hold the original records, on the given odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.plans import outputs
from eventflow.session import workspace
from eventflow.sinks.publishing import published
from eventflow.sources.topics import read_topic


def _same_as_source(spark, root, topic: str, errors) -> None:
    given = read_topic(spark, root, "topic_records", name=topic).select("partition", "offset", "key", "value", "headers", "timestamp")
    found = errors.select("partition", "offset", "key", F.col("original").alias("value"), "headers", "timestamp")
    assert found.count() > 0 and found.exceptAll(given).isEmpty()


def test_dead_letters_and_rejects_are_the_original_records(spark, odd):
    for job, source, name, topic, wrong in (
            (outputs.decode_dead_letter, "int-values", "int-values", "dead-letters", "dead"), (outputs.process_recover, "numbers", "numbers", "errors", "outcome = 'error'"),
            (outputs.dispatch_by_type, "orders-menus", "orders-menus", "rejected", "handler is null")):
        out = workspace(spark, "outputs-test")
        result = job(spark, odd, out)
        errors = published(spark, out, name, topic)
        assert errors.count() == result.where(wrong).count()
        _same_as_source(spark, odd, source, errors)


def test_rejected_users_have_a_reason(spark, odd):
    out = workspace(spark, "outputs-test")
    outputs.upsert_user_documents(spark, odd, out)
    assert {r.reason for r in published(spark, f"{out}/rejected", "users").collect()} >= {"email missing", "unknown bucket"}


def test_routed_records_lie_on_their_topics(spark, odd):
    out = workspace(spark, "outputs-test")
    result = outputs.partition_by_expression(spark, odd, out)
    on_topic = published(spark, out, "partitioned-out")
    assert on_topic.where("topic_partition != target_partition").isEmpty() and on_topic.count() == result.count()
    last = F.element_at("headers", -1)
    assert on_topic.where((last["key"] != "partitionKey") | (last["value"].cast("string") != F.col("partition_key").cast("string"))).isEmpty()


def _published_windows(spark, job, root: str, name: str, key: str) -> dict:
    """What ``job`` returns, by key and start in seconds, after a look at the offsets of what it has published."""
    out = workspace(spark, "outputs-test")
    found = {(r[key], int(r.start.timestamp()), int(r.end.timestamp())): r["count"] for r in job(spark, root, out).collect()}
    on_topic = published(spark, out, name).collect()
    assert {(r[key], int(r.start.timestamp()), int(r.end.timestamp())): r["count"] for r in on_topic} == found
    places = [(r.topic, r.topic_partition, r.topic_offset) for r in on_topic]
    assert len(set(places)) == len(found) and all(o == 0 or (t, p, o - 1) in places for t, p, o in places)
    return found


SENTENCES = [(0, 0, 0, "English french"), (0, 1, 7, "french"), (1, 0, 25, "french, tea"), (1, 1, 31, "english")]


def _sentences(spark) -> str:
    root = workspace(spark, "tables")
    rows = spark.createDataFrame(SENTENCES, "partition int, offset bigint, s int, text string")
    rows.select("partition", "offset", F.timestamp_seconds("s").alias("ts"), "text").write.parquet(f"{root}/sentences.parquet")
    return root


def test_published_word_counts_keep_their_windows(spark):
    assert _published_windows(spark, outputs.windowed_word_count, _sentences(spark), "word-counts", "word") == {
        ("english", 0, 30): 1, ("french", 0, 30): 3, ("tea", 0, 30): 1, ("english", 30, 60): 1}


def test_word_counts_for_a_queue_keep_their_windows(spark):
    assert _published_windows(spark, outputs.word_count_relay_queue, _sentences(spark), "word-counts", "word") == {
        ("english", 0, 20): 1, ("french", 0, 20): 2, ("french", 20, 40): 1, ("tea", 20, 40): 1, ("english", 20, 40): 1}


def test_published_language_words_keep_their_windows(spark):
    assert _published_windows(spark, outputs.branch_language_words, _sentences(spark), "languages", "branch") == {
        ("english", 0, 6): 1, ("french", 0, 6): 1, ("french", 6, 12): 1, ("french", 24, 30): 1, ("english", 30, 36): 1}


def test_published_product_views_keep_their_windows(spark):
    root = workspace(spark, "tables")
    views = spark.createDataFrame([(0, 0, 5, '{"id": 123}'), (0, 1, 59, '{"id": 123}'), (1, 0, 60, '{"id": 124}')], "partition int, offset bigint, s int, payload string")
    views.select("partition", "offset", F.timestamp_seconds("s").alias("ts"), "payload").write.parquet(f"{root}/product_events.parquet")
    assert _published_windows(spark, outputs.product_window_counts, root, "product-counts", "id") == {(123, 0, 60): 2, (124, 60, 120): 1}
