"""Jobs that publish what other jobs compute, and return what consumers of the topics read.

Each takes the session, the folder of tables and, as ``out``, the folder of its output topics, which is
a new one under the shared checkpoint folder by default.  Rejected records and dead letters go to
a topic of their own with the original key, value, headers and time, so that they can be
looked into and sent again.  See ``eventflow.sinks.publishing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.headers import set_header
from eventflow.plans import boards, clicks, documents, images, inventory, products, records, sensors, shop, words
from eventflow.session import workspace
from eventflow.sinks.publishing import publish, published, through_topics
from eventflow.sources.topics import distinct_records, read_table

SOURCE = ["source_partition", "source_offset"]


def _routed(rows: DataFrame, name: str, topic, out: str | None) -> DataFrame:
    """Publish ``rows`` with their original records; return them without."""
    columns = [c for c in rows.columns if c not in ("key", "original", "headers", "timestamp")]
    return through_topics(rows, name, root=out, topic=topic).select(*columns)


# ------------------------------------------------------- routed records


def route_by_content(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """words-in records on the topic that their text chooses."""
    return _routed(records.route_by_content(spark, root, records.original()), "words", F.col("destination"), out)


def route_by_header(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """words-in records on the topic that their header names."""
    return _routed(records.route_by_header(spark, root, records.original()), "words", F.col("destination"), out)


def relay_uppercase_routed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """words-in records in upper case on the topic that their header names."""
    return _routed(records.relay_uppercase_routed(spark, root, records.original()), "words", F.col("destination"), out)


def partition_by_expression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records in the partition that their payload's length chooses, with that length as a header."""
    rows = records.partition_by_expression(spark, root, records.original())
    rows = rows.withColumn("headers", set_header("headers", "partitionKey", F.col("partition_key").cast("string")))
    return (through_topics(rows, "partitioned-out", root=out, partition=F.col("target_partition"))
            .select("partition", "offset", "value", "partition_key", "target_partition"))


def dispatch_by_type(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders and menus on the topic of their handler; records that none takes are rejected."""
    return _routed(records.dispatch_by_type(spark, root, records.original()), "orders-menus", F.coalesce("handler", F.lit("rejected")), out)


def decode_dead_letter(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded numbers, and dead letters for what isn't one."""
    return _routed(records.decode_dead_letter(spark, root, records.original()), "int-values", F.when(F.col("dead"), "dead-letters").otherwise("decoded"), out)


def _by_outcome(rows: DataFrame, out: str | None) -> DataFrame:
    return _routed(rows, "numbers", F.when(F.col("outcome") == records.OUTCOME_FAILED, "errors").otherwise("processed"), out)


def process_dead_letter(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Processed numbers, and the original records of those that fail."""
    return _by_outcome(records.process_dead_letter(spark, root, records.original()), out)


def process_recover(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Processed numbers, and a message on each one that fails."""
    return _by_outcome(records.process_recover(spark, root, records.original()), out)


# --------------------------------------------------- clicks per region


def validate_clicks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clicks with their region; rejected ones on a topic of their own, with the reason."""
    return through_topics(clicks.validate_clicks(spark, root), "clicks", root=out, topic=F.when(F.col("error").isNull(), "valid").otherwise("rejected"))


def _totals(enriched: DataFrame, out: str | None) -> DataFrame:
    """Publish each click with its verdict, then the totals of the valid ones."""
    out = out or workspace(enriched.sparkSession, "clicks-per-region")
    checked = enriched.withColumn("error", clicks.click_error())
    read = through_topics(checked, "clicks", root=f"{out}/clicks", topic=F.when(F.col("error").isNull(), "valid").otherwise("rejected"))
    return through_topics(clicks.sum_valid_clicks_per_region(read), "clicks-per-region", root=f"{out}/totals", order=["region"])


def clicks_per_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clicks per region, by the region that a user had at each click."""
    return _totals(clicks.stream_table_left_join(spark, root), out)


def clicks_per_region_current(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clicks per region, by the region that a user has now."""
    return _totals(clicks.global_table_left_join(spark, root), out)


def latest_region_by_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The region table that other jobs join to."""
    return through_topics(clicks.latest_region_by_user(spark, root), "user-regions", root=out, order=["user"])


def count_clicks_by_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table of click records for each user."""
    return through_topics(clicks.count_clicks_by_user(spark, root), "click-counts", root=out, order=["user"])


# -------------------------------------------------------------- counts


def windowed_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts in 30-second windows."""
    return through_topics(words.windowed_word_count(spark, root), "word-counts", root=out, order=["word", "start"])


def word_count_relay_queue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts in 20-second windows, for the consumers of a queue."""
    return through_topics(words.word_count_relay_queue(spark, root), "word-counts", root=out, order=["word", "start"])


def branch_language_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of three words, each on its own topic."""
    return through_topics(words.branch_language_words(spark, root), "languages", root=out, topic=F.col("branch"), order=["word", "start"])


def product_window_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Product views in 60-second windows."""
    return through_topics(products.product_window_counts(spark, root), "product-counts", root=out, order=["id", "start"])


def product_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table of views for each tracked product."""
    return through_topics(products.product_counts(spark, root), "product-counts", root=out, order=["id"])


def top_two_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table of the two most viewed products."""
    return through_topics(products.top_two_products(spark, root), "top-products", root=out, order=["rank"])


def board_event_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table of board snapshots."""
    return through_topics(boards.board_event_snapshots(spark, root), "board-snapshots", root=out, order=["board_uuid"])


def inventory_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stock of each product; updates that can't be applied are quarantined with the reason."""
    out = out or workspace(spark, "inventory")
    _, rejected = inventory.split_updates(inventory.updates(spark, root))
    publish({"counts": inventory.inventory_count(spark, root), "quarantine": rejected}, out,
            order={"counts": ["product_code"], "quarantine": ["partition", "offset"]})
    return published(spark, out, "counts").select("product_code", "count")


# ------------------------------------------------- customers and sensors


def publish_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customer records keyed by customer, so that one customer's records stay in order in one partition."""
    return through_topics(shop.publish_customers(spark, root), "customers", root=out, order=SOURCE, partition=F.pmod(F.xxhash64("key"), F.lit(4)))


def ship_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shipments of all orders whose customer is known."""
    return through_topics(shop.ship_orders(spark, root), "shipments", root=out)


def evolve_sensor_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings in one schema; records that can't be read are quarantined as they came, with the reason."""
    out = out or workspace(spark, "sensors")
    decoded = distinct_records(sensors.decoded_sensors(spark, root))
    readings = decoded.where("_reason is null").select("partition", "offset", *sensors.READER_COLUMNS)
    publish({"readings": readings, "quarantine": sensors.quarantined_sensors(decoded)}, out)
    return published(spark, out, "readings").select(*readings.columns)


def publish_versioned_sensors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings with the subject and version of their schema, also as headers."""
    rows = sensors.versioned_records(sensors.evolve_sensor_schema(spark, root))
    return through_topics(rows, "sensors", root=out, order=SOURCE).drop("headers")


# ------------------------------------------------------ stores and files


def _reported(rejected: DataFrame, name: str, out: str, order=("partition", "offset")) -> None:
    publish({name: rejected}, f"{out}/rejected", order=order)


def upsert_user_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """User documents in the store, and user records that it can't take with the reason."""
    out = out or workspace(spark, "user-documents")
    _reported(documents.user_documents(spark, root).where("reason is not null"), "users", out)
    return documents.upsert_user_documents(spark, root, f"{out}/store")


def ingest_foreign_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders of other producers in the store, and order events that it can't take with the reason."""
    out = out or workspace(spark, "foreign-orders")
    _reported(documents.foreign_orders(spark, root).where("reason is not null"), "orders", out)
    return documents.ingest_foreign_orders(spark, root, f"{out}/store")


def named_file_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Uploads under their own names, and those that have none or no content with the reason."""
    out = out or workspace(spark, "named-files")
    _, rejected = images.files_to_write(read_table(spark, root, "images"))
    _reported(rejected.select("image_id", "file_name", "received_at", "reason"), "images", out, order=["image_id"])
    return images.named_file_sink(spark, root, f"{out}/files")
