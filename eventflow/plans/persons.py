"""Saving persons and publishing PersonSaved events, atomically per batch.

A command saves a person (with an id derived from the record's partition
and offset, so a replay gives the same id) and emits one event; a command
with a blank name yields neither.  Both outputs of a batch become visible
together: readers of the event topic see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import is_blank
from eventflow.session import workspace
from eventflow.sinks.commits import read_committed, write_batch
from eventflow.sources.topics import distinct_records
from eventflow.streaming.marks import advance, fresh, marks_schema, previous_marks
from eventflow.streaming.runner import run_available, table_stream

PERSON_SAVED = "PersonSaved"
OFFSET_BITS = 40


def person_id(partition: str = "partition", offset: str = "offset"):
    """A long derived from the record id alone: partition in the high bits."""
    return F.shiftleft(F.col(partition).cast("bigint"), OFFSET_BITS) + F.col(offset)


def batch_outputs(commands: DataFrame) -> dict[str, DataFrame]:
    """The person rows and the events one batch of commands produces."""
    valid = distinct_records(commands).where(~is_blank("name"))
    persons = valid.select(person_id().alias("person_id"), "name", "partition", "offset")
    events = valid.select(person_id().alias("person_id"), "name", F.lit(PERSON_SAVED).alias("event_type"))
    return {"persons": persons, "events": events}


def save_batches(spark: SparkSession, commands: DataFrame, out: str, checkpoint: str) -> None:
    """Consume the command stream; every micro-batch writes both outputs and
    then its commit marker under the micro-batch id."""
    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Commands redelivered in a later micro-batch sit at or below
            # their partition's mark and are skipped.
            marks = previous_marks(spark, out, batch_id, marks_schema(batch.schema))
            write_batch({**batch_outputs(fresh(batch, marks)), "marks": advance(marks, batch)}, out, batch_id)
        finally:
            batch.unpersist()

    run_available(commands, checkpoint=checkpoint, foreach_batch=save, name=None)


def committed_persons(spark: SparkSession, out: str) -> DataFrame:
    """Saved persons with their PersonSaved events, from committed batches only."""
    persons = read_committed(spark, out, "persons")
    events = read_committed(spark, out, "events")
    return events.join(persons.select("person_id", "partition", "offset"), on="person_id", how="inner") \
        .select("person_id", "name", "event_type", "partition", "offset")


def save_and_publish_persons(spark: SparkSession, root: str) -> DataFrame:
    """Run the transactional processor over the command topic and return the
    saved persons with their events, as a read-committed reader sees them."""
    run = workspace(spark, "persons")
    stream = table_stream(spark, root, "person_commands")
    save_batches(spark, stream, f"{run}/out", f"{run}/checkpoint")
    return committed_persons(spark, f"{run}/out")


def read_committed_events(spark: SparkSession, out: str) -> DataFrame:
    """PersonSaved events of committed batches in the output folder ``out``."""
    return read_committed(spark, out, "events").select("person_id", "name", "event_type")
