import os

from eventflow.plans import persons
from eventflow.session import workspace
from eventflow.sinks.commits import read_committed, write_batch, write_uncommitted
from oracle import assert_same


def test_read_committed_hides_unmarked_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, "commits")
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([(2, "y")], "id long, v string")
    write_batch({"events": a, "rows": a}, root, 0)
    write_uncommitted({"events": b, "rows": b}, root, 1)
    assert [r.id for r in read_committed(spark, root, "events").collect()] == [1]
    write_batch({"events": b, "rows": b}, root, 1)
    assert sorted(r.id for r in read_committed(spark, root, "rows").collect()) == [1, 2]


def test_save_and_publish_persons(spark, sf001, duck_sf001):
    sql = """SELECT DISTINCT ("partition"::BIGINT << 40) + "offset" AS person_id, name, 'PersonSaved' AS event_type,
                    "partition", "offset"
             FROM person_commands WHERE name IS NOT NULL AND NOT regexp_full_match(name, '\\s*')"""
    assert_same(persons.save_and_publish_persons(spark, sf001), duck_sf001, sql)


def test_persons_of_a_table_in_several_files(spark):
    root = workspace(spark, "tables")
    commands = spark.createDataFrame([(0, i, f"Name {i}" if i % 4 else " ") for i in range(12)], "partition int, offset bigint, name string")
    commands.repartition(3).write.parquet(f"{root}/person_commands.parquet")
    assert sorted(r.offset for r in persons.save_and_publish_persons(spark, root).collect()) == [i for i in range(12) if i % 4]
