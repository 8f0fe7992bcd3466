"""Finding the last committed batch of a multi-output job."""

from __future__ import annotations

from eventflow.session import workspace
from eventflow.sinks.commits import last_committed, mark_committed, read_committed, write_uncommitted


def test_last_committed_with_a_gap_and_an_uncommitted_batch(spark):
    root = workspace(spark, "commits-test")
    assert last_committed(spark, root) is None
    for batch in (0, 1, 3):
        mark_committed(spark, root, batch)
    # Batch 2 wrote its output but never its marker.
    write_uncommitted({"rows": spark.createDataFrame([(2,)], "v int")}, root, 2)
    assert last_committed(spark, root) == 3
    assert last_committed(spark, root, before=4) == 3   # the batch just before has a marker
    assert last_committed(spark, root, before=3) == 1   # no marker for 2: all markers are read
    assert last_committed(spark, root, before=0) is None
    assert read_committed(spark, root, "rows").count() == 0
