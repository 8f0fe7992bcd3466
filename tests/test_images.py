import hashlib
import os

from eventflow.plans import images
from oracle import assert_same


def test_sequence_names(spark, sf001, duck_sf001):
    assert_same(images.sequence_names(spark, sf001), duck_sf001, images.SEQUENCE_NAMES_SQL)


def test_sequence_names_odd(spark, odd, duck_odd):
    assert_same(images.sequence_names(spark, odd), duck_odd, images.SEQUENCE_NAMES_SQL)


def test_named_file_sink(spark, odd, duck_odd, scratch_dir):
    out = os.path.join(scratch_dir, "named")
    df = images.named_file_sink(spark, odd, out=out)
    assert_same(df, duck_odd, images.NAMED_FILE_SINK_SQL)
    for row in df.collect():
        with open(os.path.join(out, row.file_name), "rb") as fh:
            assert hashlib.md5(fh.read()).hexdigest() == row.md5
