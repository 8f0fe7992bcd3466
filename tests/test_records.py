import pytest

from eventflow.plans import records
from oracle import assert_same

CASES = [
    (records.route_by_content, records.ROUTE_BY_CONTENT_SQL),
    (records.route_by_header, records.ROUTE_BY_HEADER_SQL),
    (records.strip_uuid_digits, records.STRIP_UUID_DIGITS_SQL),
    (records.project_record, records.PROJECT_RECORD_SQL),
    (records.dispatch_by_type, records.DISPATCH_BY_TYPE_SQL),
    (records.partition_by_expression, records.PARTITION_BY_EXPRESSION_SQL),
    (records.union_topics, records.UNION_TOPICS_SQL),
    (records.topic_pattern_scan, records.TOPIC_PATTERN_SCAN_SQL),
    (records.decode_dead_letter, records.DECODE_DEAD_LETTER_SQL),
    (records.process_dead_letter, records.PROCESS_DEAD_LETTER_SQL),
    (records.stream_metrics, records.STREAM_METRICS_SQL),
    (records.partition_scan, records.PARTITION_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
