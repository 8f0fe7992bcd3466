import pytest

from eventflow.plans import clicks
from oracle import assert_same

CASES = [
    (clicks.stream_table_left_join, clicks.STREAM_TABLE_LEFT_JOIN_SQL),
    (clicks.clicks_per_region, clicks.CLICKS_PER_REGION_SQL),
    (clicks.validate_clicks, clicks.VALIDATE_CLICKS_SQL),
    (clicks.global_table_left_join, clicks.GLOBAL_TABLE_LEFT_JOIN_SQL),
    (clicks.clicks_per_region_current, clicks.CLICKS_PER_REGION_CURRENT_SQL),
    (clicks.latest_region_by_user, clicks.LATEST_REGION_BY_USER_SQL),
    (clicks.running_click_totals, clicks.RUNNING_CLICK_TOTALS_SQL),
    (clicks.count_clicks_by_user, clicks.COUNT_CLICKS_BY_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
