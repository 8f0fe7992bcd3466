import pytest

from eventflow.plans import boards, inventory, products
from oracle import assert_same

CASES = [
    (inventory.inventory_count, inventory.INVENTORY_COUNT_SQL),
    (inventory.inventory_changelog, inventory.INVENTORY_CHANGELOG_SQL),
    (inventory.fold_inventory_by_key, inventory.INVENTORY_COUNT_SQL),
    (boards.board_event_snapshots, boards.BOARD_EVENT_SNAPSHOTS_SQL),
    (boards.board_snapshot_lookup, boards.BOARD_SNAPSHOT_LOOKUP_SQL),
    (products.filter_tracked_products, products.FILTER_TRACKED_PRODUCTS_SQL),
    (products.product_window_counts, products.PRODUCT_WINDOW_COUNTS_SQL),
    (products.product_hopping_counts, products.PRODUCT_HOPPING_COUNTS_SQL),
    (products.window_time_of_day, products.WINDOW_TIME_OF_DAY_SQL),
    (products.product_counts, products.PRODUCT_COUNTS_SQL),
    (products.top_two_products, products.TOP_TWO_PRODUCTS_SQL),
    (products.product_count_lookup, products.PRODUCT_COUNT_LOOKUP_SQL),
    (products.decode_product_json, products.DECODE_PRODUCT_JSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
