"""Catalog, order and courier views against DuckDB SQL over the same snapshot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.text import contains_ci
from cartwheel.operators import catalog, couriers, orders
from cartwheel.plans import catalog as catalog_jobs
from cartwheel.plans import couriers as courier_jobs
from cartwheel.plans import orders as order_jobs
from tests.oracle import assert_same

CASES = [
    (catalog_jobs.run_product_cards, catalog.PRODUCT_CARDS_SQL),
    (catalog_jobs.run_catalog_search, catalog.CATALOG_SEARCH_SQL),
    (catalog_jobs.run_admin_products, catalog.ADMIN_PRODUCTS_SQL),
    (catalog_jobs.run_category_tree, catalog.CATEGORY_TREE_SQL),
    (catalog_jobs.run_stock_alerts, catalog.STOCK_ALERTS_SQL),
    (catalog_jobs.run_inventory_summary, catalog.INVENTORY_SUMMARY_SQL),
    (catalog_jobs.run_available_coupons, catalog.AVAILABLE_COUPONS_SQL),
    (catalog_jobs.run_staff_roster, catalog.STAFF_ROSTER_SQL),
    (order_jobs.run_order_documents, orders.ORDER_DOCUMENTS_SQL),
    (order_jobs.run_order_search, orders.ORDER_SEARCH_SQL),
    (order_jobs.run_customer_orders, orders.CUSTOMER_ORDERS_SQL),
    (order_jobs.run_order_tracking, orders.ORDER_TRACKING_SQL),
    (order_jobs.run_payment_search, orders.PAYMENT_SEARCH_SQL),
    (order_jobs.run_packer_queue, orders.PACKER_QUEUE_SQL),
    (order_jobs.run_pick_completion, orders.PICK_COMPLETION_SQL),
    (order_jobs.run_address_book, orders.ADDRESS_BOOK_SQL),
    (order_jobs.run_public_profiles, orders.PUBLIC_PROFILES_SQL),
    (courier_jobs.run_courier_queue, couriers.COURIER_QUEUE_SQL),
    (courier_jobs.run_courier_order_access, couriers.COURIER_ORDER_ACCESS_SQL),
    (courier_jobs.run_courier_counts, couriers.COURIER_COUNTS_SQL),
    (courier_jobs.run_courier_earnings, couriers.COURIER_EARNINGS_SQL),
    (courier_jobs.run_courier_load, couriers.COURIER_LOAD_SQL),
    (courier_jobs.run_least_loaded_courier, couriers.LEAST_LOADED_COURIER_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, job, sql):
    assert assert_same(job(spark, sf_dir), sf_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_backslashes_in_a_search_are_read_in_pairs(spark):
    names = ["a\\b", "ab", "a%b", "a\\\\b"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = lambda search: [r.name for r in df.where(contains_ci(F.col("name"), search)).collect()]
    assert found("a\\\\b") == ["a\\b"]
    assert found("a\\b") == ["ab"] and found("a\\%b") == ["a%b"] and found("a\\") == names
