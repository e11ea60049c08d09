"""Whole rows of large tables are shuffled no more often than a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.operators.dependents import mark_tables
from cartwheel.operators.ingest import history_by_order
from cartwheel.operators.marketing import category_sales
from cartwheel.operators.quality import tag_rows
from cartwheel.operators.recommendations import recommend_products
from cartwheel.sources.tables import schema


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_shuffle_scores_once(spark):
    tables = [spark.createDataFrame([], schema(name)) for name in ("shop_orders", "order_items", "products")]
    # The products bought stand in the plan three times; then customers, and one for all scores.
    assert plan(recommend_products(*tables)).count("Exchange hashpartitioning(customer_id") <= 5


def test_category_sales_remember_no_orders(spark):
    tables = [spark.createDataFrame([], schema(name)) for name in ("order_items", "shop_orders", "products")]
    assert "distinct" not in plan(category_sales(*tables))


def test_audit_shuffles_no_whole_rows_for_few_violations(spark):
    brands = spark.createDataFrame([("b1", "x"), ("b1", "y"), ("b2", None), ("b3", "z")], "id string, name string")
    tagged = tag_rows({"brands": brands}, "brands")
    assert "hashpartitioning" not in plan(tagged)
    want = [("x", ["duplicate_key:id"]), ("y", ["duplicate_key:id"]), (None, ["not_null:name"]), ("z", [])]
    for most in (1_000_000, 0):
        got = {r["name"]: r["_rules"] for r in tag_rows({"brands": brands}, "brands", most).collect()}
        assert got == dict(want)


def test_one_mark_tells_going_rows_from_others(spark):
    orders = spark.createDataFrame([("o1", 1), ("o2", 2), (None, 3)], "id string, n int")
    lines = spark.createDataFrame([(1, "o1"), (1, "o2"), (2, "o1"), (3, None), (4, "o9")], "id bigint, order_id string")
    reached = {"shop_orders": spark.createDataFrame([("o1", "o1"), ("o2", "o2")], "root string, key string")}
    marked = mark_tables({"shop_orders": orders, "order_items": lines}, "shop_orders", reached, spark.createDataFrame([("o1",)], "root string"))
    assert {r["n"]: r["_goes"] for r in marked["shop_orders"].collect()} == {1: True, 2: False, 3: False}
    assert sorted((r["id"], r["_goes"]) for r in marked["order_items"].collect()) == [(1, False), (1, True), (2, True), (3, False), (4, False)]


def test_history_is_grouped_in_one_shuffle(spark):
    log = spark.createDataFrame([(2, "o1", "b"), (1, "o1", "a"), (2, "o1", "b"), (3, None, "c")], "id bigint, order_id string, status string")
    found = history_by_order(log.selectExpr("*", "timestamp'2026-01-01' AS created_at"))
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert [(r["order_id"], [x["r"]["id"] for x in r["_log"]], r["log_count"]) for r in found.collect()] == [("o1", [1, 2], 2)]
