"""Recommended products: known small baskets, and orders that the model hasn't seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators.recommendations import recommend_products
from cartwheel.sources.tables import load_table


def test_companions_and_repeats_come_first(spark):
    # Two customers buy bread again, butter goes with bread, and tea is sold out of the catalogue.
    baskets = {"o1": ("a", "bread butter"), "o2": ("a", "bread"), "o3": ("b", "bread butter"), "o4": ("b", "bread tea"), "o5": ("c", "bread"), "o6": ("d", "soap")}
    orders = [(o, c, "delivered") for o, (c, _) in baskets.items()] + [("o7", "e", "cancelled"), ("o8", None, "placed"), ("o9", "f", "placed")]
    lines = [(o, p) for o, (_, ps) in baskets.items() for p in ps.split()] + [("o7", "soap"), ("o8", "soap"), ("o9", None)]
    products = spark.createDataFrame([("bread", "active"), ("butter", "active"), ("soap", "active"), ("tea", "inactive")], "id string, status string")
    frames = spark.createDataFrame(orders, "id string, customer_id string, status string"), spark.createDataFrame(lines, "order_id string, product_id string")
    got = {}
    for r in recommend_products(*frames, products, n=2).orderBy("customer_id", "position").collect():
        got.setdefault(r.customer_id, []).append((r.product_id, round(r.score, 3)))
    assert got == {
        "a": [("bread", 2.333), ("butter", 0.8)],  # 2 x 2/3 + 1 x 1, and 2 x 2/5 + 1 x 0
        "b": [("bread", 3.333), ("butter", 0.8)],  # tea speaks for bread too
        "c": [("bread", 0.667), ("butter", 0.4)],
        "d": [("bread", 0.0), ("butter", 0.0)],
        "f": [("bread", 0.0), ("butter", 0.0)],
    }
    assert recommend_products(frames[0].limit(0), frames[1], products).collect() == []


def test_unseen_orders_are_foretold_no_worse_than_by_best_sellers(spark, sf_dir):
    orders, lines, products = (load_table(spark, sf_dir, name) for name in ("shop_orders", "order_items", "products"))
    past, later = orders.where("created_at < '2026-08-01'"), orders.where("created_at >= '2026-08-01'")
    found = recommend_products(past, lines, products)
    assert found.groupBy("customer_id").count().where("count != 10").isEmpty()
    bought = later.select(F.col("id").alias("order_id"), "customer_id").join(lines, "order_id").select("customer_id", "product_id").distinct()
    known = bought.join(past.select("customer_id").distinct(), "customer_id")
    top = past.select(F.col("id").alias("order_id")).join(lines, "order_id").groupBy("product_id").count().orderBy(F.desc("count")).limit(10)
    assert known.join(found, ["customer_id", "product_id"]).count() >= 0.95 * known.join(top, "product_id").count() > 0
