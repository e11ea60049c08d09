"""Fulfilment jobs: admin status commands, picks, hand-over codes, cash settlement, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import fulfilment
from cartwheel.operators.checkout import id_base
from cartwheel.sinks import Publication
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table


def run_apply_admin_status_commands(spark: SparkSession, root: str) -> DataFrame:
    """Apply admin status commands; publish log rows and rejects; return touched orders' state."""
    feed = load_table(spark, root, "api_requests")
    state, log, rejects = fulfilment.apply_admin_status_commands(
        requests(feed, ("order_status", "order_cancel")), load_table(spark, root, "shop_orders")
    )
    # New rows are numbered on from the log's largest id.
    log = log.withColumn("id", F.col("id") + id_base(load_table(spark, root, "order_status_log")))
    pub = Publication(spark, "apply_admin_status_commands")
    path = pub.write("orders", state)
    pub.write("order_status_log", log)
    pub.write("rejects", rejects)
    pub.commit()
    return spark.read.parquet(path)


def run_apply_picks(spark: SparkSession, root: str) -> DataFrame:
    """Apply scans and manual picks; publish the updated lines and rejects."""
    feed = load_table(spark, root, "api_requests")
    lines, items, rejects = fulfilment.apply_picks(
        requests(feed, ("pick_scan", "pick_manual")), load_table(spark, root, "order_items")
    )
    pub = Publication(spark, "apply_picks")
    path = pub.write("picked_lines", lines)
    pub.write("order_items", items)
    pub.write("rejects", rejects)
    pub.commit()
    return spark.read.parquet(path)


def run_delivery_code_audit(spark: SparkSession, root: str) -> DataFrame:
    feed = load_table(spark, root, "api_requests")
    return fulfilment.delivery_code_audit(requests(feed, "delivery_verify"), load_table(spark, root, "shop_orders"))


def run_settle_cod(spark: SparkSession, root: str) -> DataFrame:
    feed = load_table(spark, root, "api_requests")
    return fulfilment.settle_cod(load_table(spark, root, "shop_orders"), requests(feed, "delivery_complete"))


def run_expand_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Expand accepted reviews; publish order_reviews, reviewed orders and rejects."""
    feed = load_table(spark, root, "api_requests")
    orders = load_table(spark, root, "shop_orders")
    reviews, order_reviews, reviewed, rejects = fulfilment.expand_reviews(
        requests(feed, "review_submit"), orders, load_table(spark, root, "order_items")
    )
    marked = orders.join(reviewed.withColumn("_r", F.lit(True)), orders["id"] == reviewed["order_id"], "left").select(
        *[
            F.when(F.col("_r"), F.lit(True)).otherwise(F.col("reviewed")).alias("reviewed") if c == "reviewed" else orders[c]
            for c in orders.columns
        ]
    )
    pub = Publication(spark, "expand_reviews")
    path = pub.write("reviews", reviews)
    pub.write("order_reviews", order_reviews)
    pub.write("orders", marked)
    pub.write("rejects", rejects)
    pub.commit()
    return spark.read.parquet(path)
