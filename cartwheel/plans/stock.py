"""Inventory jobs: absolute stock adjustments, the ledger and product moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import inventory
from cartwheel.operators.products import apply_product_saves
from cartwheel.sinks import Publication
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table


def _ledger(spark: SparkSession, root: str):
    feed = load_table(spark, root, "api_requests")
    return inventory.adjust_stock(requests(feed, "stock_adjust"), load_table(spark, root, "products"))


def run_adjust_stock(spark: SparkSession, root: str) -> DataFrame:
    """Apply adjustments; publish the products snapshot and the rejects; return the ledger."""
    ledger, products, rejects = _ledger(spark, root)
    pub = Publication(spark, "adjust_stock")
    path = pub.write("inventory_transactions", ledger)
    pub.write("products", products)
    pub.write("rejects", rejects)
    pub.commit()
    return spark.read.parquet(path)


def run_inventory_ledger(spark: SparkSession, root: str, product_id: str | None = None, type_: str | None = None) -> DataFrame:
    ledger, _, _ = _ledger(spark, root)
    return inventory.inventory_ledger(ledger, product_id, type_)


def run_apply_stock_moves(spark: SparkSession, root: str) -> DataFrame:
    feed = load_table(spark, root, "api_requests")
    return inventory.apply_stock_moves(load_table(spark, root, "products"), requests(feed, "stock_move"))


def run_apply_product_saves(spark: SparkSession, root: str) -> DataFrame:
    """Apply admin product saves; publish the products snapshot and rejects; return the new catalog."""
    feed = load_table(spark, root, "api_requests")
    products, rejects = apply_product_saves(load_table(spark, root, "products"), requests(feed, "product_save"))
    pub = Publication(spark, "apply_product_saves")
    path = pub.write("products", products)
    pub.write("rejects", rejects)
    pub.commit()
    return spark.read.parquet(path)
