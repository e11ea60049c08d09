"""Catalog jobs over the snapshot folder, with the standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import catalog
from cartwheel.sources.tables import load_table


def _dims(spark: SparkSession, root: str):
    return (
        load_table(spark, root, "products"),
        load_table(spark, root, "brands"),
        load_table(spark, root, "categories"),
    )


def run_product_cards(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_cards(*_dims(spark, root))


def run_catalog_search(spark: SparkSession, root: str, search: str | None = "milk", **filters) -> DataFrame:
    return catalog.catalog_search(*_dims(spark, root), search=search, **filters)


def run_admin_products(spark: SparkSession, root: str, status: str | None = "active", **filters) -> DataFrame:
    products, brands, categories = _dims(spark, root)
    return catalog.admin_products(products, categories, brands, status=status, **filters)


def run_category_tree(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_tree(load_table(spark, root, "categories"))


def run_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stock_alerts(load_table(spark, root, "products"))


def run_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.inventory_summary(load_table(spark, root, "products"))


def run_available_coupons(spark: SparkSession, root: str) -> DataFrame:
    return catalog.available_coupons(load_table(spark, root, "coupons"))


def run_staff_roster(spark: SparkSession, root: str) -> DataFrame:
    return catalog.staff_roster(load_table(spark, root, "staff_users"))
