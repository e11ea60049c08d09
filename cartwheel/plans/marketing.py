"""Marketing reports over the snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import marketing, recommendations
from cartwheel.sources.tables import load_table


def run_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return marketing.category_sales(*(load_table(spark, root, name) for name in ("order_items", "shop_orders", "products")))


def run_coupon_results(spark: SparkSession, root: str) -> DataFrame:
    return marketing.coupon_results(load_table(spark, root, "shop_orders"))


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return marketing.linked_accounts(load_table(spark, root, "shop_orders"), load_table(spark, root, "addresses"))


def run_recommend_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return recommendations.recommend_products(*(load_table(spark, root, name) for name in ("shop_orders", "order_items", "products")), n)
