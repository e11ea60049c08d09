"""Order view jobs over the snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import orders
from cartwheel.sources.tables import load_table


def run_order_documents(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_documents(
        load_table(spark, root, "shop_orders"),
        load_table(spark, root, "order_items"),
        load_table(spark, root, "order_status_log"),
    )


def run_order_search(spark: SparkSession, root: str, search: str | None = "kitchen", **filters) -> DataFrame:
    return orders.order_search(load_table(spark, root, "shop_orders"), search=search, **filters)


def run_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_orders(load_table(spark, root, "shop_orders"), load_table(spark, root, "order_items"))


def run_order_tracking(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_tracking(load_table(spark, root, "shop_orders"))


def run_payment_search(spark: SparkSession, root: str, **filters) -> DataFrame:
    return orders.payment_search(load_table(spark, root, "shop_orders"), **filters)


def run_packer_queue(spark: SparkSession, root: str) -> DataFrame:
    return orders.packer_queue(load_table(spark, root, "shop_orders"), load_table(spark, root, "order_items"))


def run_pick_completion(spark: SparkSession, root: str) -> DataFrame:
    return orders.pick_completion(load_table(spark, root, "shop_orders"), load_table(spark, root, "order_items"))


def run_address_book(spark: SparkSession, root: str) -> DataFrame:
    return orders.address_book(load_table(spark, root, "addresses"))


def run_public_profiles(spark: SparkSession, root: str) -> DataFrame:
    return orders.public_profiles(load_table(spark, root, "customers"))
