"""Courier jobs over the snapshot folder and the request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import couriers
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table

AS_OF = "2026-08-24"
COURIER_KINDS = ("delivery_accept", "delivery_start", "delivery_verify", "delivery_complete")


def run_courier_queue(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_queue(load_table(spark, root, "shop_orders"), load_table(spark, root, "order_items"))


def run_courier_order_access(spark: SparkSession, root: str) -> DataFrame:
    feed = requests(load_table(spark, root, "api_requests"), COURIER_KINDS)
    return couriers.courier_order_access(feed, load_table(spark, root, "shop_orders"))


def run_courier_counts(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_counts(load_table(spark, root, "shop_orders"), load_table(spark, root, "staff_users"))


def run_courier_earnings(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return couriers.courier_earnings(
        load_table(spark, root, "shop_orders"), load_table(spark, root, "staff_users"), as_of
    )


def run_courier_load(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_load(load_table(spark, root, "staff_users"), load_table(spark, root, "shop_orders"))


def run_least_loaded_courier(spark: SparkSession, root: str) -> DataFrame:
    return couriers.least_loaded_courier(load_table(spark, root, "staff_users"), load_table(spark, root, "shop_orders"))


def run_assign_couriers(spark: SparkSession, root: str) -> DataFrame:
    return couriers.assign_couriers(load_table(spark, root, "shop_orders"), load_table(spark, root, "staff_users"))
