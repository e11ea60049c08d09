"""Purchasing, marketing and finance analyses over the snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import analysis
from cartwheel.plans.reports import AS_OF
from cartwheel.sources.tables import load_table


def run_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analysis.bought_together(load_table(spark, root, "order_items"))


def run_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return analysis.customer_retention(load_table(spark, root, "shop_orders"))


def run_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return analysis.stage_durations(load_table(spark, root, "order_status_log"))


def run_reorder_plan(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 28, cover: int = 14) -> DataFrame:
    tables = (load_table(spark, root, name) for name in ("products", "shop_orders", "order_items"))
    return analysis.reorder_plan(*tables, as_of, days, cover)


def run_refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analysis.refund_reconciliation(load_table(spark, root, "refunds"), load_table(spark, root, "shop_orders"))
