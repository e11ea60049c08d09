"""Store maintenance jobs: settings, delivery areas, refunds, deletions and older extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import json as J
from cartwheel.operators import deletions, maintenance, retention
from cartwheel.sinks import Publication
from cartwheel.sources.tables import load_table, load_tables


def _requests(spark: SparkSession, root: str, action: str | list[str], entity: str | None = None) -> DataFrame:
    """Maintenance requests, one row per seq."""
    actions = [action] if isinstance(action, str) else action
    picked = load_table(spark, root, "store_requests").filter(F.col("action").isin(actions))
    return (picked if entity is None else picked.filter(F.col("entity") == entity)).dropDuplicates(["seq"])


def run_settings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply setting writes; publish the settings and the configuration map folded from them."""
    writes = _requests(spark, root, "save", "settings").select("seq", F.col("target_id").alias("key"), F.col("body").alias("value"), "ts")
    none = spark.createDataFrame([], "key string, value string, updated_at timestamp")
    settings, folded = maintenance.upsert_settings(none, writes)
    pub = Publication(spark, "settings_upsert")
    path = pub.write("settings", settings)
    pub.write("configuration", folded)
    pub.commit()
    return spark.read.parquet(path)


def run_address_serviceability(spark: SparkSession, root: str) -> DataFrame:
    """Whether each saved address lies in an active delivery area, by the latest save of each area."""
    saves = _requests(spark, root, "save", "serviceable_pincodes").withColumn("v", J.parse("body"))
    area = F.struct(J.text(F.col("v"), "city").alias("city"), F.try_variant_get("v", "$.active", "boolean").alias("active"))
    areas = saves.groupBy(F.col("target_id").alias("pincode")).agg(F.max_by(area, "seq").alias("_a")).select("pincode", "_a.*")
    return maintenance.serviceability(load_table(spark, root, "addresses"), areas)


def run_apply_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Apply refund commands; publish refunds, orders and rejects; return the refunds."""
    commands = _requests(spark, root, ["approve", "reject", "process"], "refunds").select("seq", F.col("target_id").alias("refund_id"), "action", "ts")
    refunds, orders, rejects = maintenance.apply_refunds(load_table(spark, root, "refunds"), load_table(spark, root, "shop_orders"), commands)
    pub = Publication(spark, "apply_refunds")
    path = pub.write("refunds", refunds)
    pub.write("shop_orders", orders)
    pub.write("rejects", rejects)
    pub.commit()
    return spark.read.parquet(path)


def run_delete_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """Apply delete requests; publish each table without its deleted rows; return every request's outcome."""
    tables = {name: load_table(spark, root, name) for name in deletions.DELETABLE}
    requests = _requests(spark, root, "delete").select("seq", "entity", "target_id", "actor_id").checkpoint()
    outcomes, left = deletions.delete_store_rows(requests, tables, load_table(spark, root, "order_items"))
    pub = Publication(spark, "delete_store_rows")
    path = pub.write("outcomes", outcomes)
    for name, table in left.items():
        pub.write(name, table)
    pub.commit()
    return spark.read.parquet(path)


def run_archive_orders(spark: SparkSession, root: str, as_of: str = "2026-08-24", days: int = 60) -> DataFrame:
    """Move old, finished orders with their lines and history to an archive; return the outcome of each.

    The live tables and the archive, divided by month, are published together: readers
    see both or neither, so an interrupted run loses and doubles nothing.
    """
    outcomes, parts = retention.archive_orders(load_tables(spark, root, [*retention.PARTS, "refunds"]), as_of, days)
    pub = Publication(spark, "archive_orders")
    path = pub.write("outcomes", outcomes)
    for name, rows in parts.items():
        rows = rows.persist()  # both outputs come from one shuffle of the table
        pub.write(name, rows.filter("NOT _goes").drop("_goes", "month"))
        pub.write(f"archive/{name}", rows.filter("_goes").drop("_goes"), partition_by=["month"])
        rows.unpersist()
    pub.commit()
    return spark.read.parquet(path)


def run_conform_old_records(spark: SparkSession, root: str) -> DataFrame:
    """Bring extracts of an earlier version of the store to the current schemas.

    Publishes one table for each kind of record; returns all records, each in the
    struct named after its table.
    """
    records = spark.read.parquet(f"{root}/old_records.parquet")
    now = dt.datetime.now(dt.timezone.utc)
    pub = Publication(spark, "conform_old_records")
    path = pub.write("records", maintenance.conform_records(records, now))
    whole = spark.read.parquet(path)
    for name in whole.columns:
        if name in maintenance.DEFAULTS:
            pub.write(name, whole.filter(F.col(name).isNotNull()).select(f"{name}.*"))
    pub.commit()
    return whole
