"""Ingest and export jobs: typed snapshot copies, the request feed, nested order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import ingest
from cartwheel.operators.orders import lines_by_order
from cartwheel.sinks import Publication
from cartwheel.sources.tables import STORE_TABLES, check_files, load_tables


def run_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Read every store table with its declared schema (failing on a mismatch),
    publish an unchanged typed copy of each, and report rows and distinct keys."""
    tables = load_tables(spark, root, STORE_TABLES)
    for name in tables:
        check_files(spark, root, name)
    pub = Publication(spark, "snapshot_ingest")
    copies = {name: pub.write(name, df) for name, df in tables.items()}
    summary = ingest.snapshot_summary({name: spark.read.parquet(path) for name, path in copies.items()})
    path = pub.write("summary", summary)
    pub.commit()
    return spark.read.parquet(path)


def run_request_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Collapse redelivered copies, publish parsed commands by kind and quarantined bodies."""
    feed = load_tables(spark, root, ["api_requests"])["api_requests"]
    reqs = ingest.feed_requests(feed).checkpoint(eager=True)
    pub = Publication(spark, "request_feed_ingest")
    pub.write(
        "commands",
        reqs.filter(F.col("ok")).select("kind", "seq", "ts", "actor_id", "target_id", "item_id", F.col("v").alias("body")),
        partition_by=["kind"],
    )
    pub.write("quarantine", reqs.filter(~F.col("ok")).select("seq", "ts", "kind", "actor_id", "target_id", "item_id", "body"))
    path = pub.write("summary", ingest.feed_summary(reqs))
    pub.commit()
    return spark.read.parquet(path)


def run_export_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one camelCase JSON document per order (lines by id, distinct log by time then id)."""
    t = load_tables(spark, root, ["shop_orders", "order_items", "order_status_log"])
    orders, items, log = t["shop_orders"], t["order_items"], t["order_status_log"]
    camel = ingest.snake_to_camel
    lines = lines_by_order(items, items.columns, "items")
    history = ingest.history_by_order(log)

    def item_struct(r):
        return F.struct(*[r[c].alias(camel(c)) for c in items.columns])

    def log_struct(r):
        return F.struct(*[r["r"][c].alias(camel(c)) for c in log.columns])

    docs = (
        orders.join(lines, orders["id"] == lines["order_id"], "left")
        .drop("order_id")
        .join(history, orders["id"] == history["order_id"], "left")
        .select(
            *[orders[c].alias(camel(c)) for c in orders.columns],
            F.coalesce(F.transform("items", item_struct), F.array()).alias("items"),
            F.coalesce(F.transform("_log", log_struct), F.array()).alias("log"),
            F.coalesce("item_count", F.lit(0)).alias("_item_count"),
            F.coalesce("log_count", F.lit(0)).alias("_log_count"),
        )
    ).checkpoint(eager=True)
    pub = Publication(spark, "export_order_documents")
    target = pub.path("documents")
    (
        docs.drop("_item_count", "_log_count")
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(target)
    )
    pub.outputs["documents"] = -1
    path = pub.write(
        "counts",
        docs.select(F.col("id").alias("order_id"), F.col("_item_count").alias("item_count"), F.col("_log_count").alias("log_count")),
    )
    pub.commit()
    return spark.read.parquet(path)
