"""The fulfilment replay job: commands from the feed applied to the order snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import replay
from cartwheel.operators.orders import payment_records
from cartwheel.sinks import Publication
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table


def run_order_command_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed's order commands; publish orders, log rows, settled payments and rejects.

    Returns one row per touched order: its state before and after the batch.
    """
    orders = load_table(spark, root, "shop_orders")
    feed = requests(load_table(spark, root, "api_requests"), replay.ORDER_COMMAND_KINDS)
    commands = replay.order_commands(feed, load_table(spark, root, "order_items"))
    states, log, rejects = replay.replay(orders, commands, load_table(spark, root, "staff_users"))
    # Only cash-on-delivery records are pending; a completion by the assigned courier settles them.
    # An admin who sets an order delivered doesn't.
    completions = commands.filter(F.col("command") == "complete").select("seq")
    completed = log.filter(F.col("status") == "delivered").join(completions, "seq", "left_semi").select(F.col("order_id").alias("_done")).distinct()
    pays = payment_records(orders).join(completed, F.col("order_id") == F.col("_done"), "left")
    pays = pays.withColumn(
        "status", F.when(F.col("_done").isNotNull() & (F.col("status") == "pending"), F.lit("success")).otherwise(F.col("status"))
    ).drop("_done")
    pub = Publication(spark, "order_command_replay")
    pub.write("orders", replay.apply_states(orders, states))
    pub.write("order_status_log", log)
    pub.write("payments", pays)
    pub.write("rejects", rejects)
    path = pub.write("changes", states.select("order_id", "before", "after", "applied"))
    pub.commit()
    return spark.read.parquet(path)

