"""Moving old, finished orders out of the live tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.time import day_start
from cartwheel.operators.dependents import dependents, mark_tables

FINISHED = ("delivered", "cancelled", "refunded")
PARTS = ("shop_orders", "order_items", "order_status_log")

ARCHIVE_ORDERS_SQL = """
WITH old AS (
  SELECT DISTINCT id FROM shop_orders
  WHERE status IN ('delivered', 'cancelled', 'refunded') AND created_at < TIMESTAMPTZ '2026-06-25 00:00:00+00'
)
SELECT o.id AS order_id,
  CASE WHEN o.id IN (SELECT order_id FROM refunds WHERE order_id IS NOT NULL) THEN 'blocked' ELSE 'archived' END AS outcome,
  (SELECT count(*) FROM order_items i WHERE i.order_id = o.id) AS line_count,
  (SELECT count(DISTINCT l.id) FROM order_status_log l WHERE l.order_id = o.id) AS log_count
FROM old o
"""


def archive_orders(tables: dict[str, DataFrame], as_of: str | dt.date, days: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(outcome per candidate, the orders, lines and log with ``_goes`` and ``month``).

    Candidates are finished orders created more than ``days`` days before ``as_of``.
    An order takes its lines and status history along. It stays, with all of them, if
    any other row still needs it: refunds do, whatever their status. ``tables`` needs
    the orders, lines, log and refunds. ``_goes`` is true for rows that belong in the
    archive. Those also have a ``month``, in which their order was created.
    """
    orders = tables["shop_orders"]
    old = orders.filter(F.col("status").isin(*FINISHED) & (F.col("created_at") < day_start(as_of, days))).select(F.col("id").alias("order_id")).distinct().checkpoint()
    reached, needed = dependents(tables, "shop_orders", old)
    needed = needed.checkpoint()
    gone = old.select(F.col("order_id").alias("root")).join(needed, "root", "left_anti").checkpoint()

    lines = tables["order_items"].groupBy("order_id").agg(F.count("*").alias("line_count"))
    log = tables["order_status_log"].groupBy("order_id").agg(F.countDistinct("id").alias("log_count"))
    blocked = needed.select(F.col("root").alias("order_id"), F.lit("blocked").alias("outcome"))
    outcomes = old.join(blocked, "order_id", "left").join(lines, "order_id", "left").join(log, "order_id", "left").select(
        "order_id", F.coalesce("outcome", F.lit("archived")).alias("outcome"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"), F.coalesce("log_count", F.lit(0)).alias("log_count"),
    )
    marked = mark_tables(tables, "shop_orders", reached, gone)
    month = F.date_format("created_at", "yyyy-MM")
    months = orders.join(gone, F.col("id") == F.col("root"), "left_semi").groupBy(F.col("id").alias("_order")).agg(F.min(month).alias("month"))
    parts = {"shop_orders": marked["shop_orders"].withColumn("month", month)}
    parts |= {name: marked[name].join(months, F.col("order_id") == F.col("_order"), "left").drop("_order") for name in PARTS[1:]}
    return outcomes, parts
