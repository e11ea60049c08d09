"""Jobs over tables that are laid out for what reads them: by day, and in buckets by order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import as_date
from cartwheel.operators import fulfilment, orders, reports
from cartwheel.plans.reports import AS_OF
from cartwheel.sinks import Publication
from cartwheel.sources.buckets import ORDER_KEYS, write_buckets
from cartwheel.sources.days import DayTable
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table, load_tables


def with_status(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Whole rows of the orders in ``state``, with their new status, packer and delivery status and time of change."""
    changed = ["status", "packer_status", "delivery_status", "updated_at"]
    new = state.select(F.col("order_id").alias("id"), F.struct(*changed).alias("_new"))
    joined = orders.join(new, "id")
    return joined.select(*(F.col(f"_new.{c}").alias(c) if c in changed else F.col(c) for c in orders.columns))


def run_refreshed_daily_sales(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Daily sales after the admins' status commands have been applied.

    Orders are kept by day. The commands rewrite only the days of orders that they
    touch, and the report opens only the days that it covers.
    """
    table = DayTable(spark, "orders_by_day", "shop_orders").replace(load_table(spark, root, "shop_orders"))
    commands = requests(load_table(spark, root, "api_requests"), ("order_status", "order_cancel"))
    state, _, _ = fulfilment.apply_admin_status_commands(commands, table.read())
    table = table.merge(with_status(table.read(), state))
    return reports.daily_sales(table.read(since=as_date(as_of) - dt.timedelta(days=days)), as_of, days)


def run_order_views(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Publish order documents, the packers' queue and finished picks; return the rows of each.

    All three read the same copies of orders, lines and history, in buckets by
    order, so the tables are shuffled once instead of once for each view.
    """
    run = Publication(spark, "order_views")
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = write_buckets(run, load_tables(spark, root, list(ORDER_KEYS)), ORDER_KEYS, count)
    own, lines, log = (copies[name] for name in ORDER_KEYS)
    views = {
        "order_documents": orders.order_documents(own, lines, log),
        "packer_queue": orders.packer_queue(own, lines),
        "pick_completion": orders.pick_completion(own, lines),
    }
    for name, view in views.items():
        run.write(name, view)
    run.commit()
    return spark.createDataFrame([(name, run.outputs[name]) for name in views], "view string, rows bigint")
