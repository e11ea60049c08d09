"""Sales, dashboard and slot reports over the order snapshot.

Every report is one pass over ``shop_orders`` with the filter written as a
range on the raw ``created_at`` so that Parquet row groups outside the window
are skipped, then a partial (map-side) aggregate and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.order import position, ranked, top_n
from cartwheel.functions.text import contains_ci
from cartwheel.functions.time import day_start, on_day

MONEY_SUM = "decimal(20,2)"


def not_cancelled() -> F.Column:
    """Revenue rule: only an exact 'cancelled' status is left out."""
    return ~F.col("status").eqNullSafe("cancelled")


def daily_sales(orders: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Count and value of non-cancelled orders per UTC day, from ``as_of - days`` on.

    "7 days" covers 8 calendar dates and there is no upper bound; days
    without orders are absent.
    """
    recent = orders.filter((F.col("created_at") >= day_start(as_of, days)) & not_cancelled())
    per_day = recent.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY_SUM).alias("sales")
    )
    return per_day.select("day", F.date_format("day", "dd MMM").alias("label"), "orders", "sales")


DAILY_SALES_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%d %b') AS label,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS sales
FROM shop_orders
WHERE created_at >= TIMESTAMPTZ '2026-08-17 00:00:00+00'
  AND status IS DISTINCT FROM 'cancelled'
GROUP BY 1, 2
"""


def dashboard_stats(orders: DataFrame, customers: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """One row: sales since ``as_of`` without cancelled orders, the order count
    with them, and the numbers of active customers and active products.

    The three tables are narrowed and unioned so that a single aggregate
    produces the row; no join is needed.
    """
    since = day_start(as_of)
    o = orders.filter(F.col("created_at") >= since).select(
        F.lit("order").alias("src"), "total", "status"
    )
    c = customers.select(F.lit("customer").alias("src"), F.lit(None).cast("decimal(10,2)").alias("total"), "status")
    p = products.select(F.lit("product").alias("src"), F.lit(None).cast("decimal(10,2)").alias("total"), "status")
    src, status = F.col("src"), F.col("status")
    return o.unionByName(c).unionByName(p).agg(
        F.coalesce(F.sum(F.when((src == "order") & not_cancelled(), F.col("total"))), F.lit(0))
        .cast(MONEY_SUM)
        .alias("sales"),
        F.count_if(src == "order").alias("orders"),
        F.count_if((src == "customer") & (status == "active")).alias("customers"),
        F.count_if((src == "product") & (status == "active")).alias("products"),
    )


DASHBOARD_STATS_SQL = """
SELECT
  (SELECT CAST(coalesce(sum(total) FILTER (WHERE status IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(20,2))
     FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2026-08-24 00:00:00+00') AS sales,
  (SELECT CAST(count(*) AS BIGINT) FROM shop_orders
     WHERE created_at >= TIMESTAMPTZ '2026-08-24 00:00:00+00') AS orders,
  (SELECT CAST(count(*) AS BIGINT) FROM customers WHERE status = 'active') AS customers,
  (SELECT CAST(count(*) AS BIGINT) FROM products WHERE status = 'active') AS products
"""


def order_status_counts(orders: DataFrame) -> DataFrame:
    """All-time count per exact status value."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


ORDER_STATUS_COUNTS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS count FROM shop_orders GROUP BY status
"""


def customer_value(customers: DataFrame, orders: DataFrame, search: str | None = None) -> DataFrame:
    """Per customer: orders of any status, spend without cancelled ones, newest customer first.

    Orders are aggregated per customer before the join, so a bulk buyer with
    many orders is reduced map-side and never skews the join.
    """
    per_customer = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.when(not_cancelled(), F.col("total"))).alias("spent"),
    )
    people = customers
    if search:
        people = people.filter(contains_ci(F.col("name"), search) | contains_ci(F.col("mobile"), search))
    joined = people.join(per_customer, people["id"] == per_customer["customer_id"], "left").select(
        "id",
        "name",
        "mobile",
        "email",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        "status",
        F.col("status").eqNullSafe("blocked").alias("blocked"),
        "created_at",
    )
    out = ranked(joined, [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return out.select(
        "position", "id", "name", "mobile", "email", "total_orders", "total_spent", "status", "blocked"
    )


CUSTOMER_VALUE_SQL = """
WITH per AS (
  SELECT customer_id, count(*) AS n,
         sum(total) FILTER (WHERE status IS DISTINCT FROM 'cancelled') AS spent
  FROM shop_orders GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY c.created_at DESC NULLS LAST, c.id DESC) AS INTEGER) AS position,
       c.id, c.name, c.mobile, c.email,
       CAST(coalesce(per.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(per.spent, 0) AS DECIMAL(20,2)) AS total_spent,
       c.status, coalesce(c.status = 'blocked', false) AS blocked
FROM customers c LEFT JOIN per ON per.customer_id = c.id
"""


def _bookings(orders: DataFrame, as_of: str) -> DataFrame:
    """Non-cancelled orders per slot created on ``as_of`` (filtered before any join)."""
    return (
        orders.filter(on_day(F.col("created_at"), as_of) & not_cancelled() & F.col("slot_id").isNotNull())
        .groupBy("slot_id")
        .agg(F.count(F.lit(1)).alias("booked"))
    )


def slot_bookings(slots: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Every slot with its bookings on ``as_of``, zeros included, by start time."""
    booked = _bookings(orders, as_of)
    joined = slots.join(booked, slots["id"] == booked["slot_id"], "left").select(
        "id",
        "label",
        "start_time",
        "end_time",
        "max_orders",
        "status",
        F.coalesce("booked", F.lit(0)).cast("bigint").alias("booked"),
    )
    # The slot table is a small fixed dimension, so one ordered window is cheap.
    return joined.withColumn(
        "position", position([F.col("start_time").asc_nulls_last(), F.col("id").asc()])
    ).select("position", "id", "label", "start_time", "end_time", "max_orders", "status", "booked")


SLOT_BOOKINGS_SQL = """
WITH b AS (
  SELECT slot_id, count(*) AS booked FROM shop_orders
  WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-08-24'
    AND status IS DISTINCT FROM 'cancelled' AND slot_id IS NOT NULL
  GROUP BY slot_id
)
SELECT CAST(row_number() OVER (ORDER BY s.start_time NULLS LAST, s.id) AS INTEGER) AS position,
       s.id, s.label, s.start_time, s.end_time, s.max_orders, s.status,
       CAST(coalesce(b.booked, 0) AS BIGINT) AS booked
FROM delivery_slots s LEFT JOIN b ON b.slot_id = s.id
"""


def slot_availability(slots: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Active and full slots for customers; available only when active and not yet full."""
    booked = slot_bookings(slots, orders, as_of).filter(F.col("status").isin("active", "full"))
    available = (F.col("status") == "active") & F.coalesce(F.col("booked") < F.col("max_orders"), F.lit(False))
    return booked.select(
        position([F.col("start_time").asc_nulls_last(), F.col("id").asc()]).alias("position"),
        "id",
        "label",
        available.alias("available"),
    )


SLOT_AVAILABILITY_SQL = """
WITH b AS (
  SELECT slot_id, count(*) AS booked FROM shop_orders
  WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-08-24'
    AND status IS DISTINCT FROM 'cancelled' AND slot_id IS NOT NULL
  GROUP BY slot_id
)
SELECT CAST(row_number() OVER (ORDER BY s.start_time NULLS LAST, s.id) AS INTEGER) AS position,
       s.id, s.label,
       (s.status = 'active' AND coalesce(coalesce(b.booked, 0) < s.max_orders, false)) AS available
FROM delivery_slots s LEFT JOIN b ON b.slot_id = s.id
WHERE s.status IN ('active', 'full')
"""


def open_for_packing() -> F.Column:
    """Orders in the packers' queue: a packer status, and not cancelled or delivered."""
    return F.col("packer_status").isNotNull() & ~F.col("status").isin("cancelled", "delivered")


def packer_counts(orders: DataFrame) -> DataFrame:
    """One zero-filled row counting open orders by packer status."""
    ps = F.col("packer_status")
    return orders.filter(open_for_packing()).agg(
        *[F.count_if(ps == s).alias(s) for s in ("new", "picking", "packing", "ready")]
    )


PACKER_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE packer_status = 'new') AS BIGINT) AS new,
       CAST(count(*) FILTER (WHERE packer_status = 'picking') AS BIGINT) AS picking,
       CAST(count(*) FILTER (WHERE packer_status = 'packing') AS BIGINT) AS packing,
       CAST(count(*) FILTER (WHERE packer_status = 'ready') AS BIGINT) AS ready
FROM shop_orders
WHERE packer_status IS NOT NULL AND status NOT IN ('cancelled', 'delivered')
"""


def recent_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest orders of any status (a top-k, not a full sort)."""
    top = top_n(
        orders.select("id", "customer_name", "total", "status", "created_at"),
        [F.col("created_at").desc_nulls_last(), F.col("id").desc()],
        n,
    )
    return top.select("position", "id", "customer_name", "total", "status", "created_at")


RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       id, customer_name, total, status, created_at
FROM shop_orders
ORDER BY created_at DESC NULLS LAST, id DESC
LIMIT 10
"""


STREAM_DAILY_SALES_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS sales
FROM shop_orders WHERE status IS DISTINCT FROM 'cancelled' GROUP BY 1
"""
