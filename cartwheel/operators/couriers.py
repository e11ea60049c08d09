"""Courier work: queues, access checks, counts, earnings, load and auto-assignment.

The shared *pool* is the set of orders with no courier whose status and
packer status are both 'ready'. It is offered to every courier, so it is
computed once (a scalar or a single group) rather than repeated per courier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.order import ranked
from cartwheel.functions.time import day_start
from cartwheel.operators.reports import not_cancelled


def in_pool() -> Column:
    return (
        F.col("assigned_delivery_id").isNull()
        & F.col("status").eqNullSafe("ready")
        & F.col("packer_status").eqNullSafe("ready")
    )


def is_courier() -> Column:
    return F.col("role") == "delivery_boy"


def courier_queue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each courier's open deliveries plus the pool (emitted once, courier NULL), oldest first."""
    counts = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_count")
    )
    own = orders.filter(F.col("assigned_delivery_id").isNotNull() & ~F.col("status").isin("cancelled", "delivered"))
    own = own.select(
        F.col("assigned_delivery_id").alias("courier_id"),
        F.col("id").alias("order_id"),
        F.lit(False).alias("unassigned"),
        F.coalesce("delivery_status", F.lit("assigned")).alias("delivery_status"),
        "customer_name", "address_text", "total", "payment_method", "created_at",
    )
    pool = orders.filter(in_pool()).select(
        F.lit(None).cast("string").alias("courier_id"),
        F.col("id").alias("order_id"),
        F.lit(True).alias("unassigned"),
        F.lit("assigned").alias("delivery_status"),
        "customer_name", "address_text", "total", "payment_method", "created_at",
    )
    rows = own.unionByName(pool).join(counts, "order_id", "left").withColumn(
        "item_count", F.coalesce("item_count", F.lit(0))
    )
    out = ranked(rows, [F.col("created_at").asc_nulls_last(), F.col("order_id").asc()], ["courier_id"])
    return out.select(
        "courier_id", "order_id", "unassigned", "delivery_status", "customer_name", "address_text", "total",
        "payment_method", "item_count", "created_at", "position",
    )


COURIER_QUEUE_SQL = """
WITH n AS (SELECT order_id, count(*) AS c FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id),
q AS (
  SELECT assigned_delivery_id AS courier_id, id AS order_id, false AS unassigned,
         coalesce(delivery_status, 'assigned') AS delivery_status,
         customer_name, address_text, total, payment_method, created_at
  FROM shop_orders WHERE assigned_delivery_id IS NOT NULL AND status NOT IN ('cancelled', 'delivered')
  UNION ALL
  SELECT NULL, id, true, 'assigned', customer_name, address_text, total, payment_method, created_at
  FROM shop_orders WHERE assigned_delivery_id IS NULL AND status = 'ready' AND packer_status = 'ready'
)
SELECT q.courier_id, q.order_id, q.unassigned, q.delivery_status, q.customer_name, q.address_text, q.total,
       q.payment_method, CAST(coalesce(n.c, 0) AS INTEGER) AS item_count, q.created_at,
       CAST(row_number() OVER (PARTITION BY q.courier_id ORDER BY q.created_at NULLS LAST, q.order_id) AS INTEGER)
         AS position
FROM q LEFT JOIN n ON n.order_id = q.order_id
"""


def courier_order_access(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """For each courier request on an order: found, visible and unassigned, against the snapshot."""
    o = orders.select(
        F.col("id").alias("_oid"), "assigned_delivery_id", "packer_status"
    )
    r = requests.select("seq", F.col("target_id").alias("order_id"), F.col("actor_id").alias("courier_id"))
    j = r.join(o, r["order_id"] == o["_oid"], "left")
    found = j["_oid"].isNotNull()
    assigned = j["assigned_delivery_id"]
    return j.select(
        "seq",
        "order_id",
        "courier_id",
        found.alias("found"),
        (
            found
            & (
                F.coalesce(assigned == F.col("courier_id"), F.lit(False))
                | (assigned.isNull() & F.col("packer_status").eqNullSafe("ready"))
            )
        ).alias("visible"),
        (found & assigned.isNull()).alias("unassigned"),
    )


COURIER_ORDER_ACCESS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, target_id, actor_id FROM api_requests
  WHERE kind IN ('delivery_accept', 'delivery_start', 'delivery_verify', 'delivery_complete')
)
SELECT r.seq, r.target_id AS order_id, r.actor_id AS courier_id,
       o.id IS NOT NULL AS found,
       (o.id IS NOT NULL AND (coalesce(o.assigned_delivery_id = r.actor_id, false)
                              OR (o.assigned_delivery_id IS NULL AND o.packer_status IS NOT DISTINCT FROM 'ready')))
         AS visible,
       (o.id IS NOT NULL AND o.assigned_delivery_id IS NULL) AS unassigned
FROM r LEFT JOIN shop_orders o ON o.id = r.target_id
"""


def courier_counts(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Per courier: assigned (own plus the whole pool), picked and delivered; zeros included.

    The pool count is a scalar subquery, evaluated once and added to every
    courier, instead of a cross join.
    """
    live = orders.filter(not_cancelled())
    ds = F.col("delivery_status")
    per = live.filter(F.col("assigned_delivery_id").isNotNull()).groupBy("assigned_delivery_id").agg(
        F.count_if(ds == "assigned").alias("_assigned"),
        F.count_if(ds.isin("picked_up", "out_for_delivery")).alias("_picked"),
        F.count_if(ds == "delivered").alias("_delivered"),
    )
    pool = live.filter(in_pool()).agg(F.count(F.lit(1))).scalar()
    couriers = staff.filter(is_courier()).select(F.col("id").alias("courier_id"))
    j = couriers.join(per, couriers["courier_id"] == per["assigned_delivery_id"], "left")
    return j.select(
        "courier_id",
        (F.coalesce("_assigned", F.lit(0)) + pool).cast("bigint").alias("assigned"),
        F.coalesce("_picked", F.lit(0)).cast("bigint").alias("picked"),
        F.coalesce("_delivered", F.lit(0)).cast("bigint").alias("delivered"),
    )


COURIER_COUNTS_SQL = """
WITH live AS (SELECT * FROM shop_orders WHERE status IS DISTINCT FROM 'cancelled'),
pool AS (SELECT count(*) AS n FROM live
         WHERE assigned_delivery_id IS NULL AND status = 'ready' AND packer_status = 'ready'),
per AS (
  SELECT assigned_delivery_id AS cid,
         count(*) FILTER (WHERE delivery_status = 'assigned') AS a,
         count(*) FILTER (WHERE delivery_status IN ('picked_up', 'out_for_delivery')) AS p,
         count(*) FILTER (WHERE delivery_status = 'delivered') AS d
  FROM live WHERE assigned_delivery_id IS NOT NULL GROUP BY 1
)
SELECT s.id AS courier_id, CAST(coalesce(per.a, 0) + pool.n AS BIGINT) AS assigned,
       CAST(coalesce(per.p, 0) AS BIGINT) AS picked, CAST(coalesce(per.d, 0) AS BIGINT) AS delivered
FROM staff_users s CROSS JOIN pool LEFT JOIN per ON per.cid = s.id
WHERE s.role = 'delivery_boy'
"""


def courier_earnings(orders: DataFrame, staff: DataFrame, as_of: str, rate: str = "0.05") -> DataFrame:
    """Earnings at ``rate`` of delivered totals by updated_at: today, last 7 and last 30 days.

    One pass with three conditional sums; each is rounded half up to a whole
    number only after summing.
    """
    delivered = orders.filter(
        F.col("assigned_delivery_id").isNotNull()
        & (F.col("delivery_status") == "delivered")
        & (F.col("updated_at") >= day_start(as_of, 30))
    )
    upd = F.col("updated_at")
    share = F.col("total") * F.lit(rate).cast("decimal(4,2)")
    per = delivered.groupBy("assigned_delivery_id").agg(
        F.sum(F.when(upd >= day_start(as_of), share)).alias("_t"),
        F.sum(F.when(upd >= day_start(as_of, 7), share)).alias("_w"),
        F.sum(share).alias("_m"),
    )
    couriers = staff.filter(is_courier()).select(F.col("id").alias("courier_id"))
    j = couriers.join(per, couriers["courier_id"] == per["assigned_delivery_id"], "left")

    def whole(c: str) -> Column:
        return F.floor(F.coalesce(F.col(c), F.lit(0)) + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")

    return j.select("courier_id", whole("_t").alias("today"), whole("_w").alias("week"), whole("_m").alias("month"))


COURIER_EARNINGS_SQL = """
WITH per AS (
  SELECT assigned_delivery_id AS cid,
         sum(total * 0.05) FILTER (WHERE updated_at >= TIMESTAMPTZ '2026-08-24 00:00:00+00') AS t,
         sum(total * 0.05) FILTER (WHERE updated_at >= TIMESTAMPTZ '2026-08-17 00:00:00+00') AS w,
         sum(total * 0.05) FILTER (WHERE updated_at >= TIMESTAMPTZ '2026-07-25 00:00:00+00') AS m
  FROM shop_orders WHERE delivery_status = 'delivered' AND assigned_delivery_id IS NOT NULL GROUP BY 1
)
SELECT s.id AS courier_id,
       CAST(floor(coalesce(per.t, 0) + 0.5) AS BIGINT) AS today,
       CAST(floor(coalesce(per.w, 0) + 0.5) AS BIGINT) AS week,
       CAST(floor(coalesce(per.m, 0) + 0.5) AS BIGINT) AS month
FROM staff_users s LEFT JOIN per ON per.cid = s.id
WHERE s.role = 'delivery_boy'
"""


def candidates(staff: DataFrame) -> DataFrame:
    """Couriers eligible for auto-assignment: active and online (NULL is offline)."""
    return staff.filter(is_courier() & (F.col("status") == "active") & F.coalesce(F.col("is_online"), F.lit(False)))


def courier_load(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """Open-delivery load of every candidate courier, zeros included."""
    open_deliveries = orders.filter(
        F.col("assigned_delivery_id").isNotNull()
        & F.col("delivery_status").isNotNull()
        & (F.col("delivery_status") != "delivered")
        & ~F.col("status").isin("cancelled", "delivered")
    )
    per = open_deliveries.groupBy("assigned_delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    c = candidates(staff).select("id", "name", "created_at")
    j = c.join(per, c["id"] == per["assigned_delivery_id"], "left")
    return j.select("id", "name", "created_at", F.coalesce("_n", F.lit(0)).cast("bigint").alias("active_orders"))


COURIER_LOAD_SQL = """
WITH per AS (
  SELECT assigned_delivery_id AS cid, count(*) AS n FROM shop_orders
  WHERE assigned_delivery_id IS NOT NULL AND delivery_status IS NOT NULL AND delivery_status <> 'delivered'
    AND status NOT IN ('cancelled', 'delivered')
  GROUP BY 1
)
SELECT s.id, s.name, s.created_at, CAST(coalesce(per.n, 0) AS BIGINT) AS active_orders
FROM staff_users s LEFT JOIN per ON per.cid = s.id
WHERE s.role = 'delivery_boy' AND s.status = 'active' AND coalesce(s.is_online, false)
"""


def least_loaded_courier(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """The courier auto-assignment would pick now; no row when nobody is online."""
    load = courier_load(staff, orders)
    return (
        load.orderBy(F.col("active_orders").asc(), F.col("created_at").asc_nulls_last(), F.col("id").asc())
        .limit(1)
        .select("id", "name", "active_orders")
    )


LEAST_LOADED_COURIER_SQL = COURIER_LOAD_SQL.replace(
    "SELECT s.id, s.name, s.created_at, CAST(coalesce(per.n, 0) AS BIGINT) AS active_orders",
    "SELECT s.id, s.name, CAST(coalesce(per.n, 0) AS BIGINT) AS active_orders",
) + "\nORDER BY active_orders, s.created_at NULLS LAST, s.id LIMIT 1"


def greedy_assignment(turns: DataFrame, order: list[Column], load: DataFrame) -> DataFrame:
    """Give each row of ``turns``, in ``order``, to the least-loaded courier at that moment.

    ``load`` has (courier_id, _c_created, _load). A courier with load ``l``
    offers places at levels l, l+1, ...; handing each turn in order to the
    least-loaded courier (ties: created_at, id) is the same as sorting all
    places by (level, created_at, id) and giving the i-th turn the i-th place.
    Only levels below ``H = min_j ceil((n + sum of the j smallest loads) / j)``
    can be reached by ``n`` turns, so each courier explodes at most ``H - l``
    places, about ``n`` plus the number of couriers in total. Returns the
    turns with ``courier_id`` (NULL when there is no courier) and ``position``.
    """
    numbered = ranked(turns, order, name="position")
    n = turns.agg(F.count(F.lit(1))).scalar()
    # Couriers are a small dimension: one ordered window over them is cheap.
    by_load = Window.orderBy("_load", "_c_created", "courier_id")
    bound = load.select(
        F.ceil((n + F.sum("_load").over(by_load)) / F.row_number().over(by_load)).alias("_h")
    ).agg(F.min("_h")).scalar()
    places = load.filter(F.col("_load") < bound).select(
        "courier_id", "_c_created", F.explode(F.sequence(F.col("_load"), (bound - 1).cast("bigint"))).alias("_level")
    )
    slot = ranked(places, [F.col("_level").asc(), F.col("_c_created").asc_nulls_last(), F.col("courier_id").asc()])
    slot = slot.select(F.col("position").alias("_slot"), "courier_id")
    return numbered.join(slot, numbered["position"] == slot["_slot"], "left").drop("_slot")


def starting_loads(staff: DataFrame, orders: DataFrame) -> DataFrame:
    return courier_load(staff, orders).select(
        F.col("id").alias("courier_id"), F.col("created_at").alias("_c_created"), F.col("active_orders").alias("_load")
    )


def assign_couriers(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Greedy least-loaded assignment of every pool order, oldest first, without a sequential loop."""
    pool = orders.filter(in_pool()).select(F.col("id").alias("order_id"), "created_at")
    out = greedy_assignment(
        pool, [F.col("created_at").asc_nulls_last(), F.col("order_id").asc()], starting_loads(staff, orders)
    )
    return out.select("order_id", "courier_id", "position")
