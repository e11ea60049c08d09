"""Order views: nested documents, searches, history, tracking and the packer queue.

Child rows (lines, log) are grouped per order **before** they meet the
orders, each child separately, so the join is one row per order on each side
and never multiplies lines by log rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.order import ranked
from cartwheel.functions.text import contains_ci
from cartwheel.operators.reports import open_for_packing

# The six customer-facing steps, in order.
TIMELINE = ["placed", "confirmed", "preparing", "ready", "out_for_delivery", "delivered"]


def timeline_index(status: Column) -> Column:
    """0-based index of ``status`` in the timeline, -1 when off it (or NULL)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in TIMELINE]), status), F.lit(0)) - 1


def lines_by_order(items: DataFrame, fields: list[str], name: str = "lines") -> DataFrame:
    """(order_id, array of line structs in ascending line id, line count)."""
    return items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name),
        F.count(F.lit(1)).cast("int").alias("item_count"),
    )


def log_by_order(log: DataFrame) -> DataFrame:
    """(order_id, distinct log rows ordered by created_at then id)."""
    rows = F.collect_set(F.struct("created_at", "id", "status", "note", "changed_by"))
    grouped = log.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sort_array(rows).alias("_log"))
    return grouped.select(
        "order_id",
        F.transform(
            "_log",
            lambda r: F.struct(
                r["id"].alias("id"),
                r["status"].alias("status"),
                r["note"].alias("note"),
                r["changed_by"].alias("changed_by"),
                r["created_at"].alias("created_at"),
            ),
        ).alias("log"),
        F.size("_log").alias("log_count"),
    )


def _empty(arr: str, ddl: str) -> Column:
    return F.coalesce(F.col(arr), F.array().cast(f"array<struct<{ddl}>>")).alias(arr)


ITEM_DDL = "id:bigint,product_id:string,name:string,qty:int,picked_qty:int,price:decimal(10,2)"
LOG_DDL = "id:bigint,status:string,note:string,changed_by:string,created_at:timestamp"


def order_documents(orders: DataFrame, items: DataFrame, log: DataFrame) -> DataFrame:
    """Each order with its lines (by id) and distinct log rows (by time, then id)."""
    lines = lines_by_order(items, ["id", "product_id", "name", "qty", "picked_qty", "price"], "items")
    history = log_by_order(log)
    docs = orders.select("id", "customer_id", "status", "total", "created_at")
    docs = docs.join(lines, docs["id"] == lines["order_id"], "left").drop("order_id", "item_count")
    docs = docs.join(history, docs["id"] == history["order_id"], "left").drop("order_id", "log_count")
    return docs.select("id", "customer_id", "status", "total", "created_at", _empty("items", ITEM_DDL), _empty("log", LOG_DDL))


ORDER_DOCUMENTS_SQL = """
WITH it AS (
  SELECT order_id, list(struct_pack(id := id, product_id := product_id, name := name, qty := qty,
                                    picked_qty := picked_qty, price := price) ORDER BY id) AS items
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
), lg AS (
  SELECT order_id, list(struct_pack(id := id, status := status, note := note, changed_by := changed_by,
                                    created_at := created_at) ORDER BY created_at NULLS FIRST, id) AS log
  FROM (SELECT DISTINCT * FROM order_status_log WHERE order_id IS NOT NULL) GROUP BY order_id
)
SELECT o.id, o.customer_id, o.status, o.total, o.created_at,
       coalesce(it.items, []) AS items, coalesce(lg.log, []) AS log
FROM shop_orders o LEFT JOIN it ON it.order_id = o.id LEFT JOIN lg ON lg.order_id = o.id
"""


def order_search(
    orders: DataFrame, search: str | None = None, status: str | None = None, payment_method: str | None = None
) -> DataFrame:
    """Admin order search over id, customer name or mobile; newest first."""
    df = orders
    if search:
        df = df.filter(
            contains_ci(F.col("id"), search)
            | contains_ci(F.col("customer_name"), search)
            | contains_ci(F.col("customer_mobile"), search)
        )
    if status:
        df = df.filter(F.col("status") == status)
    if payment_method:
        df = df.filter(F.col("payment_method") == payment_method)
    rows = df.select(
        "id",
        "customer_name",
        "customer_mobile",
        "total",
        "status",
        F.when(F.col("payment_status").eqNullSafe("success"), "Paid").otherwise("COD").alias("payment"),
        "created_at",
    )
    out = ranked(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return out.select("position", "id", "customer_name", "customer_mobile", "total", "status", "payment", "created_at")


ORDER_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       id, customer_name, customer_mobile, total, status,
       CASE WHEN payment_status = 'success' THEN 'Paid' ELSE 'COD' END AS payment, created_at
FROM shop_orders
WHERE id ILIKE '%kitchen%' OR customer_name ILIKE '%kitchen%' OR customer_mobile ILIKE '%kitchen%'
"""


def customer_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every customer's history, newest first, with lines and the app's timeline step."""
    lines = lines_by_order(items, ["id", "name", "qty", "price"]).select(
        "order_id",
        F.transform("lines", lambda r: F.struct(r["name"].alias("name"), r["qty"].alias("qty"), r["price"].alias("price"))).alias(
            "items"
        ),
    )
    own = orders.filter(F.col("customer_id").isNotNull())
    docs = own.join(lines, own["id"] == lines["order_id"], "left")
    rows = docs.select(
        "customer_id",
        "id",
        _empty("items", "name:string,qty:int,price:decimal(10,2)"),
        "subtotal",
        "discount",
        "delivery_fee",
        "total",
        "address_text",
        "slot_label",
        "payment_method",
        "status",
        F.greatest(timeline_index(F.col("status")), F.lit(0)).cast("int").alias("step"),
        F.date_format("created_at", "dd MMM yyyy").alias("date_label"),
        "reviewed",
        "created_at",
    )
    out = ranked(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], ["customer_id"])
    return out.select(
        "customer_id", "id", "position", "items", "subtotal", "discount", "delivery_fee", "total",
        "address_text", "slot_label", "payment_method", "status", "step", "date_label", "reviewed",
    )


CUSTOMER_ORDERS_SQL = """
WITH it AS (
  SELECT order_id, list(struct_pack(name := name, qty := qty, price := price) ORDER BY id) AS items
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.customer_id, o.id,
       CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS INTEGER)
         AS position,
       coalesce(it.items, []) AS items, o.subtotal, o.discount, o.delivery_fee, o.total, o.address_text,
       o.slot_label, o.payment_method, o.status,
       CAST(greatest(coalesce(list_position(['placed','confirmed','preparing','ready','out_for_delivery','delivered'],
                                            o.status), 0) - 1, 0) AS INTEGER) AS step,
       strftime(o.created_at AT TIME ZONE 'UTC', '%d %b %Y') AS date_label, o.reviewed
FROM shop_orders o LEFT JOIN it ON it.order_id = o.id
WHERE o.customer_id IS NOT NULL
"""


def order_tracking(orders: DataFrame) -> DataFrame:
    """Six tracking rows per order; the delivery code only while out for delivery."""
    steps = F.array(*[F.lit(s) for s in TIMELINE])
    base = orders.select(
        F.col("id").alias("order_id"),
        timeline_index(F.col("status")).alias("_idx"),
        F.when(F.col("status") == "out_for_delivery", F.col("delivery_otp")).alias("delivery_code"),
    )
    exploded = base.select("order_id", "_idx", "delivery_code", F.posexplode(steps).alias("_pos", "status"))
    return exploded.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("step"),
        "status",
        F.translate("status", "_", " ").alias("label"),
        ((F.col("_idx") >= 0) & (F.col("_pos") <= F.col("_idx"))).alias("completed"),
        "delivery_code",
    )


ORDER_TRACKING_SQL = """
WITH t(pos, status) AS (VALUES (0, 'placed'), (1, 'confirmed'), (2, 'preparing'), (3, 'ready'),
                               (4, 'out_for_delivery'), (5, 'delivered')),
o AS (
  SELECT id, status,
         coalesce(list_position(['placed','confirmed','preparing','ready','out_for_delivery','delivered'], status), 0) - 1
           AS idx,
         CASE WHEN status = 'out_for_delivery' THEN delivery_otp END AS delivery_code
  FROM shop_orders
)
SELECT o.id AS order_id, CAST(t.pos + 1 AS INTEGER) AS step, t.status, replace(t.status, '_', ' ') AS label,
       (o.idx >= 0 AND t.pos <= o.idx) AS completed, o.delivery_code
FROM o, t
"""


def payment_records(orders: DataFrame) -> DataFrame:
    """The checkout payment record of each order (``pay_`` + order id)."""
    return orders.select(
        F.concat(F.lit("pay_"), F.col("id")).alias("id"),
        F.col("id").alias("order_id"),
        "customer_name",
        F.col("total").alias("amount"),
        F.upper("payment_method").alias("method"),
        F.when(F.col("payment_method").eqNullSafe("cod"), "pending").otherwise("success").alias("status"),
        "created_at",
    )


def payment_search(orders: DataFrame, search: str | None = None, status: str | None = None) -> DataFrame:
    """Payment records searchable by order id or customer name; newest first."""
    pays = payment_records(orders)
    if search:
        pays = pays.filter(contains_ci(F.col("order_id"), search) | contains_ci(F.col("customer_name"), search))
    if status:
        pays = pays.filter(F.col("status") == status)
    out = ranked(pays, [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return out.select("position", "id", "order_id", "customer_name", "amount", "method", "status", "created_at")


PAYMENT_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, 'pay_' || id DESC) AS INTEGER) AS position,
       'pay_' || id AS id, id AS order_id, customer_name, total AS amount, upper(payment_method) AS method,
       CASE WHEN payment_method = 'cod' THEN 'pending' ELSE 'success' END AS status, created_at
FROM shop_orders
"""

PACK_LINE_DDL = "id:bigint,sku:string,barcode:string,qty:int,picked_qty:int,rack:string,shelf:string,bin:string"


def packer_queue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Open orders with a packer status, oldest first, with pick lines and payment type."""
    lines = lines_by_order(items, ["id", "sku", "barcode", "qty", "picked_qty", "rack", "shelf", "bin"])
    open_orders = orders.filter(open_for_packing())
    docs = open_orders.join(lines, open_orders["id"] == lines["order_id"], "left")
    rows = docs.select(
        "id",
        "packer_status",
        "status",
        "customer_name",
        "slot_label",
        "total",
        F.when(F.col("payment_method").eqNullSafe("cod"), "COD").otherwise("Paid").alias("payment_type"),
        F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
        _empty("lines", PACK_LINE_DDL),
        "created_at",
    )
    out = ranked(rows, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return out.select(
        "position", "id", "packer_status", "status", "customer_name", "slot_label", "total", "payment_type",
        "item_count", "lines",
    )


PACKER_QUEUE_SQL = """
WITH it AS (
  SELECT order_id, count(*) AS n,
         list(struct_pack(id := id, sku := sku, barcode := barcode, qty := qty, picked_qty := picked_qty,
                          rack := rack, shelf := shelf, bin := bin) ORDER BY id) AS lines
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(row_number() OVER (ORDER BY o.created_at NULLS LAST, o.id) AS INTEGER) AS position,
       o.id, o.packer_status, o.status, o.customer_name, o.slot_label, o.total,
       CASE WHEN o.payment_method = 'cod' THEN 'COD' ELSE 'Paid' END AS payment_type,
       CAST(coalesce(it.n, 0) AS INTEGER) AS item_count, coalesce(it.lines, []) AS lines
FROM shop_orders o LEFT JOIN it ON it.order_id = o.id
WHERE o.packer_status IS NOT NULL AND o.status NOT IN ('cancelled', 'delivered')
"""


def pick_completion(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Whether every line of each order is fully picked (NULL picked counts as 0)."""
    done = items.groupBy("order_id").agg(
        F.bool_and(F.coalesce(F.col("picked_qty"), F.lit(0)) >= F.col("qty")).alias("_all")
    )
    ids = orders.select(F.col("id").alias("order_id"))
    return ids.join(done, "order_id", "left").select(
        "order_id", F.coalesce("_all", F.lit(True)).alias("all_picked")
    )


PICK_COMPLETION_SQL = """
WITH d AS (SELECT order_id, bool_and(coalesce(picked_qty, 0) >= qty) AS a FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, coalesce(d.a, true) AS all_picked FROM shop_orders o LEFT JOIN d ON d.order_id = o.id
"""


def address_book(addresses: DataFrame) -> DataFrame:
    """Each customer's addresses: defaults first, then oldest first, with a position."""
    own = addresses.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "id", "label", "is_default", "created_at"
    )
    out = ranked(
        own,
        [
            F.coalesce(F.col("is_default"), F.lit(False)).desc(),
            F.col("created_at").asc_nulls_last(),
            F.col("id").asc(),
        ],
        ["customer_id"],
    )
    return out.select("customer_id", "id", "label", "is_default", "position")


ADDRESS_BOOK_SQL = """
SELECT customer_id, id, label, is_default,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY coalesce(is_default, false) DESC, created_at NULLS LAST, id) AS INTEGER)
         AS position
FROM addresses WHERE customer_id IS NOT NULL
"""


def public_profiles(customers: DataFrame) -> DataFrame:
    """Customer profiles without credentials; NULL email shown as ''."""
    return customers.select(
        "id",
        "mobile",
        "name",
        F.coalesce("email", F.lit("")).alias("email"),
        "is_location_set",
        "status",
        F.col("password_hash").isNotNull().alias("has_password"),
        "created_at",
    )


PUBLIC_PROFILES_SQL = """
SELECT id, mobile, name, coalesce(email, '') AS email, is_location_set, status,
       password_hash IS NOT NULL AS has_password, created_at
FROM customers
"""
