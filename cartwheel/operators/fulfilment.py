"""Fulfilment commands from the feed: admin status changes, picks, hand-over codes,
cash settlement and order reviews.

No admin command checks the order's current state, so the state after a batch
is a set of "last write wins" choices per order: the status of the last
applied command, the packer status of the last command that sets one, and so
on. Each is a ``max_by`` aggregate, which Spark computes partially before
the shuffle, so a busy order never gathers its commands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import duck as D
from cartwheel.functions import json as J
from cartwheel.functions.order import ranked
from cartwheel.operators.orders import payment_records

STATUSES = [
    "placed", "confirmed", "preparing", "ready", "out_for_delivery", "delivered", "cancelled",
    "refund_requested", "refunded",
]


def admin_status_changes(commands: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applied commands with their effects, rejects) for order_status and order_cancel."""
    v = F.col("v")
    asked = F.when(F.col("kind") == "order_cancel", F.lit("cancelled")).otherwise(J.string(v, "status"))
    c = commands.select("seq", "ts", "kind", F.col("target_id").alias("order_id"), "ok", asked.alias("new_status"))
    ids = orders.select(F.col("id").alias("_oid"))
    j = c.join(ids, c["order_id"] == ids["_oid"], "left")
    why = (
        F.when(F.col("_oid").isNull(), "not_found")
        .when(~F.col("ok"), "bad_body")
        .when((F.col("kind") == "order_status") & ~F.coalesce(F.col("new_status").isin(STATUSES), F.lit(False)), "bad_status")
    )
    j = j.withColumn("_why", why)
    rejects = j.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))
    s = F.col("new_status")
    applied = j.filter(F.col("_why").isNull()).select(
        "seq",
        "ts",
        "order_id",
        s.alias("status"),
        F.when(F.col("kind") == "order_status", F.when(s == "preparing", "picking").when(s == "ready", "ready")).alias(
            "_packer"
        ),
        F.when((F.col("kind") == "order_status") & (s == "out_for_delivery"), F.lit("out_for_delivery")).alias("_delivery"),
    )
    return applied, rejects


def apply_admin_status_commands(commands: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(final state of touched orders, log rows, rejects)."""
    applied, rejects = admin_status_changes(commands, orders)
    per = applied.groupBy("order_id").agg(
        F.max_by("status", "seq").alias("status"),
        F.max_by("_packer", F.when(F.col("_packer").isNotNull(), F.col("seq"))).alias("_packer"),
        F.max_by("_delivery", F.when(F.col("_delivery").isNotNull(), F.col("seq"))).alias("_delivery"),
        F.max_by("ts", "seq").alias("updated_at"),
        F.count(F.lit(1)).alias("commands"),
        F.max("seq").alias("last_seq"),
    )
    o = orders.select(F.col("id").alias("order_id"), F.col("packer_status").alias("_p0"), F.col("delivery_status").alias("_d0"))
    state = per.join(o, "order_id").select(
        "order_id",
        "status",
        F.coalesce("_packer", "_p0").alias("packer_status"),
        F.coalesce("_delivery", "_d0").alias("delivery_status"),
        "updated_at",
        "commands",
        "last_seq",
    )
    log = applied.select(
        F.col("seq").alias("id"), "order_id", "status", F.lit(None).cast("string").alias("note"),
        F.lit("admin").alias("changed_by"), F.col("ts").alias("created_at"),
    )
    return state, log, rejects


def _admin_status_sql() -> str:
    statuses = ", ".join(f"'{s}'" for s in STATUSES)
    return f"""
WITH r AS (
  SELECT DISTINCT seq, ts, kind, target_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_requests WHERE kind IN ('order_status', 'order_cancel')
), a AS (
  SELECT r.seq, r.ts, r.target_id AS order_id, r.kind,
         CASE WHEN r.kind = 'order_cancel' THEN 'cancelled'
              WHEN {D.jtype('status', 'r.body')} = 'VARCHAR' THEN {D.jtext('status', 'r.body')} END AS s
  FROM r JOIN shop_orders o ON o.id = r.target_id
  WHERE coalesce({D.valid_object('r.body')}, false)
), ok AS (
  SELECT *, CASE WHEN kind = 'order_status' AND s = 'preparing' THEN 'picking'
                 WHEN kind = 'order_status' AND s = 'ready' THEN 'ready' END AS pk,
            CASE WHEN kind = 'order_status' AND s = 'out_for_delivery' THEN 'out_for_delivery' END AS dl
  FROM a WHERE kind = 'order_cancel' OR s IN ({statuses})
), per AS (
  SELECT order_id, arg_max(s, seq) AS status,
         arg_max(pk, seq) FILTER (WHERE pk IS NOT NULL) AS pk,
         arg_max(dl, seq) FILTER (WHERE dl IS NOT NULL) AS dl,
         arg_max(ts, seq) AS updated_at, count(*) AS commands, max(seq) AS last_seq
  FROM ok GROUP BY order_id
)
SELECT per.order_id, per.status, coalesce(per.pk, o.packer_status) AS packer_status,
       coalesce(per.dl, o.delivery_status) AS delivery_status, per.updated_at,
       CAST(per.commands AS BIGINT) AS commands, per.last_seq
FROM per JOIN shop_orders o ON o.id = per.order_id
"""


APPLY_ADMIN_STATUS_COMMANDS_SQL = _admin_status_sql()


def apply_picks(picks: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lines with an accepted write, updated order_items, rejects); the last accepted write wins."""
    v = F.col("v")
    p = picks.select(
        "seq", "kind", F.col("target_id").alias("order_id"), "item_id", "ok",
        J.text(v, "barcode").alias("_scan"),
        F.try_variant_get(v, "$.picked", "int").alias("_picked"),
    )
    lines = items.select(F.col("id").alias("_iid"), F.col("order_id").alias("_ioid"), "qty", F.col("barcode").alias("_bc"))
    j = p.join(lines, (p["item_id"] == lines["_iid"]) & (p["order_id"] == lines["_ioid"]), "left")
    mismatch = (
        (F.col("kind") == "pick_scan")
        & (F.length("_scan") > 0)
        & (F.length("_bc") > 0)
        & (F.col("_scan") != F.col("_bc"))
    )
    why = (
        F.when(~F.col("ok"), "bad_body")
        .when(F.col("_iid").isNull(), "not_found")
        .when(F.coalesce(mismatch, F.lit(False)), "barcode_mismatch")
    )
    j = j.withColumn("_why", why)
    rejects = j.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))
    accepted = j.filter(F.col("_why").isNull()).select(
        "seq", "kind", F.col("item_id"), "order_id",
        F.when(F.col("kind") == "pick_scan", F.col("qty")).otherwise(F.col("_picked")).alias("picked_qty"),
    )
    last = accepted.groupBy("item_id", "order_id").agg(
        F.max_by("picked_qty", "seq").alias("picked_qty"), F.max("seq").alias("last_seq")
    )
    updated = items.join(last.select(F.col("item_id").alias("_i"), F.col("picked_qty").alias("_new")), items["id"] == F.col("_i"), "left")
    updated = updated.select(
        *[
            F.when(F.col("_i").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c) if c == "picked_qty" else F.col(c)
            for c in items.columns
        ]
    )
    return last.select("item_id", "order_id", F.col("picked_qty").cast("int"), "last_seq"), updated, rejects


APPLY_PICKS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, kind, target_id, item_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_requests WHERE kind IN ('pick_scan', 'pick_manual')
), a AS (
  SELECT r.seq, r.item_id, r.target_id AS order_id,
         CASE WHEN r.kind = 'pick_scan' THEN i.qty ELSE TRY_CAST({D.jtext('picked', 'r.body')} AS INTEGER) END AS picked
  FROM r JOIN order_items i ON i.id = r.item_id AND i.order_id = r.target_id
  WHERE coalesce({D.valid_object('r.body')}, false)
    AND NOT (r.kind = 'pick_scan' AND coalesce(length({D.jtext('barcode', 'r.body')}) > 0
             AND length(i.barcode) > 0 AND {D.jtext('barcode', 'r.body')} <> i.barcode, false))
)
SELECT item_id, order_id, CAST(arg_max(struct_pack(p := picked), seq).p AS INTEGER) AS picked_qty,
       max(seq) AS last_seq
FROM a GROUP BY item_id, order_id
"""


def delivery_code_audit(verifications: DataFrame, orders: DataFrame) -> DataFrame:
    """verified, invalid or not_found for each courier's delivery-code check."""
    v = F.col("v")
    r = verifications.filter(F.col("ok")).select(
        "seq", F.col("target_id").alias("order_id"), F.col("actor_id").alias("courier_id"), J.text(v, "otp").alias("otp")
    )
    o = orders.select(F.col("id").alias("_oid"), "assigned_delivery_id", "delivery_otp")
    j = r.join(o, (r["order_id"] == o["_oid"]) & (r["courier_id"] == o["assigned_delivery_id"]), "left")
    outcome = (
        F.when(F.col("_oid").isNull(), "not_found")
        .when(F.col("delivery_otp").isNotNull() & ~F.col("delivery_otp").eqNullSafe(F.col("otp")), "invalid")
        .otherwise("verified")
    )
    return j.select("seq", "order_id", outcome.alias("outcome"))


DELIVERY_CODE_AUDIT_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, target_id, actor_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_requests WHERE kind = 'delivery_verify'
)
SELECT r.seq, r.target_id AS order_id,
       CASE WHEN o.id IS NULL THEN 'not_found'
            WHEN o.delivery_otp IS NOT NULL AND o.delivery_otp IS DISTINCT FROM {D.jtext('otp', 'r.body')} THEN 'invalid'
            ELSE 'verified' END AS outcome
FROM r LEFT JOIN shop_orders o ON o.id = r.target_id AND o.assigned_delivery_id = r.actor_id
WHERE coalesce({D.valid_object('r.body')}, false)
"""


def settle_cod(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Payment records with cash-on-delivery marked paid after the assigned courier completes."""
    counted = (
        completions.select(F.col("target_id").alias("_oid"), F.col("actor_id").alias("_courier"))
        .join(orders.select(F.col("id").alias("_oid"), "assigned_delivery_id"), "_oid")
        .filter(F.col("_courier") == F.col("assigned_delivery_id"))
        .select("_oid")
        .distinct()
    )
    pays = orders.select(F.col("id").alias("order_id"), F.col("payment_method").eqNullSafe("cod").alias("cod")).join(
        payment_records(orders).select("order_id", "id", "status"), "order_id"
    )
    j = pays.join(counted, pays["order_id"] == counted["_oid"], "left")
    status = F.when(F.col("cod") & F.col("_oid").isNotNull(), F.lit("success")).otherwise(F.col("status"))
    return j.select("id", "order_id", "cod", status.alias("status"))


SETTLE_COD_SQL = """
WITH c AS (
  SELECT DISTINCT r.target_id AS oid FROM api_requests r JOIN shop_orders o
    ON o.id = r.target_id AND o.assigned_delivery_id = r.actor_id
  WHERE r.kind = 'delivery_complete'
)
SELECT 'pay_' || o.id AS id, o.id AS order_id, coalesce(o.payment_method = 'cod', false) AS cod,
       CASE WHEN coalesce(o.payment_method = 'cod', false) AND c.oid IS NOT NULL THEN 'success'
            WHEN o.payment_method = 'cod' THEN 'pending' ELSE 'success' END AS status
FROM shop_orders o LEFT JOIN c ON c.oid = o.id
"""


def _valid_ratings(ratings: Column) -> Column:
    """Every entry's rating is an integer from 1 to 5 (vacuously true for no entries)."""
    return F.forall(
        ratings,
        lambda e: F.coalesce(
            (F.schema_of_variant(F.variant_get(e, "$.rating", "variant")).rlike("^(TINYINT|SMALLINT|INT|BIGINT)"))
            & F.try_variant_get(e, "$.rating", "int").between(1, 5),
            F.lit(False),
        ),
    )


def expand_reviews(
    submissions: DataFrame, orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(reviews, order_reviews, reviewed order ids, rejects) from review submissions."""
    v = F.col("v")
    ratings = F.coalesce(J.array_field(v, "productRatings", "variant"), F.array().cast("array<variant>"))
    s = submissions.select(
        "seq", "ts", F.col("target_id").alias("order_id"), F.col("actor_id").alias("customer_id"), "ok",
        F.when(F.col("ok"), ratings).alias("_ratings"),
        J.text(v, "comment").alias("comment"),
        J.integer(v, "orderRating").alias("order_rating"),
    )
    o = orders.select(F.col("id").alias("_oid"), F.col("customer_id").alias("_owner"), "status", "reviewed")
    j = s.join(o, s["order_id"] == o["_oid"], "left")
    why = (
        F.when(~F.col("ok"), "bad_body")
        .when(F.col("_oid").isNull(), "not_found")
        .when(~F.col("_owner").eqNullSafe(F.col("customer_id")), "not_owner")
        .when(~F.col("status").eqNullSafe("delivered"), "not_delivered")
        .when(F.coalesce(F.col("reviewed"), F.lit(False)), "already_reviewed")
        .when(~_valid_ratings(F.col("_ratings")), "bad_rating")
    )
    j = j.withColumn("_why", why)
    eligible = j.filter(F.col("_why").isNull())
    first = eligible.groupBy("order_id").agg(F.min("seq").alias("seq"))
    accepted = eligible.join(first, ["order_id", "seq"])
    later = eligible.join(first, ["order_id", "seq"], "left_anti").select("seq", F.lit("already_reviewed").alias("reason"))
    rejects = j.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason")).unionByName(later)

    entries = accepted.select(
        "seq", "ts", "order_id", "customer_id", "comment", F.posexplode("_ratings").alias("_pos", "_e")
    ).select(
        "seq", "ts", "order_id", "customer_id", "comment", "_pos",
        F.try_variant_get("_e", "$.index", "int").alias("_index"),
        F.try_variant_get("_e", "$.rating", "int").alias("rating"),
    )
    entries = entries.filter(F.col("_index") >= 0)
    firsts = entries.groupBy("seq", "_index").agg(F.min("_pos").alias("_pos"))
    entries = entries.join(firsts, ["seq", "_index", "_pos"])
    wanted = items.join(accepted.select("order_id").distinct(), "order_id", "left_semi")
    numbered = ranked(wanted.select("order_id", "id", "product_id", "name"), [F.col("id").asc()], ["order_id"], name="_line")
    lines = numbered.select(
        F.col("order_id").alias("_loid"), (F.col("_line") - 1).alias("_lidx"), "product_id", F.col("name").alias("product_name")
    )
    reviews = entries.join(lines, (entries["order_id"] == lines["_loid"]) & (entries["_index"] == lines["_lidx"])).select(
        F.concat(F.lit("rv_"), F.col("seq").cast("string"), F.lit("_"), F.col("_index").cast("string")).alias("id"),
        "order_id", "customer_id", "product_id", "product_name", "rating", "comment",
        F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"),
    )
    order_reviews = accepted.select(
        F.col("seq").alias("id"), "order_id", "customer_id", "order_rating",
        F.transform(
            "_ratings",
            lambda e: F.struct(
                F.try_variant_get(e, "$.index", "int").alias("index"), F.try_variant_get(e, "$.rating", "int").alias("rating")
            ),
        ).alias("product_ratings"),
        "comment",
        F.col("ts").alias("created_at"),
    )
    return reviews, order_reviews, accepted.select("order_id"), rejects
