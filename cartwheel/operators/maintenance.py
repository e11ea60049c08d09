"""Table maintenance: conforming old extracts, upserting settings, serviceable areas, refunds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.tables import schema

# Declared column defaults per table; "now" stands for the load time given by the caller.
DEFAULTS: dict[str, dict[str, object]] = {
    "categories": {"sort_order": 0, "status": "active", "subcategories": [], "created_at": "now", "updated_at": "now"},
    "brands": {"status": "active", "created_at": "now", "updated_at": "now"},
    "coupons": {"min_order": 0, "usage_limit": 1000, "used_count": 0, "status": "active", "created_at": "now", "updated_at": "now"},
    "delivery_slots": {"max_orders": 30, "status": "active", "created_at": "now", "updated_at": "now"},
    "products": {
        "discount": 0, "tax": 0, "stock": 0, "low_stock_limit": 10, "status": "active", "rating": "4.5",
        "popular": False, "deal": False, "variants": "[]", "created_at": "now", "updated_at": "now",
    },
    "customers": {"is_location_set": False, "status": "active", "created_at": "now", "updated_at": "now"},
    "addresses": {"is_default": False, "created_at": "now", "updated_at": "now"},
    "staff_users": {"is_online": True, "status": "active", "created_at": "now", "updated_at": "now"},
    "shop_orders": {
        "subtotal": 0, "discount": 0, "delivery_fee": 30, "total": 0, "payment_status": "pending", "status": "placed",
        "cod_collected": False, "reviewed": False, "created_at": "now", "updated_at": "now",
    },
    "order_items": {"qty": 1, "picked_qty": 0},
    "order_status_log": {"created_at": "now"},
    "api_requests": {},
}


def _default(value: object, dtype, now: dt.datetime) -> Column:
    if value == "now":
        return F.lit(now).cast(dtype)
    if isinstance(value, list):
        return F.array(*[F.lit(x) for x in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def _conformed(present: set[str], name: str, now: dt.datetime, prefix: str = "") -> list[Column]:
    """The declared columns of ``name``; ``prefix`` is the struct that holds the present ones, if any."""
    cols = []
    for field in schema(name).fields:
        if field.name in present:
            value = F.col(prefix + field.name).cast(field.dataType)
        elif field.name in DEFAULTS[name]:
            value = _default(DEFAULTS[name][field.name], field.dataType, now)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return cols


def conform_table(df: DataFrame, name: str, now: dt.datetime) -> DataFrame:
    """Bring an older or partial extract to the current schema of ``name``.

    A column absent from the extract takes its declared default (NULL when it
    has none); a column present keeps its values, explicit NULLs included.
    Present columns are cast to their declared types; unknown columns are
    dropped.
    """
    return df.select(*_conformed(set(df.columns), name, now))


def conform_records(records: DataFrame, now: dt.datetime) -> DataFrame:
    """``conform_table`` for extracts of several tables in one: each record is in the struct named after its table."""
    cols = []
    for field in records.schema.fields:
        if field.name in DEFAULTS:
            present = set(field.dataType.fieldNames())
            record = F.struct(*_conformed(present, field.name, now, f"{field.name}."))
            cols.append(F.when(F.col(field.name).isNotNull(), record).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return records.select(*cols)


def upsert_settings(settings: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(settings after the writes, one row holding the folded configuration map).

    ``writes`` are (seq, key, value, ts); per key the highest seq wins and
    replaces the whole value (no merge of JSON fields). ``max_by`` is
    aggregated partially, so a key written by every request stays cheap.
    """
    latest = writes.groupBy("key").agg(F.max_by(F.struct("value", "ts"), "seq").alias("_w"))
    merged = settings.join(latest, "key", "full_outer").select(
        "key",
        F.coalesce(F.col("_w.value"), F.col("value")).alias("value"),
        F.coalesce(F.col("_w.ts"), F.col("updated_at")).alias("updated_at"),
    )
    folded = merged.agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("config"))
    return merged, folded


def serviceability(addresses: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Per address: whether an *active* serviceable pincode matches, and that area's city."""
    live = pincodes.filter(F.coalesce(F.col("active"), F.lit(False))).select(
        F.col("pincode").alias("_pin"), F.col("city").alias("area_city")
    )
    j = addresses.join(live, addresses["pincode"] == live["_pin"], "left")
    return j.select(
        F.col("id").alias("address_id"), "customer_id", "pincode",
        F.col("_pin").isNotNull().alias("serviceable"), "area_city",
    )


def apply_refunds(refunds: DataFrame, orders: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(refunds after, orders marked refunded, rejects) from approve / reject / process commands.

    No command checks the refund's current status; the last one sets it.
    Any ``process`` marks its order refunded, even if a reject follows. Only
    ``process`` of an unknown refund is rejected; other commands on unknown
    ids do nothing.
    """
    action = F.col("action")
    status = F.when(action == "approve", "approved").when(action == "reject", "rejected").when(action == "process", "refunded")
    known = refunds.select(F.col("id").alias("refund_id"), "order_id", F.lit(True).alias("_known"))
    c = commands.filter(action.isin("approve", "reject", "process")).join(known, "refund_id", "left")
    rejects = c.filter(F.col("_known").isNull() & (action == "process")).select("seq", F.lit("not_found").alias("reason"))
    valid = c.filter("_known")
    last = valid.groupBy("refund_id").agg(F.max_by(F.struct(status.alias("status"), "ts"), "seq").alias("_l"))
    new_refunds = refunds.join(last, refunds["id"] == last["refund_id"], "left").select(
        *[
            F.coalesce(F.col("_l.status"), F.col("status")).alias("status") if col == "status"
            else F.coalesce(F.col("_l.ts"), F.col("updated_at")).alias("updated_at") if col == "updated_at"
            else refunds[col]
            for col in refunds.columns
        ]
    )
    processed = valid.filter(action == "process").select(F.col("order_id").alias("_oid")).distinct()
    new_orders = orders.join(processed, orders["id"] == processed["_oid"], "left").select(
        *[
            F.when(F.col("_oid").isNotNull(), F.lit("refunded")).otherwise(F.col("status")).alias("status")
            if col == "status" else orders[col]
            for col in orders.columns
        ]
    )
    return new_refunds, new_orders, rejects
