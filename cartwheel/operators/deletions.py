"""Delete requests on store tables, in the order of their seq.

Every row has a moment from which it can go: at once, once the last product that
names it is gone (brands and categories), or never (products that were ordered).
The first request after that moment deletes it; so one aggregate per table
decides all requests, however many name the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = (1 << 63) - 1
DELETABLE = ("addresses", "products", "coupons", "brands", "categories")


def _decide(requests: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcome per request, deleted rows with the seq that deleted them).

    ``rows`` has id, free_at (requests up to that seq are blocked) and owner,
    NULL where anybody may delete.
    """
    found = requests.join(rows, requests["target_id"] == rows["id"], "left").withColumn(
        "_mine", F.col("id").isNotNull() & (F.col("owner").isNull() | F.col("owner").eqNullSafe(F.col("actor_id")))
    )
    gone = found.filter(F.col("_mine") & (F.col("seq") > F.col("free_at"))).groupBy(F.col("id").alias("_gid")).agg(F.min("seq").alias("deleted_at"))
    outcome = (
        F.when(~F.col("_mine") | (F.col("seq") > F.col("deleted_at")), "not_found")
        .when(F.col("seq") <= F.col("free_at"), "blocked")
        .otherwise("deleted")
    )
    decided = found.join(gone, found["id"] == gone["_gid"], "left").select("seq", "entity", "target_id", outcome.alias("outcome"))
    return decided, gone


def delete_store_rows(requests: DataFrame, tables: dict[str, DataFrame], lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(seq, entity, target_id, outcome per request; the tables without their deleted rows).

    ``requests`` has one row per seq with entity, target_id and actor_id.
    Addresses can only be deleted by their customer.
    """
    at_once, anybody = F.lit(-1).cast("bigint").alias("free_at"), F.lit(None).cast("string").alias("owner")
    ordered = lines.filter("product_id IS NOT NULL").select(F.col("product_id").alias("_named")).distinct()
    products = tables["products"].join(ordered, F.col("id") == F.col("_named"), "left").select(
        "id", F.when(F.col("_named").isNotNull(), F.lit(NEVER)).otherwise(F.lit(-1)).cast("bigint").alias("free_at"), anybody
    )
    # An address without a customer belongs to nobody, so it can't be found.
    rows = {
        "addresses": tables["addresses"].filter("customer_id IS NOT NULL").select("id", at_once, F.col("customer_id").alias("owner")),
        "products": products,
        "coupons": tables["coupons"].select("id", at_once, anybody),
    }
    outcomes, gone = {}, {}
    for name in rows:
        outcomes[name], gone[name] = _decide(requests.filter(F.col("entity") == name), rows[name])
    left = tables["products"].join(gone["products"], F.col("id") == F.col("_gid"), "left")
    for name, column in (("brands", "brand_id"), ("categories", "category_id")):
        until = left.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_parent")).agg(F.max(F.coalesce("deleted_at", F.lit(NEVER))).alias("_until"))
        parents = tables[name].join(until, F.col("id") == F.col("_parent"), "left").select(
            "id", F.coalesce("_until", F.lit(-1)).cast("bigint").alias("free_at"), anybody
        )
        outcomes[name], gone[name] = _decide(requests.filter(F.col("entity") == name), parents)
    decided = requests.filter(~F.coalesce(F.col("entity").isin(*DELETABLE), F.lit(False))).select(
        "seq", "entity", "target_id", F.lit("not_found").alias("outcome")
    )
    for name in DELETABLE:
        decided = decided.unionByName(outcomes[name])
    return decided, {name: tables[name].join(gone[name], F.col("id") == F.col("_gid"), "left_anti") for name in DELETABLE}
