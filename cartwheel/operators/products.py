"""Admin product saves from the request feed, applied to the catalog in seq order.

A save is rejected when its body is not a JSON object, when name, sku, mrp or
salePrice is falsy, or when its sku is held by another product at that
moment. Which product holds a sku depends on which earlier saves were
accepted, so saves are decided in rounds. The accepted saves tell for every
product the seq intervals during which it holds each sku, and an interval is
certain up to the next undecided save of its product. A save whose sku another
product certainly holds is rejected, however many other saves want that sku. It
is accepted if no product may hold the sku and no earlier undecided save wants
it. The earliest undecided save can always be decided, and a sku takes a few
rounds for each product that holds it in turn, not for each save that wants it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import json as J

# Body key, column, type; set on create and on edit.
PRODUCT_FIELDS = [
    ("name", "name", "string"), ("sku", "sku", "string"), ("barcode", "barcode", "string"),
    ("categoryId", "category_id", "string"), ("subcategory", "subcategory", "string"),
    ("brandId", "brand_id", "string"), ("mrp", "mrp", "decimal(10,2)"), ("salePrice", "sale_price", "decimal(10,2)"),
    ("unit", "unit", "string"), ("weight", "weight", "string"), ("description", "description", "string"),
    ("rack", "rack", "string"), ("shelf", "shelf", "string"), ("bin", "bin", "string"), ("emoji", "emoji", "string"),
]
# Body key, column, type, create default for a falsy value; edits take the body value (NULL when absent).
DEFAULTED_FIELDS = [
    ("discount", "discount", "decimal(10,2)", "0"), ("tax", "tax", "decimal(5,2)", "0"), ("stock", "stock", "int", "0"),
    ("lowStockLimit", "low_stock_limit", "int", "10"), ("status", "status", "string", "active"),
    ("popular", "popular", "boolean", "false"), ("deal", "deal", "boolean", "false"),
]


def _value(v: Column, key: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", dtype)


def parse_saves(saves: DataFrame) -> DataFrame:
    """(seq, ts, product_id, create, valid, sku, fields...) for every product_save request."""
    v = F.col("v")
    create = F.col("target_id").isNull()
    cols = [_value(v, k, t).alias(c) for k, c, t in PRODUCT_FIELDS]
    for k, c, t, default in DEFAULTED_FIELDS:
        given = _value(v, k, t)
        cols.append(F.when(create & ~J.truthy(v, k), F.lit(default).cast(t)).otherwise(given).alias(c))
    required = J.truthy(v, "name") & J.truthy(v, "sku") & J.truthy(v, "mrp") & J.truthy(v, "salePrice")
    return saves.select(
        "seq", "ts",
        F.when(create, F.concat(F.lit("p_"), F.col("seq").cast("string"))).otherwise(F.col("target_id")).alias("product_id"),
        create.alias("create"),
        F.col("ok").alias("parsed"),
        (F.col("ok") & required).alias("valid"),
        *cols,
    )


def _holdings(accepted: DataFrame, waiting: DataFrame, products: DataFrame) -> DataFrame:
    """(_holder, _hsku, since, until, certain): the seq range in which a product holds a sku.

    Up to the seq ``certain`` no undecided save of the product can end it (null: none follows).
    """
    snap = products.select(F.col("id").alias("_holder"), F.col("sku").alias("_hsku"), F.lit(-1).cast("bigint").alias("since"), F.lit(True).alias("_held"))
    saves = [f.select(F.col("product_id").alias("_holder"), F.col("sku").alias("_hsku"), F.col("seq").alias("since"), F.lit(held).alias("_held")) for f, held in ((accepted, True), (waiting, False))]
    later = Window.partitionBy("_holder").orderBy(F.col("since").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = lambda held: F.last(F.when(F.col("_held") == held, F.col("since")), ignorenulls=True).over(later)
    rows = snap.unionByName(saves[0]).unionByName(saves[1])
    return rows.withColumns({"until": following(True), "certain": following(False)}).filter("_held").drop("_held")


def _first_claims(waiting: DataFrame) -> DataFrame:
    """(_csku, _first, _by, _next): the first undecided save that wants a sku, its product, and the first of another product."""
    first = waiting.groupBy(F.col("sku").alias("_csku")).agg(F.min(F.struct("seq", "product_id")).alias("f"))
    first = first.select("_csku", F.col("f.seq").alias("_first"), F.col("f.product_id").alias("_by"))
    others = waiting.join(first, (F.col("sku") == F.col("_csku")) & (F.col("product_id") != F.col("_by")))
    return first.join(others.groupBy("_csku").agg(F.min("seq").alias("_next")), "_csku", "left")


def _round(parsed: DataFrame, products: DataFrame, state: DataFrame) -> DataFrame:
    """One round: (seq, state) with newly decided saves set to A, R or N."""
    saves = parsed.select("seq", "product_id", "sku", "create").join(state, "seq")
    accepted, waiting = saves.filter(F.col("state") == "A"), saves.filter(F.col("state") == "U")
    born = products.select(F.col("id").alias("product_id"), F.lit(-1).cast("bigint").alias("_born")).unionByName(
        accepted.filter(F.col("create")).select("product_id", F.col("seq").alias("_born"))
    )
    unborn = waiting.filter(F.col("create")).select("product_id", F.col("seq").alias("_created"))
    held = waiting.select("seq", "sku", "product_id").join(
        _holdings(accepted, waiting, products),
        (F.col("sku") == F.col("_hsku"))
        & (F.col("_holder") != F.col("product_id"))
        & (F.col("since") < F.col("seq"))
        & (F.col("until").isNull() | (F.col("seq") <= F.col("until"))),
    )
    held = held.groupBy("seq").agg(F.max(F.col("certain").isNull() | (F.col("seq") <= F.col("certain"))).alias("_surely"))
    wanted_before = F.when(F.col("_by") == F.col("product_id"), F.col("_next")).otherwise(F.col("_first")) < F.col("seq")
    decided = (
        waiting.join(born, "product_id", "left")
        .join(unborn, "product_id", "left")
        .join(held, "seq", "left")
        .join(_first_claims(waiting), F.col("sku") == F.col("_csku"), "left")
        .select(
            "seq",
            F.when(~F.col("create") & (F.col("_created") < F.col("seq")), "U")
            .when(~F.col("create") & ~F.coalesce(F.col("_born") < F.col("seq"), F.lit(False)), "N")
            .when(F.col("_surely"), "R")
            .when(F.col("_surely").isNotNull() | wanted_before, "U")
            .otherwise("A")
            .alias("_new"),
        )
    )
    return state.join(decided, "seq", "left").select("seq", F.coalesce("_new", "state").alias("state"))


def apply_product_saves(products: DataFrame, saves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products after all saves, rejects(seq, reason))."""
    parsed = parse_saves(saves).checkpoint(eager=True)
    # States: U undecided, A accepted, R rejected for the sku, N edit of an unknown product (no effect).
    state = parsed.filter(F.col("valid")).select("seq", F.lit("U").alias("state")).checkpoint(eager=True)
    left = state.count()
    while left:
        state = _round(parsed, products, state).checkpoint(eager=True)
        still = state.filter(F.col("state") == "U").count()
        if still >= left:
            raise RuntimeError("product saves made no progress")
        left = still
    accepted_seqs = state.filter(F.col("state") == "A").select("seq")
    accepted = parsed.join(accepted_seqs, "seq")
    reason = F.when(~F.col("parsed"), "bad_body").when(~F.col("valid"), "missing_field").when(F.col("state") == "R", "duplicate_sku")
    rejects = parsed.join(state, "seq", "left").select("seq", reason.alias("reason")).filter(F.col("reason").isNotNull())

    set_cols = [c for _, c, _ in PRODUCT_FIELDS] + [c for _, c, _, _ in DEFAULTED_FIELDS]
    last = accepted.groupBy("product_id").agg(
        F.max_by(F.struct(*set_cols, "ts"), "seq").alias("_w"),
        F.min(F.when(F.col("create"), F.col("ts"))).alias("_created"),
    )
    merged = products.join(last, products["id"] == last["product_id"], "full_outer")
    hit = F.col("_w").isNotNull()
    out = []
    for c in products.columns:
        if c == "id":
            out.append(F.coalesce(F.col("id"), F.col("product_id")).alias("id"))
        elif c in set_cols:
            out.append(F.when(hit, F.col("_w")[c]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, F.col("_w")["ts"]).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            out.append(F.coalesce(F.col("_created"), F.col(c)).alias(c))
        elif c == "rating":
            out.append(F.when(F.col("_created").isNotNull(), F.lit(4.5).cast("decimal(3,1)")).otherwise(F.col(c)).alias(c))
        elif c == "variants":
            out.append(F.when(F.col("_created").isNotNull(), F.lit("[]")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out), rejects
