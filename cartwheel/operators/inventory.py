"""Stock ledger and product location changes from the request feed.

Adjustments set an *absolute* level, so a product's final stock is simply
its last accepted adjustment; the ledger's old level is the previous
adjustment's new level, found by joining each adjustment to its predecessor
rather than by a window over a possibly hot product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import duck as D
from cartwheel.functions import json as J
from cartwheel.functions.order import ranked, top_n

DEFAULT_REASON = "Manual adjustment"


def stock_adjustments(adjustments: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted adjustments with snapshot stock, rejects(seq, reason))."""
    v = F.col("v")
    r = adjustments.select(
        "seq",
        "ts",
        F.col("target_id").alias("product_id"),
        F.col("actor_id").alias("changed_by"),
        "ok",
        F.when(F.col("ok"), J.integer(v, "newStock")).alias("new_stock"),
        F.when(J.truthy(v, "reason"), J.text(v, "reason")).otherwise(F.lit(DEFAULT_REASON)).alias("reason"),
    )
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), F.col("stock").alias("_snapshot"))
    j = r.join(p, r["product_id"] == p["_pid"], "left")
    why = (
        F.when(~F.col("ok"), "bad_body")
        .when(F.col("_pid").isNull(), "not_found")
        .when(F.col("new_stock").isNull(), "bad_stock")
    )
    j = j.withColumn("_why", why)
    rejects = j.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))
    return j.filter(F.col("_why").isNull()).drop("_why", "_pid", "ok"), rejects


def adjust_stock(adjustments: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply absolute stock levels in seq order: (ledger, products with final stock, rejects)."""
    accepted, rejects = stock_adjustments(adjustments, products)
    turn = ranked(accepted, [F.col("seq").asc()], ["product_id"], name="_k")
    prev = turn.select(
        F.col("product_id").alias("_pp"), (F.col("_k") + 1).alias("_pk"), F.col("new_stock").alias("_prev")
    )
    ledger = turn.join(prev, (turn["product_id"] == prev["_pp"]) & (turn["_k"] == prev["_pk"]), "left").select(
        F.concat(F.lit("it_"), F.col("seq").cast("string")).alias("id"),
        "product_id",
        "product_name",
        F.lit("adjustment").alias("type"),
        F.coalesce("_prev", "_snapshot").cast("int").alias("old_stock"),
        F.col("new_stock").cast("int").alias("new_stock"),
        "reason",
        "changed_by",
        F.col("ts").alias("created_at"),
    )
    final = accepted.groupBy("product_id").agg(F.max_by("new_stock", "seq").alias("_final"))
    updated = products.join(final, products["id"] == final["product_id"], "left").select(
        *[
            F.coalesce(F.col("_final"), F.col("stock")).cast("int").alias("stock") if c == "stock" else F.col(c)
            for c in products.columns
        ]
    )
    return ledger, updated, rejects


def _adjust_stock_sql() -> str:
    return f"""
WITH r AS (
  SELECT DISTINCT seq, ts, actor_id, target_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_requests WHERE kind = 'stock_adjust'
), a AS (
  SELECT r.seq, r.ts, r.actor_id, r.target_id, p.name, p.stock, {D.integer('newStock')} AS ns,
         CASE WHEN {D.truthy('reason')} THEN {D.jtext('reason')} ELSE 'Manual adjustment' END AS reason
  FROM r JOIN products p ON p.id = r.target_id
  WHERE coalesce({D.valid_object()}, false)
)
SELECT 'it_' || CAST(seq AS VARCHAR) AS id, target_id AS product_id, name AS product_name, 'adjustment' AS type,
       CAST(coalesce(lag(ns) OVER (PARTITION BY target_id ORDER BY seq), stock) AS INTEGER) AS old_stock,
       CAST(ns AS INTEGER) AS new_stock, reason, actor_id AS changed_by, ts AS created_at
FROM a WHERE ns IS NOT NULL
"""


ADJUST_STOCK_SQL = _adjust_stock_sql()


def inventory_ledger(ledger: DataFrame, product_id: str | None = None, type_: str | None = None, n: int = 100) -> DataFrame:
    """The newest ``n`` ledger rows after the optional exact filters."""
    rows = ledger
    if product_id:
        rows = rows.filter(F.col("product_id") == product_id)
    if type_:
        rows = rows.filter(F.col("type") == type_)
    top = top_n(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], n)
    return top.select(
        "position", "id", "product_id", "product_name", "type", "old_stock", "new_stock", "reason", "changed_by",
        "created_at",
    )


INVENTORY_LEDGER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position, *
FROM ({ADJUST_STOCK_SQL}) l
ORDER BY created_at DESC NULLS LAST, id DESC
LIMIT 100
"""


def apply_stock_moves(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Rack, shelf and bin after the last move of each product (absent keys become NULL)."""
    v = F.col("v")
    last = (
        moves.filter(F.col("ok"))
        .groupBy(F.col("target_id").alias("_pid"))
        .agg(
            F.max_by(
                F.struct(
                    J.text(v, "rack").alias("rack"),
                    J.text(v, "shelf").alias("shelf"),
                    J.text(v, "bin").alias("bin"),
                    F.col("ts").alias("ts"),
                ),
                "seq",
            ).alias("_m")
        )
    )
    j = products.join(last, products["id"] == last["_pid"], "left")
    moved = F.col("_pid").isNotNull()
    return j.select(
        "id",
        *[F.when(moved, F.col("_m")[c]).otherwise(F.col(c)).alias(c) for c in ("rack", "shelf", "bin")],
        F.when(moved, F.col("_m")["ts"]).otherwise(F.col("updated_at")).alias("updated_at"),
    )


APPLY_STOCK_MOVES_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, ts, target_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_requests WHERE kind = 'stock_move'
), m AS (
  SELECT target_id,
         arg_max(struct_pack(rack := {D.jtext('rack')}, shelf := {D.jtext('shelf')}, bin := {D.jtext('bin')}, ts := ts),
                 seq) AS mv
  FROM r WHERE coalesce({D.valid_object()}, false) GROUP BY target_id
)
SELECT p.id,
       CASE WHEN m.target_id IS NOT NULL THEN m.mv.rack ELSE p.rack END AS rack,
       CASE WHEN m.target_id IS NOT NULL THEN m.mv.shelf ELSE p.shelf END AS shelf,
       CASE WHEN m.target_id IS NOT NULL THEN m.mv.bin ELSE p.bin END AS bin,
       CASE WHEN m.target_id IS NOT NULL THEN m.mv.ts ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN m ON m.target_id = p.id
"""
