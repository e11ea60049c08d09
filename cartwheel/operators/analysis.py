"""Analyses for purchasing, marketing and finance over orders, lines, refunds and the status log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.order import exclusive_running_sums, ranked
from cartwheel.functions.time import day_start
from cartwheel.operators.reports import not_cancelled


def bought_together(lines: DataFrame, n: int = 5) -> DataFrame:
    """For every product, the ``n`` others that share most orders with it.

    A basket is the set of products of one order. Pairs are built in one
    direction only and counted before they are mirrored, so the counts, not
    the baskets, reach the ranking.
    """
    baskets = lines.filter("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("held"))
    other = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (
        baskets.join(other, "order_id")
        .filter(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count("*").alias("shared"))
    )
    both = F.array(
        F.struct(F.col("product_id").alias("a"), F.col("companion_id").alias("b")),
        F.struct(F.col("companion_id").alias("a"), F.col("product_id").alias("b")),
    )
    pairs = pairs.select(F.explode(both).alias("p"), "shared").select(
        F.col("p.a").alias("product_id"), F.col("p.b").alias("companion_id"), "shared"
    )
    best = Window.partitionBy("product_id").orderBy(F.col("shared").desc(), "companion_id")
    top = pairs.withColumn("position", F.row_number().over(best).cast("int")).filter(F.col("position") <= n)
    companion = held.select(F.col("product_id").alias("companion_id"), F.col("held").alias("_b2"))
    total = baskets.agg(F.count_distinct("order_id").cast("double").alias("_baskets"))
    lift = F.col("shared") * F.col("_baskets") / (F.col("held").cast("double") * F.col("_b2"))
    return (
        top.join(held, "product_id")
        .join(companion, "companion_id")
        .crossJoin(F.broadcast(total))
        .select("product_id", "position", "companion_id", "shared", lift.alias("lift"))
    )


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, companion_id) AS position FROM p)
SELECT r.product_id, CAST(r.position AS INTEGER) AS position, companion_id, shared,
       shared * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (h1.n::DOUBLE * h2.n) AS lift
FROM r JOIN h h1 ON h1.product_id = r.product_id JOIN h h2 ON h2.product_id = r.companion_id WHERE position <= 5
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order: how many of those customers order in each later week.

    Orders shrink to one row per customer and week before any customer is looked
    at as a whole. Weeks start on Monday, in UTC.
    """
    kept = orders.filter(not_cancelled() & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    weeks = kept.select("customer_id", F.to_date(F.date_trunc("week", "created_at")).alias("_week")).distinct()
    first = F.min("_week").over(Window.partitionBy("customer_id"))
    per_week = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("week"))
        .agg(F.count("*").alias("customers"))
    )
    size = F.max(F.when(F.col("week") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return per_week.withColumn("share", F.col("customers") / size)


CUSTOMER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS w FROM shop_orders
  WHERE status <> 'cancelled' AND customer_id IS NOT NULL AND created_at IS NOT NULL
), f AS (SELECT customer_id, min(w) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS n FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((w.w - f.cohort_week) / 7 AS INTEGER) AS week, count(*) AS customers,
       count(*) / any_value(n.n)::DOUBLE AS share
FROM w JOIN f USING (customer_id) JOIN n ON n.cohort_week = f.cohort_week GROUP BY 1, 2
"""


def stage_durations(log: DataFrame) -> DataFrame:
    """How long orders stay in a status before the next: mean, median and 90th percentile.

    Steps are numbered and matched with their successors by number, and equal
    durations are counted before they are summed up in order, so neither an order
    with a very long log nor a very common change of status ends in one task.
    """
    steps = log.dropDuplicates(["id"]).filter("order_id IS NOT NULL AND created_at IS NOT NULL")
    steps = ranked(steps.select("id", "order_id", "status", "created_at"), [F.col("created_at"), F.col("id")], ["order_id"])
    after = steps.select(
        "order_id", (F.col("position") - 1).alias("position"), F.col("status").alias("next_status"), F.col("created_at").alias("_end")
    )
    micros = F.unix_micros("_end") - F.unix_micros("created_at")
    lengths = steps.join(after, ["order_id", "position"]).groupBy("status", "next_status", micros.alias("_micros")).agg(F.count("*").alias("_n"))
    pair = ["status", "next_status"]
    # Buckets of a minute: their number per pair grows with the longest stage, not with the rows.
    running = exclusive_running_sums(lengths, pair, "_micros", {"_before": F.col("_n")}, bucket_width=60_000_000)
    totals = lengths.groupBy(*pair).agg(
        F.sum("_n").alias("stages"), F.sum(F.col("_n") * F.col("_micros").cast("decimal(38,0)")).alias("_sum")
    )

    def percentile(percent: int) -> Column:
        reached = 100 * (F.col("_before") + F.col("_n")) >= percent * F.col("stages")
        return F.min(F.when(reached, F.col("_micros"))) / 1_000_000

    return running.join(totals, pair).groupBy(*pair, "stages").agg(
        (F.first("_sum").cast("double") / F.first("stages") / 1_000_000).alias("avg_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


STAGE_DURATIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM order_status_log WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT status, lead(status) OVER o AS next_status, lead(id) OVER o AS more,
             (epoch_us(lead(created_at) OVER o) - epoch_us(created_at)) / 1e6 AS sec
      FROM l WINDOW o AS (PARTITION BY order_id ORDER BY created_at, id))
SELECT status, next_status, count(*) AS stages, avg(sec) AS avg_seconds,
       quantile_disc(sec, 0.5) AS median_seconds, quantile_disc(sec, 0.9) AS p90_seconds
FROM s WHERE more IS NOT NULL GROUP BY 1, 2
"""


def reorder_plan(
    products: DataFrame, orders: DataFrame, lines: DataFrame, as_of: str, days: int = 28, cover: int = 14
) -> DataFrame:
    """Per product: units sold in the last ``days``, days the stock lasts, and units to order for ``cover`` days."""
    recent = orders.filter(
        not_cancelled() & (F.col("created_at") >= day_start(as_of, days - 1)) & (F.col("created_at") < day_start(as_of, -1))
    ).select(F.col("id").alias("order_id"))
    sold = lines.select("order_id", "product_id", "qty").join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("qty").alias("_sold"))
    stock, units = F.coalesce("stock", F.lit(0)), F.coalesce("_sold", F.lit(0)).cast("bigint")
    j = products.select(F.col("id").alias("product_id"), "stock").join(sold, "product_id", "left")
    days_left = F.when(stock <= 0, F.lit(0.0)).when(units != 0, stock.cast("double") * days / units)
    return j.select(
        "product_id", "stock", units.alias("sold"), days_left.alias("days_left"),
        F.greatest(F.lit(0), F.ceil(units * cover / F.lit(days)) - stock).cast("bigint").alias("order_qty"),
    )


REORDER_PLAN_SQL = """
WITH s AS (
  SELECT i.product_id, sum(i.qty) AS sold FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE o.status <> 'cancelled' AND CAST(o.created_at AS DATE) BETWEEN DATE '2026-07-28' AND DATE '2026-08-24' GROUP BY 1
)
SELECT p.id AS product_id, p.stock, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CASE WHEN coalesce(p.stock, 0) <= 0 THEN 0 WHEN coalesce(sold, 0) <> 0 THEN p.stock * 28.0::DOUBLE / sold END AS days_left,
       CAST(greatest(0, ceil(coalesce(sold, 0) / 2.0::DOUBLE) - coalesce(p.stock, 0)) AS BIGINT) AS order_qty
FROM products p LEFT JOIN s ON s.product_id = p.id
"""


def refund_reconciliation(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order and way in which its refunds disagree with it.

    Refunds that name no order count together as one unknown order with id ''.
    """
    done = F.col("status") == "refunded"
    per = refunds.groupBy(F.coalesce("order_id", F.lit("")).alias("_rid")).agg(
        F.sum(F.when(done, F.col("amount"))).cast("decimal(20,2)").alias("_refunded"),
        F.count_if(done).alias("_done"),
        F.count("*").alias("_count"),
    )
    j = orders.select("id", "status", "total").join(per, F.col("id") == F.col("_rid"), "full_outer")
    refunded, paid = F.coalesce("_refunded", F.lit(0).cast("decimal(20,2)")), F.coalesce("_done", F.lit(0)) > 0
    issues = F.when(F.col("id").isNull(), F.array(F.lit("unknown_order"))).otherwise(
        F.array_compact(
            F.array(
                F.when(done & ~paid, "no_refund"),
                F.when(paid & ~done, "not_marked"),
                F.when(refunded > F.col("total"), "over_refunded"),
            )
        )
    )
    return j.select(
        F.coalesce("id", "_rid").alias("order_id"), F.explode(issues).alias("issue"), "total",
        refunded.alias("refunded"), F.coalesce("_count", F.lit(0)).cast("bigint").alias("refund_count"),
    )


REFUND_RECONCILIATION_SQL = """
WITH r AS (
  SELECT coalesce(order_id, '') AS rid, coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS refunded,
         count(*) FILTER (status = 'refunded') AS done, count(*) AS n FROM refunds GROUP BY 1
), j AS (
  SELECT coalesce(o.id, rid) AS order_id, o.id IS NULL AS unknown, o.status, o.total,
         CAST(coalesce(refunded, 0) AS DECIMAL(20,2)) AS refunded, coalesce(done, 0) AS done, coalesce(n, 0) AS refund_count
  FROM shop_orders o FULL JOIN r ON o.id = r.rid
)
SELECT order_id, 'unknown_order' AS issue, total, refunded, refund_count FROM j WHERE unknown
UNION ALL SELECT order_id, 'no_refund', total, refunded, refund_count FROM j WHERE NOT unknown AND status = 'refunded' AND done = 0
UNION ALL SELECT order_id, 'not_marked', total, refunded, refund_count FROM j WHERE NOT unknown AND status <> 'refunded' AND done > 0
UNION ALL SELECT order_id, 'over_refunded', total, refunded, refund_count FROM j WHERE NOT unknown AND refunded > total
"""
