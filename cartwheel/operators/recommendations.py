"""Products that each customer is likely to buy next, learned from past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.order import ranked
from cartwheel.operators.analysis import bought_together
from cartwheel.operators.reports import not_cancelled


def recommend_products(orders: DataFrame, lines: DataFrame, products: DataFrame, n: int = 10, neighbours: int = 20) -> DataFrame:
    """(customer_id, position, product_id, score): the ``n`` active products most likely in a customer's next order.

    Each product that a customer bought speaks for itself with the share of its
    buyers who buy it again, and for the ``neighbours`` that share most orders with
    it with the share of its orders that hold them, once for every order in which
    the customer took it. The best sellers fill up short lists and settle ties.
    Every customer with an order that isn't cancelled gets a list.
    """
    kept = orders.filter(not_cancelled() & F.col("customer_id").isNotNull()).select(F.col("id").alias("order_id"), "customer_id")
    baskets = lines.filter("product_id IS NOT NULL").join(kept, "order_id").select("customer_id", "order_id", "product_id").distinct()
    baskets = baskets.checkpoint()
    bought = baskets.groupBy("customer_id", "product_id").agg(F.count("*").alias("_times"))
    sales = bought.groupBy("product_id").agg(F.sum("_times").alias("_held"), F.avg((F.col("_times") > 1).cast("int")).alias("_again"))
    active = products.filter("status = 'active'").select(F.col("id").alias("product_id")).distinct()
    # Best sellers have the lowest ranks. A rank stands for its product until the lists are cut.
    ranks = ranked(sales.join(active, "product_id").select("product_id", "_held"), [F.desc("_held"), F.col("product_id")], name="_rank").select("product_id", "_rank").checkpoint()
    together = bought_together(baskets, neighbours).join(sales, "product_id")
    rules = together.select("product_id", "companion_id", (F.col("shared") / F.col("_held")).alias("_share")).unionByName(
        sales.select("product_id", F.col("product_id").alias("companion_id"), F.col("_again").alias("_share"))
    )
    rules = rules.join(ranks.withColumnRenamed("product_id", "companion_id"), "companion_id").groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_rank", "_share"))).alias("_likely")
    )
    popular = F.map_from_arrays(F.sequence(F.lit(1), F.lit(n)), F.array_repeat(F.lit(0.0), n))
    likely = bought.join(rules, "product_id").select("customer_id", "_times", "_likely").unionByName(
        kept.select("customer_id").distinct().select("customer_id", F.lit(1).cast("bigint").alias("_times"), popular.alias("_likely"))
    )
    # All that speaks for a customer's products meets in one shuffle, a map for each product bought.
    # Maps grow when spread, so the number of tasks follows the products bought, not the bytes shuffled.
    tasks = 8 + baskets.count() // 100_000
    likely = likely.repartition(tasks, "customer_id").select("customer_id", "_times", F.explode("_likely").alias("_rank", "_share"))
    scored = likely.groupBy("customer_id", "_rank").agg(F.sum(F.col("_times") * F.col("_share")).alias("score"))
    order = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", 9)), "_rank")
    best = scored.withColumn("position", F.row_number().over(order).cast("int")).filter(F.col("position") <= n)
    return best.join(ranks, "_rank").select("customer_id", "position", "product_id", "score")
