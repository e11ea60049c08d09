"""Marketing reports over orders: sales by category, results of coupons, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.graph import connected_components
from cartwheel.operators.reports import MONEY_SUM, not_cancelled


def category_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and orders per month, category and brand, with subtotals per category and month.

    ``level`` says which columns a row sums over: those read 'all'. Products
    without a category or brand, and unknown ones, count as 'none'. An order counts
    at the first of its lines in each sum, so that no task has to remember orders.
    """
    dated = orders.filter(not_cancelled() & F.col("created_at").isNotNull())
    dated = dated.select(F.col("id").alias("order_id"), F.to_date(F.date_trunc("month", "created_at")).alias("month"))
    kinds = products.select(F.col("id").alias("product_id"), "category_id", "brand_id")
    keys = [F.coalesce(c, F.lit("none")).alias(c) for c in ("category_id", "brand_id")]
    sold = lines.select("order_id", "product_id", "qty", "price").join(kinds, "product_id", "left").select("order_id", "qty", "price", *keys)
    levels = ["month", "category_id", "brand_id"]

    def first(n: int) -> Column:
        """1 at the first line of an order in a sum over the first ``n`` levels, else 0."""
        # Ending in brand_id, the rows of all three windows have the same order and are sorted once.
        place = F.row_number().over(Window.partitionBy("order_id", *levels[:n]).orderBy(*levels[n:], "brand_id"))
        return (place == 1).cast("bigint").alias(f"_orders_{n}")

    counts = [f"_orders_{n}" for n in (1, 2, 3)]
    sold = sold.join(dated, "order_id").select("*", *(first(n) for n in (1, 2, 3)))
    brands = sold.groupBy(*levels).agg(
        F.sum("qty").alias("units"), F.sum(F.col("price") * F.col("qty")).alias("revenue"), *(F.sum(c).alias(c) for c in counts)
    )
    month, category, brand = (F.col(c) for c in levels)
    sums = brands.groupingSets([[month, category, brand], [month, category], [month]], month, category, brand).agg(
        F.grouping_id().alias("_over"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        *(F.sum(c).alias(c) for c in counts),
    )
    sums = sums.withColumn("orders", F.when(F.col("_over") == 3, F.col("_orders_1")).when(F.col("_over") == 1, F.col("_orders_2")).otherwise(F.col("_orders_3")))
    whole = F.max(F.when(F.col("_over") == 3, F.col("revenue"))).over(Window.partitionBy("month"))
    return sums.select(
        "month",
        F.element_at(F.array(F.lit("brand"), F.lit("category"), F.lit(None), F.lit("month")), F.col("_over").cast("int") + 1).alias("level"),
        *(F.coalesce(c, F.lit("all")).alias(c) for c in ("category_id", "brand_id")),
        "units", "revenue", "orders",
        F.try_divide(F.col("revenue").cast("double"), whole.cast("double")).alias("share"),
    )


CATEGORY_SALES_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.order_id, i.qty, i.price * i.qty AS revenue,
         coalesce(p.category_id, 'none') AS category_id, coalesce(p.brand_id, 'none') AS brand_id
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
  WHERE o.created_at IS NOT NULL AND o.status IS DISTINCT FROM 'cancelled'
), s AS (
  SELECT month, 'brand' AS level, category_id, brand_id, sum(qty) AS units, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders FROM l GROUP BY ALL
  UNION ALL SELECT month, 'category', category_id, 'all', sum(qty), sum(revenue), count(DISTINCT order_id) FROM l GROUP BY ALL
  UNION ALL SELECT month, 'month', 'all', 'all', sum(qty), sum(revenue), count(DISTINCT order_id) FROM l GROUP BY ALL
)
SELECT s.month, s.level, s.category_id, s.brand_id, CAST(s.units AS BIGINT) AS units, CAST(s.revenue AS DECIMAL(20,2)) AS revenue,
       s.orders, CAST(s.revenue AS DOUBLE) / nullif(CAST(m.revenue AS DOUBLE), 0) AS share
FROM s JOIN s m ON m.month = s.month AND m.level = 'month'
"""


def coupon_results(orders: DataFrame) -> DataFrame:
    """What each coupon code cost and sold, how many customers it brought, and how many of them came back.

    Codes are compared in upper case. A customer is new for the code of their
    first order, by time and then id, and returned if any order follows it. Orders
    without a customer or time count only in the sums of their code.
    """
    code = F.nullif(F.upper("coupon_code"), F.lit(""))
    kept = orders.filter(not_cancelled()).select("id", "customer_id", "created_at", "discount", "total", code.alias("code"))
    known = kept.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    place = F.struct("created_at", "id")
    per_customer = known.groupBy("customer_id").agg(
        F.min_by("code", place).alias("code"), (F.max(place) > F.min(place)).cast("bigint").alias("_again")
    )
    brought = per_customer.groupBy("code").agg(F.count("*").alias("new_customers"), F.sum("_again").alias("returned"))
    customer = F.when(F.col("created_at").isNotNull(), F.col("customer_id"))
    used = kept.filter("code IS NOT NULL").groupBy("code").agg(
        F.count("*").alias("orders"),
        F.sum(F.coalesce("discount", F.lit(0))).cast(MONEY_SUM).alias("discount"),
        F.sum("total").cast(MONEY_SUM).alias("sales"),
        F.count_distinct(customer).alias("customers"),
    )
    none = F.lit(0).cast("bigint")
    return used.join(brought, "code", "left").select(
        *used.columns, *(F.coalesce(c, none).alias(c) for c in ("new_customers", "returned"))
    )


COUPON_RESULTS_SQL = """
WITH o AS (SELECT *, nullif(upper(coupon_code), '') AS code FROM shop_orders WHERE status IS DISTINCT FROM 'cancelled'),
k AS (SELECT * FROM o WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT DISTINCT ON (customer_id) customer_id, code, created_at, id FROM k ORDER BY customer_id, created_at, id),
n AS (SELECT code, count(*) AS new_customers,
             count(*) FILTER (EXISTS (SELECT 1 FROM k WHERE k.customer_id = f.customer_id AND (k.created_at, k.id) > (f.created_at, f.id))) AS returned
      FROM f GROUP BY 1)
SELECT o.code, count(*) AS orders, CAST(sum(coalesce(discount, 0)) AS DECIMAL(20,2)) AS discount, CAST(sum(total) AS DECIMAL(20,2)) AS sales,
       count(DISTINCT customer_id) FILTER (created_at IS NOT NULL) AS customers,
       coalesce(any_value(new_customers), 0) AS new_customers, coalesce(any_value(returned), 0) AS returned
FROM o LEFT JOIN n ON n.code = o.code WHERE o.code IS NOT NULL GROUP BY 1
"""


def linked_accounts(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Groups of two or more accounts that use the same delivery addresses, directly or through other accounts.

    An account uses the addresses it saved and those its orders went to. Each
    user of an address is linked to the first one only, so an address that very
    many accounts share adds one link per account.
    """
    uses = (
        addresses.select("customer_id", F.col("id").alias("address_id"))
        .unionByName(orders.select("customer_id", "address_id"))
        .dropna()
        .distinct()
        .checkpoint()
    )
    first = uses.groupBy("address_id").agg(F.min("customer_id").alias("b"))
    links = uses.join(first, "address_id").select(F.col("customer_id").alias("a"), "b")
    found = connected_components(links)
    grouped = uses.join(found, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", "address_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("customer_id").alias("accounts"), F.count_distinct("address_id").alias("addresses")
    )
    members = grouped.select("customer_id", "group_id").distinct()
    return members.join(sizes.filter("accounts > 1"), "group_id").select("customer_id", "group_id", "accounts", "addresses")
