"""Catalog views: product cards, search, admin lists, category tree and stock alerts.

Brands and categories are small dimensions; the joins carry no broadcast
hint, so Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.order import position, ranked, top_n
from cartwheel.functions.text import contains_ci, slug

CARD_COLUMNS = [
    "id", "name", "brand", "category", "subcategory", "sku", "barcode", "mrp", "price", "weight",
    "emoji", "rating", "description", "variants", "popular", "deal", "stock",
]


def _with_names(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    b = brands.select(F.col("id").alias("_brand_id"), F.col("name").alias("brand_name"))
    c = categories.select(
        F.col("id").alias("_category_id"), F.col("slug").alias("category_slug"), F.col("name").alias("category_name")
    )
    return products.join(b, products["brand_id"] == b["_brand_id"], "left").join(
        c, products["category_id"] == c["_category_id"], "left"
    )


def _card(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "name",
        F.col("brand_name").alias("brand"),
        F.col("category_slug").alias("category"),
        F.coalesce(slug(F.col("subcategory")), F.lit("")).alias("subcategory"),
        "sku",
        "barcode",
        "mrp",
        F.col("sale_price").alias("price"),
        "weight",
        "emoji",
        "rating",
        "description",
        "variants",
        "popular",
        "deal",
        "stock",
        # kept for filters; dropped by callers
        F.col("status").alias("_status"),
        F.col("subcategory").alias("_raw_subcategory"),
    )


def product_cards(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """The customer card of every product of any status, with brand name and category slug."""
    return _card(_with_names(products, brands, categories)).select(*CARD_COLUMNS)


PRODUCT_CARDS_SQL = r"""
SELECT p.id, p.name, b.name AS brand, c.slug AS category,
       coalesce(regexp_replace(lower(p.subcategory), '[\s\p{Z}]+', '-', 'g'), '') AS subcategory,
       p.sku, p.barcode, p.mrp, p.sale_price AS price, p.weight, p.emoji, p.rating, p.description,
       p.variants, p.popular, p.deal, p.stock
FROM products p
LEFT JOIN brands b ON b.id = p.brand_id
LEFT JOIN categories c ON c.id = p.category_id
"""


def catalog_search(
    products: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    category: str | None = None,
    subcategory: str | None = None,
    popular: bool | None = None,
    deal: bool | None = None,
    search: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Active product cards matching the optional filters, by name, first ``limit``.

    The subcategory filter lower-cases the stored value but not the
    parameter, so 'Atta' matches nothing while 'atta' matches 'Atta'.
    Flags filter only when true.
    """
    df = _with_names(products.filter(F.col("status") == "active"), brands, categories)
    if category:
        df = df.filter(F.col("category_slug") == category)
    if subcategory:
        df = df.filter(F.coalesce(F.lower("subcategory").like(f"%{subcategory}%"), F.lit(False)))
    if popular:
        df = df.filter(F.col("popular"))
    if deal:
        df = df.filter(F.col("deal"))
    if search:
        df = df.filter(
            contains_ci(F.col("name"), search)
            | contains_ci(F.col("sku"), search)
            | contains_ci(F.col("barcode"), search)
            | contains_ci(F.col("brand_name"), search)
        )
    cards = _card(df)
    top = top_n(cards, [F.col("name").asc_nulls_last(), F.col("id").asc()], limit)
    return top.select("position", "id", "name", "brand", "category", "subcategory", "price", "stock")


CATALOG_SEARCH_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY p.name NULLS LAST, p.id) AS INTEGER) AS position,
       p.id, p.name, b.name AS brand, c.slug AS category,
       coalesce(regexp_replace(lower(p.subcategory), '[\s\p{Z}]+', '-', 'g'), '') AS subcategory,
       p.sale_price AS price, p.stock
FROM products p
LEFT JOIN brands b ON b.id = p.brand_id
LEFT JOIN categories c ON c.id = p.category_id
WHERE p.status = 'active'
  AND (p.name ILIKE '%milk%' OR p.sku ILIKE '%milk%' OR p.barcode ILIKE '%milk%' OR b.name ILIKE '%milk%')
ORDER BY p.name, p.id
LIMIT 50
"""


def admin_products(
    products: DataFrame,
    categories: DataFrame,
    brands: DataFrame,
    search: str | None = None,
    category_id: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Every matching product with category and brand names, by name, no limit."""
    df = products
    if search:
        df = df.filter(contains_ci(F.col("name"), search) | contains_ci(F.col("sku"), search))
    if category_id:
        df = df.filter(F.col("category_id") == category_id)
    if status:
        df = df.filter(F.col("status") == status)
    named = _with_names(df, brands, categories).select(
        "id", "name", "sku", "category_id", "category_name", "brand_id", "brand_name", "status", "sale_price", "stock"
    )
    out = ranked(named, [F.col("name").asc_nulls_last(), F.col("id").asc()])
    return out.select(
        "position", "id", "name", "sku", "category_id", "category_name", "brand_id", "brand_name",
        "status", "sale_price", "stock",
    )


ADMIN_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.name NULLS LAST, p.id) AS INTEGER) AS position,
       p.id, p.name, p.sku, p.category_id, c.name AS category_name, p.brand_id, b.name AS brand_name,
       p.status, p.sale_price, p.stock
FROM products p
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN brands b ON b.id = p.brand_id
WHERE p.status = 'active'
"""


def category_tree(categories: DataFrame) -> DataFrame:
    """Active categories in display order with (slug, name) subcategory pairs."""
    subs = F.transform(
        F.coalesce(F.col("subcategories"), F.array().cast("array<string>")),
        lambda s: F.struct(slug(s).alias("id"), s.alias("name")),
    )
    active = categories.filter(F.col("status") == "active")
    return active.select(
        position([F.col("sort_order").asc_nulls_last(), F.col("id").asc()]).alias("position"),
        F.col("slug").alias("id"),
        "name",
        F.col("image").alias("icon"),
        subs.alias("subcategories"),
    )


CATEGORY_TREE_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY sort_order NULLS LAST, id) AS INTEGER) AS position,
       slug AS id, name, image AS icon,
       coalesce(list_transform(subcategories,
         lambda s: struct_pack(id := regexp_replace(lower(s), '[\s\p{Z}]+', '-', 'g'), name := s)), []) AS subcategories
FROM categories WHERE status = 'active'
"""


def _alert() -> Column:
    stock, limit = F.col("stock"), F.col("low_stock_limit")
    return F.when(stock == 0, F.lit("out")).when((stock > 0) & (stock <= limit), F.lit("low"))


def stock_alerts(products: DataFrame) -> DataFrame:
    """Products out of stock or at or below their low-stock limit, lowest stock first."""
    flagged = products.select("id", "name", "sku", "status", "stock", "low_stock_limit", _alert().alias("alert"))
    flagged = flagged.filter(F.col("alert").isNotNull())
    out = ranked(flagged, [F.col("stock").asc(), F.col("id").asc()])
    return out.select("position", "id", "name", "sku", "status", "stock", "low_stock_limit", "alert")


STOCK_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stock, id) AS INTEGER) AS position,
       id, name, sku, status, stock, low_stock_limit,
       CASE WHEN stock = 0 THEN 'out' ELSE 'low' END AS alert
FROM products
WHERE stock = 0 OR (stock > 0 AND stock <= low_stock_limit)
"""


def inventory_summary(products: DataFrame) -> DataFrame:
    """One row: total stock, stock value at sale price, low and out counts (any status)."""
    stock, limit = F.col("stock"), F.col("low_stock_limit")
    return products.agg(
        F.coalesce(F.sum(stock.cast("bigint")), F.lit(0)).cast("bigint").alias("total_stock"),
        F.coalesce(F.sum(stock * F.col("sale_price")), F.lit(0)).cast("decimal(31,2)").alias("stock_value"),
        F.count_if((stock > 0) & (stock <= limit)).alias("low_stock_count"),
        F.count_if(stock == 0).alias("out_of_stock_count"),
    )


INVENTORY_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(stock), 0) AS BIGINT) AS total_stock,
       CAST(coalesce(sum(stock * sale_price), 0) AS DECIMAL(31,2)) AS stock_value,
       CAST(count(*) FILTER (WHERE stock > 0 AND stock <= low_stock_limit) AS BIGINT) AS low_stock_count,
       CAST(count(*) FILTER (WHERE stock = 0) AS BIGINT) AS out_of_stock_count
FROM products
"""


def available_coupons(coupons: DataFrame) -> DataFrame:
    """Every coupon whose status is exactly 'active', ignoring dates and usage."""
    return coupons.filter(F.col("status") == "active").select(
        "code", "description", "discount_type", "discount_value", "min_order", "max_discount"
    )


AVAILABLE_COUPONS_SQL = """
SELECT code, description, discount_type, discount_value, min_order, max_discount
FROM coupons WHERE status = 'active'
"""


def staff_roster(staff: DataFrame) -> DataFrame:
    """Active staff by name (as stored, untrimmed), then id."""
    active = staff.filter(F.col("status") == "active").select("id", "name", "mobile", "role", "is_online")
    out = ranked(active, [F.col("name").asc_nulls_last(), F.col("id").asc()])
    return out.select("position", "id", "name", "mobile", "role", "is_online")


STAFF_ROSTER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name NULLS LAST, id) AS INTEGER) AS position,
       id, name, mobile, role, is_online
FROM staff_users WHERE status = 'active'
"""
