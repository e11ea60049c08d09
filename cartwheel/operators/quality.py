"""Table quality checks: row rules, duplicate keys and orphan references.

Each check is one scan per table. Row rules become an array of broken rule
names per row (``explode`` of the non-NULL entries), keys are counted with a
partially aggregated ``groupBy``, and orphans are found with an anti join
against the parent's distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.tables import NOT_NULL

# Character limits of string columns, per table.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "customers": {"name": 100, "mobile": 15, "email": 150},
    "staff_users": {"name": 100, "mobile": 15},
    "addresses": {
        "name": 100, "mobile": 15, "house": 200, "area": 200, "landmark": 200, "city": 100, "state": 100,
        "pincode": 10,
    },
    "products": {"name": 200, "sku": 50, "barcode": 50},
    "coupons": {"code": 50},
}

# CHECK constraints: (table, rule name, column, allowed values).
CHECKS = [
    ("staff_users", "check:role", "role", ("packer", "delivery_boy")),
    ("coupons", "check:discount_type", "discount_type", ("flat", "percent")),
]

# Keys that must not repeat: (table, column).
UNIQUE_KEYS = [
    ("categories", "id"), ("categories", "slug"), ("brands", "id"), ("coupons", "id"), ("coupons", "code"),
    ("delivery_slots", "id"), ("products", "id"), ("products", "sku"), ("customers", "id"), ("customers", "mobile"),
    ("staff_users", "id"), ("staff_users", "mobile"), ("addresses", "id"), ("shop_orders", "id"),
    ("order_items", "id"), ("order_status_log", "id"), ("api_requests", "seq"),
]

# Foreign keys: (child table, column, parent table, parent key).
REFERENCES = [
    ("products", "brand_id", "brands", "id"),
    ("products", "category_id", "categories", "id"),
    ("addresses", "customer_id", "customers", "id"),
    ("shop_orders", "customer_id", "customers", "id"),
    ("shop_orders", "slot_id", "delivery_slots", "id"),
    ("shop_orders", "assigned_delivery_id", "staff_users", "id"),
    ("order_items", "order_id", "shop_orders", "id"),
    ("order_items", "product_id", "products", "id"),
    ("order_status_log", "order_id", "shop_orders", "id"),
]


def row_rules(table: str) -> list[Column]:
    """One Column per rule of ``table``: the rule's name when the row breaks it, else NULL."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, ())]
    rules += [
        F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in MAX_LENGTH.get(table, {}).items()
    ]
    rules += [
        F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed), F.lit(rule))
        for t, rule, col, allowed in CHECKS
        if t == table
    ]
    return rules


def broken_rules(df: DataFrame, table: str) -> Column:
    """Array of the rules a row breaks (empty when none)."""
    rules = row_rules(table)
    return F.array_compact(F.array(*rules)) if rules else F.array().cast("array<string>")


def key_text(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, key, rule) for every distinct broken row rule."""
    parts = [
        df.select(F.lit(name).alias("table"), key_text(df).alias("key"), F.explode(broken_rules(df, name)).alias("rule"))
        for name, df in tables.items()
        if row_rules(name)
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, value, n) for key values on two or more rows."""
    parts = []
    for name, col in UNIQUE_KEYS:
        if name not in tables:
            continue
        df = tables[name]
        counted = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("n")
        )
        parts.append(
            counted.filter(F.col("n") > 1).select(F.lit(name).alias("table"), F.lit(col).alias("column"), "value", "n")
        )
    return reduce(DataFrame.unionByName, parts)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, value, n) for non-NULL references without a parent row."""
    parts = []
    for child, col, parent, key in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(key).alias("_key")).distinct()
        refs = tables[child].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("n")
        )
        orphans = refs.join(keys, refs["value"] == keys["_key"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table"), F.lit(col).alias("column"), F.col("value").cast("string"), "n"))
    return reduce(DataFrame.unionByName, parts)


def violation_counts(tags: DataFrame) -> DataFrame:
    """(table, rule family, violations) from (table, key, rule), one row for each rule that a row breaks.

    A row rule counts once per key that breaks it; key and reference rules count every row.
    """
    family = F.regexp_extract("rule", r"^([a-z_]+)", 1)
    once = family.isin("duplicate_key", "orphan")
    counted = tags.groupBy("table", family.alias("family"), "rule", F.when(~once, F.struct("key")).alias("key")).agg(F.count("*").alias("n"))
    n = F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(1))
    return counted.groupBy("table", F.col("family").alias("rule")).agg(n.cast("bigint").alias("violations"))


def tag_rows(tables: dict[str, DataFrame], name: str, most: int = 1_000_000) -> DataFrame:
    """Rows of one table with ``_rules``: every row, key and reference rule it takes part in.

    Repeated keys and orphan references are found from their column alone. Up to
    ``most`` of them go to every task, so that whole rows aren't shuffled.
    """
    df = tables[name]
    wrong = []
    for t, col in UNIQUE_KEYS:
        if t == name:
            counted = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
            wrong.append((f"duplicate_key:{col}", col, counted.filter("_n > 1").select("_value")))
    for child, col, parent, key in REFERENCES:
        if child == name and parent in tables:
            named = df.filter(F.col(col).isNotNull()).select(F.col(col).alias("_value")).distinct()
            wrong.append((f"orphan:{col}", col, named.join(tables[parent].select(F.col(key).alias("_value")), "_value", "left_anti")))
    tagged = df.withColumn("_rules", broken_rules(df, name))
    for rule, col, values in wrong:
        values = values.checkpoint()
        n = values.count()
        if not n:
            continue
        tagged = tagged.join(F.broadcast(values) if n <= most else values, F.col(col) == F.col("_value"), "left").withColumn(
            "_rules", F.when(F.col("_value").isNotNull(), F.array_append("_rules", F.lit(rule))).otherwise(F.col("_rules"))
        ).drop("_value")
    return tagged


def _check_rows_sql() -> str:
    from cartwheel.sources.tables import TABLE_DDL

    parts = []
    for table in TABLE_DDL:
        key = TABLE_DDL[table].split()[0]
        conds = [(f"{c} IS NULL", f"not_null:{c}") for c in NOT_NULL.get(table, ())]
        conds += [(f"length({c}) > {n}", f"too_long:{c}") for c, n in MAX_LENGTH.get(table, {}).items()]
        conds += [
            (f"{col} IS NOT NULL AND {col} NOT IN ({', '.join(repr(a) for a in allowed)})", rule)
            for t, rule, col, allowed in CHECKS
            if t == table
        ]
        for cond, rule in conds:
            parts.append(f"SELECT '{table}' AS \"table\", CAST({key} AS VARCHAR) AS key, '{rule}' AS rule FROM {table} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_ROWS_SQL = _check_rows_sql()

CHECK_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_KEYS
)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", CAST({col} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n FROM {child} WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {col}"
    for child, col, parent, key in REFERENCES
)

NIGHTLY_QUALITY_AUDIT_SQL = f"""
SELECT "table", regexp_extract(rule, '^([a-z_]+)', 1) AS rule, CAST(count(*) AS BIGINT) AS violations
FROM ({CHECK_ROWS_SQL}) GROUP BY 1, 2
UNION ALL
SELECT "table", 'duplicate_key', CAST(sum(n) AS BIGINT) FROM ({CHECK_KEYS_SQL}) GROUP BY 1
UNION ALL
SELECT "table", 'orphan', CAST(sum(n) AS BIGINT) FROM ({CHECK_REFERENCES_SQL}) GROUP BY 1
"""
