"""Which rows go with a row that is removed, and which rows stand in its way.

Foreign keys are followed from table to table until nothing more is reached. A
child on a cascading key goes with its parent, and its own children with it. Any
other child still needs its parent, unless it goes too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.quality import REFERENCES, UNIQUE_KEYS

#: Foreign keys of all tables: (child table, column, parent table, parent key).
FOREIGN_KEYS = [*REFERENCES, ("refunds", "order_id", "shop_orders", "id"), ("notifications", "customer_id", "customers", "id")]

#: Foreign keys whose children go with a removed parent.
CASCADES = {
    ("addresses", "customer_id"), ("order_items", "order_id"), ("order_status_log", "order_id"), ("notifications", "customer_id"),
}


def key_of(table: str) -> str:
    return next((c for t, c in UNIQUE_KEYS if t == table), "id")


def _children(tables: dict[str, DataFrame], parents: dict[str, DataFrame], cascading: bool) -> dict[str, DataFrame]:
    """(root, key) of the rows that name a row of ``parents`` in a foreign key of the given sort."""
    found: dict[str, list[DataFrame]] = {}
    for child, column, parent, _ in FOREIGN_KEYS:
        if child in tables and parent in parents and ((child, column) in CASCADES) == cascading:
            rows = tables[child].select(F.col(key_of(child)).alias("_child"), F.col(column).alias("key")).join(parents[parent], "key")
            found.setdefault(child, []).append(rows.select("root", F.col("_child").alias("key")))
    return {child: reduce(DataFrame.unionByName, parts).distinct() for child, parts in found.items()}


def dependents(tables: dict[str, DataFrame], name: str, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(the rows that go with each row of table ``name``, the rows that can't go).

    ``keys`` has one column, keys of rows of ``name``. The first result has (root, key)
    per table, the rows themselves included; the second has the roots of which another
    row, one that doesn't go with them, needs a part.
    """
    roots = keys.toDF("root").distinct()
    new = {name: roots.withColumn("key", F.col("root")).checkpoint()}
    reached = dict(new)
    while new:
        found = {}
        for child, rows in _children(tables, new, cascading=True).items():
            if child in reached:  # a table that refers to itself, or is reached on two ways
                rows = rows.join(reached[child], ["root", "key"], "left_anti")
            rows = rows.checkpoint()
            if not rows.isEmpty():
                found[child] = rows
                reached[child] = reached[child].unionByName(rows) if child in reached else rows
        new = found
    needing = [
        rows.join(reached[child], ["root", "key"], "left_anti").select("root") if child in reached else rows.select("root")
        for child, rows in _children(tables, reached, cascading=False).items()
    ]
    return reached, reduce(DataFrame.unionByName, needing, roots.limit(0)).distinct()


def mark_tables(tables: dict[str, DataFrame], name: str, reached: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """Every table with ``_goes``: whether a row goes when the roots in ``gone`` (one column, root) are removed.

    A child is told by the parent it names, so that rows that share a key stay apart.
    """
    going = {t: rows.join(gone, "root", "left_semi").select(F.col("key").alias("_gone")).distinct() for t, rows in reached.items()}
    conditions = {name: [(key_of(name), going[name])]}
    for child, column, parent, _ in FOREIGN_KEYS:
        if child in tables and parent in going and (child, column) in CASCADES:
            conditions.setdefault(child, []).append((column, going[parent]))
    out = {t: df.withColumn("_goes", F.lit(False)) for t, df in tables.items()}
    for table, parts in conditions.items():
        for column, keys in parts:
            marked = out[table].join(keys, F.col(column) == F.col("_gone"), "left")
            out[table] = marked.withColumn("_goes", F.col("_goes") | F.col("_gone").isNotNull()).drop("_gone")
    return out


def split_tables(tables: dict[str, DataFrame], name: str, reached: dict[str, DataFrame], gone: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table (rows that stay, rows that go) when the roots in ``gone`` (one column, root) are removed."""
    return {t: split_rows(df) for t, df in mark_tables(tables, name, reached, gone).items()}


def split_rows(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that stay, rows that go) of a table from ``mark_tables``."""
    return marked.filter("NOT _goes").drop("_goes"), marked.filter("_goes").drop("_goes")
