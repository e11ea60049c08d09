"""Copies of tables in buckets of a shared key, which join and group by that key without a shuffle."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sinks import Publication

#: Tables of an order, and the column that holds its id.
ORDER_KEYS = {"shop_orders": "id", "order_items": "order_id", "order_status_log": "order_id"}


def write_buckets(run: Publication, tables: dict[str, DataFrame], keys: dict[str, str], buckets: int) -> dict[str, DataFrame]:
    """Write a copy of each table into ``run``, in ``buckets`` files by its key, and return the copies.

    Rows shuffle once here, and never again in what reads the copies by key. Take
    as many buckets as keep each below a task's memory: about 128 MB of the largest
    table.
    """
    for name, table in tables.items():
        writer = table.repartition(buckets, keys[name]).write.bucketBy(buckets, keys[name]).sortBy(keys[name])
        writer.option("path", run.path(name)).format("parquet").saveAsTable(_name(run.folder, name))
    return {name: run.spark.table(_name(run.folder, name)) for name in tables}


def open_buckets(spark: SparkSession, folder: str, tables: dict[str, DataFrame], keys: dict[str, str], buckets: int) -> dict[str, DataFrame]:
    """Copies that another session wrote into the run ``folder``; ``tables`` give their columns."""
    for name, table in tables.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_name(folder, name)} ({columns}) USING parquet "
            f"CLUSTERED BY (`{keys[name]}`) SORTED BY (`{keys[name]}`) INTO {buckets} BUCKETS LOCATION '{os.path.join(folder, name)}'"
        )
    return {name: spark.table(_name(folder, name)) for name in tables}


def _name(folder: str, table: str) -> str:
    """A catalog name that no other run has."""
    return f"{table}_{os.path.basename(folder).replace('-', '_')}".lower()
