"""Ingest summaries: snapshot row and key counts, and the request feed by kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import duck as D
from cartwheel.functions import json as J
from cartwheel.sources.tables import TABLE_DDL


def history_by_order(log: DataFrame) -> DataFrame:
    """(order_id, _log: its rows by time then id, log_count). Copies of a row count once.

    Copies name the same order, so one shuffle brings them together with its other rows.
    """
    rows = log.filter(F.col("order_id").isNotNull()).repartition("order_id").dropDuplicates(["order_id", "id"])
    row = F.struct(F.col("created_at").alias("_t"), F.col("id").alias("_i"), F.struct(*log.columns).alias("r"))
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(row)).alias("_log"), F.count(F.lit(1)).cast("int").alias("log_count"))


def snapshot_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows, distinct_keys) over the first column of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(df.columns[0])).alias("distinct_keys")).select(
            F.lit(name).alias("table"), "rows", "distinct_keys"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


SNAPSHOT_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT {ddl.split()[0]}) AS BIGINT) AS distinct_keys FROM {t}"
    for t, ddl in TABLE_DDL.items()
)


def feed_requests(feed: DataFrame) -> DataFrame:
    """One row per seq with its copy count and parsed body.

    Grouping by (kind, seq) first collapses redelivered copies map-side and
    parses each body once rather than once per copy.
    """
    per_seq = feed.groupBy("kind", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("ts").alias("ts"),
        F.first("actor_id").alias("actor_id"),
        F.first("target_id").alias("target_id"),
        F.first("item_id").alias("item_id"),
        F.first("body").alias("body"),
    )
    v = J.parse("body")
    return per_seq.withColumn("v", v).withColumn("ok", J.is_object(F.col("v")))


def feed_summary(requests: DataFrame) -> DataFrame:
    """(kind, requests, bad_bodies, repeated_rows, first_ts, last_ts) from ``feed_requests``."""
    return requests.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("bad_bodies"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


REQUEST_FEED_INGEST_SQL = f"""
WITH s AS (
  SELECT kind, seq, count(*) AS copies, min(ts) AS ts, any_value(body) AS body FROM api_requests GROUP BY kind, seq
)
SELECT kind, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE NOT coalesce({D.valid_object('CASE WHEN json_valid(body) THEN body END')}, false))
            AS BIGINT) AS bad_bodies,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY kind
"""


def snake_to_camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


EXPORT_ORDER_DOCUMENTS_SQL = """
WITH i AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id),
l AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_status_log) GROUP BY order_id)
SELECT o.id AS order_id, CAST(coalesce(i.n, 0) AS INTEGER) AS item_count, CAST(coalesce(l.n, 0) AS INTEGER) AS log_count
FROM shop_orders o LEFT JOIN i ON i.order_id = o.id LEFT JOIN l ON l.order_id = o.id
"""
