"""Tables kept by day or in buckets hold the same rows as whole ones, and are read and rewritten in part."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import orders, reports
from cartwheel.operators.fulfilment import apply_admin_status_commands
from cartwheel.plans import layout
from cartwheel.sinks import Publication, latest_run
from cartwheel.sources.buckets import ORDER_KEYS, open_buckets, write_buckets
from cartwheel.sources.days import UNDATED, DayTable
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table, load_tables
from tests.oracle import assert_same, rows_of


@pytest.fixture(autouse=True)
def workspace(spark, tmp_path):
    spark.conf.set("cartwheel.workspace", str(tmp_path))
    yield tmp_path
    spark.conf.unset("cartwheel.workspace")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_a_merge_rewrites_only_the_days_it_touches(spark, request, folder):
    whole = load_table(spark, request.getfixturevalue(folder), "shop_orders")
    first = DayTable(spark, "demo", "shop_orders").replace(whole)
    assert same(first.read(), whole)
    days = sorted(d for d in first.folders if d != UNDATED)
    one = whole.where(F.to_date("created_at") == days[-1]).limit(1).withColumn("status", F.lit("moved")).checkpoint()
    new = one.withColumn("id", F.lit("new")).withColumn("created_at", F.lit(None).cast("timestamp"))
    second = first.merge(one.unionByName(new))
    assert {d for d, f in second.folders.items() if first.folders.get(d) != f} == {days[-1], UNDATED}
    want = whole.join(one.select("id"), "id", "left_anti").select(*whole.columns).unionByName(one).unionByName(new)
    assert same(second.read(), want) and same(first.read(), whole)
    assert DayTable.latest(spark, "demo", "shop_orders") == second
    assert second.merge(one.limit(0)) is second
    # Only the folders of the wanted days are opened.
    late = second.read(since=days[-2])
    assert same(late, want.where(F.col("created_at") >= F.lit(days[-2]).cast("timestamp")))
    assert {f.split("_day=")[1].split("/")[0] for f in late.inputFiles()} == set(days[-2:])


def test_a_table_without_a_version_is_empty(spark):
    empty = DayTable.latest(spark, "none", "shop_orders")
    assert empty.folders == {} and empty.read().isEmpty() and empty.replace(empty.read()).read().isEmpty()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_refreshed_sales_equal_those_of_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    whole = load_table(spark, root, "shop_orders")
    state, _, _ = apply_admin_status_commands(requests(load_table(spark, root, "api_requests"), ("order_status", "order_cancel")), whole)
    changed = layout.with_status(whole, state)
    after = whole.join(changed.select("id"), "id", "left_anti").select(*whole.columns).unionByName(changed)
    assert rows_of(layout.run_refreshed_daily_sales(spark, root)) == rows_of(reports.daily_sales(after, "2026-08-24"))


def test_buckets_join_without_a_shuffle(spark, sf_dir):
    tables = load_tables(spark, sf_dir, list(ORDER_KEYS))
    run = Publication(spark, "copies")
    copies = write_buckets(run, tables, ORDER_KEYS, 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for opened in (copies, open_buckets(spark, run.folder, tables, ORDER_KEYS, 8)):
            documents = orders.order_documents(*(opened[name] for name in ORDER_KEYS))
            plan = documents._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert_same(documents, sf_dir, orders.ORDER_DOCUMENTS_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_views_are_published_together(spark, sf_dir):
    got = {r["view"]: r["rows"] for r in layout.run_order_views(spark, sf_dir).collect()}
    folder = latest_run(spark, "order_views")
    sql = {"order_documents": orders.ORDER_DOCUMENTS_SQL, "packer_queue": orders.PACKER_QUEUE_SQL, "pick_completion": orders.PICK_COMPLETION_SQL}
    assert got == {name: assert_same(spark.read.parquet(f"{folder}/{name}"), sf_dir, query) for name, query in sql.items()}
