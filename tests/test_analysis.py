"""Analyses and store maintenance against SQL and one-at-a-time models."""

from __future__ import annotations

import duckdb
import pytest
from cartwheel.plans import maintenance as maintenance_jobs
from cartwheel.sinks import latest_run
from cartwheel.sources.tables import load_table


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_archive_and_live_tables_are_the_rows_before(spark, request, folder):
    root = request.getfixturevalue(folder)
    archived = {r.order_id for r in maintenance_jobs.run_archive_orders(spark, root).filter("outcome = 'archived'").collect()}
    run = latest_run(spark, "archive_orders")
    assert archived
    for name, key in (("shop_orders", "id"), ("order_items", "order_id"), ("order_status_log", "order_id")):
        before, live, archive = load_table(spark, root, name), spark.read.parquet(f"{run}/{name}"), spark.read.parquet(f"{run}/archive/{name}")
        assert archive.where("month > '2026-06'").isEmpty()
        archive = archive.drop("month")
        both = live.unionByName(archive)
        assert both.exceptAll(before).isEmpty() and before.exceptAll(both).isEmpty()
        assert {r[key] for r in archive.select(key).collect()} <= archived and not archived & {r[key] for r in live.select(key).collect()}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_deletions_equal_one_at_a_time_deletes(spark, request, folder):
    root = request.getfixturevalue(folder)

    def rows(columns, table):
        return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{root}/{table}.parquet'").fetchall()

    owner = dict(rows("id, customer_id", "addresses"))
    products = {i: (b, c) for i, b, c in rows("id, brand_id, category_id", "products")}
    present = {"addresses": set(owner), "products": set(products)} | {t: {i for (i,) in rows("id", t)} for t in ("coupons", "brands", "categories")}
    ordered = {i for (i,) in rows("product_id", "order_items")}
    want = {}
    asked = duckdb.sql(f"SELECT DISTINCT seq, entity, target_id, actor_id FROM '{root}/store_requests.parquet' WHERE action = 'delete'")
    for seq, entity, target, actor in sorted(asked.fetchall()):
        if target not in present.get(entity, ()) or entity == "addresses" and (owner[target] is None or owner[target] != actor):
            want[seq] = "not_found"
        elif (
            entity == "products" and target in ordered
            or entity == "brands" and any(products[p][0] == target for p in present["products"])
            or entity == "categories" and any(products[p][1] == target for p in present["products"])
        ):
            want[seq] = "blocked"
        else:
            present[entity].remove(target)
            want[seq] = "deleted"
    got = {r.seq: r.outcome for r in maintenance_jobs.run_delete_store_rows(spark, root).collect()}
    assert got == want


def test_a_brand_can_go_after_its_last_product(spark):
    from cartwheel.operators.deletions import delete_store_rows

    tables = {
        "addresses": spark.createDataFrame([("a1", "c1"), ("a2", None)], "id string, customer_id string"),
        "products": spark.createDataFrame([("p1", "b1", "k1"), ("p2", "b2", None)], "id string, brand_id string, category_id string"),
        "coupons": spark.createDataFrame([("x",)], "id string"),
        "brands": spark.createDataFrame([("b1",), ("b2",)], "id string"),
        "categories": spark.createDataFrame([("k1",)], "id string"),
    }
    asked = [
        (1, "brands", "b1", "adm"), (2, "products", "p1", "adm"), (3, "brands", "b1", "adm"), (4, "brands", "b1", "adm"),
        (5, "products", "p2", "adm"), (6, "addresses", "a1", "c2"), (7, "addresses", "a1", "c1"), (8, "addresses", "a2", "c1"), (9, "staff", "s", "adm"),
    ]
    lines = spark.createDataFrame([("p2",), (None,)], "product_id string")
    out, left = delete_store_rows(spark.createDataFrame(asked, "seq bigint, entity string, target_id string, actor_id string"), tables, lines)
    assert [r.outcome for r in out.orderBy("seq").collect()] == [
        "blocked", "deleted", "deleted", "not_found", "blocked", "not_found", "deleted", "not_found", "not_found",
    ]
    assert [r.id for r in left["brands"].collect()] == ["b2"] and left["addresses"].count() == 1


def test_store_maintenance_jobs_cover_their_tables(spark, sf_dir):
    def count(table, where="true"):
        return duckdb.sql(f"SELECT count(DISTINCT id) FROM '{sf_dir}/{table}.parquet' WHERE {where}").fetchall()[0][0]

    assert maintenance_jobs.run_conform_old_records(spark, sf_dir).count() == duckdb.sql(f"SELECT count(*) FROM '{sf_dir}/old_records.parquet'").fetchall()[0][0]
    assert maintenance_jobs.run_apply_refunds(spark, sf_dir).count() == count("refunds")
    served = maintenance_jobs.run_address_serviceability(spark, sf_dir)
    assert served.count() == count("addresses") and served.filter("serviceable").count() > 0
    settings = {r.key: r.value for r in maintenance_jobs.run_settings_upsert(spark, sf_dir).collect()}
    want = duckdb.sql(f"SELECT target_id, arg_max(body, seq) FROM '{sf_dir}/store_requests.parquet' WHERE entity = 'settings' AND action = 'save' GROUP BY 1").fetchall()
    assert settings == dict(want)
