"""Committed run folders: a rerun supersedes the earlier run as a whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans.fulfilment import run_apply_admin_status_commands
from cartwheel.plans.quality import run_nightly_quality_audit
from cartwheel.plans.reports import run_end_of_day_reports
from cartwheel.sinks import Publication, latest_run
from cartwheel.sources.tables import SchemaMismatch, check_files, load_table, schema


def test_the_newest_committed_run_wins_and_an_uncommitted_one_is_ignored(spark, tmp_path):
    spark.conf.set("cartwheel.workspace", str(tmp_path))
    try:
        first = Publication(spark, "demo", partition="as_of=2026-08-24")
        first.write("report", spark.range(3))
        first.commit()
        second = Publication(spark, "demo", partition="as_of=2026-08-24")
        second.write("report", spark.range(5))
        second.commit()
        unfinished = Publication(spark, "demo", partition="as_of=2026-08-24")
        unfinished.write("report", spark.range(7))
        found = latest_run(spark, "demo", "as_of=2026-08-24")
        assert found == second.folder
        assert spark.read.parquet(os.path.join(found, "report")).count() == 5
        assert spark.read.parquet(first.path("report")).count() == 3
    finally:
        spark.conf.unset("cartwheel.workspace")


def test_end_of_day_reports_publish_every_report_under_the_day(spark, sf_dir, tmp_path):
    spark.conf.set("cartwheel.workspace", str(tmp_path))
    try:
        rows = {r.report: r.rows for r in run_end_of_day_reports(spark, sf_dir).collect()}
        again = {r.report: r.rows for r in run_end_of_day_reports(spark, sf_dir).collect()}
        assert rows == again
        assert set(rows) == {"daily_sales", "dashboard_stats", "order_status_counts", "slot_bookings", "courier_earnings"}
        assert rows["daily_sales"] == 8 and rows["dashboard_stats"] == 1
        folder = latest_run(spark, "end_of_day_reports", "as_of=2026-08-24")
        assert spark.read.parquet(os.path.join(folder, "slot_bookings")).count() == rows["slot_bookings"]
        runs = [d for d in os.listdir(tmp_path / "end_of_day_reports" / "as_of=2026-08-24") if d.startswith("run-")]
        assert len(runs) == 2
    finally:
        spark.conf.unset("cartwheel.workspace")


def test_a_file_that_lacks_a_column_is_found(spark, tmp_path):
    whole = spark.createDataFrame([("b1", "Acme")], "id string, name string").select(*[F.lit("x").cast(f.dataType).alias(f.name) if f.name not in ("created_at", "updated_at") else F.current_timestamp().alias(f.name) for f in schema("brands").fields])
    whole.coalesce(1).write.parquet(f"{tmp_path}/brands.parquet")
    check_files(spark, str(tmp_path), "brands")
    whole.coalesce(1).write.mode("append").parquet(f"{tmp_path}/brands.parquet")
    check_files(spark, str(tmp_path), "brands")
    whole.drop("name").coalesce(1).write.mode("append").parquet(f"{tmp_path}/brands.parquet")
    with pytest.raises(SchemaMismatch, match="lacks name"):
        check_files(spark, str(tmp_path), "brands")


def test_the_audit_keeps_every_row_once_with_its_own_columns(spark, odd_dir, tmp_path):
    spark.conf.set("cartwheel.workspace", str(tmp_path))
    try:
        run_nightly_quality_audit(spark, odd_dir)
        folder = latest_run(spark, "nightly_quality_audit")
    finally:
        spark.conf.unset("cartwheel.workspace")
    for name in ("products", "order_items", "order_status_log"):
        before, clean, broken = load_table(spark, odd_dir, name), spark.read.parquet(f"{folder}/clean/{name}"), spark.read.parquet(f"{folder}/quarantine/{name}")
        assert clean.columns == before.columns and broken.columns == [*before.columns, "_table", "_rule"]
        both = clean.unionByName(broken.drop("_table", "_rule"))
        assert both.exceptAll(before).isEmpty() and before.exceptAll(both).isEmpty()
        assert name != "products" or not broken.isEmpty()


def test_admin_log_rows_get_new_ids(spark, sf_dir, tmp_path):
    spark.conf.set("cartwheel.workspace", str(tmp_path))
    try:
        applied = run_apply_admin_status_commands(spark, sf_dir).agg(F.sum("commands")).first()[0]
        log = spark.read.parquet(f"{latest_run(spark, 'apply_admin_status_commands')}/order_status_log")
    finally:
        spark.conf.unset("cartwheel.workspace")
    assert log.select("id").distinct().count() == applied
    assert log.join(load_table(spark, sf_dir, "order_status_log"), "id").isEmpty()


def test_exported_documents_are_camel_case_with_explicit_nulls(spark, sf_dir, tmp_path):
    import glob
    import json

    from cartwheel.plans.ingest import run_export_order_documents

    spark.conf.set("cartwheel.workspace", str(tmp_path))
    try:
        counts = {r.order_id: (r.item_count, r.log_count) for r in run_export_order_documents(spark, sf_dir).collect()}
        folder = latest_run(spark, "export_order_documents")
        docs = [json.loads(line) for f in glob.glob(os.path.join(folder, "documents", "*.json")) for line in open(f)]
    finally:
        spark.conf.unset("cartwheel.workspace")
    assert len(docs) == len(counts)
    doc = next(d for d in docs if d["items"] and d["log"])
    assert {"customerId", "assignedPackerId", "deliveryOtp", "createdAt"} <= set(doc)
    assert doc["assignedPackerId"] is None
    assert doc["createdAt"].endswith("Z") and "T" in doc["createdAt"]
    assert [i["id"] for i in doc["items"]] == sorted(i["id"] for i in doc["items"])
    assert [(r["createdAt"], r["id"]) for r in doc["log"]] == sorted((r["createdAt"], r["id"]) for r in doc["log"])
    assert {"orderId", "pickedQty"} <= set(doc["items"][0])
    raw = open(glob.glob(os.path.join(folder, "documents", "*.json"))[0]).readline()
    assert '"total":' in raw and "null" in raw
    assert all((len(d["items"]), len(d["log"])) == counts[d["id"]] for d in docs)
