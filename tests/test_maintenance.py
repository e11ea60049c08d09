"""Maintenance operators on rows built by the tests, including odd ones."""

from __future__ import annotations

import datetime as dt

from cartwheel.operators import maintenance
from cartwheel.sources.tables import schema

NOW = dt.datetime(2026, 8, 25, tzinfo=dt.timezone.utc)


def test_conform_fills_absent_columns_and_keeps_explicit_nulls(spark):
    old = spark.createDataFrame(
        [("c1", "9000000001", None, "2026-01-01 00:00:00"), ("c2", "9000000002", "Asha", None)],
        "id string, mobile string, name string, created_at string",
    )
    out = maintenance.conform_table(old, "customers", NOW)
    assert out.schema.simpleString() == schema("customers").simpleString()
    rows = {r.id: r for r in out.collect()}
    assert rows["c1"].name is None and rows["c2"].created_at is None
    assert rows["c1"].status == "active" and rows["c1"].is_location_set is False
    assert rows["c1"].updated_at == NOW.replace(tzinfo=None) and rows["c1"].email is None


def test_settings_last_write_wins_and_replaces_the_whole_value(spark):
    settings = spark.createDataFrame(
        [("store", '{"deliveryFee":30,"openTime":"07:00"}', NOW), ("timezone", '"Asia/Kolkata"', NOW)],
        "key string, value string, updated_at timestamp",
    )
    writes = spark.createDataFrame(
        [(2, "store", '{"deliveryFee":0}', NOW), (1, "store", '{"deliveryFee":25}', NOW), (3, "banner", '"x"', NOW)],
        "seq bigint, key string, value string, ts timestamp",
    )
    merged, folded = maintenance.upsert_settings(settings, writes)
    assert {r.key: r.value for r in merged.collect()} == {
        "store": '{"deliveryFee":0}', "timezone": '"Asia/Kolkata"', "banner": '"x"'
    }
    assert folded.first().config["store"] == '{"deliveryFee":0}'


def test_process_marks_the_order_refunded_even_if_a_reject_follows(spark):
    refunds = spark.createDataFrame(
        [("r1", "o1", "pending", NOW), ("r2", "o2", "pending", NOW)], "id string, order_id string, status string, updated_at timestamp"
    )
    orders = spark.createDataFrame([("o1", "refund_requested"), ("o2", "refund_requested")], "id string, status string")
    commands = spark.createDataFrame(
        [(1, "r1", "process", NOW), (2, "r1", "reject", NOW), (3, "r2", "approve", NOW), (4, "r9", "process", NOW),
         (5, "r9", "approve", NOW)],
        "seq bigint, refund_id string, action string, ts timestamp",
    )
    new_refunds, new_orders, rejects = maintenance.apply_refunds(refunds, orders, commands)
    assert {r.id: r.status for r in new_refunds.collect()} == {"r1": "rejected", "r2": "approved"}
    assert {r.id: r.status for r in new_orders.collect()} == {"o1": "refunded", "o2": "refund_requested"}
    assert [(r.seq, r.reason) for r in rejects.collect()] == [(4, "not_found")]


def test_only_active_areas_serve_an_address(spark):
    addresses = spark.createDataFrame(
        [("a1", "c1", "560001"), ("a2", "c1", "560002"), ("a3", "c2", None), ("a4", "c2", "560 003")],
        "id string, customer_id string, pincode string",
    )
    areas = spark.createDataFrame(
        [("560001", "Bengaluru", True), ("560002", "Bengaluru", False), ("560003", "Mysuru", None)],
        "pincode string, city string, active boolean",
    )
    got = {r.address_id: (r.serviceable, r.area_city) for r in maintenance.serviceability(addresses, areas).collect()}
    assert got == {"a1": (True, "Bengaluru"), "a2": (False, None), "a3": (False, None), "a4": (False, None)}
