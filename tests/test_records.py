"""Generic record maintenance on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cartwheel.operators import records
from cartwheel.sources.feed import with_body

NOW = dt.datetime(2026, 8, 25, tzinfo=dt.timezone.utc)
BRANDS = "id string, name string, logo string, description string, status string, created_at timestamp, updated_at timestamp"


def test_append_rejects_existing_repeated_and_broken_rows(spark):
    target = spark.createDataFrame([("b1", "Acme", None, None, "active", NOW, NOW)], BRANDS)
    rows = spark.createDataFrame(
        [
            (1, "b1", "Again", None, None, "active", NOW, NOW),
            (2, "b2", "Fresh", None, None, "active", NOW, NOW),
            (3, "b2", "Twice", None, None, "active", NOW, NOW),
            (4, "b3", None, None, None, "active", NOW, NOW),
        ],
        "seq bigint, " + BRANDS,
    )
    out, rejects = records.append_rows(target, rows, "brands")
    assert sorted(r.id for r in out.collect()) == ["b1", "b2"]
    assert {r.seq: r.reason for r in rejects.collect()} == {
        1: "duplicate_key:id", 3: "duplicate_key:id", 4: "not_null:name"
    }


def test_insert_missing_keeps_the_existing_row_then_the_first_of_the_batch(spark):
    target = spark.createDataFrame([("c1", "p1", NOW)], "customer_id string, product_id string, created_at timestamp")
    later = NOW + dt.timedelta(hours=1)
    rows = spark.createDataFrame(
        [(1, "c1", "p1", later), (3, "c1", "p2", later + dt.timedelta(hours=1)), (2, "c1", "p2", later)],
        "seq bigint, customer_id string, product_id string, created_at timestamp",
    )
    out = {(r.customer_id, r.product_id): r.created_at for r in records.insert_missing(target, rows, ["customer_id", "product_id"]).collect()}
    assert out == {("c1", "p1"): NOW.replace(tzinfo=None), ("c1", "p2"): later.replace(tzinfo=None)}


def test_update_overwrites_with_nulls_and_ignores_unknown_keys(spark):
    target = spark.createDataFrame([("p1", "R1", "S1", "B1"), ("p2", "R2", "S2", "B2")], "id string, rack string, shelf string, bin string")
    changes = spark.createDataFrame(
        [(1, "p1", "R9", "S9", "B9"), (2, "p1", "R5", None, None), (3, "p9", "R0", "S0", "B0")],
        "seq bigint, id string, rack string, shelf string, bin string",
    )
    out = {r.id: (r.rack, r.shelf, r.bin) for r in records.update_rows(target, changes, ["id"], ["rack", "shelf", "bin"]).collect()}
    assert out == {"p1": ("R5", None, None), "p2": ("R2", "S2", "B2")}


def test_delete_cascades_to_owned_children_and_is_blocked_by_orders(spark):
    tables = {
        "customers": spark.createDataFrame([("c1",), ("c2",), ("c3",)], "id string"),
        "addresses": spark.createDataFrame([("a1", "c1"), ("a2", "c2")], "id string, customer_id string"),
        "shop_orders": spark.createDataFrame([("o1", "c2")], "id string, customer_id string"),
    }
    requests = spark.createDataFrame([(1, "c1"), (2, "c2"), (3, "c9")], "seq bigint, key string")
    out, rejects = records.delete_rows(tables, "customers", requests)
    assert sorted(r.id for r in out["customers"].collect()) == ["c2", "c3"]
    assert [r.id for r in out["addresses"].collect()] == ["a2"]
    assert {r.seq: r.reason for r in rejects.collect()} == {2: "blocked", 3: "not_found"}


def test_delete_follows_keys_from_table_to_table(spark):
    tables = {
        "shop_orders": spark.createDataFrame([("o1", "c1"), ("o2", "c1"), ("o3", "c2")], "id string, customer_id string"),
        "order_items": spark.createDataFrame([(1, "o1", "p1"), (2, "o2", "p1"), (2, "o3", "p1"), (3, None, "p1")], "id bigint, order_id string, product_id string"),
        "order_status_log": spark.createDataFrame([(1, "o1"), (1, "o1"), (2, "o2")], "id bigint, order_id string"),
        "refunds": spark.createDataFrame([("r1", "o2"), ("r2", None)], "id string, order_id string"),
    }
    requests = spark.createDataFrame([(1, "o1"), (2, "o2"), (3, "o3"), (4, "o3")], "seq bigint, key string")
    out, rejects = records.delete_rows(tables, "shop_orders", requests)
    assert [r.id for r in out["shop_orders"].collect()] == ["o2"]
    assert sorted((r.id, r.order_id) for r in out["order_items"].collect()) == [(2, "o2"), (3, None)]
    assert [r.order_id for r in out["order_status_log"].collect()] == ["o2"] and out["refunds"].count() == 2
    assert {r.seq: r.reason for r in rejects.collect()} == {2: "blocked"}
    # A customer's addresses go along, but the orders stand in the way.
    tables |= {"customers": spark.createDataFrame([("c1",), ("c9",)], "id string"), "addresses": spark.createDataFrame([("a1", "c9"), ("a2", "c1")], "id string, customer_id string")}
    out, rejects = records.delete_rows(tables, "customers", spark.createDataFrame([(1, "c1"), (2, "c9")], "seq bigint, key string"))
    assert [r.id for r in out["addresses"].collect()] == ["a2"] and [r.reason for r in rejects.collect()] == ["blocked"]


def test_owner_scoped_lookup_treats_someone_elses_row_as_missing(spark):
    addresses = spark.createDataFrame([("a1", "c1"), ("a2", "c2")], "id string, customer_id string")
    requests = spark.createDataFrame([(1, "a1", "c1"), (2, "a2", "c1")], "seq bigint, key string, owner string")
    found, missing = records.lookup_records(addresses, requests, owner="customer_id")
    assert [r.seq for r in found.collect()] == [1] and [r.seq for r in missing.collect()] == [2]


def test_list_records_ignores_empty_filters(spark):
    df = spark.createDataFrame([("t1", "open", "high"), ("t2", "closed", "low")], "id string, status string, priority string")
    got = records.list_records(df, {"status": "open", "priority": ""}, [F.col("id")])
    assert [r.id for r in got.collect()] == ["t1"]


def _payloads(spark, bodies):
    rows = [(i + 1, NOW, "admin_save", "adm1", None, None, json.dumps(b)) for i, b in enumerate(bodies)]
    return with_body(
        spark.createDataFrame(rows, "seq bigint, ts timestamp, kind string, actor_id string, target_id string, item_id bigint, body string")
    )


def test_category_payloads_derive_slugs_and_keep_a_zero_sort_order(spark):
    # Made-up admin payloads.
    got = records.ingest_records(
        _payloads(spark, [{"name": "Dairy  & Eggs", "sort_order": 0}, {"name": "Fruit", "slug": "", "sortOrder": 4, "status": 0}]),
        "categories",
    ).collect()
    assert [(r.id, r.slug, r.sort_order, r.status, r.subcategories) for r in got] == [
        ("cat1", "dairy-&-eggs", 0, "active", []),
        ("cat2", "fruit", 4, "active", []),
    ]


def test_slot_and_admin_payload_defaults(spark):
    slots = records.ingest_records(_payloads(spark, [{"label": "Early", "maxOrders": 0}]), "delivery_slots").first()
    assert slots.max_orders == 30
    admin = records.ingest_records(_payloads(spark, [{"name": "A", "email": "a@x.test", "role": "", "id": "x", "status": "blocked"}]), "admin_users").first()
    assert (admin.id, admin.role, admin.status) == ("adm1", "store_manager", "active")
