"""Order-dependent operators against plain one-event-at-a-time models in Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import couriers
from cartwheel.plans.fulfilment import run_expand_reviews
from cartwheel.sources.tables import load_table

FEED = "seq bigint, ts timestamp, kind string, actor_id string, target_id string, item_id bigint, body string"


def _body(text):
    try:
        b = json.loads(text)
    except ValueError:
        return None
    return b if isinstance(b, dict) else None


def _distinct_feed(spark, root, kinds):
    rows = load_table(spark, root, "api_requests").filter(F.col("kind").isin(list(kinds))).dropDuplicates(["seq"])
    return sorted(rows.collect(), key=lambda r: r.seq)


def _txt(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def login_model(rows):
    codes, out = [], {}
    life = dt.timedelta(minutes=10)
    for r in rows:
        b = _body(r.body)
        if b is None:
            continue
        mobile, purpose = _txt(b.get("mobile")), _txt(b.get("purpose"))
        if r.kind == "otp_issue":
            codes.append({"seq": r.seq, "ts": r.ts, "code": _txt(b.get("code")), "m": mobile, "p": purpose, "used": False})
            continue
        live = [
            c for c in codes
            if mobile is not None and purpose is not None and c["m"] == mobile and c["p"] == purpose
            and c["seq"] < r.seq and not c["used"] and c["ts"] <= r.ts < c["ts"] + life
        ]
        best = max(live, key=lambda c: (c["ts"], c["seq"])) if live else None
        valid = best is not None and best["code"] == _txt(b.get("otp"))
        if valid:
            best["used"] = True
        out[r.seq] = (mobile, best["seq"] if best else None, valid)
    return out


def _small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def customer_model(customers, rows, valid):
    """Logins one at a time: {id: (mobile, name, created, updated_at)} of created or changed customers."""
    known, ids, changed = {c.mobile: [c.id, c.name, False] for c in customers}, {c.id for c in customers}, {}
    for r in rows:
        b = _body(r.body)
        if r.seq not in valid or b is None or _txt(b.get("purpose")) != "login" or not _txt(b.get("mobile")) or not _txt(b.get("otp")):
            continue
        mobile, name = _txt(b["mobile"]), b.get("name") if isinstance(b.get("name"), str) else None
        if mobile not in known:
            if f"c_{r.seq}" in ids:
                continue
            known[mobile] = [f"c_{r.seq}", name or "Customer", True]
        elif name and not known[mobile][1]:
            known[mobile][1] = name
        else:
            continue
        own = known[mobile]
        changed[own[0]] = (mobile, own[1], own[2], r.ts)
    return changed


def _orders_and_staff(spark, loads, pool):
    t0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    staff = spark.createDataFrame(
        [(cid, cid.upper(), "delivery_boy", "active", True, t0 + dt.timedelta(seconds=i)) for i, cid in enumerate(loads)],
        "id string, name string, role string, status string, is_online boolean, created_at timestamp",
    )
    rows = []
    for cid, n in loads.items():
        rows += [(f"{cid}-{k}", cid, "assigned", "ready", "ready", t0) for k in range(n)]
    rows += [(f"o{k:03d}", None, None, "ready", "ready", t0 + dt.timedelta(minutes=k)) for k in range(pool)]
    orders = spark.createDataFrame(
        rows, "id string, assigned_delivery_id string, delivery_status string, status string, packer_status string, created_at timestamp"
    )
    return orders, staff


def greedy(loads, n):
    load = dict(loads)
    order = list(loads)
    out = []
    for _ in range(n):
        best = min(order, key=lambda c: (load[c], order.index(c)))
        out.append(best)
        load[best] += 1
    return out


def test_assignment_golden_case(spark):
    orders, staff = _orders_and_staff(spark, {"a": 2, "b": 0, "c": 1}, 4)
    got = [r.courier_id for r in couriers.assign_couriers(orders, staff).orderBy("position").collect()]
    assert got == ["b", "b", "c", "a"]


def test_assignment_equals_the_greedy_loop(spark):
    rng = random.Random(11)
    loads = {f"c{i:02d}": rng.randint(0, 6) for i in range(7)}
    orders, staff = _orders_and_staff(spark, loads, 23)
    got = [r.courier_id for r in couriers.assign_couriers(orders, staff).orderBy("position").collect()]
    assert got == greedy(loads, 23)


def test_assignment_without_couriers_keeps_orders_in_the_pool(spark):
    orders, staff = _orders_and_staff(spark, {"a": 0}, 3)
    got = couriers.assign_couriers(orders, staff.filter(F.lit(False))).orderBy("position").collect()
    assert [(r.position, r.courier_id) for r in got] == [(1, None), (2, None), (3, None)]


def review_model(orders, items, rows):
    """Review submissions one at a time: {id: (order, customer, product, name, rating, comment)}."""
    lines, reviewed, out = {}, {o.id for o in orders.values() if o.reviewed}, {}
    for r in sorted(items, key=lambda r: r.id):
        lines.setdefault(r.order_id, []).append(r)
    for r in rows:
        b, o = _body(r.body), orders.get(r.target_id)
        if b is None or o is None or o.customer_id != r.actor_id or o.status != "delivered" or o.id in reviewed:
            continue
        ratings = b.get("productRatings") if isinstance(b.get("productRatings"), list) else []
        if any(not isinstance(e, dict) or type(e.get("rating")) is not int or not 1 <= e["rating"] <= 5 for e in ratings):
            continue
        reviewed.add(o.id)
        for e in ratings:
            k = e.get("index")
            if type(k) is int and 0 <= k < len(lines.get(o.id, [])):
                line = lines[o.id][k]
                out.setdefault(f"rv_{r.seq}_{k}", (o.id, r.actor_id, line.product_id, line.name, e["rating"], _txt(b.get("comment"))))
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_reviews_equal_the_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    orders = {o.id: o for o in load_table(spark, root, "shop_orders").collect()}
    want = review_model(orders, load_table(spark, root, "order_items").collect(), _distinct_feed(spark, root, ["review_submit"]))
    got = run_expand_reviews(spark, root)
    assert {r.id: (r.order_id, r.customer_id, r.product_id, r.product_name, r.rating, r.comment) for r in got.collect()} == want and want
