"""Order command replay against a plain one-command-at-a-time model."""

from __future__ import annotations

import datetime as dt
import random

from cartwheel.operators import dispatch, replay
from cartwheel.operators.fulfilment import STATUSES
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table


def model(orders, commands, staff):
    """Apply commands in seq order to a dict of order states; returns (states, log, rejects).

    A packed order goes to the courier with the fewest open deliveries at that moment.
    """
    couriers = [s for s in staff if s.role == "delivery_boy" and s.status == "active" and s.is_online]
    couriers.sort(key=lambda s: (s.created_at is None, s.created_at, s.id))

    def least_loaded():
        load = {s.id: 0 for s in couriers}
        for s in state.values():
            if s["courier"] in load and s["delivery"] not in (None, "delivered") and s["status"] not in (None, "cancelled", "delivered"):
                load[s["courier"]] += 1
        return min(load, key=load.get) if load else None

    state = {o.id: dict(status=o.status, packer=o.packer_status, delivery=o.delivery_status,
                        courier=o.assigned_delivery_id, cod=o.cod_collected, updated=o.updated_at,
                        method=o.payment_method) for o in orders}
    log, rejects, touched = [], {}, set()
    for c in sorted(commands, key=lambda c: c.seq):
        s = state.get(c.order_id)
        if s is None:
            rejects[c.seq] = "not_found"
            continue
        touched.add(c.order_id)
        if not c.valid:
            rejects[c.seq] = "bad_body"
            continue
        cmd, val, actor, ts = c.command, c.value, c.actor, c.ts
        mine = s["courier"] is not None and s["courier"] == actor
        if cmd == "admin_set":
            if val not in STATUSES:
                rejects[c.seq] = "bad_status"
                continue
            s["status"] = val
            s["packer"] = {"preparing": "picking", "ready": "ready"}.get(val, s["packer"])
            if val == "out_for_delivery":
                s["delivery"] = "out_for_delivery"
            s["updated"] = ts
            log.append((c.seq, c.order_id, val))
        elif cmd == "cancel":
            s["status"], s["updated"] = "cancelled", ts
            log.append((c.seq, c.order_id, "cancelled"))
        elif cmd == "assign":
            if val is None:
                rejects[c.seq] = "missing_courier"
                continue
            s.update(status="ready", packer="ready", delivery="assigned", courier=val, updated=ts)
            log.append((c.seq, c.order_id, "ready"))
        elif cmd == "packer_set":
            if val in ("new", "picking", "packing"):
                s.update(status="preparing", packer=val, updated=ts)
            elif val == "ready":
                s.update(status="ready", packer="ready", updated=ts)
                log.append((c.seq, c.order_id, "ready"))
                chosen = least_loaded()
                if chosen:
                    s.update(delivery="assigned", courier=chosen)
                    log.append((c.seq, c.order_id, "ready"))
            else:
                rejects[c.seq] = "bad_status"
        elif cmd == "scan":
            if val is None:
                rejects[c.seq] = "bad_scan"
            elif s["packer"] == "new":
                s.update(status="preparing", packer="picking")
        elif cmd == "accept":
            if s["courier"] is None and s["packer"] == "ready":
                s.update(status="ready", packer="ready", delivery="picked_up", courier=actor, updated=ts)
                log.append((c.seq, c.order_id, "ready"))
            elif mine:
                s.update(delivery="picked_up", updated=ts)
            else:
                rejects[c.seq] = "not_allowed"
        elif cmd == "start":
            if mine:
                s.update(status="out_for_delivery", delivery="out_for_delivery", updated=ts)
            log.append((c.seq, c.order_id, "out_for_delivery"))
        elif cmd == "complete":
            if not mine:
                rejects[c.seq] = "not_allowed"
                continue
            s.update(status="delivered", delivery="delivered", updated=ts, cod=bool(c.cash) or s["method"] != "cod")
            log.append((c.seq, c.order_id, "delivered"))
    final = {k: (v["status"], v["packer"], v["delivery"], v["courier"], v["cod"], v["updated"])
             for k, v in state.items() if k in touched}
    return final, sorted(log), rejects


def test_replay_equals_the_model_on_the_feed(spark, sf_dir):
    orders = load_table(spark, sf_dir, "shop_orders")
    staff = load_table(spark, sf_dir, "staff_users")
    feed = requests(load_table(spark, sf_dir, "api_requests"), replay.ORDER_COMMAND_KINDS)
    commands = replay.order_commands(feed, load_table(spark, sf_dir, "order_items")).checkpoint()
    states, log, rejects = replay.replay(orders, commands, staff)
    got_states = {
        r.order_id: (r.after.status, r.after.packer_status, r.after.delivery_status, r.after.assigned_delivery_id,
                     r.after.cod_collected, r.after.updated_at)
        for r in states.collect()
    }
    got_log = sorted((r.seq, r.order_id, r.status) for r in log.collect())
    got_rejects = {r.seq: r.reason for r in rejects.collect()}
    want_states, want_log, want_rejects = model(orders.collect(), commands.collect(), staff.collect())
    assert got_rejects == want_rejects
    assert got_log == want_log
    assert got_states == want_states
    assert len(got_log) > 0 and len(got_rejects) > 0


def test_choices_follow_loads_that_change_inside_the_batch(spark):
    """Made-up commands: couriers finish, lose and take over orders between the choices."""
    rng = random.Random(4)
    t = dt.datetime(2026, 8, 26, 9, 0)
    couriers = ["st1", "st2", "st3", "st4"]
    staff = spark.createDataFrame(
        [(c, "A", "delivery_boy", "active", c != "st4", t if c != "st2" else None) for c in couriers],
        "id string, name string, role string, status string, is_online boolean, created_at timestamp",
    )
    orders = spark.createDataFrame(
        [(f"o{k}", rng.choice(["confirmed", "cancelled", "ready"]), "new", rng.choice([None, "assigned", "delivered"]), rng.choice([None, *couriers]), False, t, "cod") for k in range(25)],
        "id string, status string, packer_status string, delivery_status string, assigned_delivery_id string, "
        "cod_collected boolean, updated_at timestamp, payment_method string",
    )
    kinds = {"packer_set": ["ready", "ready", "ready", "packing"], "complete": [None], "start": [None], "accept": [None], "cancel": [None], "assign": couriers, "admin_set": ["delivered", "ready", "confirmed"]}
    rows = []
    for seq in range(500):
        command = rng.choice(["packer_set", "packer_set", "complete", "complete", *kinds])
        rows.append((seq, t, f"o{rng.randrange(26)}", command, rng.choice(kinds[command]), rng.choice(couriers), False, rng.random() > 0.02))
    commands = spark.createDataFrame(rows, "seq bigint, ts timestamp, order_id string, command string, value string, actor string, cash boolean, valid boolean")
    states, log, rejects = replay.replay(orders, commands, staff)
    want_states, want_log, want_rejects = model(orders.collect(), commands.collect(), staff.collect())
    assert {r.order_id: (*r.after[:5], r.after.updated_at) for r in states.collect()} == want_states
    assert sorted((r.seq, r.order_id, r.status) for r in log.collect()) == want_log
    assert {r.seq: r.reason for r in rejects.collect()} == want_rejects


def test_windows_of_moves_give_the_same_choices(spark):
    rng = random.Random(2)
    rows = []
    for seq in range(200):
        earlier = [r[0] for r in rows if r[1] == 1]
        if seq % 3 or not earlier:
            rows.append((seq, 1, 1, None, seq))
        else:
            rows.append((seq, 0, -1, *rng.choice([(None, rng.choice(earlier)), ("b", None)])))
    moves = spark.createDataFrame(rows, dispatch.MOVE_DDL)
    loads = spark.createDataFrame([("a", None, 3), ("b", dt.datetime(2026, 1, 2), 3), ("c", dt.datetime(2026, 1, 1), 5)], "courier_id string, _c_created timestamp, _load bigint")
    whole, cut = (dict(map(tuple, dispatch.choose_couriers(moves, loads, window).collect())) for window in (1000, 30))
    assert whole == cut and len(whole) == sum(r[1] == 1 for r in rows) and whole[0] == "b"


def test_start_by_the_wrong_courier_changes_nothing_but_logs(spark):
    t = dt.datetime(2026, 8, 26, 9, 0, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [("o1", "ready", "ready", "picked_up", "st1", False, t, "upi")],
        "id string, status string, packer_status string, delivery_status string, assigned_delivery_id string, "
        "cod_collected boolean, updated_at timestamp, payment_method string",
    )
    commands = spark.createDataFrame(
        [(5, t + dt.timedelta(minutes=5), "o1", "start", None, "st9", False, True)],
        "seq bigint, ts timestamp, order_id string, command string, value string, actor string, cash boolean, valid boolean",
    )
    staff = spark.createDataFrame(
        [("st1", "A", "delivery_boy", "active", True, t)],
        "id string, name string, role string, status string, is_online boolean, created_at timestamp",
    )
    states, log, rejects = replay.replay(orders, commands, staff)
    (row,) = states.collect()
    assert (row.after.status, row.after.delivery_status, row.after.updated_at) == ("ready", "picked_up", t.replace(tzinfo=None))
    assert [(r.seq, r.status) for r in log.collect()] == [(5, "out_for_delivery")]
    assert rejects.count() == 0


def test_only_an_accepted_completion_settles_cash(spark, sf_dir):
    from cartwheel.plans.replay import run_order_command_replay
    from cartwheel.sinks import latest_run

    run_order_command_replay(spark, sf_dir)
    folder = latest_run(spark, "order_command_replay")
    orders = load_table(spark, sf_dir, "shop_orders")
    done = {r.target_id for r in requests(load_table(spark, sf_dir, "api_requests"), "delivery_complete").collect()}
    cash = {r.id for r in orders.filter("payment_method = 'cod'").collect()}
    paid = {r.order_id for r in spark.read.parquet(f"{folder}/payments").filter("status = 'success'").collect()} & cash
    assert paid and paid <= done
