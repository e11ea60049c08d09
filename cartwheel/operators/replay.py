"""Replaying admin, packer and courier commands on orders, in seq order.

Commands on one order depend on that order's state (which courier holds it,
the packer status), so they are folded per order with ``F.aggregate`` over
the order's commands sorted by seq; orders are independent of each other.
The one thing that crosses orders is the choice of a courier when a packer marks an
order ready: it goes to whoever has the fewest open deliveries at that moment.
Orders are replayed with assumed choices, which gives all changes of couriers'
loads; from these the choices follow (see ``dispatch``), and orders whose choice
differs from the assumed one are replayed again. A wrong assumption only matters
to later choices, so each round settles at least the next one, and usually all.

Rules, per command (a dash means unchanged; every applied command sets
updated_at except scan):

==============  ======================================  ==========================  =====================
command         guard (else reject, or no-op for start)  effect                      log rows
==============  ======================================  ==========================  =====================
admin_set s     s is one of the nine statuses            status s; packer picking    s
                                                          (s=preparing) / ready
                                                          (s=ready); delivery
                                                          out_for_delivery (s=ofd)
cancel          -                                        status cancelled            cancelled
assign c        c given                                  ready/ready/assigned, c     ready
packer_set p    p in new, picking, packing               preparing, packer p         -
packer_set      -                                        ready, ready; then assign   ready (+ ready if
 ready                                                    the courier chosen then     assigned)
scan            barcode fits; packer new (else no-op)    preparing, picking          -
accept c        unassigned and packer ready: assign c;   delivery picked_up          ready (only when it
                or assigned to c                                                     assigns)
start c         courier is c, else silent no-op          out_for_delivery (both)     out_for_delivery,
                                                                                     even on a no-op
complete c      courier is c                             delivered (both);           delivered
                                                          cod_collected
==============  ======================================  ==========================  =====================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import json as J
from cartwheel.operators.couriers import starting_loads
from cartwheel.operators.dispatch import MOVE_DDL, choose_couriers
from cartwheel.operators.fulfilment import STATUSES

ORDER_COMMAND_KINDS = (
    "order_status", "order_cancel", "order_assign", "packer_status", "pick_scan",
    "delivery_accept", "delivery_start", "delivery_complete",
)
_COMMAND = {
    "order_status": "admin_set", "order_cancel": "cancel", "order_assign": "assign", "packer_status": "packer_set",
    "pick_scan": "scan", "delivery_accept": "accept", "delivery_start": "start", "delivery_complete": "complete",
}

STATE_DDL = (
    "status string, packer_status string, delivery_status string, assigned_delivery_id string, "
    "cod_collected boolean, updated_at timestamp, last_seq bigint"
)
STATE_FIELDS = [f.split()[0] for f in STATE_DDL.split(", ")]
_MOVES = f"array<struct<{MOVE_DDL.replace(' ', ':').replace(',:', ',')}>>"


def order_commands(feed_requests: DataFrame, items: DataFrame) -> DataFrame:
    """Normalise feed requests into (seq, ts, order_id, command, value, actor, cash, valid).

    A scan has the value 'match' when its barcode check passes for its line, else none.
    """
    v = F.col("v")
    kind = F.col("kind")
    command = F.create_map(*[x for k, c in _COMMAND.items() for x in (F.lit(k), F.lit(c))])[kind]
    value = (
        F.when(kind.isin("order_status", "packer_status"), J.string(v, "status"))
        .when(kind == "order_assign", F.when(J.truthy(v, "staffId"), J.text(v, "staffId")))
    )
    cmds = feed_requests.select(
        "seq", "ts", F.col("target_id").alias("order_id"), command.alias("command"), value.alias("value"),
        F.col("actor_id").alias("actor"), J.truthy(v, "codCollected").alias("cash"), F.col("ok").alias("valid"),
        "item_id", J.text(v, "barcode").alias("_scan"),
    )
    lines = items.select(F.col("id").alias("_iid"), F.col("order_id").alias("_ioid"), F.col("barcode").alias("_bc"))
    j = cmds.join(lines, (cmds["item_id"] == lines["_iid"]) & (cmds["order_id"] == lines["_ioid"]), "left")
    scan_ok = j["_iid"].isNotNull() & ~F.coalesce(
        (F.length("_scan") > 0) & (F.length("_bc") > 0) & (F.col("_scan") != F.col("_bc")), F.lit(False)
    )
    matched = F.when(F.col("command") != "scan", F.col("value")).when(scan_ok, "match")
    return j.select("seq", "ts", "order_id", "command", matched.alias("value"), "actor", "cash", "valid")


def _counts(status: Column, delivery: Column, courier: Column) -> Column:
    """Whether an order is an open delivery of its courier."""
    is_open = courier.isNotNull() & (delivery != "delivered") & ~status.isin("cancelled", "delivered")
    return F.coalesce(is_open, F.lit(False))


def _step(s: Column, c: Column) -> Column:
    """One command applied to the running (state, log, rejects, moves) accumulator.

    ``chosen_at`` is the seq at which the order's courier was chosen, or null if someone named the courier.
    """
    st = s["state"]
    cmd, val, actor, ts = c["command"], c["value"], c["actor"], c["ts"]
    courier = st["assigned_delivery_id"]
    admin = (cmd == "admin_set") & F.coalesce(val.isin(STATUSES), F.lit(False))
    cancel = cmd == "cancel"
    assign = (cmd == "assign") & val.isNotNull()
    pack = (cmd == "packer_set") & F.coalesce(val.isin("new", "picking", "packing"), F.lit(False))
    ready = (cmd == "packer_set") & F.coalesce(val == "ready", F.lit(False))
    auto = ready & c["auto"].isNotNull()
    scan = (cmd == "scan") & F.coalesce(st["packer_status"] == "new", F.lit(False))
    take = (cmd == "accept") & courier.isNull() & F.coalesce(st["packer_status"] == "ready", F.lit(False))
    mine = F.coalesce(courier == actor, F.lit(False))
    pickup = (cmd == "accept") & courier.isNotNull() & mine
    start = (cmd == "start") & mine
    done = (cmd == "complete") & mine
    applied = admin | cancel | assign | pack | ready | scan | take | pickup | start | done
    reason = (
        F.when(~c["valid"], "bad_body")
        .when(cmd.isin("admin_set", "packer_set") & ~(admin | pack | ready), "bad_status")
        .when((cmd == "assign") & ~assign, "missing_courier")
        .when((cmd == "scan") & val.isNull(), "bad_scan")
        .when(cmd.isin("accept", "complete") & ~(take | pickup | done), "not_allowed")
    )
    ok = reason.isNull()

    status = (
        F.when(admin, val).when(cancel, "cancelled").when(assign | ready | take, "ready").when(pack | scan, "preparing")
        .when(start, "out_for_delivery").when(done, "delivered").otherwise(st["status"])
    )
    packer = (
        F.when(admin & (val == "preparing"), "picking").when(admin & (val == "ready"), "ready")
        .when(assign | ready | take, "ready").when(pack, val).when(scan, "picking").otherwise(st["packer_status"])
    )
    delivery = (
        F.when(admin & (val == "out_for_delivery"), "out_for_delivery").when(assign | auto, "assigned")
        .when(take | pickup, "picked_up").when(start, "out_for_delivery").when(done, "delivered")
        .otherwise(st["delivery_status"])
    )
    holder = F.when(assign, val).when(auto, c["auto"]).when(take, actor).otherwise(courier)
    cod = F.when(done, c["cash"] | ~F.coalesce(c["method"] == "cod", F.lit(False))).otherwise(st["cod_collected"])
    touched = F.when(applied & ~scan, ts).otherwise(st["updated_at"])
    new_state = F.struct(
        status.alias("status"), packer.alias("packer_status"), delivery.alias("delivery_status"),
        holder.alias("assigned_delivery_id"), cod.alias("cod_collected"), touched.alias("updated_at"),
        F.when(ok, c["seq"]).otherwise(st["last_seq"]).alias("last_seq"),
    )

    def log_row(text: Column, note: Column) -> Column:
        return F.struct(c["seq"].alias("seq"), text.alias("status"), note.alias("note"), ts.alias("created_at"))

    def change(when: Column, step: int, delta: int, courier: Column, chosen_at: Column) -> Column:
        one = F.array(F.struct(c["seq"], F.lit(step), F.lit(delta).cast("bigint"), courier, chosen_at)).cast(_MOVES)
        return F.when(when, one).otherwise(F.array().cast(_MOVES))

    nobody, never = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    chosen_at = F.when(auto, c["seq"]).when(assign | take, never).otherwise(s["chosen_at"])
    before = _counts(st["status"], st["delivery_status"], courier)
    # An order packed again counts for its old courier while the new one is chosen.
    packed = auto & _counts(F.lit("ready"), st["delivery_status"], courier)
    after = _counts(status, delivery, holder)
    moved = assign | take
    moves = F.concat(
        change((packed & ~before) | (~auto & ~moved & after & ~before), 0, 1, courier, s["chosen_at"]),
        change((moved & before) | (~auto & ~moved & before & ~after), 0, -1, courier, s["chosen_at"]),
        change(moved & after, 0, 1, holder, never),
        change(auto, 1, 1, nobody, c["seq"]),
        change(packed, 2, -1, courier, s["chosen_at"]),
    )

    no_note = F.lit(None).cast("string")
    rows = (
        F.when(admin, F.array(log_row(val, no_note)))
        .when(cancel, F.array(log_row(F.lit("cancelled"), no_note)))
        .when(assign, F.array(log_row(F.lit("ready"), val)))
        .when(auto, F.array(log_row(F.lit("ready"), no_note), log_row(F.lit("ready"), c["auto"])))
        .when(ready, F.array(log_row(F.lit("ready"), no_note)))
        .when(take, F.array(log_row(F.lit("ready"), actor)))
        .when((cmd == "start") & c["valid"], F.array(log_row(F.lit("out_for_delivery"), no_note)))
        .when(done, F.array(log_row(F.lit("delivered"), no_note)))
        .otherwise(F.array().cast("array<struct<seq:bigint,status:string,note:string,created_at:timestamp>>"))
    )
    return F.struct(
        F.when(ok, new_state).otherwise(st).alias("state"),
        F.when(ok, F.concat(s["log"], rows)).otherwise(s["log"]).alias("log"),
        F.when(ok, s["rejects"]).otherwise(
            F.array_append(s["rejects"], F.struct(c["seq"].alias("seq"), reason.alias("reason")))
        ).alias("rejects"),
        (s["applied"] + F.when(ok & applied, 1).otherwise(0)).alias("applied"),
        F.when(ok, chosen_at).otherwise(s["chosen_at"]).alias("chosen_at"),
        F.when(ok, F.concat(s["moves"], moves)).otherwise(s["moves"]).alias("moves"),
    )


def _replay_orders(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's commands, with the couriers that they assume, applied to it: order_id, before and _r."""
    fields = F.struct("seq", "ts", "command", "value", "actor", "cash", "valid", "auto", F.col("payment_method").alias("method"))
    per_order = commands.join(orders.select("order_id", "payment_method"), "order_id").groupBy("order_id").agg(F.sort_array(F.collect_list(fields)).alias("cmds"))
    start = F.struct(
        F.col("before").alias("state"),
        F.array().cast("array<struct<seq:bigint,status:string,note:string,created_at:timestamp>>").alias("log"),
        F.array().cast("array<struct<seq:bigint,reason:string>>").alias("rejects"),
        F.lit(0).alias("applied"),
        F.lit(None).cast("bigint").alias("chosen_at"),
        F.array().cast(_MOVES).alias("moves"),
    )
    return per_order.join(orders, "order_id").select("order_id", "before", F.aggregate("cmds", start, _step).alias("_r"))


def replay(orders: DataFrame, commands: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(touched orders before and after, new log rows, rejects)."""
    o = orders.select(
        F.col("id").alias("order_id"), "payment_method",
        F.struct(*[F.col(f) if f != "last_seq" else F.lit(None).cast("bigint").alias(f) for f in STATE_FIELDS]).alias("before"),
    )
    known = commands.join(o.select("order_id"), "order_id", "left_semi")
    unknown = commands.join(o.select("order_id"), "order_id", "left_anti").select("seq", F.lit("not_found").alias("reason"))
    loads = starting_loads(staff, orders).checkpoint()
    packed = F.col("valid") & (F.col("command") == "packer_set") & (F.col("value") == "ready")
    # Until couriers are chosen, orders are with someone who never does anything.
    anyone = F.lit(None if loads.isEmpty() else "").cast("string")
    assumed = known.filter(packed).select("seq", anyone.alias("auto")).checkpoint()
    folded = _replay_orders(known.join(assumed, "seq", "left"), o).checkpoint()
    while not loads.isEmpty() and not assumed.isEmpty():
        chosen = choose_couriers(folded.select(F.explode("_r.moves").alias("m")).select("m.*"), loads)
        other = chosen.join(assumed, "seq").where("courier != auto").select("seq")
        again = known.join(other, "seq", "left_semi").select("order_id").distinct().checkpoint()
        if again.isEmpty():
            break
        assumed = chosen.withColumnRenamed("courier", "auto")
        anew = _replay_orders(known.join(again, "order_id", "left_semi").join(assumed, "seq", "left"), o)
        folded = folded.join(again, "order_id", "left_anti").unionByName(anew).checkpoint()
    states = folded.select(
        "order_id", "before", F.col("_r.state").alias("after"), F.col("_r.applied").alias("applied")
    )
    log = folded.select("order_id", F.explode("_r.log").alias("l")).select(
        F.col("l.seq").alias("seq"), "order_id", F.col("l.status").alias("status"), F.col("l.note").alias("note"),
        F.col("l.created_at").alias("created_at"),
    )
    rejects = folded.select(F.explode("_r.rejects").alias("r")).select("r.seq", "r.reason").unionByName(unknown)
    return states, log, rejects


def apply_states(orders: DataFrame, states: DataFrame) -> DataFrame:
    """The orders snapshot with each touched order's state replaced by its final state."""
    after = states.select(F.col("order_id").alias("_oid"), "after")
    j = orders.join(after, orders["id"] == after["_oid"], "left")
    replaced = [f for f in STATE_FIELDS if f != "last_seq"]
    return j.select(
        *[F.when(F.col("_oid").isNotNull(), F.col("after")[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
          for c in orders.columns]
    )
