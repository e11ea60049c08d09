"""Checkout: pricing against DuckDB SQL, admission against a one-at-a-time model."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.order import exclusive_running_sums

TS = dt.datetime(2026, 8, 26, 10, 0, tzinfo=dt.timezone.utc)


def _products(spark, stock):
    return spark.createDataFrame(
        [(p, s, "active", Decimal("10.00")) for p, s in stock.items()],
        "id string, stock int, status string, sale_price decimal(10,2)",
    )


def model(carts, stock):
    """One cart at a time: each line alone must fit what earlier accepted carts left."""
    left = dict(stock)
    verdict = {}
    for seq, items in sorted(carts):
        ok = all(q <= left[p] for p, q in items)
        verdict[seq] = ok
        if ok:
            for p, q in items:
                left[p] -= q
    return verdict, left


def test_running_sums_equal_a_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), seq, rng.randint(0, 9)) for seq in rng.sample(range(100000), 500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, x int")
    got = exclusive_running_sums(df, "k", "seq", {"s": F.col("x")}, bucket_width=64)
    want = {}
    total = {}
    for k, seq, x in sorted(rows, key=lambda r: r[1]):
        want[(k, seq)] = total.get(k, 0)
        total[k] = total.get(k, 0) + x
    assert {(r.k, r.seq): r.s for r in got.collect()} == want


def test_distributed_positions_equal_a_plain_window_with_a_hot_group(spark):
    from pyspark.sql import Window

    from cartwheel.functions.order import ranked

    rng = random.Random(5)
    # Made-up rows: key "hot" holds most of them, a few NULL keys form their own group.
    rows = [(("hot" if rng.random() < 0.7 else rng.choice(["a", "b", None])), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, x int, id int")
    order = [F.col("x").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in ranked(df, order, ["k"]).collect()}
    want = {
        r.id: r.p
        for r in df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()
    }
    assert got == want
    overall = {r.id: r.position for r in ranked(df, order).collect()}
    assert sorted(overall.values()) == list(range(1, 3001))
