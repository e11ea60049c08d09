"""Product saves: create defaults, whole-row edits and the sku rule over time."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import products as operator
from cartwheel.operators.products import apply_product_saves
from cartwheel.sources.feed import with_body
from cartwheel.sources.tables import load_table, schema

FEED = "seq bigint, ts timestamp, kind string, actor_id string, target_id string, item_id bigint, body string"
T0 = dt.datetime(2026, 8, 26, 9, 0, tzinfo=dt.timezone.utc)


def _save(seq, target, **body):
    return (seq, T0 + dt.timedelta(minutes=seq), "product_save", "adm1", target, None, json.dumps(body))


def test_sku_is_checked_against_the_holder_at_that_moment(spark):
    products = load_table(spark, _root(), "products").limit(0).unionByName(
        spark.createDataFrame(
            [("p1", "Milk", "SKU-A", Decimal("50.00"), Decimal("45.00"), 10, "active")],
            "id string, name string, sku string, mrp decimal(10,2), sale_price decimal(10,2), stock int, status string",
        ),
        allowMissingColumns=True,
    )
    feed = spark.createDataFrame(
        [
            _save(101, None, name="Curd", sku="SKU-A", mrp=40, salePrice=35),
            _save(102, "p1", name="Milk", sku="SKU-B", mrp=50, salePrice=45),
            _save(103, None, name="Curd", sku="SKU-A", mrp=40, salePrice=35, stock=0, status=""),
            _save(104, "p9", name="Ghost", sku="SKU-Z", mrp=1, salePrice=1),
            _save(105, None, name="", sku="SKU-C", mrp=1, salePrice=1),
            _save(106, "p_103", name="Curd", sku="SKU-B", mrp=40, salePrice=35),
        ],
        FEED,
    )
    out, rejects = apply_product_saves(products, with_body(feed))
    got = {r.id: r for r in out.collect()}
    assert {r.seq: r.reason for r in rejects.collect()} == {101: "duplicate_sku", 105: "missing_field", 106: "duplicate_sku"}
    assert sorted(got) == ["p1", "p_103"]
    assert got["p1"].sku == "SKU-B" and got["p1"].stock is None
    created = got["p_103"]
    assert (created.sku, created.stock, created.status, created.low_stock_limit) == ("SKU-A", 0, "active", 10)
    assert (created.rating, created.variants, created.popular) == (Decimal("4.5"), "[]", False)


def model(products, saves):
    """Saves one at a time: the sku of every product afterwards, and rejected seqs."""
    held, rejects = dict(products), set()
    for seq, target, sku in saves:
        product = target or f"p_{seq}"
        if target and target not in held:
            continue
        if any(s == sku for p, s in held.items() if p != product):
            rejects.add(seq)
        else:
            held[product] = sku
    return held, rejects


@pytest.mark.parametrize("wanted", ["one", "few"])
def test_saves_that_want_the_same_sku_equal_the_model(spark, wanted, monkeypatch):
    rng = random.Random(8)
    stored = [("p1", "A"), ("p2", "B"), ("p3", "C")]
    if wanted == "one":
        saves = [(seq, None, "X") for seq in range(150)]
    else:
        saves = [(seq, rng.choice([None, "p1", "p2", "p3", "p9", f"p_{rng.randrange(80)}"]), rng.choice("ABCDEFGH")) for seq in range(120)]
    products = load_table(spark, _root(), "products").limit(0).unionByName(
        spark.createDataFrame([(p, "Milk", s) for p, s in stored], "id string, name string, sku string"), allowMissingColumns=True
    )
    feed = spark.createDataFrame([_save(seq, target, name="Milk", sku=sku, mrp=2, salePrice=1) for seq, target, sku in saves], FEED)
    rounds, decide = [], operator._round
    monkeypatch.setattr(operator, "_round", lambda *args: rounds.append(1) or decide(*args))
    out, rejects = apply_product_saves(products, with_body(feed))
    assert ({r.id: r.sku for r in out.collect()}, {r.seq for r in rejects.collect()}) == model(stored, saves)
    assert wanted != "one" or len(rounds) <= 3


def _root():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_saves_on_the_feed_keep_skus_unique(spark, sf_dir):
    from cartwheel.plans.stock import run_apply_product_saves

    out = run_apply_product_saves(spark, sf_dir)
    assert out.columns == [f.name for f in schema("products").fields]
    assert out.count() >= load_table(spark, sf_dir, "products").count()
    assert out.groupBy("sku").count().filter(F.col("count") > 1).count() == 0
