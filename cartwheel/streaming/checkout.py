"""Checkout as carts arrive: the streaming twin of the whole checkout job.

Each micro-batch prices, admits and places its carts against the stock and
coupon uses left by earlier batches, numbers its orders after every order
placed so far, and commits its outputs under its batch id, so a batch
replayed after a restart changes nothing. A seq already decided in an
earlier batch (a redelivered copy) is skipped.

Pricing checks each line against the stock at the start of the batch, where
the batch job checks the snapshot; a cart that fails for stock is rejected
with 'out_of_stock' either way.

Every ``compact_every`` batches the batch also commits a base: the latest
stock and coupon values, the highest order id and every decided seq, so a
batch reads the newest base and only the outputs of later batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import checkout
from cartwheel.sources.feed import with_body
from cartwheel.sources.tables import schema
from cartwheel.streaming.snapshots import BatchLedger


def _replace(table: DataFrame, latest: DataFrame | None, column: str) -> DataFrame:
    if latest is None:
        return table
    j = table.join(latest.select(F.col("id").alias("_lid"), F.col("value").alias("_v")), table["id"] == F.col("_lid"), "left")
    return j.select(*[F.coalesce(F.col("_v"), table[c]).cast("int").alias(c) if c == column else table[c] for c in table.columns])


class CheckoutStream:
    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], out: str, compact_every: int = 8):
        self.spark = spark
        self.t = tables
        self.compact_every = compact_every
        self.ledger = BatchLedger(spark, os.path.join(out, "ledger"))

    def _values(self, before: int) -> DataFrame | None:
        changes = self.ledger.since_base("changes", "base_changes", before)
        if changes is None:
            return None
        return changes.groupBy("kind", "id").agg(F.max_by("after", "_batch").alias("after"))

    def _latest(self, kind: str, before: int) -> DataFrame | None:
        values = self._values(before)
        if values is None:
            return None
        return values.filter(F.col("kind") == kind).select("id", F.col("after").alias("value"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.done(batch_id):
            return
        t = self.t
        products = _replace(t["products"], self._latest("product", batch_id), "stock").checkpoint(eager=True)
        coupons = _replace(t["coupons"], self._latest("coupon", batch_id), "used_count").checkpoint(eager=True)
        placed_before = self.ledger.since_base("orders", "base_orders", batch_id)
        orders = t["shop_orders"].select("id")
        if placed_before is not None:
            orders = orders.unionByName(placed_before.select("id"))
        outcomes = self.ledger.since_base("outcome", "base_seen", batch_id)
        reqs = batch.filter(F.col("kind") == "checkout").dropDuplicates(["seq"])
        if outcomes is not None:
            reqs = reqs.join(outcomes.select("seq"), "seq", "left_anti")
        carts = checkout.parse_carts(with_body(reqs)).checkpoint(eager=True)
        priced = checkout.price_carts(carts, t["addresses"], t["delivery_slots"], products, coupons).checkpoint(eager=True)
        accepted = checkout.admit_carts(priced, carts, products).checkpoint(eager=True)
        placed = checkout.place_orders(
            accepted, priced, carts, orders, t["customers"], t["addresses"], t["delivery_slots"], coupons
        ).checkpoint(eager=True)
        changes = checkout.consume_stock_and_coupons(accepted, priced, carts, products, coupons)
        outcome = priced.select("seq", "reason").join(
            accepted.select("seq", F.col("reason").alias("_admit")), "seq", "left"
        ).join(placed.select("seq", F.col("id").alias("order_id"), "total"), "seq", "left")
        outputs = {
            "orders": placed,
            "order_items": checkout.placed_lines(placed, carts, products, t["order_items"]),
            "payments": checkout.placed_payments(placed),
            "changes": changes,
            "outcome": outcome.select("seq", F.coalesce("reason", "_admit").alias("reason"), "order_id", "total"),
        }
        compact = (batch_id + 1) % self.compact_every == 0
        if compact:
            now = F.lit(batch_id).cast("bigint").alias("_batch")
            values = self._values(batch_id)
            fresh = changes.select("kind", "id", "after", now)
            merged = fresh if values is None else values.select("kind", "id", "after", F.lit(-1).cast("bigint").alias("_batch")).unionByName(fresh)
            outputs["base_changes"] = merged.groupBy("kind", "id").agg(F.max_by("after", "_batch").alias("after"))
            ids = orders.unionByName(placed.select("id"))
            outputs["base_orders"] = checkout_next_id(ids)
            seen = outcome.select("seq")
            outputs["base_seen"] = seen if outcomes is None else outcomes.select("seq").unionByName(seen)
        self.ledger.write(batch_id, outputs, base=compact)


def checkout_next_id(ids: DataFrame) -> DataFrame:
    """One row holding the highest numeric order id among ``ids`` (enough to number the next orders)."""
    digits = F.regexp_extract("id", rf"^{checkout.ORDER_PREFIX}(\d+)$", 1)
    top = ids.select(F.when(digits != "", digits.try_cast("decimal(38,0)")).alias("_n")).agg(F.max("_n").alias("_n"))
    return top.filter(F.col("_n").isNotNull()).select(
        F.concat(F.lit(checkout.ORDER_PREFIX), F.col("_n").cast("string")).alias("id")
    )


def stream_checkout(
    spark: SparkSession,
    source: str,
    out: str,
    tables: dict[str, DataFrame],
    glob: str = "*.parquet",
    max_files: int | None = None,
    compact_every: int = 8,
) -> DataFrame:
    """Run (or resume) the checkout stream; return the outcome of every cart decided so far."""
    reader = spark.readStream.schema(schema("api_requests")).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    job = CheckoutStream(spark, tables, out, compact_every)
    (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
        .foreachBatch(job.process)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return job.ledger.read("outcome")
