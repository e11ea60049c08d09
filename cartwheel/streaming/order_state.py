"""Order state kept current as commands arrive: the streaming twin of the command replay.

Each micro-batch reads the state left by earlier batches (the snapshot with
each order's latest state from the ledger), rejects commands at or below the
highest seq already seen for their order as late or repeated, replays the
rest with the same rules as the batch replay, and commits the touched
orders' before and after rows, log rows and rejects under its batch id. A
batch replayed after a restart finds its id committed and does nothing.

The ledger holds one delta per touched order per batch. Every
``compact_every`` batches the batch also commits a *base*: the latest state
of every order touched so far. A batch reads the newest base and only the
deltas after it, so the work per batch stays bounded as the stream runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import replay
from cartwheel.sources.feed import with_body
from cartwheel.sources.tables import schema
from cartwheel.streaming.snapshots import BatchLedger


class OrderStateStream:
    def __init__(
        self, spark: SparkSession, orders: DataFrame, items: DataFrame, staff: DataFrame, out: str, compact_every: int = 8
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.orders = orders
        self.items = items
        self.staff = staff
        self.ledger = BatchLedger(spark, os.path.join(out, "ledger"))

    def latest(self, before: int) -> DataFrame | None:
        """(order_id, after, seen_seq, _batch): the newest committed state of every touched order."""
        rows = self.ledger.since_base("state", "base", before)
        if rows is None:
            return None
        return rows.groupBy("order_id").agg(
            F.max_by("after", "_batch").alias("after"), F.max("seen_seq").alias("seen_seq"), F.max("_batch").alias("_batch")
        )

    def current(self, before: int) -> tuple[DataFrame, DataFrame | None]:
        """(orders with the latest committed state applied, per-order highest seen seq)."""
        latest = self.latest(before)
        if latest is None:
            return self.orders, None
        return replay.apply_states(self.orders, latest), latest.select("order_id", "seen_seq")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.done(batch_id):
            return
        orders, seen = self.current(before=batch_id)
        feed = with_body(batch.filter(F.col("kind").isin(list(replay.ORDER_COMMAND_KINDS))).dropDuplicates(["seq"]))
        commands = replay.order_commands(feed, self.items)
        if seen is not None:
            commands = commands.join(seen, "order_id", "left")
            late = commands.filter(F.col("seq") <= F.col("seen_seq")).select("seq", F.lit("late").alias("reason"))
            commands = commands.filter(F.col("seen_seq").isNull() | (F.col("seq") > F.col("seen_seq"))).drop("seen_seq")
        else:
            late = None
        commands = commands.checkpoint(eager=True)
        states, log, rejects = replay.replay(orders, commands, self.staff)
        seen_now = commands.groupBy("order_id").agg(F.max("seq").alias("_batch_max"))
        delta = states.join(seen_now, "order_id", "left")
        if seen is not None:
            delta = delta.join(seen, "order_id", "left")
        else:
            delta = delta.withColumn("seen_seq", F.lit(None).cast("bigint"))
        delta = delta.select(
            "order_id", "before", "after", "applied",
            F.greatest(F.coalesce("seen_seq", F.lit(-1)), "_batch_max").alias("seen_seq"),
        )
        outputs = {"state": delta, "log": log, "rejects": rejects if late is None else rejects.unionByName(late)}
        compact = (batch_id + 1) % self.compact_every == 0
        if compact:
            previous = self.latest(before=batch_id)
            now = delta.select("order_id", "after", "seen_seq", F.lit(batch_id).cast("bigint").alias("_batch"))
            merged = now if previous is None else previous.unionByName(now)
            outputs["base"] = merged.groupBy("order_id").agg(
                F.max_by("after", "_batch").alias("after"), F.max("seen_seq").alias("seen_seq")
            )
        self.ledger.write(batch_id, outputs, base=compact)


def stream_order_state(
    spark: SparkSession,
    source: str,
    out: str,
    orders: DataFrame,
    items: DataFrame,
    staff: DataFrame,
    glob: str = "*.parquet",
    max_files: int | None = None,
    compact_every: int = 8,
) -> DataFrame:
    """Run (or resume) the command stream; return every committed before/after row."""
    reader = spark.readStream.schema(schema("api_requests")).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    job = OrderStateStream(spark, orders, items, staff, out, compact_every)
    (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
        .foreachBatch(job.process)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    changes = job.ledger.read("state")
    return changes.select(F.col("_batch").alias("batch"), "order_id", "before", "after", "applied") if changes is not None else None
