"""The request feed as a stream: de-duplicated by seq, parsed, counted per kind.

Copies of a seq may arrive at any later time, so de-duplication keeps every
seen seq in state (no watermark); on a cluster use the RocksDB state store,
which spreads that state over the shuffle partitions by seq. Parsed
commands and quarantined bodies go to one exactly-once Parquet file sink,
partitioned by validity and kind. Counts are complete-mode aggregates
written as committed batch snapshots.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import json as J
from cartwheel.sources.tables import schema
from cartwheel.streaming.snapshots import BatchSnapshots


def _source(spark: SparkSession, source: str, glob: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema("api_requests")).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def stream_request_feed(
    spark: SparkSession,
    source: str,
    out: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Run (or resume) the three queries over ``source``; return the per-kind summary."""
    raw = _source(spark, source, glob, max_files)
    rows = BatchSnapshots(spark, os.path.join(out, "rows"))
    _run(
        raw.groupBy("kind").agg(F.count(F.lit(1)).alias("rows")).writeStream.outputMode("complete").foreachBatch(rows.write),
        os.path.join(out, "checkpoint", "rows"),
        available_now,
    )
    once = _source(spark, source, glob, max_files).dropDuplicates(["seq"])
    parsed = once.withColumn("v", J.parse("body")).withColumn("valid", J.is_object(F.col("v")))
    _run(
        parsed.select(
            "valid", "kind", "seq", "ts", "actor_id", "target_id", "item_id",
            F.when(~F.col("valid"), F.col("body")).alias("raw_body"),
            F.when(F.col("valid"), F.col("v")).alias("body"),
        )
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("valid", "kind")
        .option("path", os.path.join(out, "commands")),
        os.path.join(out, "checkpoint", "commands"),
        available_now,
    )
    return feed_summary(spark, out)


def feed_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per-kind summary from the exactly-once command output and the raw row counts."""
    written = spark.read.parquet(os.path.join(out, "commands"))
    per_kind = written.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("valid")).alias("bad_bodies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    rows = BatchSnapshots(spark, os.path.join(out, "rows")).latest()
    return per_kind.join(rows, "kind").select(
        "kind", "requests", "bad_bodies", (F.col("rows") - F.col("requests")).alias("repeated_rows"), "first_ts", "last_ts"
    )
