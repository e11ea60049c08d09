"""Streams equal their batch twins, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from cartwheel.operators import ingest
from cartwheel.sources.tables import load_table
from cartwheel.streaming.request_feed import stream_request_feed


def _split(df, folder, parts, key):
    df.repartition(parts, key).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "*.parquet")))


def _feed_in(files, src):
    os.makedirs(src, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(src, os.path.basename(f)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_request_feed_stream_restarts_and_writes_each_seq_once(spark, sf_dir, tmp_path):
    feed = load_table(spark, sf_dir, "api_requests")
    # Spread rows by time so redelivered copies of a seq land in different, later files.
    files = _split(feed, str(tmp_path / "all"), 5, "ts")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _feed_in(files[:2], src)
    stream_request_feed(spark, src, out, max_files=1)
    _feed_in(files[2:], src)
    resumed = stream_request_feed(spark, src, out, max_files=1)
    batch = ingest.feed_summary(ingest.feed_requests(feed))
    assert _rows(resumed.select(*batch.columns)) == _rows(batch)
    written = spark.read.parquet(os.path.join(out, "commands"))
    assert written.count() == written.select("seq").distinct().count() == feed.select("seq").distinct().count()


def test_order_state_stream_restarts_and_equals_the_batch_replay(spark, sf_dir, tmp_path):
    from cartwheel.operators import replay
    from cartwheel.sources.feed import requests
    from cartwheel.streaming.order_state import stream_order_state

    orders = load_table(spark, sf_dir, "shop_orders")
    items = load_table(spark, sf_dir, "order_items")
    staff = load_table(spark, sf_dir, "staff_users")
    feed = load_table(spark, sf_dir, "api_requests")
    files = []
    bounds = [int(b) for b in feed.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)]
    edges = [-1, *bounds, 1 << 62]
    for k in range(4):
        part = feed.filter((F.col("seq") > edges[k]) & (F.col("seq") <= edges[k + 1]))
        folder = str(tmp_path / f"part{k}")
        part.coalesce(1).write.parquet(folder)
        files += glob.glob(os.path.join(folder, "*.parquet"))
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for k, f in enumerate(files):
        os.makedirs(src, exist_ok=True)
        target = os.path.join(src, f"part{k}.parquet")
        shutil.copy(f, target)
        # Files are picked up in modification-time order; make that the seq order.
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
        if k == 1:
            stream_order_state(spark, src, out, orders, items, staff, max_files=1, compact_every=2)
    streamed = stream_order_state(spark, src, out, orders, items, staff, max_files=1, compact_every=2)
    last = streamed.groupBy("order_id").agg(F.max_by("after", "batch").alias("after"))
    commands = replay.order_commands(requests(feed, replay.ORDER_COMMAND_KINDS), items)
    states, _, _ = replay.replay(orders, commands, staff)

    def key(df):
        return {r.order_id: tuple(r.after)[:-1] for r in df.collect()}

    assert key(last) == key(states)
    assert streamed.select("batch").distinct().count() == 4
