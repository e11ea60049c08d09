"""Distributed positions equal plain window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.order import position, ranked


@pytest.mark.parametrize("keys", [[], ["kind"], ["kind", "half"]])
def test_positions_equal_a_plain_window(spark, keys):
    # Most rows are in one group; some have no group.
    rows = spark.range(5000).select(
        "id", F.when(F.col("id") % 7 == 0, F.col("id") % 5).when(F.col("id") % 11 > 0, F.lit(9)).alias("kind"),
        (F.col("id") % 2).alias("half"), F.hash("id").alias("value"),
    )
    order = [F.col("value").desc(), F.col("id")]
    got = ranked(rows, order, keys)
    want = rows.withColumn("position", position(order, keys))
    assert got.columns == want.columns and got.count() == 5000 and got.exceptAll(want).isEmpty()
    assert ranked(rows.limit(0), order, keys).collect() == []
