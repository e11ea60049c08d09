"""Which request bodies count as JSON objects."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.functions import json as J
from cartwheel.sources.feed import with_body


def test_only_one_whole_object_counts(spark):
    # Deliberately broken bodies, made up for the test.
    good = ['{"a":1}', ' {"a":1} ', '{"a":2,"a":1}', '{"a":1,"b":{"c":[1,{}]}}']
    bad = ['{"a":1} xyz', '{"a":1}}', '{"a":1}] [', '{"a":1},{"a":1}', '{"a":1},"c":{}', '{"a":1', "", "[1]", "1", "null", None]
    rows = with_body(spark.createDataFrame([(b,) for b in good + bad], "body string"))
    got = [(r.ok, r.a) for r in rows.select("ok", F.when(F.col("ok"), J.text(F.col("v"), "a")).alias("a")).collect()]
    assert got == [(True, "1")] * len(good) + [(False, None)] * len(bad)
