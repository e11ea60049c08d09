"""The raw API request feed as typed command tables.

``api_requests`` is append-only and may deliver a request twice; copies share
a ``seq`` and are identical, so one row per ``seq`` is kept. Requests apply in
``seq`` order, never ``ts`` order. Bodies are parsed once into a VARIANT
column ``v``; ``ok`` says whether the body is a complete JSON object.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import json as J


def requests(feed: DataFrame, kinds: Iterable[str] | str) -> DataFrame:
    """One row per request of the given kinds, with the parsed body.

    The kind filter reaches the Parquet scan; de-duplication by ``seq`` is a
    hash aggregate whose partial phase drops most copies map-side.
    """
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    picked = feed.filter(F.col("kind").isin(kinds)).dropDuplicates(["seq"])
    return with_body(picked)


def with_body(df: DataFrame) -> DataFrame:
    """Add the parsed body ``v`` and ``ok``. As in JavaScript, the last of repeated keys counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = J.parse("body")
    return df.withColumn("v", v).withColumn("ok", J.is_object(F.col("v")))
