"""Positions and small ordered lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def position(order: list[Column], partition: list[str] | None = None) -> Column:
    """1-based row_number over the given order, within ``partition``."""
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return F.row_number().over(w).cast("int")


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``position``.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each task
    keeps its own n best rows and only those reach the final merge.
    """
    ranked = df.orderBy(*order).limit(n)
    return ranked.withColumn("position", position(order))


def ranked(
    df: DataFrame, order: list[Column], partition: list[str] | None = None, name: str = "position"
) -> DataFrame:
    """Add a 1-based position by ``order`` (within ``partition``) without a hot task.

    A plain ``row_number`` window puts a whole group, or for a global order
    the whole table, into one task. Here rows are range-partitioned on
    (partition keys, sort key) and sorted, so a row's place is its place inside
    its range plus the sizes of all earlier ranges: one shuffle of the rows. A
    group holding a third of the table is spread over many ranges. ``order`` must
    be a strict total order, so end it with a unique column. NULL group keys form
    one group. Needs the session's checkpoint folder.
    """
    keys = list(partition or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    # Range bounds come from a sample of the input, whose order is not fixed
    # after a shuffle; the numbered rows are checkpointed once so that the
    # sizes and the rows they shift come from the same evaluation.
    numbered = df.repartitionByRange(parts, *by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    # These ids hold the partition above their lower 33 bits, and the place inside it below.
    placed = numbered.withColumn("_range", F.shiftright("_row", 33)).withColumn("_local", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
    earlier = Window.orderBy("_o_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(F.col("_range").alias("_o_range")).agg(F.count("*").alias("_size"))
    # One row per range: a size bounded by the partition count.
    offsets = F.broadcast(sizes.select("_o_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    placed = placed.join(offsets, F.col("_range") == F.col("_o_range")).withColumn("_at", F.col("_offset") + F.col("_local"))
    first = F.lit(0)
    if keys:
        starts = placed.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys]).agg(F.min("_at").alias("_first"))
        placed = placed.join(starts, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])
        first = F.col("_first")
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_at") - first + 1).cast("int").alias(name))


def exclusive_running_sums(
    df: DataFrame,
    key: str | list[str],
    order: str,
    values: dict[str, Column],
    bucket_width: int = 1 << 14,
    how: str = "sum",
) -> DataFrame:
    """Per ``key``, the sum of each value over all earlier rows by ``order`` (exclusive).

    A plain window would put every row of a key into one task, and a hot key
    (one product on a sixth of all cart lines) would stall. Rows are cut into
    buckets of ``bucket_width`` consecutive ``order`` values: bucket totals are
    summed per key (partial aggregation), prefixed over the few buckets of
    each key, and added to running sums inside each (key, bucket), whose size
    is bounded by the width. ``order`` must be an integral column, unique
    within a key. ``how="max"`` gives running maxima instead of sums (NULL
    when no earlier row has a value).
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = F.sum if how == "sum" else F.max
    zero = F.lit(0) if how == "sum" else F.lit(None)

    def combine(a: Column, b: Column) -> Column:
        return a + b if how == "sum" else F.greatest(a, b)

    b = F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket")
    staged = df.withColumn("_bucket", b)
    totals = staged.groupBy(*keys, "_bucket").agg(*[agg(c).alias(f"_t_{n}") for n, c in values.items()])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(agg(f"_t_{n}").over(before), zero).alias(f"_o_{n}") for n in values]
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        "*", *[F.coalesce(agg(c).over(inside), zero).alias(f"_l_{n}") for n, c in values.items()]
    )
    out = local.join(offsets, [*keys, "_bucket"])
    return out.select(
        *[c for c in df.columns], *[combine(F.col(f"_o_{n}"), F.col(f"_l_{n}")).alias(n) for n in values]
    )
