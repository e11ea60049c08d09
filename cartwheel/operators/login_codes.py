"""The sweep that decides which one-time login codes verify."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sweep_codes(events: DataFrame, scope: list[str], lifetime_minutes: int) -> DataFrame:
    """(seq, mobile, code_seq, valid) for every attempt among ``events``.

    Events (seq, ts, is_issue, code and the ``scope`` columns) are taken in seq
    order within a scope. An attempt meets the unused, live code with the latest
    time; if it is right, the code is used up. Rows stream through the task,
    which holds only codes that an attempt still to come could meet.
    """
    life = lifetime_minutes * 60 * 1_000_000
    coming = Window.partitionBy(*scope).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.unix_micros("ts")
    rows = events.select(
        *scope, "seq", at.alias("at"), "is_issue", "code", F.min(F.when(~F.col("is_issue"), at)).over(coming).alias("earliest")
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, live = None, []  # live codes as (time, seq, code), in order
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("seq", "at", "is_issue", "code", "earliest")]
            found = []
            for key, mobile, seq, ts, is_issue, code, earliest in zip(
                zip(*(batch.column(name).to_pylist() for name in scope), strict=True), batch.column("mobile").to_pylist(), *columns, strict=True
            ):
                if key != last:
                    last, live = key, []
                if is_issue:
                    if earliest is not None and earliest < ts + life:
                        insort(live, (ts, seq, code))
                    continue
                del live[: bisect_right(live, earliest - life, key=lambda c: c[0])]
                k = bisect_right(live, ts, key=lambda c: c[0]) - 1
                met = live[k] if k >= 0 and ts < live[k][0] + life else None
                valid = met is not None and code is not None and met[2] == code
                if valid:
                    del live[k]
                found.append((seq, mobile, met and met[1], valid))
            if found:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)], names=["seq", "mobile", "code_seq", "valid"]
                )

    # The window has brought each scope into one task; sorting there needs no other shuffle.
    return rows.sortWithinPartitions(*scope, "seq").mapInArrow(sweep, "seq bigint, mobile string, code_seq bigint, valid boolean")
