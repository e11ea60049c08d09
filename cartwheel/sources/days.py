"""Tables kept in one folder per UTC day, so that a change rewrites only the days it touches.

Every version of a table is an index that names the folder of each day. A merge
writes the days it touches into new folders and commits an index that takes all
other days from the version before. Nothing is overwritten: readers see the old
version or the new one, and an interrupted merge is never seen.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.time import as_date
from cartwheel.sinks import Publication, latest_run
from cartwheel.sources.tables import schema

#: The folder of rows without a time. It sorts after all dates.
UNDATED = "undated"


@dataclass(frozen=True)
class DayTable:
    """One version of a store table. ``folders``: the folder that holds each day."""

    spark: SparkSession
    job: str
    table: str
    time: str = "created_at"
    folders: dict[str, str] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, job: str, table: str, time: str = "created_at") -> DayTable:
        """The newest committed version, without days if there is none."""
        run = latest_run(spark, job, f"table={table}")
        index = spark.read.parquet(os.path.join(run, "index")).collect() if run else []  # one row per day
        return cls(spark, job, table, time, {r["day"]: r["folder"] for r in index})

    def _day(self) -> Column:
        return F.coalesce(F.date_format(self.time, "yyyy-MM-dd"), F.lit(UNDATED))

    def read(self, since: str | dt.date | None = None) -> DataFrame:
        """The table, or its rows from day ``since`` on; folders of other days aren't opened."""
        wanted = [f for day, f in self.folders.items() if since is None or as_date(since).isoformat() <= day != UNDATED]
        return self._read(wanted)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema(self.table))
        return self.spark.read.schema(schema(self.table)).parquet(*sorted(folders))

    def _commit(self, rows: DataFrame, kept: dict[str, str]) -> DayTable:
        run = Publication(self.spark, self.job, f"table={self.table}")
        # Rebalancing gives each day few files, and splits a day that is too large for one task.
        path = run.write("days", rows.withColumn("_day", self._day()).hint("rebalance", "_day"), partition_by=["_day"])
        days = self.spark.read.schema("_day string").parquet(path).select("_day").distinct().collect()
        folders = kept | {r["_day"]: os.path.join(path, f"_day={r['_day']}") for r in days}
        run.write("index", self.spark.createDataFrame(sorted(folders.items()), "day string, folder string").coalesce(1))
        run.commit()
        return DayTable(self.spark, self.job, self.table, self.time, folders)

    def replace(self, rows: DataFrame) -> DayTable:
        """A version that holds ``rows`` only."""
        return self._commit(rows, {})

    def merge(self, changed: DataFrame, key: str = "id") -> DayTable:
        """A version in which ``changed`` rows replace those of the same key and day, or are added.

        Rows are whole, and a row's time never changes: it says where the old row is.
        """
        changed = changed.checkpoint()
        touched = {r[0] for r in changed.select(self._day()).distinct().collect()}  # one row per day
        if not touched:
            return self
        before = self._read([f for day, f in self.folders.items() if day in touched])
        rows = before.join(changed.select(key), key, "left_anti").select(*before.columns).unionByName(changed)
        return self._commit(rows, {day: f for day, f in self.folders.items() if day not in touched})
