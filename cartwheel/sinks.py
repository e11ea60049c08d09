"""Publishing job outputs as immutable, committed run folders.

A job writes every output of one run into a fresh folder and commits it by
writing a small manifest last. Readers take the newest committed run, so a
rerun replaces what readers see as a whole and a failed run is never seen.
Nothing is deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import WORKSPACE_CONF, ensure_checkpoint_dir

MANIFEST = "_manifest"


def output_root(spark: SparkSession) -> str:
    """``cartwheel.workspace`` when set, else ``cartwheel`` under the configured checkpoint folder.

    The configured folder is used rather than the per-session subfolder Spark
    creates inside it, so runs of different sessions share one root and the
    newest committed run is found across sessions.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return os.path.join(base or ensure_checkpoint_dir(spark), "cartwheel")


class Publication:
    """One run of a job: ``write`` each output, then ``commit``."""

    def __init__(self, spark: SparkSession, job: str, partition: str | None = None):
        self.spark = spark
        self.job = job
        self.partition = partition
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.run_id = f"run-{stamp}-{uuid.uuid4().hex[:8]}"
        parts = [output_root(spark), job] + ([partition] if partition else [])
        self.folder = os.path.join(*parts, self.run_id)
        self.outputs: dict[str, int] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
        """Write one output of this run and record its row count from the written files."""
        target = self.path(name)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self.outputs[name] = self.spark.read.format(fmt).schema(df.schema).load(target).count() if fmt != "json" else -1
        return target

    def commit(self) -> str:
        rows = [(self.run_id, name, n) for name, n in self.outputs.items()] or [(self.run_id, "", 0)]
        (
            self.spark.createDataFrame(rows, "run_id string, output string, rows bigint")
            .coalesce(1)
            .write.mode("errorifexists")
            .json(self.path(MANIFEST))
        )
        return self.folder


def latest_run(spark: SparkSession, job: str, partition: str | None = None, root: str | None = None) -> str | None:
    """Folder of the newest committed run of ``job`` (and ``partition``), or None."""
    base = os.path.join(root or output_root(spark), job, *([partition] if partition else []))
    try:
        found = spark.read.json(os.path.join(base, "run-*", MANIFEST)).select(
            F.max("run_id").alias("run")
        ).first()
    except AnalysisException:
        return None
    return os.path.join(base, found["run"]) if found and found["run"] else None
