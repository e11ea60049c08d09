"""Quality jobs: row, key and reference checks over all store tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.sinks import Publication
from cartwheel.sources.tables import STORE_TABLES, load_tables


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_tables(spark, root, STORE_TABLES)


def run_check_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rows(_tables(spark, root))


def run_check_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_keys(_tables(spark, root))


def run_check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_references(_tables(spark, root))


def run_nightly_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """All checks in one job; quarantine offending rows tagged with their rules, publish the clean rest.

    ``quarantine/<table>`` has the rows that break a rule, unchanged, with ``_table``
    and ``_rule``; ``clean/<table>`` has all others with the table's own columns. The
    violations are counted from the quarantine.
    """
    tables = _tables(spark, root)
    pub = Publication(spark, "nightly_quality_audit")
    tags = []
    for name, table in tables.items():
        tagged = quality.tag_rows(tables, name)
        broken = F.size("_rules") > 0
        path = pub.write(f"quarantine/{name}", tagged.filter(broken).select(*table.columns, F.lit(name).alias("_table"), F.col("_rules").alias("_rule")))
        pub.write(f"clean/{name}", tagged.filter(~broken).select(*table.columns))
        rows = spark.read.parquet(path)
        tags.append(rows.select(F.lit(name).alias("table"), quality.key_text(rows).alias("key"), F.explode("_rule").alias("rule")))
    path = pub.write("violations", quality.violation_counts(reduce(DataFrame.unionByName, tags)))
    pub.commit()
    return spark.read.parquet(path)
