"""Coupon jobs over the snapshot folder and the request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import promotions
from cartwheel.sinks import Publication
from cartwheel.sources.feed import requests
from cartwheel.sources.tables import load_table


def run_coupon_check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    checks = requests(load_table(spark, root, "api_requests"), "coupon_check")
    return promotions.coupon_check_outcomes(checks, load_table(spark, root, "coupons"))


def run_coupon_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    return promotions.coupon_payload_ingest(requests(load_table(spark, root, "api_requests"), "coupon_save"))


def run_append_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Append the coupons of admin payloads; publish the coupon table and the refused rows."""
    rows = run_coupon_payload_ingest(spark, root).withColumn("seq", F.substring("id", 3, 20).cast("bigint"))
    rows = rows.withColumn("id", F.concat(F.lit("cp_"), F.col("seq").cast("string")))
    outcome, coupons = promotions.append_coupons(load_table(spark, root, "coupons"), rows)
    pub = Publication(spark, "append_coupons")
    path = pub.write("outcomes", outcome)
    pub.write("coupons", coupons)
    pub.write("rejects", spark.read.parquet(path).filter("reason IS NOT NULL").select("seq", "reason"))
    pub.commit()
    return spark.read.parquet(path)
