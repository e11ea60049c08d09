"""Report jobs: read the snapshot folder and run one report with its standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import couriers, reports
from cartwheel.sinks import Publication
from cartwheel.sources.tables import load_table

AS_OF = "2026-08-24"


def run_daily_sales(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    return reports.daily_sales(load_table(spark, root, "shop_orders"), as_of, days)


def run_dashboard_stats(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return reports.dashboard_stats(
        load_table(spark, root, "shop_orders"),
        load_table(spark, root, "customers"),
        load_table(spark, root, "products"),
        as_of,
    )


def run_order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_status_counts(load_table(spark, root, "shop_orders"))


def run_customer_value(spark: SparkSession, root: str, search: str | None = None) -> DataFrame:
    return reports.customer_value(load_table(spark, root, "customers"), load_table(spark, root, "shop_orders"), search)


def run_slot_bookings(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return reports.slot_bookings(load_table(spark, root, "delivery_slots"), load_table(spark, root, "shop_orders"), as_of)


def run_slot_availability(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return reports.slot_availability(
        load_table(spark, root, "delivery_slots"), load_table(spark, root, "shop_orders"), as_of
    )


def run_packer_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.packer_counts(load_table(spark, root, "shop_orders"))


def run_recent_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.recent_orders(load_table(spark, root, "shop_orders"), n)


def run_end_of_day_reports(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Compute the day's reports and publish each under a folder named for ``as_of``.

    The run is committed as a whole; a rerun for the same day becomes the
    newest committed run of that folder, so readers never see two runs mixed.
    """
    orders = load_table(spark, root, "shop_orders")
    staff = load_table(spark, root, "staff_users")
    outputs = {
        "daily_sales": reports.daily_sales(orders, as_of),
        "dashboard_stats": reports.dashboard_stats(
            orders, load_table(spark, root, "customers"), load_table(spark, root, "products"), as_of
        ),
        "order_status_counts": reports.order_status_counts(orders),
        "slot_bookings": reports.slot_bookings(load_table(spark, root, "delivery_slots"), orders, as_of),
        "courier_earnings": couriers.courier_earnings(orders, staff, as_of),
    }
    pub = Publication(spark, "end_of_day_reports", partition=f"as_of={as_of}")
    for name, df in outputs.items():
        pub.write(name, df)
    pub.commit()
    rows = [(name, pub.outputs[name]) for name in outputs]
    return spark.createDataFrame(rows, "report string, rows bigint")
