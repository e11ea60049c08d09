"""Reports against DuckDB SQL over the same snapshot, plus boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import reports
from cartwheel.plans import reports as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.run_daily_sales, reports.DAILY_SALES_SQL),
    (jobs.run_dashboard_stats, reports.DASHBOARD_STATS_SQL),
    (jobs.run_order_status_counts, reports.ORDER_STATUS_COUNTS_SQL),
    (jobs.run_customer_value, reports.CUSTOMER_VALUE_SQL),
    (jobs.run_slot_bookings, reports.SLOT_BOOKINGS_SQL),
    (jobs.run_slot_availability, reports.SLOT_AVAILABILITY_SQL),
    (jobs.run_packer_counts, reports.PACKER_COUNTS_SQL),
    (jobs.run_recent_orders, reports.RECENT_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    n = assert_same(job(spark, sf_dir), sf_dir, sql)
    assert n > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _orders(spark, rows):
    schema = "id string, customer_id string, status string, total decimal(10,2), created_at timestamp, slot_id string"
    return spark.createDataFrame(rows, schema)


def test_daily_sales_window_is_inclusive_at_midnight(spark):
    start = dt.datetime(2026, 8, 17, tzinfo=dt.timezone.utc)
    rows = [
        ("o1", "c1", "delivered", Decimal("10.00"), start, "s1"),
        ("o2", "c1", "delivered", Decimal("20.00"), start - dt.timedelta(microseconds=1), "s1"),
        ("o3", "c1", "cancelled", Decimal("30.00"), start, "s1"),
        ("o4", "c1", "refunded", Decimal("5.00"), start + dt.timedelta(days=9), "s1"),
    ]
    out = {r.day: r for r in reports.daily_sales(_orders(spark, rows), "2026-08-24").collect()}
    assert out[dt.date(2026, 8, 17)].orders == 1
    assert out[dt.date(2026, 8, 17)].sales == Decimal("10.00")
    assert out[dt.date(2026, 8, 17)].label == "17 Aug"
    # No upper bound: a later order still counts.
    assert out[dt.date(2026, 8, 26)].sales == Decimal("5.00")
    assert dt.date(2026, 8, 16) not in out


def test_customer_value_counts_cancelled_but_does_not_spend_it(spark):
    ts = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    orders = _orders(
        spark,
        [
            ("o1", "c1", "delivered", Decimal("550"), ts, None),
            ("o2", "c1", "refunded", Decimal("543"), ts, None),
            ("o3", "c1", "cancelled", Decimal("600"), ts, None),
        ],
    )
    customers = spark.createDataFrame(
        [("c1", "9000000001", "Asha", None, "active", ts), ("c2", "9000000002", "Ravi", None, "blocked", ts)],
        "id string, mobile string, name string, email string, status string, created_at timestamp",
    )
    got = {r.id: r for r in reports.customer_value(customers, orders).collect()}
    assert (got["c1"].total_orders, got["c1"].total_spent) == (3, Decimal("1093.00"))
    assert (got["c2"].total_orders, got["c2"].total_spent, got["c2"].blocked) == (0, Decimal("0.00"), True)
    assert sorted(r.position for r in got.values()) == [1, 2]


def test_a_snapshot_with_a_changed_column_fails_the_read(spark, tmp_path):
    from cartwheel.sources.tables import SchemaMismatch, load_table

    # A made-up brands file whose logo column was renamed.
    spark.createDataFrame(
        [("b1", "Acme", None, None, "active", None, None)],
        "id string, name string, icon string, description string, status string, created_at timestamp, updated_at timestamp",
    ).write.parquet(str(tmp_path / "brands.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "brands")
