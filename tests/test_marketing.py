"""Marketing reports against SQL, and linked accounts against a one-at-a-time model."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from cartwheel.operators import marketing
from cartwheel.plans import marketing as jobs
from tests.oracle import assert_same

CASES = [(jobs.run_category_sales, marketing.CATEGORY_SALES_SQL), (jobs.run_coupon_results, marketing.COUPON_RESULTS_SQL)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), root, sql) > 0


def groups(uses):
    """Merge the accounts of every address, one address at a time."""
    of_address, group = defaultdict(set), {}
    for customer, address in uses:
        of_address[address].add(customer)
        group[customer] = {customer}
    for customers in of_address.values():
        merged = set().union(*(group[c] for c in customers))
        group.update(dict.fromkeys(merged, merged))
    return {
        (c, min(g), len(g), len({a for x, a in uses if x in g})) if len(g) < 50 else (c, min(g), len(g), None)
        for c, g in group.items() if len(g) > 1
    }


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_linked_accounts_equal_merging_one_address_at_a_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    uses = duckdb.sql(f"""
        SELECT customer_id, id FROM '{root}/addresses.parquet' WHERE customer_id IS NOT NULL AND id IS NOT NULL
        UNION SELECT customer_id, address_id FROM '{root}/shop_orders.parquet' WHERE customer_id IS NOT NULL AND address_id IS NOT NULL
    """).fetchall()
    got = {tuple(r) if r.accounts < 50 else (*r[:3], None) for r in jobs.run_linked_accounts(spark, root).collect()}
    assert got == groups(uses)


def test_accounts_are_linked_through_others(spark):
    addresses = spark.createDataFrame([("a1", "c1"), ("a1", "c2"), ("a3", "c4"), (None, "c4"), (None, "c5"), ("a9", None)], "id string, customer_id string")
    orders = spark.createDataFrame([("c2", "a2"), ("c3", "a2"), ("c3", "a2"), ("c3", None), ("c5", "a4")], "customer_id string, address_id string")
    got = sorted(tuple(r) for r in marketing.linked_accounts(orders, addresses).collect())
    assert got == [("c1", "c1", 3, 2), ("c2", "c1", 3, 2), ("c3", "c1", 3, 2)]
    assert marketing.linked_accounts(orders.limit(0), addresses.limit(0)).collect() == []
