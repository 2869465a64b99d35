"""Approximate and sampling queries stay within their stated bounds of the exact answers."""

import math

import pytest

from orderlake.plans import baskets, orders, payments
from tests.helpers import sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customer_estimates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.month: (r.exact_orders, r.est_customers) for r in orders.run_approx_distinct_customers(spark, data_dir).collect()}
    _, exact = sql_rows(
        data_dir,
        "SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(DISTINCT order_id), COUNT(DISTINCT customer_id) "
        "FROM order_headers GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, n_orders, n_customers in exact:
        est_orders, est = got[month]
        assert est_orders == n_orders
        if n_customers < 100:
            assert est == n_customers
        else:
            assert abs(est - n_customers) <= 0.05 * n_customers


def _rank_ok(value, sorted_values, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_order_value_quantiles(spark, data_root):
    data_dir = f"{data_root}/odd"
    _, rows = sql_rows(data_dir, "SELECT status, CAST(total_amount AS DECIMAL(18,2)) FROM (SELECT DISTINCT * FROM order_headers)")
    groups = {}
    for status, total in rows:
        groups.setdefault(status, []).append(total)
    got = orders.run_approx_order_value_quantiles(spark, data_dir).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        values = sorted(groups[r.status])
        assert r.orders == len(values)
        assert _rank_ok(r.value, values, r.quantile)


def test_payment_latency_quantiles(spark, data_root):
    data_dir = f"{data_root}/odd"
    _, rows = sql_rows(
        data_dir,
        "SELECT p.payment_method, CAST(trunc((epoch_us(p.payment_date) - epoch_us(o.order_date)) / 1000000) AS BIGINT) "
        "FROM (SELECT DISTINCT * FROM payments) p JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) o USING (order_id)",
    )
    groups = {}
    for method, secs in rows:
        groups.setdefault(method, []).append(secs)
    got = payments.run_approx_payment_latency_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.payment_method])
        assert r.payments == len(values)
        assert _rank_ok(r.p50_seconds, values, 0.5) and _rank_ok(r.p90_seconds, values, 0.9)


def test_stratified_sample_bounds_and_values(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sample = orders.run_stratified_order_sample(spark, data_dir).collect()
    again = orders.run_stratified_order_sample(spark, data_dir).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    _, rows = sql_rows(data_dir, "SELECT DISTINCT order_id, customer_id, order_date, status, total_amount FROM order_headers")
    by_id = {r[0]: r for r in rows}
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + 1
    taken = {}
    for r in sample:
        assert tuple(r) == by_id[r.order_id]
        taken[r.status] = taken.get(r.status, 0) + 1
    for status, n in sizes.items():
        assert abs(taken.get(status, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_heavy_hitters_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.product_id: r.est_lines for r in baskets.run_heavy_hitter_products(spark, data_dir).collect()}
    _, rows = sql_rows(data_dir, "SELECT product_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1")
    n = sum(c for _, c in rows)
    for product, count in rows:
        if count >= 0.01 * n:
            assert product in got and abs(got[product] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert product not in got
