"""Approximate queries within their stated tolerances of the exact answers."""

import math

from conftest import duck
from salesmart import jobs
from salesmart.plans.analytics import SALES_TREND_MONTHLY_SQL
from salesmart.plans.approx import APPROX_ORDER_VALUE_QUANTILES_SQL


def test_monthly_customers_within_five_percent(spark, medium):
    got = {(r.order_year, r.order_month): (r.approx_customers, r.total_sales)
           for r in jobs.approx_monthly_customers(spark, medium).collect()}
    exact = {(r[0], r[1]): (r[3], r[2]) for r in duck(medium).execute(SALES_TREND_MONTHLY_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, (approx, sales) in got.items():
        assert abs(approx - exact[k][0]) <= 0.05 * exact[k][0]
        assert sales == exact[k][1]


def test_order_value_quantiles_within_tolerance(spark, medium):
    con = duck(medium)
    exact = {r[0]: r for r in con.execute(APPROX_ORDER_VALUE_QUANTILES_SQL).fetchall()}
    for r in jobs.approx_order_value_quantiles(spark, medium).collect():
        e = exact[r.order_year]
        assert r.orders == e[1]
        for got, want in zip((r.p50, r.p90, r.p99), e[2:]):
            assert abs(got - want) <= 0.05 * abs(want) or math.isclose(got, want)


def test_heavy_hitters_exact_threshold(spark, medium):
    rows = jobs.approx_top_products(spark, medium).collect()
    total = jobs.fact_sales(spark, medium).where("product_key IS NOT NULL AND quantity IS NOT NULL") \
        .agg({"quantity": "sum"}).first()[0]
    assert rows and all(r.est_quantity >= 0.01 * total for r in rows)
