"""Products bought together, reordering customers and reconciliation, on made-up rows and whole deliveries."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from conftest import assert_matches_sql
from salesmart import jobs
from salesmart.plans import baskets, reconcile


@pytest.mark.parametrize("job, sql", [
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.reconcile_sources, reconcile.RECONCILE_SOURCES_SQL),
    (jobs.reconcile_sales_layers, reconcile.RECONCILE_SALES_LAYERS_SQL)])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_matches_sql(spark, data, job, sql, request):
    folder = request.getfixturevalue(data)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_pairs_of_large_orders_match_a_plain_count(spark):
    chance = random.Random(2)
    orders = {f"o{k}": chance.sample(range(60), chance.choice((1, 2, 5, 50))) for k in range(30)}
    rows = [(order, product) for order, products in orders.items() for product in products]
    found = baskets.shared_orders(spark.createDataFrame(rows, "order_number string, product_key long"), block_products=4)
    expected = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    assert {(r.a, r.b): r.orders_together for r in found.collect()} == expected


def test_repeated_lines_count_once(spark):
    lines = [("o1", 1), ("o1", 2), ("o1", 2), ("o2", 1), ("o2", 2), ("o2", 3), ("o3", 3), ("o3", 3)]
    for block in (1, 200):
        found = baskets.shared_orders(spark.createDataFrame(lines, "order_number string, product_key long"), block)
        assert {(r.a, r.b): r.orders_together for r in found.collect()} == {(1, 2): 2, (1, 3): 1, (2, 3): 1}


def test_layer_sums_add_up(spark, small):
    rows = jobs.reconcile_sales_layers(spark, small).collect()
    assert all(r.source_sales + r.repair_change + r.join_change == r.gold_sales for r in rows)
    w = jobs.warehouse(spark, small)
    assert sum(r.source_lines for r in rows) == w.raw("crm_sales_details").count()
    assert sum(r.gold_lines for r in rows) == w.fact_sales().count()


def test_scores_tell_reordering_customers_apart(spark, medium):
    rows = jobs.customer_reorder_scores(spark, medium).toPandas()
    assert rows["score"].between(0, 1).all() and rows["customer_key"].is_unique
    ranks, positive = rows["score"].rank(), rows["ordered_again"]
    n, m = positive.sum(), (~positive).sum()
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * m) >= 0.55
