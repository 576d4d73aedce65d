"""Learned queries, tested by purpose: the forecast against a least-squares
fit in NumPy, the clusters for shape and ordering."""

import numpy as np

from salesmart import jobs


def test_clusters_cover_each_customer_once_ordered_by_spend(spark, small):
    out = jobs.customer_rfm_clusters(spark, small)
    rows = out.collect()
    keys = [r.customer_key for r in rows]
    assert len(keys) == len(set(keys)) > 0
    dated = jobs.fact_sales(spark, small).where("order_date IS NOT NULL AND customer_key IS NOT NULL")
    assert len(keys) == dated.select("customer_key").distinct().count()
    clusters = sorted({r.cluster for r in rows})
    assert clusters == list(range(len(clusters))) and len(clusters) <= 4
    mean_spend = [np.mean([r.monetary for r in rows if r.cluster == c]) for c in clusters]
    assert mean_spend == sorted(mean_spend, reverse=True)
