"""Invariants of the warehouse on the smallest delivery and on the odd copy."""

import pytest
from pyspark.sql import functions as F

from salesmart import jobs


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_silver_sales_keeps_every_line(spark, folder):
    w = jobs.warehouse(spark, folder)
    assert w.silver_sales().count() == w.raw("crm_sales_details").count()


def test_one_open_version_per_raw_product_key(spark, folder):
    w = jobs.warehouse(spark, folder)
    raw = w.raw("crm_prd_info").select("prd_id", F.col("prd_key").alias("raw_key"))
    opened = (w.silver_products().join(raw, "prd_id")
              .groupBy("raw_key").agg(F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open")))
    assert opened.where("open <> 1").count() == 0
    assert jobs.dim_products(spark, folder).count() == raw.select("raw_key").distinct().count()


def test_dimension_keys_are_one_to_n(spark, folder):
    for dim, key in ((jobs.dim_customers(spark, folder), "customer_key"),
                     (jobs.dim_products(spark, folder), "product_key")):
        stats = dim.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"),
                        F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        assert stats.n == stats.d == stats.hi and stats.lo == 1


def test_fact_rows_follow_join_multiplicity(spark, folder):
    w = jobs.warehouse(spark, folder)
    sales = w.silver_sales()
    per_product = w.dim_products().groupBy(F.col("product_number").alias("k")).count()
    per_customer = w.dim_customers().groupBy(F.col("customer_id").alias("c")).count()
    expected = (sales.join(per_product, sales["sls_prd_key"] == per_product["k"], "left")
                .withColumnRenamed("count", "mp")
                .join(per_customer, sales["sls_cust_id"] == per_customer["c"], "left")
                .select((F.coalesce("mp", F.lit(1)) * F.coalesce("count", F.lit(1))).alias("m"))
                .agg(F.sum("m")).first()[0])
    assert w.fact_sales().count() == expected
