"""Physical plans: no Python in the hot path, filters and columns pushed to
the scan, rank filters cut before the exchange."""

import datetime as dt

from salesmart import jobs
from salesmart.plans import analytics


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small):
    for job in (jobs.fact_sales, jobs.report_customers, jobs.report_products, jobs.ingest_sales_drops,
                jobs.quality_report, jobs.sales_trend_monthly):
        p = plan(job(spark, small))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def _scan_schemas(df, table):
    lines = plan(df).splitlines()
    return [ln.split("ReadSchema: ", 1)[1] for ln in lines
            if "FileScan" in ln and f"/{table}.parquet" in ln and "ReadSchema: " in ln]


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    p = plan(jobs.silver_customers(spark, small))
    assert "PushedFilters: [IsNotNull(cst_id)]" in p
    schemas = _scan_schemas(jobs.sales_trend_monthly(spark, small), "crm_sales_details")
    assert schemas and all("sls_ship_dt" not in s and "sls_due_dt" not in s for s in schemas)
    dated = _scan_schemas(jobs.top_customers(spark, small), "crm_sales_details")
    assert dated and all("sls_order_dt" not in s and "sls_ship_dt" not in s for s in dated)


def test_rank_filters_are_cut_before_the_exchange(spark, small):
    assert "WindowGroupLimit" in plan(jobs.rank_products(spark, small))
    assert "WindowGroupLimit" in plan(jobs.silver_customers(spark, small))


def test_surrogate_keys_number_by_range_not_in_one_partition(spark):
    from salesmart.operators import surrogate_key
    df = spark.range(200).selectExpr("id % 37 AS a", "id AS b")
    keyed = surrogate_key(df, ["a", "b"], "k", partitions=4)
    p = plan(keyed)
    # The rows were numbered where they were written, in four files; reading them needs no exchange or window.
    assert "Exchange" not in p and "Window" not in p
    assert len(keyed.inputFiles()) == 4
    assert [(r.a, r.b) for r in sorted(keyed.collect(), key=lambda r: r.k)] == sorted((k % 37, k) for k in range(200))
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 201))


FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"


def fact_rows(spark):
    day = dt.date(2024, 1, 31)
    return spark.createDataFrame([
        ("a", 1, 1, day, 10, 1), ("a", 1, 2, day, 10, 1), ("b", None, 1, day, 5, 1), ("b", None, None, day, 5, 1),
        ("c", 2, None, dt.date(2024, 3, 1), 7, 0)], FACT)


def test_reports_do_not_copy_lines_to_count_distinct_values(spark):
    fact = fact_rows(spark)
    products = spark.createDataFrame([(1, "x", "k", "s", 3)], "product_key long, product_name string, category string, subcategory string, cost int")
    customers = spark.createDataFrame([(1, "n", "f", "l", None)],
                                      "customer_key long, customer_number string, first_name string, last_name string, birthdate date")
    by_product, by_customer = analytics.report_products(fact, products), analytics.report_customers(fact, customers)
    assert "Expand" not in plan(by_product) and "Expand" not in plan(by_customer)
    assert {r.product_key: (r.total_orders, r.total_customers, r.total_sales) for r in by_product.collect()} == {
        1: (1, 2, 20), None: (1, 1, 10), 2: (1, 0, 7)}
    assert {r.customer_key: (r.total_orders, r.total_products, r.total_sales) for r in by_customer.collect()} == {
        1: (2, 1, 15), 2: (1, 1, 10), None: (2, 1, 12)}


def test_sales_by_country_count_each_value_once(spark):
    customers = spark.createDataFrame([(1, "Canada"), (2, "Canada")], "customer_key long, country string")
    found = analytics.sales_by_country(fact_rows(spark), customers)
    assert "Expand" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("Canada", 2024, 25, 2, 2), (None, 2024, 12, 2, 0)]


def test_cohorts_read_the_fact_once(spark):
    found = analytics.customer_cohort_retention(fact_rows(spark))
    assert plan(found).count("Scan ExistingRDD") == 1
    assert [tuple(r) for r in found.collect()] == [(2024, 1, 0, 2, 2, 1.0)]
