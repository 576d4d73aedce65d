"""Reconciliation after a load: do the sources, and the layers, agree?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import parse_int_date
from salesmart.plans.star import GOLD_CTES


def reconcile_sources(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per customer number: its rows in CRM, ERP demographics and ERP locations, and where they contradict each other.

    The three silver tables are tagged, put under each other and aggregated
    once; no join, so a number that repeats in one source multiplies nothing.
    Rows without a number are left out.
    """
    nothing = F.lit(None).cast("string")
    gen = F.upper(F.trim("gen"))
    rows = reduce(DataFrame.unionByName, [
        customers.select(F.col("cst_key").alias("customer_number"), F.lit("crm").alias("source"),
                         F.col("cst_gender").alias("gender"), F.lit(None).cast("date").alias("bdate"), nothing.alias("country")),
        demographics.select(F.col("cid").alias("customer_number"), F.lit("demographics").alias("source"),
                            F.when(gen.isin("M", "MALE"), "Male").when(gen.isin("F", "FEMALE"), "Female").alias("gender"),
                            "bdate", nothing.alias("country")),
        locations.select(F.col("cid").alias("customer_number"), F.lit("locations").alias("source"), nothing.alias("gender"),
                         F.lit(None).cast("date").alias("bdate"), F.nullif("cntry", F.lit("n/a")).alias("country")),
    ]).where(F.col("customer_number").isNotNull())

    def says(source: str, gender: str):
        return F.coalesce(F.bool_or((F.col("source") == source) & (F.col("gender") == gender)), F.lit(False))

    conflict = (says("crm", "Female") & says("demographics", "Male")) | (says("crm", "Male") & says("demographics", "Female"))
    return rows.groupBy("customer_number").agg(
        *[F.count_if(F.col("source") == source).alias(name) for source, name in (
            ("crm", "crm_rows"), ("demographics", "demographic_rows"), ("locations", "location_rows"))],
        conflict.alias("gender_conflict"),
        *[F.coalesce(F.min(c) != F.max(c), F.lit(False)).alias(name) for c, name in (
            ("bdate", "birthdate_conflict"), ("country", "country_conflict"))])


def reconcile_sales_layers(raw: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and amounts per order month in the extract, silver and gold, with what each step changed.

    All three layers use the month of the cleansed order date; lines without
    one are the row of month NULL.
    """
    layers = [("source", raw, parse_int_date("sls_order_dt"), "sls_sales"), ("silver", sales, F.col("sls_order_dt"), "sls_sales"),
              ("gold", fact, F.col("order_date"), "sales_amount")]
    totals = [
        rows.groupBy(F.trunc(date, "month").alias("order_month")).agg(
            F.count("*").alias("lines"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount")).withColumn("layer", F.lit(layer))
        for layer, rows, date, amount in layers]

    def of(layer: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("layer") == layer, F.col(column))), F.lit(0))

    return reduce(DataFrame.unionByName, totals).groupBy("order_month").agg(
        of("source", "lines").alias("source_lines"), of("source", "amount").alias("source_sales"),
        (of("silver", "amount") - of("source", "amount")).alias("repair_change"),
        (of("gold", "amount") - of("silver", "amount")).alias("join_change"),
        of("gold", "lines").alias("gold_lines"), of("gold", "amount").alias("gold_sales"))


RECONCILE_SOURCES_SQL = f"""WITH {GOLD_CTES},
numbers AS (SELECT cst_key AS n FROM silver_customers UNION SELECT cid FROM silver_demographics UNION SELECT cid FROM silver_locations),
c AS (SELECT cst_key AS n, count(*) AS rows, bool_or(cst_gender = 'Female') AS f, bool_or(cst_gender = 'Male') AS m
      FROM silver_customers GROUP BY 1),
d AS (SELECT cid AS n, count(*) AS rows, bool_or(upper(trim(gen, ' ')) IN ('F', 'FEMALE')) AS f,
             bool_or(upper(trim(gen, ' ')) IN ('M', 'MALE')) AS m, count(DISTINCT bdate) AS dates FROM silver_demographics GROUP BY 1),
l AS (SELECT cid AS n, count(*) AS rows, count(DISTINCT nullif(cntry, 'n/a')) AS countries FROM silver_locations GROUP BY 1)
SELECT n AS customer_number, coalesce(c.rows, 0) AS crm_rows, coalesce(d.rows, 0) AS demographic_rows,
       coalesce(l.rows, 0) AS location_rows, coalesce(c.f AND d.m, false) OR coalesce(c.m AND d.f, false) AS gender_conflict,
       coalesce(dates, 0) > 1 AS birthdate_conflict, coalesce(countries, 0) > 1 AS country_conflict
FROM numbers LEFT JOIN c USING (n) LEFT JOIN d USING (n) LEFT JOIN l USING (n) WHERE n IS NOT NULL
"""

RECONCILE_SALES_LAYERS_SQL = f"""WITH {GOLD_CTES},
raw AS (SELECT date_trunc('month', CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                 THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE END)::DATE AS order_month,
               count(*) AS source_lines, coalesce(sum(sls_sales), 0)::BIGINT AS source_sales FROM crm_sales_details GROUP BY 1),
s AS (SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, coalesce(sum(sls_sales), 0)::BIGINT AS silver_sales
      FROM silver_sales GROUP BY 1),
g AS (SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_lines,
             coalesce(sum(sales_amount), 0)::BIGINT AS gold_sales FROM fact_sales GROUP BY 1)
SELECT raw.order_month, source_lines, source_sales, s.silver_sales - source_sales AS repair_change,
       gold_sales - s.silver_sales AS join_change, gold_lines, gold_sales
FROM raw JOIN s ON raw.order_month IS NOT DISTINCT FROM s.order_month JOIN g ON raw.order_month IS NOT DISTINCT FROM g.order_month
"""
