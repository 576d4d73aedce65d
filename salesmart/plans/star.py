"""Gold layer: customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys in a fixed global order
(:func:`salesmart.operators.surrogate_key`).  Every fact-to-dimension join is
a left join, so unmatched lines stay with NULL keys.  The product dimension and
the category lookup are broadcast only after their row count is proven small;
a larger customer dimension is joined by shuffle, with the lines of customers
that hold a large share of all lines split off and joined by broadcast
(:func:`salesmart.operators.lookup_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import DEFAULT_AS_OF
from salesmart.functions import prefer_source
from salesmart.operators import (
    broadcast_if_small, current_versions, lookup_join, surrogate_key, version_as_of,
)
from salesmart.plans.silver import SILVER_CTES, silver_demographics_sql


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers with ERP birth date, gender fallback and country.

    Joins are on the exact customer number; an ERP id present twice multiplies
    that customer's rows.  Keys follow ``cst_id, bdate, gen, cntry``.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")
    joined = (c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left")
              .join(loc, F.col("c.cst_key") == F.col("l_cid"), "left"))
    gender = prefer_source("cst_gender", "gen")
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        "bdate", "gen", "cntry", "cst_id")
    keyed = surrogate_key(rows, ["cst_id", "bdate", "gen", "cntry"], "customer_key")
    return keyed.select("customer_key", "customer_id", "customer_number", "first_name",
                        "last_name", "country", "marital_status", "gender", "birthdate",
                        "create_date")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category; keys follow start date,
    product number, then version id."""
    p = current_versions(products, "prd_end_dt")
    cat = broadcast_if_small(categories.select("id", "cat", "subcat", "maintenance"))
    rows = p.join(cat, p["cat_id"] == cat["id"], "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    keyed = surrogate_key(rows, ["start_date", "product_number", "product_id"], "product_key")
    return keyed.select("product_key", "product_id", "product_number", "product_name",
                        "category_id", "category", "subcategory", "maintenance", "cost",
                        "product_line", "start_date")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleansed order line with product and customer surrogate keys.

    Always the current product version; a natural key on several dimension
    rows multiplies the line.
    """
    pk = products.select(F.col("product_number").alias("__pn"), "product_key")
    ck = customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    joined = lookup_join(lookup_join(sales, pk, "sls_prd_key", "__pn"), ck, "sls_cust_id", "__cid")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def fact_sales_as_of(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines matched to the product version valid on the order date, with
    that version's cost and the line margin.

    Unlike :func:`fact_sales`, which always takes the current version, this
    looks up the version whose start-to-end range contains the order date
    (latest start, then largest id, when several do).
    """
    versions = products.select(F.col("prd_key").alias("__pkey"), F.col("prd_id").alias("product_id"),
                               F.col("prd_cost").alias("product_cost"),
                               F.col("prd_start_dt").alias("__start"),
                               F.col("prd_end_dt").alias("__end"))
    matched = version_as_of(sales, versions, "sls_prd_key", "sls_order_dt", "__pkey",
                            "__start", "__end", ["__start", "product_id"])
    ck = customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    joined = lookup_join(matched, ck, "sls_cust_id", "__cid")
    margin = (F.col("sls_sales").cast("long")
              - F.col("sls_quantity").cast("long") * F.col("product_cost").cast("long"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "product_id", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        "product_cost", margin.alias("margin"))


def gold_ctes(as_of: str = DEFAULT_AS_OF) -> str:
    """DuckDB CTEs for the silver tables, both dimensions and the fact."""
    silver = SILVER_CTES.replace(
        f"silver_demographics AS ({silver_demographics_sql()})",
        f"silver_demographics AS ({silver_demographics_sql(as_of)})")
    return silver + """,
dim_customers AS (
  SELECT row_number() OVER (ORDER BY c.cst_id ASC NULLS LAST, d.bdate ASC NULLS LAST,
                                     d.gen ASC NULLS LAST, l.cntry ASC NULLS LAST)::BIGINT AS customer_key,
         c.cst_id AS customer_id, c.cst_key AS customer_number,
         c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         l.cntry AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gender <> 'n/a' THEN c.cst_gender ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid),
dim_products AS (
  SELECT row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS LAST, p.prd_key ASC NULLS LAST,
                                     p.prd_id ASC NULLS LAST)::BIGINT AS product_key,
         p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory,
         k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories k ON p.cat_id = k.id
  WHERE p.prd_end_dt IS NULL),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)"""


GOLD_CTES = gold_ctes()

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM fact_sales"

FACT_SALES_AS_OF_SQL = f"""WITH {GOLD_CTES},
lines AS (SELECT row_number() OVER () AS line_id, * FROM silver_sales),
matches AS (
  SELECT l.line_id, p.prd_id, p.prd_cost,
         row_number() OVER (PARTITION BY l.line_id
                            ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC) AS rn
  FROM lines l JOIN silver_products p
    ON p.prd_key = l.sls_prd_key AND l.sls_order_dt IS NOT NULL
   AND p.prd_start_dt <= l.sls_order_dt
   AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= p.prd_end_dt))
SELECT l.sls_ord_num AS order_number, m.prd_id AS product_id, c.customer_key,
       l.sls_order_dt AS order_date, l.sls_sales AS sales_amount, l.sls_quantity AS quantity,
       m.prd_cost AS product_cost,
       l.sls_sales::BIGINT - l.sls_quantity::BIGINT * m.prd_cost::BIGINT AS margin
FROM lines l
LEFT JOIN matches m ON m.line_id = l.line_id AND m.rn = 1
LEFT JOIN dim_customers c ON l.sls_cust_id = c.customer_id
"""
