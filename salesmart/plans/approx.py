"""Approximate dashboard measures: distinct customers per month, order-value
quantiles per year and heavy-hitter products.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) keep per-group state small and mergeable, so the aggregation
combines on the map side like a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.star import GOLD_CTES

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
#: Share of all quantity a product must hold to be reported.
HEAVY_HITTER_SHARE = 0.01


def approx_monthly_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact sales per calendar month."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
                 F.sum("sales_amount").cast("long").alias("total_sales"))
            .orderBy("order_year", "order_month"))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order value per year.

    An order's value is the sum of its dated lines; its year is that of its
    earliest line.  Orders are built by one aggregation on the order number.
    """
    orders = (fact.where(F.col("order_date").isNotNull())
              .groupBy("order_number")
              .agg(F.sum("sales_amount").alias("value"), F.min("order_date").alias("first_date"))
              .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(F.year("first_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
            .select("order_year", "orders",
                    F.col("__q")[0].cast("double").alias("p50"),
                    F.col("__q")[1].cast("double").alias("p90"),
                    F.col("__q")[2].cast("double").alias("p99"))
            .orderBy("order_year"))


def approx_top_products(fact: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all quantity sold, with their quantity.

    Per-product sums are exact here: a sum per key combines on the map side and
    leaves one row per product, which is as cheap as a sketch and has no error.
    The grand total is a single aggregate value.
    """
    lines = fact.where(F.col("product_key").isNotNull() & F.col("quantity").isNotNull())
    per_product = lines.groupBy("product_key").agg(F.sum("quantity").alias("qty"))
    total = lines.agg(F.sum("quantity")).first()[0] or 0
    return (per_product.where(F.col("qty") >= F.lit(share) * F.lit(total))
            .select("product_key", F.col("qty").cast("double").alias("est_quantity"))
            .orderBy(F.col("est_quantity").desc(), "product_key"))


APPROX_MONTHLY_CUSTOMERS_SQL = f"""WITH {GOLD_CTES}
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       count(DISTINCT customer_key)::DOUBLE AS approx_customers, sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def _exact_quantile(num: int) -> str:
    return f"max(value) FILTER (WHERE rn = ({num} * n + 99) // 100)::DOUBLE"


APPROX_ORDER_VALUE_QUANTILES_SQL = f"""WITH {GOLD_CTES},
o AS (SELECT order_number, sum(sales_amount) AS value, year(min(order_date))::INTEGER AS order_year
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_number HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY order_year) AS n FROM o)
SELECT order_year, count(*)::BIGINT AS orders, {_exact_quantile(50)} AS p50,
       {_exact_quantile(90)} AS p90, {_exact_quantile(99)} AS p99
FROM r GROUP BY order_year ORDER BY order_year
"""

APPROX_TOP_PRODUCTS_SQL = f"""WITH {GOLD_CTES},
l AS (SELECT * FROM fact_sales WHERE product_key IS NOT NULL AND quantity IS NOT NULL),
p AS (SELECT product_key, sum(quantity) AS qty FROM l GROUP BY product_key)
SELECT product_key, qty::DOUBLE AS est_quantity FROM p
WHERE qty >= 0.01 * (SELECT sum(quantity) FROM l)
ORDER BY est_quantity DESC, product_key
"""
