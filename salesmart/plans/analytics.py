"""Analytics over the star schema: trends, rankings, segments and reports.

Aggregations run on the fact first and attach dimension attributes to the
(much smaller) aggregated rows afterwards: grouping by a surrogate key and then
joining the dimension on that key gives the same groups as joining first,
because each key is on one dimension row.  Each ``*_SQL`` constant states the
query in DuckDB SQL over the raw extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import DEFAULT_AS_OF
from salesmart.functions import (
    age_group, age_years, avg_monthly_value, avg_order_value, avg_selling_price, completed_months,
    cost_band, customer_segment, product_segment, recency_day_part, recency_months,
)
from salesmart.plans.star import GOLD_CTES, gold_ctes
from salesmart.sources.storage import materialize


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _grouped(lines: DataFrame, keys: list[str], measures: list[Column], distinct: dict[str, str]) -> DataFrame:
    """``measures`` of the lines per ``keys``, and for each name in ``distinct`` the number of its column's distinct values.

    Every count reads its own narrow columns of ``lines``, which should be
    stored. In a single pass, each line would be copied for every count, and
    each copy would take up memory for all measures.
    """
    parts = [lines.groupBy(*keys).agg(*measures)] + [
        lines.select(*keys, column).distinct().groupBy(*keys).agg(F.count(column).alias(name))
        for name, column in distinct.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rows.columns if c not in keys])


# ---------------------------------------------------------------- trends

def sales_trend_monthly(fact: DataFrame) -> DataFrame:
    """Total sales, distinct customers and quantity per calendar month, in date order."""
    return (_dated(fact)
            .groupBy(F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_year", "order_month"))


_MONTHLY_BODY = """
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2"""

SALES_TREND_MONTHLY_SQL = f"WITH {GOLD_CTES}{_MONTHLY_BODY}\nORDER BY 1, 2\n"


def sales_trend_labelled(fact: DataFrame) -> DataFrame:
    """The monthly trend keyed by a 'yyyy-Mon' label, sorted as text."""
    return (_dated(fact)
            .groupBy(F.date_format("order_date", "yyyy-MMM").alias("order_date"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_date"))


SALES_TREND_LABELLED_SQL = f"""WITH {GOLD_CTES}
SELECT strftime(order_date, '%Y-%b') AS order_date,
       sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def sales_month_over_month(fact: DataFrame) -> DataFrame:
    """The monthly trend with the previous calendar month's sales and the change.

    The window runs over one row per month, so its single partition is bounded
    by the number of months, not by the number of lines.
    """
    monthly = sales_trend_monthly(fact)
    idx = F.col("order_year") * 12 + F.col("order_month")
    w = Window.orderBy("order_year", "order_month")
    prev_idx = F.lag(idx).over(w)
    prev_sales = F.when(prev_idx == idx - 1, F.lag("total_sales").over(w))
    out = monthly.withColumn("prev_month_sales", prev_sales.cast("long"))
    change = F.col("total_sales") - F.col("prev_month_sales")
    return (out.withColumn("mom_change", change)
            .withColumn("mom_pct", F.when(F.col("prev_month_sales") != 0,
                                          F.col("mom_change").cast("double")
                                          / F.col("prev_month_sales")))
            .orderBy("order_year", "order_month"))


SALES_MONTH_OVER_MONTH_SQL = f"""WITH {GOLD_CTES},
m AS ({_MONTHLY_BODY})
SELECT m.*, p.total_sales AS prev_month_sales,
       m.total_sales - p.total_sales AS mom_change,
       CASE WHEN p.total_sales <> 0 THEN (m.total_sales - p.total_sales)::DOUBLE / p.total_sales END AS mom_pct
FROM m LEFT JOIN m AS p
  ON p.order_year * 12 + p.order_month = m.order_year * 12 + m.order_month - 1
ORDER BY m.order_year, m.order_month
"""


# ---------------------------------------------------------------- rankings

def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue per product name over all lines (undated included); lines
    without a product form the NULL-name group."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("__rev"))
    names = products.select("product_key", "product_name")
    return (per_key.join(names, "product_key", "left")
            .groupBy("product_name")
            .agg(F.sum("__rev").cast("long").alias("total_revenue")))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue, highest first."""
    return (revenue_by_product_name(fact, products)
            .orderBy(F.col("total_revenue").desc_nulls_first(),
                     F.col("product_name").asc_nulls_last())
            .limit(n))


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue, lowest first."""
    return (revenue_by_product_name(fact, products)
            .orderBy(F.col("total_revenue").asc_nulls_last(),
                     F.col("product_name").asc_nulls_last())
            .limit(n))


def rank_products(fact: DataFrame, products: DataFrame, n: int = 5, dense: bool = False) -> DataFrame:
    """Product names ranked by revenue, keeping ranks up to ``n``.

    Ties share a rank; with ``dense`` no rank is skipped after a tie.  The filter
    sits directly on the rank, so Spark keeps only each partition's top ranks
    before the single-partition window.
    """
    name = "dense_rank_products" if dense else "rank_products"
    fn = F.dense_rank() if dense else F.rank()
    w = Window.orderBy(F.col("total_revenue").desc_nulls_first())
    return (revenue_by_product_name(fact, products)
            .withColumn(name, fn.over(w).cast("long"))
            .where(F.col(name) <= n)
            .orderBy(name, F.col("product_name").asc_nulls_last()))


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, with their names."""
    per_key = fact.groupBy("customer_key").agg(F.sum("sales_amount").cast("long").alias("total_revenue"))
    top = (per_key.orderBy(F.col("total_revenue").desc_nulls_first(),
                           F.col("customer_key").asc_nulls_last()).limit(n))
    names = customers.select("customer_key", "first_name", "last_name")
    return (top.join(names, "customer_key", "left")
            .select("customer_key", "first_name", "last_name", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("customer_key").asc_nulls_last()))


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders, fewest first."""
    per_key = fact.groupBy("customer_key").agg(F.countDistinct("order_number").alias("total_orders"))
    low = per_key.orderBy("total_orders", F.col("customer_key").asc_nulls_last()).limit(n)
    names = customers.select("customer_key", "first_name", "last_name")
    return (low.join(names, "customer_key", "left")
            .select("customer_key", "first_name", "last_name", "total_orders")
            .orderBy("total_orders", F.col("customer_key").asc_nulls_last()))


_REVENUE_BY_NAME_SQL = """
  SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name"""

TOP_PRODUCTS_SQL = f"""WITH {GOLD_CTES}, r AS ({_REVENUE_BY_NAME_SQL})
SELECT * FROM r ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5
"""

BOTTOM_PRODUCTS_SQL = f"""WITH {GOLD_CTES}, r AS ({_REVENUE_BY_NAME_SQL})
SELECT * FROM r ORDER BY total_revenue ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 5
"""

RANK_PRODUCTS_SQL = f"""WITH {GOLD_CTES}, r AS ({_REVENUE_BY_NAME_SQL})
SELECT * FROM (
  SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS FIRST)::BIGINT AS rank_products FROM r)
WHERE rank_products <= 5 ORDER BY rank_products, product_name ASC NULLS LAST
"""

RANK_PRODUCTS_DENSE_SQL = f"""WITH {GOLD_CTES}, r AS ({_REVENUE_BY_NAME_SQL})
SELECT * FROM (
  SELECT *, dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST)::BIGINT AS dense_rank_products FROM r)
WHERE dense_rank_products <= 5 ORDER BY dense_rank_products, product_name ASC NULLS LAST
"""

TOP_CUSTOMERS_SQL = f"""WITH {GOLD_CTES}
SELECT f.customer_key, c.first_name, c.last_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS FIRST, customer_key ASC NULLS LAST LIMIT 10
"""

LEAST_ACTIVE_CUSTOMERS_SQL = f"""WITH {GOLD_CTES}
SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number)::BIGINT AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
ORDER BY total_orders ASC, customer_key ASC NULLS LAST LIMIT 3
"""


# ---------------------------------------------------------------- segments

def product_cost_bands(products: DataFrame) -> DataFrame:
    """Number of current products per cost band, largest band first."""
    return (products.groupBy(cost_band("cost").alias("cost_range"))
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.col("total_products").desc(), "cost_range"))


PRODUCT_COST_BANDS_SQL = f"""WITH {GOLD_CTES}
SELECT CASE WHEN cost < 100 THEN 'below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'above 1000' END AS cost_range,
       count(product_key)::BIGINT AS total_products
FROM dim_products GROUP BY 1 ORDER BY total_products DESC, cost_range
"""


def customer_segment_counts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per spending segment, from history length and spend over all lines.

    ``customers`` is accepted for symmetry with the other reports; segments only
    need the fact's customer keys.
    """
    del customers
    per_key = (fact.groupBy("customer_key")
               .agg(F.sum("sales_amount").alias("total_spending"),
                    F.min("order_date").alias("first_order"),
                    F.max("order_date").alias("last_order")))
    seg = customer_segment(completed_months("first_order", "last_order"), F.col("total_spending"))
    return (per_key.groupBy(seg.alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.col("total_customers").desc(), "customer_segment"))


def _months_sql(a: str, b: str) -> str:
    return (f"(12 * (year({b}) - year({a})) + month({b}) - month({a}) "
            f"- CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)")


CUSTOMER_SEGMENT_COUNTS_SQL = f"""WITH {GOLD_CTES},
g AS (SELECT customer_key, sum(sales_amount) AS total_spending,
             {_months_sql('min(order_date)', 'max(order_date)')} AS lifespan
      FROM fact_sales GROUP BY customer_key)
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(customer_key)::BIGINT AS total_customers
FROM g GROUP BY 1 ORDER BY total_customers DESC, customer_segment
"""


# ---------------------------------------------------------------- reports

def report_customers(fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with dated sales: age, segments, recency, totals,
    lifespan and averages.  Lines without a customer form one row."""
    per_key = _grouped(_dated(fact), ["customer_key"], [
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")], {"total_orders": "order_number", "total_products": "product_key"})
    dim = customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    r = per_key.join(dim, "customer_key", "left")
    as_of_date = F.lit(as_of).cast("date")
    lifespan = completed_months("first_order_date", "last_order_date")
    name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    r = (r.withColumn("age", age_years("birthdate", as_of_date))
         .withColumn("lifespan", lifespan))
    return r.select(
        "customer_key", "customer_number",
        name.alias("customer_name"),
        "age",
        age_group("age").alias("age_group"),
        customer_segment("lifespan", "total_sales").alias("customer_segment"),
        "last_order_date",
        recency_day_part("last_order_date", as_of_date).alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_products", "lifespan",
        avg_order_value("total_sales", "total_orders", "sales").cast("long").alias("avg_order_value"),
        avg_monthly_value("total_sales", "lifespan").alias("avg_monthly_spend"))


def report_customers_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """DuckDB statement of :func:`report_customers`."""
    a = f"DATE '{as_of}'"
    return f"""WITH {gold_ctes(as_of)},
g AS (
  SELECT f.customer_key, c.customer_number,
         coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
         ({_months_sql('c.birthdate', a)} // 12)::INTEGER AS age,
         count(DISTINCT f.order_number)::BIGINT AS total_orders,
         count(DISTINCT f.product_key)::BIGINT AS total_products,
         sum(f.sales_amount)::BIGINT AS total_sales,
         sum(f.quantity)::BIGINT AS total_quantity,
         max(f.order_date) AS last_order_date,
         {_months_sql('min(f.order_date)', 'max(f.order_date)')}::INTEGER AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       last_order_date,
       (CASE WHEN day({a}) - day(last_order_date) < 0
             THEN day({a}) - day(last_order_date) + day(last_day(last_order_date))
             ELSE day({a}) - day(last_order_date) END)::INTEGER AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       (CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // nullif(total_orders, 0) END)::BIGINT
         AS avg_order_value,
       CASE WHEN lifespan = 0 THEN total_sales::DOUBLE ELSE total_sales::DOUBLE / lifespan END
         AS avg_monthly_spend
FROM g
"""


REPORT_CUSTOMERS_SQL = report_customers_sql()


def customer_segment_summary(report: DataFrame) -> DataFrame:
    """Customers and sales per segment of the customer report."""
    return (report.groupBy("customer_segment")
            .agg(F.count("customer_number").alias("total_customers"),
                 F.sum("total_sales").cast("long").alias("total_sales"))
            .orderBy(F.col("total_customers").desc(), "customer_segment"))


CUSTOMER_SEGMENT_SUMMARY_SQL = f"""WITH r AS ({REPORT_CUSTOMERS_SQL})
SELECT customer_segment, count(customer_number)::BIGINT AS total_customers,
       sum(total_sales)::BIGINT AS total_sales
FROM r GROUP BY 1 ORDER BY total_customers DESC, customer_segment
"""


def report_products(fact: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per product with dated sales: category, cost, recency, segment,
    totals and averages.  Lines without a product form one row."""
    per_key = _grouped(_dated(fact), ["product_key"], [
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        avg_selling_price("sales_amount", "quantity").alias("avg_selling_price")],
        {"total_orders": "order_number", "total_customers": "customer_key"})
    dim = products.select("product_key", "product_name", "category", "subcategory", "cost")
    r = per_key.join(dim, "product_key", "left").withColumn(
        "lifespan", completed_months("first_sale_date", "last_sale_date"))
    as_of_date = F.lit(as_of).cast("date")
    return r.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        recency_months("last_sale_date", as_of_date).alias("recency_in_months"),
        product_segment("total_sales").alias("product_segment"),
        "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
        "avg_selling_price",
        avg_order_value("total_sales", "total_orders", "orders").cast("long").alias("avg_order_revenue"),
        avg_monthly_value("total_sales", "lifespan").alias("avg_monthly_revenue"))


def report_products_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """DuckDB statement of :func:`report_products`."""
    a = f"DATE '{as_of}'"
    return f"""WITH {gold_ctes(as_of)},
g AS (
  SELECT f.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(f.order_date) AS last_sale_date,
         {_months_sql('min(f.order_date)', 'max(f.order_date)')}::INTEGER AS lifespan,
         count(DISTINCT f.order_number)::BIGINT AS total_orders,
         count(DISTINCT f.customer_key)::BIGINT AS total_customers,
         sum(f.sales_amount)::BIGINT AS total_sales,
         sum(f.quantity)::BIGINT AS total_quantity,
         round(avg(CASE WHEN f.quantity <> 0 THEN f.sales_amount::DECIMAL(20,0) / f.quantity END)
               ::DECIMAL(28,9), 1)::DOUBLE AS avg_selling_price
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       {_months_sql('last_sale_date', a)}::INTEGER AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
       (CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END)::BIGINT AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN total_sales::DOUBLE ELSE total_sales::DOUBLE / lifespan END
         AS avg_monthly_revenue
FROM g
"""


REPORT_PRODUCTS_SQL = report_products_sql()


def product_yearly_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product against the product's yearly average and its
    previous calendar year."""
    yearly = (_dated(fact).where(F.col("product_key").isNotNull())
              .groupBy(F.year("order_date").alias("order_year"), "product_key")
              .agg(F.sum("sales_amount").cast("long").alias("current_sales")))
    names = products.select("product_key", "product_name")
    y = yearly.join(names, "product_key", "left")
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    py = F.when(prev_year == F.col("order_year") - 1, F.lag("current_sales").over(by_year))
    out = (y.withColumn("avg_sales", F.avg("current_sales").over(per_product))
           .withColumn("py_sales", py.cast("long")))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return out.select(
        "order_year", "product_key", "product_name", "current_sales", "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease")
         .when(diff_py == 0, "No Change").alias("py_change"))


PRODUCT_YEARLY_PERFORMANCE_SQL = f"""WITH {GOLD_CTES},
y AS (SELECT year(f.order_date)::INTEGER AS order_year, f.product_key, p.product_name,
             sum(f.sales_amount)::BIGINT AS current_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL AND f.product_key IS NOT NULL
      GROUP BY 1, 2, 3),
a AS (SELECT y.*, avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales FROM y)
SELECT a.order_year, a.product_key, a.product_name, a.current_sales, a.avg_sales,
       a.current_sales - a.avg_sales AS diff_avg,
       CASE WHEN a.current_sales - a.avg_sales > 0 THEN 'Above Avg'
            WHEN a.current_sales - a.avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       p.current_sales AS py_sales,
       a.current_sales - p.current_sales AS diff_py,
       CASE WHEN a.current_sales - p.current_sales > 0 THEN 'Increase'
            WHEN a.current_sales - p.current_sales < 0 THEN 'Decrease'
            WHEN a.current_sales - p.current_sales = 0 THEN 'No Change' END AS py_change
FROM a LEFT JOIN y AS p ON p.product_key = a.product_key AND p.order_year = a.order_year - 1
"""


# ---------------------------------------------------------------- part-to-whole and cumulative

def category_sales_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's total sales and its share of all sales, largest first.

    Lines are totalled per product key first, so only one row per product
    meets the dimension; the grand total is a window over the category rows
    (one per category).  Lines without a product, or products without a
    category, form the NULL category.
    """
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("__s"))
    cats = products.select("product_key", "category")
    per_cat = (per_key.join(cats, "product_key", "left")
               .groupBy("category").agg(F.sum("__s").cast("long").alias("total_sales")))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return (per_cat.withColumn("share", F.try_divide(F.col("total_sales").cast("double"), grand))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last()))


CATEGORY_SALES_SHARE_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT p.category, sum(f.sales_amount)::BIGINT AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1)
SELECT category, total_sales, total_sales::DOUBLE / sum(total_sales) OVER () AS share
FROM c ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, distinct orders and distinct customers per customer country and
    order year, over dated lines.  Lines without a customer, or customers
    without a location, form the NULL country."""
    countries = customers.select("customer_key", "country")
    lines = _dated(fact).select(F.year("order_date").alias("order_year"), "customer_key",
                                "order_number", "sales_amount")
    located = materialize(lines.join(countries, "customer_key", "left"), "located-lines")
    return (_grouped(located, ["country", "order_year"], [F.sum("sales_amount").cast("long").alias("total_sales")],
                     {"total_orders": "order_number", "total_customers": "customer_key"})
            .orderBy(F.col("country").asc_nulls_last(), "order_year"))


SALES_BY_COUNTRY_SQL = f"""WITH {GOLD_CTES}
SELECT c.country, year(f.order_date)::INTEGER AS order_year, sum(f.sales_amount)::BIGINT AS total_sales,
       count(DISTINCT f.order_number)::BIGINT AS total_orders,
       count(DISTINCT f.customer_key)::BIGINT AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY c.country ASC NULLS LAST, order_year
"""


def sales_running_total(fact: DataFrame) -> DataFrame:
    """Monthly sales with the running total and the running average of monthly
    sales within each year (the window holds one row per month)."""
    monthly = (_dated(fact)
               .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
               .agg(F.sum("sales_amount").cast("long").alias("total_sales")))
    w = (Window.partitionBy("order_year").orderBy("order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.withColumn("running_total_sales", F.sum("total_sales").over(w).cast("long"))
            .withColumn("running_avg_sales", F.avg("total_sales").over(w))
            .orderBy("order_year", "order_month"))


SALES_RUNNING_TOTAL_SQL = f"""WITH {GOLD_CTES},
m AS (SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
             sum(sales_amount)::BIGINT AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(total_sales) OVER w::BIGINT AS running_total_sales, avg(total_sales) OVER w AS running_avg_sales
FROM m WINDOW w AS (PARTITION BY order_year ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_year, order_month
"""


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers per first-order month (cohort) and the share of each cohort
    that orders again ``months_since`` calendar months later.

    The fact is read once: a window over each customer's distinct months finds
    the first one, and a cohort's size is the number of its customers in month
    0, in which all of them ordered.
    """
    active = (_dated(fact).where(F.col("customer_key").isNotNull())
              .select("customer_key", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("m"))
              .distinct())
    counts = (active.withColumn("c", F.min("m").over(Window.partitionBy("customer_key")))
              .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    first_month = F.when(F.col("months_since") == 0, F.col("customers"))
    return (counts.withColumn("cohort_size", F.max(first_month).over(Window.partitionBy("c")))
            .select(F.floor(F.col("c") / 12).cast("int").alias("cohort_year"),
                    (F.pmod(F.col("c"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"),
                    "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort_year", "cohort_month", "months_since"))


CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {GOLD_CTES},
a AS (SELECT DISTINCT customer_key, year(order_date) * 12 + month(order_date) - 1 AS m
      FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS c FROM a GROUP BY customer_key),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c),
k AS (SELECT c.c, a.m - c.c AS months_since, count(*) AS customers FROM a JOIN c USING (customer_key) GROUP BY 1, 2)
SELECT (k.c // 12)::INTEGER AS cohort_year, (k.c % 12 + 1)::INTEGER AS cohort_month,
       k.months_since::INTEGER AS months_since, k.customers::BIGINT AS customers,
       s.cohort_size::BIGINT AS cohort_size, k.customers::DOUBLE / s.cohort_size AS retention
FROM k JOIN s USING (c)
ORDER BY cohort_year, cohort_month, months_since
"""


def shipping_delay_by_month(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per order month: lines with both dates,
    average and longest delay, and the share of lines shipped before they were
    ordered (a data-quality signal).  All measures combine map-side."""
    days = F.datediff("shipping_date", "order_date")
    lines = _dated(fact).where(F.col("shipping_date").isNotNull())
    return (lines.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(days).alias("avg_ship_days"),
                 F.max(days).alias("max_ship_days"),
                 (F.count(F.when(days < 0, 1)) / F.count(F.lit(1))).alias("early_share"))
            .orderBy("order_year", "order_month"))


SHIPPING_DELAY_BY_MONTH_SQL = f"""WITH {GOLD_CTES}
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       count(*)::BIGINT AS lines, avg(shipping_date - order_date) AS avg_ship_days,
       max(shipping_date - order_date)::INTEGER AS max_ship_days,
       count(*) FILTER (WHERE shipping_date < order_date)::DOUBLE / count(*) AS early_share
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""
