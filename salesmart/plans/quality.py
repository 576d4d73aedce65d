"""Data-quality checks, profiles and the repair audit.

A check returns the offending rows; an empty result means it passes.  Profiles
list distinct values for review by eye.  ``quality_report`` runs every check
and reports its number of offending rows as one lazily built DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import DEFAULT_AS_OF
from salesmart.functions import parse_int_date, repair_price, repair_sales
from salesmart.plans.star import GOLD_CTES, gold_ctes

# ---------------------------------------------------------------- generic checks


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that are NULL or repeated, with their number of rows."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(key).isNull() | (F.col(count_name) > 1)))


def check_unique(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values on more than one row, with their number of rows."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def padded(c: str):
    """True when the text differs from itself with outer spaces removed."""
    return F.col(c) != F.trim(F.col(c))


def check_whitespace(df: DataFrame, cols: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` carries outer spaces; NULLs are not flagged."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(padded(c), F.lit(False)) for c in cols])
    out = df.where(cond)
    return out.select(*keep) if keep else out


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Values that are below 0 or NULL."""
    return df.where((F.col(col) < 0) | F.col(col).isNull()).select(col)


def check_validity_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start; NULL dates are not flagged."""
    return df.where(F.col(end) < F.col(start))


def check_int_date(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """``YYYYMMDD`` integers that are not plausible; 0 is shown as NULL."""
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return df.where(bad).select(F.nullif(c, F.lit(0)).alias(col))


def check_date_sequence(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` date comes after any of the ``later`` dates."""
    cond = reduce(lambda a, b: a | b,
                  [F.coalesce(F.col(first) > F.col(c), F.lit(False)) for c in later])
    return df.where(cond)


def check_sales_equation(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Distinct (sales, quantity, price) triples breaking sales = quantity x price,
    or holding a NULL or non-positive value; sorted ascending, NULLs last."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    bad = (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
           | (s.cast("long") != q.cast("long") * p.cast("long")))
    return (df.where(bad).select(sales, qty, price).distinct()
            .orderBy(s.asc_nulls_last(), q.asc_nulls_last(), p.asc_nulls_last()))


def check_date_range(df: DataFrame, col: str, lo: str, hi) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL is not flagged."""
    c = F.col(col)
    return df.where((c < F.lit(lo).cast("date")) | (c > F.lit(hi).cast("date"))).select(col).distinct()


def check_referential_integrity(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows missing a customer or a product, with both dimensions'
    columns prefixed ``c_`` and ``p_``."""
    orphans = fact.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    c = customers.select(*[F.col(x).alias("c_" + x) for x in customers.columns])
    p = products.select(*[F.col(x).alias("p_" + x) for x in products.columns])
    return (orphans.join(c, orphans["customer_key"] == c["c_customer_key"], "left")
            .join(p, orphans["product_key"] == p["p_product_key"], "left"))


def distinct_values(df: DataFrame, col: str, sort: bool = False) -> DataFrame:
    """Distinct values of one column, NULL included; sorted ascending if asked."""
    out = df.select(col).distinct()
    return out.orderBy(F.col(col).asc_nulls_last()) if sort else out


# ---------------------------------------------------------------- the warehouse's checks

def check_customer_ids(silver_customers: DataFrame) -> DataFrame:
    return check_primary_key(silver_customers, "cst_id")


def check_product_ids(silver_products: DataFrame) -> DataFrame:
    return check_primary_key(silver_products, "prd_id")


def check_customer_key_spaces(silver_customers: DataFrame) -> DataFrame:
    return check_whitespace(silver_customers, ["cst_key"], ["cst_key"])


def check_product_name_spaces(silver_products: DataFrame) -> DataFrame:
    return check_whitespace(silver_products, ["prd_nm"], ["prd_nm"])


def check_category_spaces(silver_categories: DataFrame) -> DataFrame:
    return check_whitespace(silver_categories, ["cat", "subcat", "maintenance"])


def check_product_cost(silver_products: DataFrame) -> DataFrame:
    return check_non_negative(silver_products, "prd_cost")


def check_product_validity(silver_products: DataFrame) -> DataFrame:
    return check_validity_order(silver_products, "prd_start_dt", "prd_end_dt")


def check_due_dates(raw_sales: DataFrame) -> DataFrame:
    return check_int_date(raw_sales, "sls_due_dt")


def check_sales_date_order(silver_sales: DataFrame) -> DataFrame:
    return check_date_sequence(silver_sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_consistency(silver_sales: DataFrame) -> DataFrame:
    return check_sales_equation(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def check_birthdates(silver_demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return check_date_range(silver_demographics, "bdate", "1924-01-01", as_of)


def check_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    return check_unique(dim_customers, "customer_key")


def check_product_key_unique(dim_products: DataFrame) -> DataFrame:
    return check_unique(dim_products, "product_key")


def check_dim_natural_keys(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural keys on several rows of their dimension (they multiply fact lines)."""
    c = (check_unique(dim_customers.where(F.col("customer_id").isNotNull()), "customer_id")
         .select(F.lit("dim_customers").alias("dimension"),
                 F.col("customer_id").cast("string").alias("natural_key"), "duplicate_count"))
    p = (check_unique(dim_products.where(F.col("product_number").isNotNull()), "product_number")
         .select(F.lit("dim_products").alias("dimension"),
                 F.col("product_number").alias("natural_key"), "duplicate_count"))
    return c.unionByName(p)


def check_fact_links(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    return check_referential_integrity(fact, dim_customers, dim_products)


def quality_report(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: its number of offending rows and whether it passed.

    Built as a union of per-check counts, so all checks run in one job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("failing_rows"))
             .select(F.lit(name).alias("check_name"), "failing_rows")
             for name, df in checks.items()]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failing_rows") == 0)


def profile_marital_status(silver_customers: DataFrame) -> DataFrame:
    return distinct_values(silver_customers, "cst_marital_status")


def profile_product_line(silver_products: DataFrame) -> DataFrame:
    return distinct_values(silver_products, "prd_line")


def profile_gender(silver_demographics: DataFrame) -> DataFrame:
    return distinct_values(silver_demographics, "gen")


def profile_country(silver_locations: DataFrame) -> DataFrame:
    return distinct_values(silver_locations, "cntry", sort=True)


def profile_maintenance(silver_categories: DataFrame) -> DataFrame:
    return distinct_values(silver_categories, "maintenance")


# ---------------------------------------------------------------- repair audit

AUDIT_RULES = ("order_date_nulled", "ship_date_nulled", "due_date_nulled", "sales_recomputed",
               "price_derived", "sales_null_after", "price_null_after", "still_inconsistent")


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """How many raw order lines each silver sales rule changed or left inconsistent.

    The silver values are recomputed next to the raw ones in the same
    projection (silver sales keeps every line in place), and all eight counts
    come from one aggregation pass.
    """
    r = raw_sales
    s_sales = repair_sales("sls_sales", "sls_quantity", "sls_price").cast("int")
    s_price = repair_price("sls_sales", "sls_quantity", "sls_price")
    s_q = F.col("sls_quantity")
    inconsistent = (s_sales.isNull() | s_q.isNull() | s_price.isNull() | (s_sales <= 0) | (s_q <= 0)
                    | (s_price <= 0) | (s_sales.cast("long") != s_q.cast("long") * s_price.cast("long")))
    conds = {
        "order_date_nulled": F.col("sls_order_dt").isNotNull() & parse_int_date("sls_order_dt").isNull(),
        "ship_date_nulled": F.col("sls_ship_dt").isNotNull() & parse_int_date("sls_ship_dt").isNull(),
        "due_date_nulled": F.col("sls_due_dt").isNotNull() & parse_int_date("sls_due_dt").isNull(),
        "sales_recomputed": ~s_sales.eqNullSafe(F.col("sls_sales")),
        "price_derived": F.col("sls_price").isNull() | (F.col("sls_price") <= 0),
        "sales_null_after": s_sales.isNull(),
        "price_null_after": s_price.isNull(),
        "still_inconsistent": inconsistent,
    }
    counts = r.agg(F.count(F.lit(1)).alias("__total"),
                   *[F.count(F.when(c, 1)).alias(k) for k, c in conds.items()])
    stacked = ", ".join(f"'{k}', {k}" for k in AUDIT_RULES)
    return (counts.selectExpr("__total", f"stack({len(AUDIT_RULES)}, {stacked}) AS (rule, lines)")
            .select("rule", F.col("lines").cast("long").alias("lines"),
                    F.try_divide("lines", "__total").alias("share")))


# ---------------------------------------------------------------- DuckDB statements

CHECK_CUSTOMER_IDS_SQL = f"""WITH {GOLD_CTES}
SELECT cst_id, count(*)::BIGINT AS row_count FROM silver_customers
GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
"""

CHECK_PRODUCT_IDS_SQL = f"""WITH {GOLD_CTES}
SELECT prd_id, count(*)::BIGINT AS row_count FROM silver_products
GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1
"""

CHECK_CUSTOMER_KEY_SPACES_SQL = f"""WITH {GOLD_CTES}
SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key, ' ')
"""

CHECK_PRODUCT_NAME_SPACES_SQL = f"""WITH {GOLD_CTES}
SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')
"""

CHECK_CATEGORY_SPACES_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM silver_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
"""

CHECK_PRODUCT_COST_SQL = f"""WITH {GOLD_CTES}
SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
"""

CHECK_PRODUCT_VALIDITY_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt
"""

CHECK_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

CHECK_SALES_DATE_ORDER_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

CHECK_SALES_EQUATION_SQL = f"""WITH {GOLD_CTES}
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR sls_sales::BIGINT <> sls_quantity::BIGINT * sls_price::BIGINT
ORDER BY sls_sales ASC NULLS LAST, sls_quantity ASC NULLS LAST, sls_price ASC NULLS LAST
"""


def check_birthdates_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""WITH {gold_ctes(as_of)}
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '{as_of}'
"""


CHECK_BIRTHDATES_SQL = check_birthdates_sql()

CHECK_CUSTOMER_KEY_UNIQUE_SQL = f"""WITH {GOLD_CTES}
SELECT customer_key, count(*)::BIGINT AS duplicate_count FROM dim_customers
GROUP BY customer_key HAVING count(*) > 1
"""

CHECK_PRODUCT_KEY_UNIQUE_SQL = f"""WITH {GOLD_CTES}
SELECT product_key, count(*)::BIGINT AS duplicate_count FROM dim_products
GROUP BY product_key HAVING count(*) > 1
"""

CHECK_DIM_NATURAL_KEYS_SQL = f"""WITH {GOLD_CTES}
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key,
       count(*)::BIGINT AS duplicate_count
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*)::BIGINT
FROM dim_products WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1
"""

_DIM_C = ("customer_key customer_id customer_number first_name last_name country marital_status "
          "gender birthdate create_date").split()
_DIM_P = ("product_key product_id product_number product_name category_id category subcategory "
          "maintenance cost product_line start_date").split()

CHECK_FACT_LINKS_SQL = f"""WITH {GOLD_CTES}
SELECT f.*, {', '.join(f'c.{x} AS c_{x}' for x in _DIM_C)},
       {', '.join(f'p.{x} AS p_{x}' for x in _DIM_P)}
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.customer_key IS NULL OR f.product_key IS NULL
"""

PROFILE_MARITAL_STATUS_SQL = f"WITH {GOLD_CTES}\nSELECT DISTINCT cst_marital_status FROM silver_customers"
PROFILE_PRODUCT_LINE_SQL = f"WITH {GOLD_CTES}\nSELECT DISTINCT prd_line FROM silver_products"
PROFILE_GENDER_SQL = f"WITH {GOLD_CTES}\nSELECT DISTINCT gen FROM silver_demographics"
PROFILE_COUNTRY_SQL = (f"WITH {GOLD_CTES}\nSELECT DISTINCT cntry FROM silver_locations "
                       "ORDER BY cntry ASC NULLS LAST")
PROFILE_MAINTENANCE_SQL = f"WITH {GOLD_CTES}\nSELECT DISTINCT maintenance FROM silver_categories"

#: The fifteen checks of the quality report, in report order, with their SQL.
CHECK_SQL = {
    "check_customer_ids": CHECK_CUSTOMER_IDS_SQL,
    "check_product_ids": CHECK_PRODUCT_IDS_SQL,
    "check_customer_key_spaces": CHECK_CUSTOMER_KEY_SPACES_SQL,
    "check_product_name_spaces": CHECK_PRODUCT_NAME_SPACES_SQL,
    "check_category_spaces": CHECK_CATEGORY_SPACES_SQL,
    "check_product_cost": CHECK_PRODUCT_COST_SQL,
    "check_product_validity": CHECK_PRODUCT_VALIDITY_SQL,
    "check_due_dates": CHECK_DUE_DATES_SQL,
    "check_sales_date_order": CHECK_SALES_DATE_ORDER_SQL,
    "check_sales_equation": CHECK_SALES_EQUATION_SQL,
    "check_birthdates": CHECK_BIRTHDATES_SQL,
    "check_customer_key_unique": CHECK_CUSTOMER_KEY_UNIQUE_SQL,
    "check_product_key_unique": CHECK_PRODUCT_KEY_UNIQUE_SQL,
    "check_dim_natural_keys": CHECK_DIM_NATURAL_KEYS_SQL,
    "check_fact_links": CHECK_FACT_LINKS_SQL,
}

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*)::BIGINT AS failing_rows, count(*) = 0 AS passed "
    f"FROM ({sql.strip()}) AS t_{i}"
    for i, (name, sql) in enumerate(CHECK_SQL.items()))

_RAW = "crm_sales_details"
_S = ("CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL "
      "AND sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT)) "
      "THEN sls_quantity::BIGINT * abs(sls_price::BIGINT) ELSE sls_sales END AS INTEGER)")
_P = ("CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales::BIGINT // nullif(sls_quantity, 0) "
      "ELSE sls_price END AS INTEGER)")


def _nulled(c: str) -> str:
    return (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (length(CAST({c} AS VARCHAR)) = 8 "
            f"AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NOT NULL))")


SALES_REPAIR_AUDIT_SQL = f"""WITH x AS (SELECT *, {_S} AS s2, {_P} AS p2 FROM {_RAW}),
c AS (SELECT count(*) AS total,
  {_nulled('sls_order_dt')} AS order_date_nulled,
  {_nulled('sls_ship_dt')} AS ship_date_nulled,
  {_nulled('sls_due_dt')} AS due_date_nulled,
  count(*) FILTER (WHERE s2 IS DISTINCT FROM sls_sales) AS sales_recomputed,
  count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0) AS price_derived,
  count(*) FILTER (WHERE s2 IS NULL) AS sales_null_after,
  count(*) FILTER (WHERE p2 IS NULL) AS price_null_after,
  count(*) FILTER (WHERE s2 IS NULL OR sls_quantity IS NULL OR p2 IS NULL OR s2 <= 0 OR sls_quantity <= 0
                   OR p2 <= 0 OR s2::BIGINT <> sls_quantity::BIGINT * p2::BIGINT) AS still_inconsistent
  FROM x)
SELECT rule, lines::BIGINT AS lines, lines::DOUBLE / total AS share
FROM c UNPIVOT (lines FOR rule IN ({', '.join(AUDIT_RULES)}))
"""
