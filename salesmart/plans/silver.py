"""Silver layer: the six cleansed tables.

Each builder takes the raw extract as a DataFrame and returns the cleansed
table, stamped with one load time for the run.  Only customers and products
shuffle (once each, on their window key); the other four are single-stage
projections.  Each ``*_SQL`` constant states the same table in DuckDB SQL over
the raw extracts, registered under their own names; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import DEFAULT_AS_OF
from salesmart.functions import (
    cast_with_default, map_country, map_gender, map_product_line, null_future_dates,
    parse_int_date, remove_separator, repair_price, repair_sales, split_product_key,
    strip_prefix, trim_spaces,
)
from salesmart.operators import dedupe_latest, derive_validity


def load_time(load_ts: dt.datetime | None = None):
    """Literal load timestamp for ``dwh_create_date``: one value for the run."""
    ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.lit(ts).cast("timestamp_ntz").alias("dwh_create_date")


def stamp_load_time(df: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """``df`` with ``dwh_create_date``: one load time for every row of the run."""
    return df.select("*", load_time(load_ts))


def silver_customers(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Latest row per customer id, names trimmed, gender mapped.

    NULL ids are dropped.  The newest ``cst_create_date`` wins and a NULL date
    counts as newest; remaining ties go to the row whose other columns are
    smallest in column order (NULLs last).
    """
    tie = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender"]
    latest = dedupe_latest(
        raw, ["cst_id"],
        [F.col("cst_create_date").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in tie])
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        "cst_marital_status",
        map_gender("cst_gender").alias("cst_gender"),
        "cst_create_date",
        load_time(load_ts))


SILVER_CUSTOMERS_SQL = """
SELECT cst_id::BIGINT AS cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       cst_marital_status,
       CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gender,
       cst_create_date,
       localtimestamp::TIMESTAMP AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS LAST,
               cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
               cst_marital_status ASC NULLS LAST, cst_gender ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) AS t
WHERE rn = 1
"""


def _checked_cost(c):
    """Cost text as an integer; text that is not an integer fails the job."""
    text = F.trim(F.col(c))
    bad = text.isNotNull() & ~text.rlike(r"^[+-]?[0-9]+$")
    return F.when(bad, F.raise_error(F.concat(F.lit("crm_prd_info.prd_cost is not an integer: "),
                                               text)).cast("int")) \
        .otherwise(cast_with_default(c, "int", 0))


def silver_products(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Every product version with its key split, cost cast, line mapped and a
    validity end derived from the next version's start."""
    cat_id, number = split_product_key("prd_key")
    end = derive_validity(["prd_key"], "prd_start_dt", ["prd_id"])
    return raw.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        _checked_cost("prd_cost").alias("prd_cost"),
        map_product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        end.alias("prd_end_dt"),
        load_time(load_ts))


SILVER_PRODUCTS_SQL = """
SELECT prd_id::BIGINT AS prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(CAST(trim(prd_cost, ' ') AS INTEGER), 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Outher Sales' WHEN 'T' THEN 'Touring' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key
            ORDER BY prd_start_dt ASC NULLS LAST, prd_id) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       localtimestamp::TIMESTAMP AS dwh_create_date
FROM crm_prd_info
"""


def silver_sales(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Every order line with dates parsed and sales and price repaired.

    Both repairs read the raw values, so they sit in one ``select``.
    """
    return raw.select(
        "sls_ord_num", "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").cast("int").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_time(load_ts))


def _int_date_sql(c: str) -> str:
    return (f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN try_strptime(CAST({c} AS VARCHAR), '%Y%m%d')::DATE END AS {c}")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id::BIGINT AS sls_cust_id,
       {_int_date_sql('sls_order_dt')},
       {_int_date_sql('sls_ship_dt')},
       {_int_date_sql('sls_due_dt')},
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                       AND sls_sales::BIGINT <> sls_quantity::BIGINT * abs(sls_price::BIGINT))
                 THEN sls_quantity::BIGINT * abs(sls_price::BIGINT)
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales::BIGINT // nullif(sls_quantity, 0)
                 ELSE sls_price END AS INTEGER) AS sls_price,
       localtimestamp::TIMESTAMP AS dwh_create_date
FROM crm_sales_details
"""


def silver_demographics(raw: DataFrame, as_of=DEFAULT_AS_OF,
                        load_ts: dt.datetime | None = None) -> DataFrame:
    """ERP demographics with the 'NAS' id prefix removed and future birth dates nulled."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        "gen",
        load_time(load_ts))


def silver_demographics_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """DuckDB statement of :func:`silver_demographics`."""
    return f"""
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '{as_of}' THEN bdate END AS bdate,
       gen,
       localtimestamp::TIMESTAMP AS dwh_create_date
FROM erp_cust_az12
"""


SILVER_DEMOGRAPHICS_SQL = silver_demographics_sql()


def silver_locations(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """ERP locations with hyphens removed from ids and country codes normalised."""
    return raw.select(
        remove_separator("cid", "-").alias("cid"),
        map_country("cntry").alias("cntry"),
        load_time(load_ts))


SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       localtimestamp::TIMESTAMP AS dwh_create_date
FROM erp_loc_a101
"""


def silver_categories(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """The category lookup, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", load_time(load_ts))


SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, localtimestamp::TIMESTAMP AS dwh_create_date
FROM erp_px_cat_g1v2
"""


def build_silver(raw: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                 load_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver tables from the six raw extracts, keyed by table name."""
    ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return {
        "crm_cust_info": silver_customers(raw["crm_cust_info"], ts),
        "crm_prd_info": silver_products(raw["crm_prd_info"], ts),
        "crm_sales_details": silver_sales(raw["crm_sales_details"], ts),
        "erp_cust_az12": silver_demographics(raw["erp_cust_az12"], as_of, ts),
        "erp_loc_a101": silver_locations(raw["erp_loc_a101"], ts),
        "erp_px_cat_g1v2": silver_categories(raw["erp_px_cat_g1v2"], ts),
    }


#: CTEs naming each silver table after its builder, for composing statements.
SILVER_CTES = (
    f"silver_customers AS ({SILVER_CUSTOMERS_SQL}),\n"
    f"silver_products AS ({SILVER_PRODUCTS_SQL}),\n"
    f"silver_sales AS ({SILVER_SALES_SQL}),\n"
    f"silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),\n"
    f"silver_locations AS ({SILVER_LOCATIONS_SQL}),\n"
    f"silver_categories AS ({SILVER_CATEGORIES_SQL})"
)
