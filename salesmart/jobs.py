"""Runnable jobs: one function per query, taking ``(spark, folder)``.

``folder`` holds one delivery of the raw extracts as Parquet tables named after
the extract (``crm_cust_info.parquet`` and so on).  Each job builds what it
needs from the raw tables (silver, then gold) and returns a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from salesmart import DEFAULT_AS_OF
from salesmart.plans import (
    analytics, approx, baskets, declare, incremental, increments, learn, pipeline, quality, reconcile, silver, star,
)
from salesmart.session import checkpoint_root
from salesmart.sources import read_extract, read_extracts
from salesmart.sources.storage import materialize, released
from salesmart.streaming import monthly_sales, sales_drop_lines, start_sales_drop_stream


#: Large extracts that are spread over all cores when delivered as too few
#: Parquet row groups to keep every core busy.
SPREAD_TABLES = frozenset({"extract_files"})


class Warehouse:
    """Silver and gold frames of one delivery, built lazily and shared by the
    jobs of one call."""

    def __init__(self, spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF):
        self.spark, self.folder, self.as_of = spark, folder, as_of
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        spread = self.spark.sparkContext.defaultParallelism if name in SPREAD_TABLES else None
        return read_extract(self.spark, self.folder, name, spread)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def silver_customers(self):
        return self._memo("sc", lambda: silver.silver_customers(self.raw("crm_cust_info")))

    def silver_products(self):
        return self._memo("sp", lambda: silver.silver_products(self.raw("crm_prd_info")))

    def silver_sales(self):
        return self._memo("ss", lambda: silver.silver_sales(self.raw("crm_sales_details")))

    def silver_demographics(self):
        return self._memo("sd", lambda: silver.silver_demographics(self.raw("erp_cust_az12"), self.as_of))

    def silver_locations(self):
        return self._memo("sl", lambda: silver.silver_locations(self.raw("erp_loc_a101")))

    def silver_categories(self):
        return self._memo("sk", lambda: silver.silver_categories(self.raw("erp_px_cat_g1v2")))

    def dim_customers(self):
        """The customer dimension, written once so its keys are computed once."""
        return self._memo("dc", lambda: star.dim_customers(
            self.silver_customers(), self.silver_demographics(), self.silver_locations()))

    def dim_products(self):
        """The product dimension, written once so its keys are computed once."""
        return self._memo("dp", lambda: star.dim_products(self.silver_products(), self.silver_categories()))

    def dimensions(self):
        """Both dimensions, built as two concurrent Spark jobs when neither
        exists yet (they share no work and each is small next to the fact)."""
        if "dc" not in self._cache and "dp" not in self._cache:
            with ThreadPoolExecutor(max_workers=2) as pool:
                customers = pool.submit(self.dim_customers)
                products = pool.submit(self.dim_products)
                customers.result()
                products.result()
        return self.dim_products(), self.dim_customers()

    def fact_sales(self):
        def build():
            products, customers = self.dimensions()
            return star.fact_sales(self.silver_sales(), products, customers)
        return self._memo("fs", build)

    def report_sales(self):
        """What the reports read of the dated fact lines, written once as they read it several times."""
        columns = ["order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity"]
        return self._memo("rs", lambda: materialize(
            self.fact_sales().where("order_date IS NOT NULL").select(*columns), "report-sales"))


def warehouse(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, folder, as_of)


# ---------------------------------------------------------------- silver

def silver_customers(spark, folder):
    return warehouse(spark, folder).silver_customers()


def silver_products(spark, folder):
    return warehouse(spark, folder).silver_products()


def silver_sales(spark, folder):
    return warehouse(spark, folder).silver_sales()


def silver_demographics(spark, folder, as_of=DEFAULT_AS_OF):
    return warehouse(spark, folder, as_of).silver_demographics()


def silver_locations(spark, folder):
    return warehouse(spark, folder).silver_locations()


def silver_categories(spark, folder):
    return warehouse(spark, folder).silver_categories()


# ---------------------------------------------------------------- gold

def dim_customers(spark, folder, as_of=DEFAULT_AS_OF):
    return warehouse(spark, folder, as_of).dim_customers()


def dim_products(spark, folder):
    return warehouse(spark, folder).dim_products()


def fact_sales(spark, folder, as_of=DEFAULT_AS_OF):
    return warehouse(spark, folder, as_of).fact_sales()


def fact_sales_as_of(spark, folder, as_of=DEFAULT_AS_OF):
    w = warehouse(spark, folder, as_of)
    return star.fact_sales_as_of(w.silver_sales(), w.silver_products(), w.dim_customers())


# ---------------------------------------------------------------- analytics

def sales_trend_monthly(spark, folder):
    return analytics.sales_trend_monthly(warehouse(spark, folder).fact_sales())


def sales_trend_labelled(spark, folder):
    return analytics.sales_trend_labelled(warehouse(spark, folder).fact_sales())


def sales_month_over_month(spark, folder):
    return analytics.sales_month_over_month(warehouse(spark, folder).fact_sales())


def top_products(spark, folder, n=5):
    w = warehouse(spark, folder)
    return analytics.top_products(w.fact_sales(), w.dim_products(), n)


def bottom_products(spark, folder, n=5):
    w = warehouse(spark, folder)
    return analytics.bottom_products(w.fact_sales(), w.dim_products(), n)


def rank_products(spark, folder, n=5):
    w = warehouse(spark, folder)
    return analytics.rank_products(w.fact_sales(), w.dim_products(), n)


def rank_products_dense(spark, folder, n=5):
    w = warehouse(spark, folder)
    return analytics.rank_products(w.fact_sales(), w.dim_products(), n, dense=True)


def top_customers(spark, folder, n=10):
    w = warehouse(spark, folder)
    return analytics.top_customers(w.fact_sales(), w.dim_customers(), n)


def least_active_customers(spark, folder, n=3):
    w = warehouse(spark, folder)
    return analytics.least_active_customers(w.fact_sales(), w.dim_customers(), n)


def product_cost_bands(spark, folder):
    return analytics.product_cost_bands(warehouse(spark, folder).dim_products())


def customer_segment_counts(spark, folder):
    w = warehouse(spark, folder)
    return analytics.customer_segment_counts(w.fact_sales(), w.dim_customers())


def report_customers(spark, folder, as_of=DEFAULT_AS_OF):
    w = warehouse(spark, folder, as_of)
    return analytics.report_customers(w.report_sales(), w.dim_customers(), as_of)


def customer_segment_summary(spark, folder, as_of=DEFAULT_AS_OF):
    return analytics.customer_segment_summary(report_customers(spark, folder, as_of))


def report_products(spark, folder, as_of=DEFAULT_AS_OF):
    w = warehouse(spark, folder, as_of)
    return analytics.report_products(w.report_sales(), w.dim_products(), as_of)


def product_yearly_performance(spark, folder):
    w = warehouse(spark, folder)
    return analytics.product_yearly_performance(w.fact_sales(), w.dim_products())


# ---------------------------------------------------------------- quality

_CHECK_BUILDERS = {
    "check_customer_ids": lambda w: quality.check_customer_ids(w.silver_customers()),
    "check_product_ids": lambda w: quality.check_product_ids(w.silver_products()),
    "check_customer_key_spaces": lambda w: quality.check_customer_key_spaces(w.silver_customers()),
    "check_product_name_spaces": lambda w: quality.check_product_name_spaces(w.silver_products()),
    "check_category_spaces": lambda w: quality.check_category_spaces(w.silver_categories()),
    "check_product_cost": lambda w: quality.check_product_cost(w.silver_products()),
    "check_product_validity": lambda w: quality.check_product_validity(w.silver_products()),
    "check_due_dates": lambda w: quality.check_due_dates(w.raw("crm_sales_details")),
    "check_sales_date_order": lambda w: quality.check_sales_date_order(w.silver_sales()),
    "check_sales_equation": lambda w: quality.check_sales_consistency(w.silver_sales()),
    "check_birthdates": lambda w: quality.check_birthdates(w.silver_demographics(), w.as_of),
    "check_customer_key_unique": lambda w: quality.check_customer_key_unique(w.dim_customers()),
    "check_product_key_unique": lambda w: quality.check_product_key_unique(w.dim_products()),
    "check_dim_natural_keys": lambda w: quality.check_dim_natural_keys(w.dim_customers(), w.dim_products()),
    "check_fact_links": lambda w: quality.check_fact_links(w.fact_sales(), w.dim_customers(), w.dim_products()),
}


def _checks(w: Warehouse) -> dict[str, DataFrame]:
    w.dimensions()
    return {name: build(w) for name, build in _CHECK_BUILDERS.items()}


def _check(name):
    def job(spark, folder, as_of=DEFAULT_AS_OF):
        return _CHECK_BUILDERS[name](warehouse(spark, folder, as_of))
    job.__name__ = name
    job.__doc__ = f"Run the quality check {name} on one delivery."
    return job


check_customer_ids = _check("check_customer_ids")
check_product_ids = _check("check_product_ids")
check_customer_key_spaces = _check("check_customer_key_spaces")
check_product_name_spaces = _check("check_product_name_spaces")
check_category_spaces = _check("check_category_spaces")
check_product_cost = _check("check_product_cost")
check_product_validity = _check("check_product_validity")
check_due_dates = _check("check_due_dates")
check_sales_date_order = _check("check_sales_date_order")
check_sales_equation = _check("check_sales_equation")
check_birthdates = _check("check_birthdates")
check_customer_key_unique = _check("check_customer_key_unique")
check_product_key_unique = _check("check_product_key_unique")
check_dim_natural_keys = _check("check_dim_natural_keys")
check_fact_links = _check("check_fact_links")


def quality_report(spark, folder, as_of=DEFAULT_AS_OF):
    return quality.quality_report(_checks(warehouse(spark, folder, as_of)))


def profile_marital_status(spark, folder):
    return quality.profile_marital_status(warehouse(spark, folder).silver_customers())


def profile_product_line(spark, folder):
    return quality.profile_product_line(warehouse(spark, folder).silver_products())


def profile_gender(spark, folder):
    return quality.profile_gender(warehouse(spark, folder).silver_demographics())


def profile_country(spark, folder):
    return quality.profile_country(warehouse(spark, folder).silver_locations())


def profile_maintenance(spark, folder):
    return quality.profile_maintenance(warehouse(spark, folder).silver_categories())


def sales_repair_audit(spark, folder):
    return quality.sales_repair_audit(warehouse(spark, folder).raw("crm_sales_details"))


# ---------------------------------------------------------------- drop files

def _drops(spark, folder):
    return warehouse(spark, folder).raw("extract_files")


def _delivery_root(spark, folder, job):
    """Where a job keeps its own warehouse for a delivery."""
    return warehouse_root(spark, f"{job}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")


def _with_drops(spark, folder, job, load):
    """The job's own warehouse for this delivery: loaded fully on the first run, then only its new drop files."""
    root = _delivery_root(spark, folder, job)
    if not released(spark, root):
        load(root)
    increments.take_in_drops(spark, root, _drops(spark, folder))
    return root


def _load_bronze_at(spark, folder):
    return lambda root: pipeline.load_bronze(spark, read_extracts(spark, folder), root)


def _load_silver_at(spark, folder, as_of=DEFAULT_AS_OF):
    def load(root):
        pipeline.load_bronze(spark, read_extracts(spark, folder), root)
        pipeline.load_silver(spark, root, as_of)
    return load


def ingest_sales_drops(spark, folder):
    """Add the sales drop files not loaded yet to bronze; returns the lines of all accepted files."""
    root = _with_drops(spark, folder, "ingest", _load_bronze_at(spark, folder))
    return increments.stored(spark, root, "bronze.sales_drop_lines").drop("resent", "order_month")


def ingest_customer_drops(spark, folder):
    """Add the customer drop files not loaded yet to bronze; returns the lines of all accepted files."""
    root = _with_drops(spark, folder, "ingest", _load_bronze_at(spark, folder))
    return increments.stored(spark, root, "bronze.customer_drop_lines")


def drop_file_validation(spark, folder):
    """Judge the drop files not loaded yet and put the lines of rejected ones in quarantine; returns all verdicts."""
    root = _with_drops(spark, folder, "ingest", _load_bronze_at(spark, folder))
    return increments.stored(spark, root, "bronze.drop_files")


def kept_sales_drop_lines(spark, folder):
    return incremental.kept_sales_drop_lines(_drops(spark, folder))


def append_sales_drops(spark, folder, as_of=DEFAULT_AS_OF):
    """Append the drop files not in the stored sales fact yet; returns the fact."""
    def load(root):
        pipeline.refresh_warehouse(spark, read_extracts(spark, folder), root, as_of)
    return increments.append_to_fact(spark, _with_drops(spark, folder, "append", load))


def upsert_customer_drops(spark, folder):
    """Merge the customer drop files not merged yet into stored silver customers; returns them."""
    return increments.merge_customers(spark, _with_drops(spark, folder, "merge", _load_silver_at(spark, folder)))


def apply_daily_drops(spark, folder, through=None, as_of=DEFAULT_AS_OF):
    """Take all days not finished yet into silver, gold and the reports; returns the log of all days."""
    root = _with_drops(spark, folder, "daily", _load_silver_at(spark, folder, as_of))
    return increments.apply_days(spark, root, through, as_of)


def _run_stream(spark, folder, job, products=None, customers=None):
    """Let the stream take in what arrived since the job's last run, from a checkpoint that stays with the delivery."""
    root = _delivery_root(spark, folder, job)
    if not released(spark, root):
        pipeline.load_bronze(spark, read_extracts(spark, folder), root)
    landing = f"{folder.rstrip('/')}/extract_files*.parquet"
    start_sales_drop_stream(spark, landing, root, f"{root}/checkpoint", products, customers).awaitTermination()
    return root


def stream_sales_drops(spark, folder):
    """Stream the sales drop lines into bronze; returns all lines taken in, without re-sent ones."""
    return sales_drop_lines(spark, _run_stream(spark, folder, "stream"))


def stream_monthly_sales(spark, folder, as_of=DEFAULT_AS_OF):
    """Stream the sales drop lines and update monthly totals with every batch; returns the totals."""
    products, customers = warehouse(spark, folder, as_of).dimensions()
    return monthly_sales(spark, _run_stream(spark, folder, "stream-monthly", products, customers))


def customer_change_history(spark, folder):
    w = warehouse(spark, folder)
    changes = incremental.cleansed_customer_changes(_drops(spark, folder))
    return incremental.customer_change_history(w.silver_customers(), changes)


# ---------------------------------------------------------------- approximate and learned

def approx_monthly_customers(spark, folder):
    return approx.approx_monthly_customers(warehouse(spark, folder).fact_sales())


def approx_order_value_quantiles(spark, folder):
    return approx.approx_order_value_quantiles(warehouse(spark, folder).fact_sales())


def approx_top_products(spark, folder):
    return approx.approx_top_products(warehouse(spark, folder).fact_sales())


def customer_rfm_clusters(spark, folder, as_of=DEFAULT_AS_OF, k=4):
    return learn.customer_rfm_clusters(warehouse(spark, folder, as_of).fact_sales(), as_of, k)


def monthly_sales_forecast(spark, folder, horizon=3):
    w = warehouse(spark, folder)
    return learn.monthly_sales_forecast(w.fact_sales(), w.dim_products(), horizon)


def customer_reorder_scores(spark, folder, cutoff="2024-07-01"):
    return learn.customer_reorder_scores(warehouse(spark, folder).fact_sales(), cutoff)


def products_bought_together(spark, folder, n=5):
    w = warehouse(spark, folder)
    return baskets.products_bought_together(w.fact_sales(), w.dim_products(), n)


# ---------------------------------------------------------------- reconciliation

def reconcile_sources(spark, folder, as_of=DEFAULT_AS_OF):
    w = warehouse(spark, folder, as_of)
    return reconcile.reconcile_sources(w.silver_customers(), w.silver_demographics(), w.silver_locations())


def reconcile_sales_layers(spark, folder):
    w = warehouse(spark, folder)
    return reconcile.reconcile_sales_layers(w.raw("crm_sales_details"), w.silver_sales(), w.fact_sales())


# ---------------------------------------------------------------- loads

def warehouse_root(spark, name="warehouse") -> str:
    """Where the loads store tables: a folder under the cluster's shared
    checkpoint directory."""
    return f"{checkpoint_root(spark)}/{name}"


def declare_tables(spark, folder, as_of=DEFAULT_AS_OF):
    """Declare the twelve bronze and silver tables; returns how the delivery's columns fit them."""
    declare.declare_tables(spark, _delivery_root(spark, folder, "declared"))
    return declare.extracts_fit(read_extracts(spark, folder), as_of)


def load_bronze(spark, folder):
    return pipeline.load_bronze(spark, read_extracts(spark, folder), warehouse_root(spark))


def load_silver(spark, folder, as_of=DEFAULT_AS_OF):
    root = warehouse_root(spark)
    pipeline.load_bronze(spark, read_extracts(spark, folder), root)
    return pipeline.load_silver(spark, root, as_of)


def build_gold(spark, folder, as_of=DEFAULT_AS_OF):
    root = warehouse_root(spark)
    pipeline.load_bronze(spark, read_extracts(spark, folder), root)
    pipeline.load_silver(spark, root, as_of)
    return pipeline.build_gold(spark, root, as_of)


def refresh_warehouse(spark, folder, as_of=DEFAULT_AS_OF):
    return pipeline.refresh_warehouse(spark, read_extracts(spark, folder), warehouse_root(spark), as_of)


# ---------------------------------------------------------------- part-to-whole and cumulative

def category_sales_share(spark, folder):
    w = warehouse(spark, folder)
    return analytics.category_sales_share(w.fact_sales(), w.dim_products())


def sales_by_country(spark, folder):
    w = warehouse(spark, folder)
    return analytics.sales_by_country(w.fact_sales(), w.dim_customers())


def sales_running_total(spark, folder):
    return analytics.sales_running_total(warehouse(spark, folder).fact_sales())


def customer_cohort_retention(spark, folder):
    return analytics.customer_cohort_retention(warehouse(spark, folder).fact_sales())


def shipping_delay_by_month(spark, folder):
    return analytics.shipping_delay_by_month(warehouse(spark, folder).fact_sales())
