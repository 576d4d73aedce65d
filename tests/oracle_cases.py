"""Pairs of (job, DuckDB statement) for every query whose result SQL can state."""

from salesmart import jobs
from salesmart.plans import analytics, approx, pipeline, quality, silver, star

EXACT = {
    "silver_customers": (jobs.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_products": (jobs.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_sales": (jobs.silver_sales, silver.SILVER_SALES_SQL),
    "silver_demographics": (jobs.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (jobs.silver_locations, silver.SILVER_LOCATIONS_SQL),
    "silver_categories": (jobs.silver_categories, silver.SILVER_CATEGORIES_SQL),
    "dim_customers": (jobs.dim_customers, star.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, star.DIM_PRODUCTS_SQL),
    "fact_sales": (jobs.fact_sales, star.FACT_SALES_SQL),
    "fact_sales_as_of": (jobs.fact_sales_as_of, star.FACT_SALES_AS_OF_SQL),
    "sales_trend_monthly": (jobs.sales_trend_monthly, analytics.SALES_TREND_MONTHLY_SQL),
    "sales_trend_labelled": (jobs.sales_trend_labelled, analytics.SALES_TREND_LABELLED_SQL),
    "sales_month_over_month": (jobs.sales_month_over_month, analytics.SALES_MONTH_OVER_MONTH_SQL),
    "top_products": (jobs.top_products, analytics.TOP_PRODUCTS_SQL),
    "bottom_products": (jobs.bottom_products, analytics.BOTTOM_PRODUCTS_SQL),
    "rank_products": (jobs.rank_products, analytics.RANK_PRODUCTS_SQL),
    "rank_products_dense": (jobs.rank_products_dense, analytics.RANK_PRODUCTS_DENSE_SQL),
    "top_customers": (jobs.top_customers, analytics.TOP_CUSTOMERS_SQL),
    "least_active_customers": (jobs.least_active_customers, analytics.LEAST_ACTIVE_CUSTOMERS_SQL),
    "product_cost_bands": (jobs.product_cost_bands, analytics.PRODUCT_COST_BANDS_SQL),
    "customer_segment_counts": (jobs.customer_segment_counts, analytics.CUSTOMER_SEGMENT_COUNTS_SQL),
    "report_customers": (jobs.report_customers, analytics.REPORT_CUSTOMERS_SQL),
    "customer_segment_summary": (jobs.customer_segment_summary, analytics.CUSTOMER_SEGMENT_SUMMARY_SQL),
    "report_products": (jobs.report_products, analytics.REPORT_PRODUCTS_SQL),
    "product_yearly_performance": (jobs.product_yearly_performance, analytics.PRODUCT_YEARLY_PERFORMANCE_SQL),
    "category_sales_share": (jobs.category_sales_share, analytics.CATEGORY_SALES_SHARE_SQL),
    "sales_by_country": (jobs.sales_by_country, analytics.SALES_BY_COUNTRY_SQL),
    "sales_running_total": (jobs.sales_running_total, analytics.SALES_RUNNING_TOTAL_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    "shipping_delay_by_month": (jobs.shipping_delay_by_month, analytics.SHIPPING_DELAY_BY_MONTH_SQL),
    "check_customer_ids": (jobs.check_customer_ids, quality.CHECK_CUSTOMER_IDS_SQL),
    "check_product_ids": (jobs.check_product_ids, quality.CHECK_PRODUCT_IDS_SQL),
    "check_customer_key_spaces": (jobs.check_customer_key_spaces, quality.CHECK_CUSTOMER_KEY_SPACES_SQL),
    "check_product_name_spaces": (jobs.check_product_name_spaces, quality.CHECK_PRODUCT_NAME_SPACES_SQL),
    "check_category_spaces": (jobs.check_category_spaces, quality.CHECK_CATEGORY_SPACES_SQL),
    "check_product_cost": (jobs.check_product_cost, quality.CHECK_PRODUCT_COST_SQL),
    "check_product_validity": (jobs.check_product_validity, quality.CHECK_PRODUCT_VALIDITY_SQL),
    "check_due_dates": (jobs.check_due_dates, quality.CHECK_DUE_DATES_SQL),
    "check_sales_date_order": (jobs.check_sales_date_order, quality.CHECK_SALES_DATE_ORDER_SQL),
    "check_sales_equation": (jobs.check_sales_equation, quality.CHECK_SALES_EQUATION_SQL),
    "check_birthdates": (jobs.check_birthdates, quality.CHECK_BIRTHDATES_SQL),
    "check_customer_key_unique": (jobs.check_customer_key_unique, quality.CHECK_CUSTOMER_KEY_UNIQUE_SQL),
    "check_product_key_unique": (jobs.check_product_key_unique, quality.CHECK_PRODUCT_KEY_UNIQUE_SQL),
    "check_dim_natural_keys": (jobs.check_dim_natural_keys, quality.CHECK_DIM_NATURAL_KEYS_SQL),
    "check_fact_links": (jobs.check_fact_links, quality.CHECK_FACT_LINKS_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "profile_marital_status": (jobs.profile_marital_status, quality.PROFILE_MARITAL_STATUS_SQL),
    "profile_product_line": (jobs.profile_product_line, quality.PROFILE_PRODUCT_LINE_SQL),
    "profile_gender": (jobs.profile_gender, quality.PROFILE_GENDER_SQL),
    "profile_country": (jobs.profile_country, quality.PROFILE_COUNTRY_SQL),
    "profile_maintenance": (jobs.profile_maintenance, quality.PROFILE_MAINTENANCE_SQL),
    "sales_repair_audit": (jobs.sales_repair_audit, quality.SALES_REPAIR_AUDIT_SQL),
    "approx_top_products": (jobs.approx_top_products, approx.APPROX_TOP_PRODUCTS_SQL),
    "load_bronze": (jobs.load_bronze, pipeline.LOAD_BRONZE_SQL),
    "load_silver": (jobs.load_silver, pipeline.LOAD_SILVER_SQL),
    "build_gold": (jobs.build_gold, pipeline.BUILD_GOLD_SQL),
}

#: Queries whose row order is part of the result, with the ordering columns.
ORDERED = {
    "sales_trend_monthly": ["order_year", "order_month"],
    "sales_trend_labelled": ["order_date"],
    "top_products": ["product_name"],
    "bottom_products": ["product_name"],
    "top_customers": ["customer_key"],
    "least_active_customers": ["customer_key"],
    "check_sales_equation": ["sls_sales", "sls_quantity", "sls_price"],
    "profile_country": ["cntry"],
    "category_sales_share": ["category"],
    "sales_running_total": ["order_year", "order_month"],
}
