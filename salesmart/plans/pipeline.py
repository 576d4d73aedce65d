"""The batch loads: bronze, silver, gold and the end-to-end refresh.

Each step computes its tables as DataFrames, writes them into a new run
folder (:mod:`salesmart.sources.storage`) and publishes them only after every
table of the step is written.  Steps return a load summary with one row per
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart import DEFAULT_AS_OF
from salesmart.plans import analytics, silver, star
from salesmart.schemas import BRONZE, INCREMENT_TABLES, SILVER, TABLE_NAMES
from salesmart.sources.extracts import conform_schema, csv_ingest
from salesmart.sources.storage import (
    StagedTable, create_layers, new_run_id, publish, read_folders, released, stage, summary,
)


def _stage_all(frames: dict[str, DataFrame], root: str, layer: str, run_id: str) -> list[StagedTable]:
    return [stage(df, root, layer, name, run_id) for name, df in frames.items()]


def _written(spark: SparkSession, staged: list[StagedTable]) -> dict[str, DataFrame]:
    """The staged tables by name, read from this run's files."""
    return {t.table: read_folders(spark, [t.path]) for t in staged}


def _published(spark: SparkSession, root: str, layer: str, increments: bool = True) -> dict[str, DataFrame]:
    """A layer's released tables by name; without ``increments``, as the last full load wrote them."""
    folders = released(spark, root)
    return {name: read_folders(spark, folders[f"{layer}.{name}"][:None if increments else 1]) for name in TABLE_NAMES}


def _stage_bronze(extracts: dict[str, DataFrame], root: str, run_id: str) -> list[StagedTable]:
    frames = {name: conform_schema(extracts[name], BRONZE[name], name) for name in TABLE_NAMES}
    return _stage_all(frames, root, "bronze", run_id)


def load_bronze(spark: SparkSession, extracts: dict[str, DataFrame], root: str) -> DataFrame:
    """Conform the six extracts to their bronze schemas and replace the bronze
    tables.  Text over the length limit fails the load, naming the table."""
    create_layers(spark, root)
    staged = _stage_bronze(extracts, root, new_run_id())
    publish(spark, staged, cleared=INCREMENT_TABLES["bronze"])
    return summary(spark, staged)


#: File of each extract in a source drop folder, as the source systems name them.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def load_bronze_from_csv(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Load the six extracts from their CSV files under ``source_dir`` (typed
    scans that fail on a malformed row) into the bronze tables."""
    extracts = {name: csv_ingest(spark, f"{source_dir.rstrip('/')}/{rel}", BRONZE[name])
                for name, rel in SOURCE_FILES.items()}
    return load_bronze(spark, extracts, root)


def load_silver(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                load_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the six silver tables from the last full load of bronze, with
    one load time on every row; switch to them only after all six are written.

    Rows of drop files reach silver through :mod:`salesmart.plans.increments`."""
    create_layers(spark, root)
    frames = silver.build_silver(_published(spark, root, "bronze", increments=False), as_of, load_ts)
    staged = _stage_silver(frames, root, new_run_id())
    publish(spark, staged, cleared=INCREMENT_TABLES["silver"])
    return summary(spark, staged)


def _stage_silver(frames: dict[str, DataFrame], root: str, run_id: str) -> list[StagedTable]:
    """Write silver tables as declared; wrong columns or texts that are too long fail, naming the table."""
    return _stage_all({name: conform_schema(df, SILVER[name], name) for name, df in frames.items()}, root, "silver", run_id)


def _stage_gold(spark: SparkSession, s: dict[str, DataFrame], root: str, run_id: str) -> list[StagedTable]:
    """Store both dimensions, then the fact keyed against the stored
    dimensions, so that keys are computed once per load."""
    dimensions = _stage_all({
        "dim_customers": star.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": star.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    }, root, "gold", run_id)
    stored = _written(spark, dimensions)
    fact = star.fact_sales(s["crm_sales_details"], stored["dim_products"], stored["dim_customers"])
    return dimensions + [stage(fact, root, "gold", "fact_sales", run_id)]


def build_gold(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the star schema from the published silver tables; publish its
    three tables and the two report views."""
    create_layers(spark, root)
    staged = _stage_gold(spark, _published(spark, root, "silver"), root, new_run_id())
    publish(spark, staged, cleared=INCREMENT_TABLES["gold"])
    for name, report in _reports(_written(spark, staged), as_of).items():
        report.createOrReplaceTempView(name)
    return summary(spark, staged)


def _reports(gold: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    return {
        "report_customers": analytics.report_customers(gold["fact_sales"], gold["dim_customers"], as_of),
        "report_products": analytics.report_products(gold["fact_sales"], gold["dim_products"], as_of),
    }


def stage_gold_and_reports(spark: SparkSession, cleansed: dict[str, DataFrame], root: str, run_id: str,
                           as_of) -> tuple[list[StagedTable], list[StagedTable]]:
    """Write the star schema and both reports from the six silver tables."""
    gold = _stage_gold(spark, cleansed, root, run_id)
    views = _reports(_written(spark, gold), as_of)
    reports = _stage_all(views, root, "gold", run_id)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return gold, reports


def refresh_warehouse(spark: SparkSession, extracts: dict[str, DataFrame], root: str,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load bronze, silver, gold and both reports (layer 'report' in the
    summary), each from this run's files of the layer before.

    Nothing is published until all 17 tables are written, so a run that fails
    leaves every published table as it was.  Returns the summary.
    """
    create_layers(spark, root)
    run_id = new_run_id()
    bronze = _stage_bronze(extracts, root, run_id)
    cleansed = _stage_silver(silver.build_silver(_written(spark, bronze), as_of, None), root, run_id)
    gold, reports = stage_gold_and_reports(spark, _written(spark, cleansed), root, run_id, as_of)
    publish(spark, bronze + cleansed + gold + reports, cleared=sum(INCREMENT_TABLES.values(), ()))
    for t in reports:
        t.layer = "report"
    return summary(spark, bronze + cleansed + gold + reports)


# ---------------------------------------------------------------- DuckDB statements

def _counts_sql(layer: str, tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count, "
        f"0.0::DOUBLE AS seconds" for name, sql in tables.items())


LOAD_BRONZE_SQL = _counts_sql("bronze", {n: f"SELECT * FROM {n}" for n in TABLE_NAMES})

LOAD_SILVER_SQL = _counts_sql("silver", {
    "crm_cust_info": silver.SILVER_CUSTOMERS_SQL,
    "crm_prd_info": silver.SILVER_PRODUCTS_SQL,
    "crm_sales_details": silver.SILVER_SALES_SQL,
    "erp_cust_az12": silver.SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": silver.SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": silver.SILVER_CATEGORIES_SQL,
})

BUILD_GOLD_SQL = _counts_sql("gold", {
    "dim_customers": star.DIM_CUSTOMERS_SQL,
    "dim_products": star.DIM_PRODUCTS_SQL,
    "fact_sales": star.FACT_SALES_SQL,
})

REFRESH_WAREHOUSE_SQL = "\nUNION ALL\n".join([
    LOAD_BRONZE_SQL, LOAD_SILVER_SQL, BUILD_GOLD_SQL,
    _counts_sql("report", {"report_customers": analytics.REPORT_CUSTOMERS_SQL,
                           "report_products": analytics.REPORT_PRODUCTS_SQL})])
