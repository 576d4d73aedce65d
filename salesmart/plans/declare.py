"""Declared bronze and silver tables, and how a delivery fits them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salesmart import DEFAULT_AS_OF
from salesmart.plans import silver
from salesmart.schemas import BRONZE, INCREMENT_TABLES, MAX_TEXT_LENGTH, SILVER, TABLE_NAMES
from salesmart.sources.extracts import conform_schema
from salesmart.sources.storage import create_layers, new_run_id, publish, stage

DECLARED = {"bronze": BRONZE, "silver": SILVER}


def declare_tables(spark: SparkSession, root: str) -> None:
    """Declare the twelve bronze and silver tables anew, without rows.

    Columns and types are fixed and nullable. Texts are declared with the
    warehouse's length limit, so SQL that writes longer ones fails too.
    """
    create_layers(spark, root)
    run_id = new_run_id()
    empty = [stage(spark.createDataFrame([], schema), root, layer, name, run_id)
             for layer, tables in DECLARED.items() for name, schema in tables.items()]
    for table in empty:
        columns = ", ".join(
            f"{f.name} {f'varchar({MAX_TEXT_LENGTH})' if isinstance(f.dataType, StringType) else f.dataType.simpleString()}"
            for f in DECLARED[table.layer][table.table])
        name = f"{table.layer}.{table.table}"
        kind = "VIEW" if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{table.path}'")
    publish(spark, empty, cleared=sum(INCREMENT_TABLES.values(), ()))


def write_rows(df: DataFrame, root: str, layer: str, table: str) -> None:
    """Replace a declared table's rows. Text over the limit fails, naming table and column; nothing changes then."""
    rows = conform_schema(df, DECLARED[layer][table], f"{layer}.{table}")
    publish(df.sparkSession, [stage(rows, root, layer, table, new_run_id())])


def column_fit(df: DataFrame, schema: StructType, layer: str, table: str) -> DataFrame:
    """One row per declared column: NULLs, longest text and values that the table would refuse, in one aggregation."""
    measures = []
    for place, field in enumerate(schema.fields, 1):
        is_text = isinstance(field.dataType, StringType)
        length = F.length(field.name) if is_text else F.lit(None).cast("int")
        refused = length > MAX_TEXT_LENGTH
        measures.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(place).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count_if(F.col(field.name).isNull()).alias("null_values"), F.max(length).alias("longest"),
            F.count_if(refused).alias("bad_values")))
    return df.agg(F.array(*measures).alias("columns")).select(F.inline("columns")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*")


def extracts_fit(extracts: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """How the extracts fit the bronze tables and their cleansed rows the silver ones.

    A product cost that is no integer would stop the silver load; it is counted
    here as a bad value of the silver column.
    """
    cost = F.trim("prd_cost")
    bad_cost = F.col("prd_cost").isNotNull() & (~cost.rlike(r"^[+-]?[0-9]+$") | cost.try_cast("int").isNull())
    products = extracts["crm_prd_info"].withColumn("bad_cost", bad_cost)
    tolerant = extracts | {"crm_prd_info": products.withColumn("prd_cost", F.when(~F.col("bad_cost"), F.col("prd_cost"))).drop("bad_cost")}
    cleansed = silver.build_silver(tolerant, as_of)
    parts = [column_fit(extracts[name], BRONZE[name], "bronze", name) for name in TABLE_NAMES]
    parts += [column_fit(cleansed[name], SILVER[name], "silver", name) for name in TABLE_NAMES]
    costs = products.agg(F.count_if("bad_cost").alias("bad_costs"))
    is_cost = (F.col("layer") == "silver") & (F.col("column_name") == "prd_cost")
    fit = reduce(DataFrame.unionByName, parts).join(F.broadcast(costs), is_cost, "left")
    return fit.withColumn("bad_values", F.coalesce("bad_costs", "bad_values")).drop("bad_costs")


def _fit_sql(layer: str, table: str, schema: StructType, rows: str) -> str:
    def column(place: int, field) -> str:
        text = isinstance(field.dataType, StringType)
        longest = f"max(length({field.name}))::INTEGER" if text else "NULL::INTEGER"
        bad = f"count(*) FILTER (WHERE length({field.name}) > {MAX_TEXT_LENGTH})" if text else "0"
        if (layer, field.name) == ("silver", "prd_cost"):
            bad = "(SELECT count(*) FROM crm_prd_info WHERE prd_cost IS NOT NULL AND try_cast(trim(prd_cost, ' ') AS INTEGER) IS NULL)"
        return (f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{field.name}' AS column_name, {place} AS position, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) FILTER (WHERE {field.name} IS NULL) AS null_values, "
                f"{longest} AS longest, {bad} AS bad_values FROM ({rows})")
    return "\nUNION ALL\n".join(column(place, field) for place, field in enumerate(schema.fields, 1))


_SILVER_SQL = {
    "crm_cust_info": silver.SILVER_CUSTOMERS_SQL, "crm_prd_info": silver.SILVER_PRODUCTS_SQL,
    "crm_sales_details": silver.SILVER_SALES_SQL, "erp_cust_az12": silver.SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": silver.SILVER_LOCATIONS_SQL, "erp_px_cat_g1v2": silver.SILVER_CATEGORIES_SQL,
}
DECLARE_TABLES_SQL = "\nUNION ALL\n".join(
    [_fit_sql("bronze", name, BRONZE[name], name) for name in TABLE_NAMES]
    + [_fit_sql("silver", name, SILVER[name], _SILVER_SQL[name]) for name in TABLE_NAMES])
