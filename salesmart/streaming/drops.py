"""Streaming ingest of sales drop files, exactly once across restarts.

Drop lines land as Parquet files (``file_name, line_no, line``), each drop file
whole inside one landed file, in order of file date.  Every micro-batch goes
through :func:`salesmart.plans.increments.take_in_drops`, which skips files it
already knows: a batch that Spark replays after a failure adds nothing.  Lines
re-sent in a later file are found among stored lines of the same order months.

With dimensions, each batch also adds monthly totals of its lines.  The totals
are released together with a note of the folders they cover, and a batch reads
only folders that no total covers yet, so its cost does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.incremental import KEPT_SALES_DROP_LINES_SQL, SALES_COLUMNS
from salesmart.plans.increments import stored, take_in_drops
from salesmart.plans.silver import SILVER_SALES_SQL, silver_sales
from salesmart.plans.star import GOLD_CTES, fact_sales
from salesmart.sources.storage import create_layers, new_run_id, publish, read_folders, released, stage

DROP_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_drop_stream(spark: SparkSession, landing: str, schema: str = DROP_LINE_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed drop lines."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class SalesDropBatchWriter:
    """``foreachBatch`` handler that adds the batch's sales files to the
    warehouse at ``root`` and, given dimensions, their monthly totals."""

    def __init__(self, root: str, products: DataFrame | None = None, customers: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.products, self.customers = products, customers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sales = batch.where(F.col("file_name").startswith("crm/sales_details/"))
        take_in_drops(spark, self.root, sales, keep_resent=False)
        if self.products is not None and self.customers is not None:
            self.add_monthly_totals(spark)

    def add_monthly_totals(self, spark: SparkSession) -> None:
        done = {row.folder for row in stored(spark, self.root, "gold.drop_month_folders").collect()}
        new = [path for path in released(spark, self.root).get("bronze.sales_drop_lines", []) if path not in done]
        if not new:
            return
        lines = read_folders(spark, new).where("NOT resent").select(SALES_COLUMNS)
        keyed = fact_sales(silver_sales(lines), self.products, self.customers).where(F.col("order_date").isNotNull())
        dated = keyed.select(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                             "sales_amount", "quantity", "customer_key")
        totals = dated.groupBy("order_year", "order_month").agg(
            F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
        customers = dated.where(F.col("customer_key").isNotNull()).select("order_year", "order_month", "customer_key").distinct()
        folders = spark.createDataFrame([(path,) for path in new], "folder string")
        run_id = new_run_id()
        publish(spark, [], [stage(rows, self.root, "gold", table, run_id) for table, rows in (
            ("drop_month_totals", totals), ("drop_month_customers", customers), ("drop_month_folders", folders))])


def start_sales_drop_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            products: DataFrame | None = None, customers: DataFrame | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what has
    landed and stops.  Rerunning with the same ``checkpoint`` resumes after the
    last committed batch."""
    create_layers(spark, root)
    writer = (read_drop_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
              .writeStream.foreachBatch(SalesDropBatchWriter(root, products, customers))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_drop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every drop line taken in so far that no earlier file had."""
    return stored(spark, root, "bronze.sales_drop_lines").where("NOT resent").select("file_name", "line_no", *SALES_COLUMNS)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals over all drop lines taken in so far, from the totals of the batches."""
    sums, pairs = (stored(spark, root, f"gold.{name}") for name in ("drop_month_totals", "drop_month_customers"))
    totals = sums.groupBy("order_year", "order_month").agg(
        F.sum("total_sales").cast("long").alias("total_sales"), F.sum("total_quantity").cast("long").alias("total_quantity"))
    customers = pairs.groupBy("order_year", "order_month").agg(F.countDistinct("customer_key").alias("total_customers"))
    return (totals.join(customers, ["order_year", "order_month"], "left")
            .select("order_year", "order_month", "total_sales",
                    F.coalesce("total_customers", F.lit(0)).cast("long").alias("total_customers"), "total_quantity")
            .orderBy("order_year", "order_month"))


STREAM_SALES_DROPS_SQL = KEPT_SALES_DROP_LINES_SQL

STREAM_MONTHLY_SALES_SQL = f"""WITH {GOLD_CTES},
kept AS ({KEPT_SALES_DROP_LINES_SQL}),
ks AS ({SILVER_SALES_SQL.replace('FROM crm_sales_details', 'FROM kept')}),
f AS (SELECT s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
             c.customer_key
      FROM ks s LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
      LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM f WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
