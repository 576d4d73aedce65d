"""Batch loads: round trip, one load time per run, failures keep published
tables, reruns give the same tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import duck
from salesmart.plans import pipeline
from salesmart.sources import read_extracts
from salesmart.sources.storage import StagedTable, publish, stage


def test_refresh_round_trip_and_rerun(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    first = {(r.layer, r.table_name): r.row_count
             for r in pipeline.refresh_warehouse(spark, read_extracts(spark, small), root).collect()}
    assert len(first) == 17
    con = duck(small)
    assert first[("bronze", "crm_sales_details")] == con.execute(
        "SELECT count(*) FROM crm_sales_details").fetchone()[0]
    assert spark.table("silver.crm_cust_info").select("dwh_create_date").distinct().count() == 1
    fact_rows = spark.table("gold.fact_sales").count()
    assert fact_rows == first[("gold", "fact_sales")]
    second = {(r.layer, r.table_name): r.row_count
              for r in pipeline.refresh_warehouse(spark, read_extracts(spark, small), root).collect()}
    assert second == first
    assert spark.table("gold.fact_sales").count() == fact_rows
    assert spark.sql("SELECT count(*) FROM report_customers").first()[0] == first[("report", "report_customers")]


def test_stored_tables_are_smaller_than_by_default(spark, small, tmp_path):
    sales = read_extracts(spark, small)["crm_sales_details"]
    sales.write.parquet(str(tmp_path / "default"))
    staged = stage(sales, str(tmp_path), "bronze", "crm_sales_details", "1")
    usual, stored = (sum(f.stat().st_size for f in Path(folder).glob("*.parquet")) for folder in (tmp_path / "default", staged.path))
    assert stored < 0.9 * usual


def test_failed_bronze_load_names_table_and_keeps_old_rows(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    extracts = read_extracts(spark, small)
    pipeline.load_bronze(spark, extracts, root)
    before = spark.table("bronze.erp_loc_a101").count()
    # Deliberately corrupted extract, made up for the test: over-long country text.
    broken = dict(extracts)
    broken["erp_loc_a101"] = extracts["erp_loc_a101"].withColumn(
        "cntry", F.when(F.col("cid").endswith("5"), F.lit("x" * 51)).otherwise(F.col("cntry")))
    with pytest.raises(RuntimeError, match="erp_loc_a101"):
        pipeline.load_bronze(spark, broken, root)
    assert spark.table("bronze.erp_loc_a101").count() == before


def test_failed_silver_load_on_bad_cost_switches_nothing(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    extracts = read_extracts(spark, small)
    pipeline.load_bronze(spark, extracts, root)
    pipeline.load_silver(spark, root)
    stamp = spark.table("silver.crm_sales_details").select("dwh_create_date").first()[0]
    # Deliberately corrupted extract, made up for the test: a cost that is not an integer.
    broken = dict(extracts)
    broken["crm_prd_info"] = extracts["crm_prd_info"].withColumn("prd_cost", F.lit("12.5"))
    pipeline.load_bronze(spark, broken, root)
    with pytest.raises(Exception, match="prd_cost|crm_prd_info"):
        pipeline.load_silver(spark, root)
    assert spark.table("silver.crm_sales_details").select("dwh_create_date").first()[0] == stamp


def published_files(spark):
    return {(layer, t.name): sorted(spark.table(f"{layer}.{t.name}").inputFiles())
            for layer in ("bronze", "silver", "gold") for t in spark.catalog.listTables(layer) if not t.isTemporary}


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_refresh_that_fails_late_changes_no_published_table(spark, small, tmp_path, monkeypatch, layer):
    root = str(tmp_path / "wh")
    extracts = read_extracts(spark, small)
    pipeline.refresh_warehouse(spark, extracts, root)
    before = published_files(spark)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(*{"silver": (pipeline.silver, "build_silver"), "gold": (pipeline.star, "fact_sales")}[layer], fail)
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.refresh_warehouse(spark, extracts, root)
    assert published_files(spark) == before


def test_failed_switch_puts_back_the_tables_switched_before(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    pipeline.load_bronze(spark, read_extracts(spark, small), root)
    before = published_files(spark)
    rows = spark.range(3)
    staged = [stage(rows, root, "bronze", name, "later") for name in ("erp_loc_a101", "added")]
    with pytest.raises(Exception):
        publish(spark, staged + [StagedTable("no_such_layer", "t", staged[0].path, 3, 0.0)])
    assert published_files(spark) == before


def test_bronze_from_csv_round_trip(spark, small, tmp_path):
    src = tmp_path / "src"
    extracts = read_extracts(spark, small)
    for name, rel in pipeline.SOURCE_FILES.items():
        (extracts[name].coalesce(1).write
         .option("header", True).option("quote", '"').option("escape", '"')
         .option("nullValue", None).option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(src / (rel + ".d"))))
    import glob
    import shutil
    for rel in pipeline.SOURCE_FILES.values():
        part = glob.glob(str(src / (rel + ".d") / "part-*.csv"))[0]
        shutil.copy(part, src / rel)
    root = str(tmp_path / "wh")
    counts = {r.table_name: r.row_count for r in pipeline.load_bronze_from_csv(spark, str(src), root).collect()}
    for name in pipeline.SOURCE_FILES:
        assert counts[name] == extracts[name].count()
        got = spark.table(f"bronze.{name}").exceptAll(extracts[name]).count()
        assert got == 0, name
