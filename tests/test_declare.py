"""Declared tables refuse what doesn't fit, and the fit of a delivery is counted."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from salesmart import jobs
from salesmart.plans import declare, pipeline
from salesmart.sources import read_extracts


@pytest.mark.parametrize("data", ["small", "odd"])
def test_fit_matches_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_matches_sql(jobs.declare_tables(spark, folder), folder, declare.DECLARE_TABLES_SQL)


def test_declared_tables_refuse_long_text(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    pipeline.load_bronze(spark, read_extracts(spark, small), root)
    declare.declare_tables(spark, root)
    for layer, tables in declare.DECLARED.items():
        for name, schema in tables.items():
            assert spark.table(f"{layer}.{name}").dtypes == [(f.name, f.dataType.simpleString()) for f in schema]
            assert spark.table(f"{layer}.{name}").isEmpty()
    rows = read_extracts(spark, small)["erp_loc_a101"]
    declare.write_rows(rows.withColumn("cntry", F.lit("x" * 50)), root, "bronze", "erp_loc_a101")
    with pytest.raises(Exception, match="bronze.erp_loc_a101.cntry"):
        declare.write_rows(rows.withColumn("cntry", F.lit("x" * 51)), root, "bronze", "erp_loc_a101")
    assert spark.table("bronze.erp_loc_a101").count() == rows.count()
    with pytest.raises(Exception, match="(?i)length limitation"):
        spark.sql(f"INSERT INTO bronze.erp_cust_az12 VALUES ('{'x' * 51}', NULL, NULL)")
