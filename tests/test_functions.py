"""Column rules on hand-written boundary rows."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart import functions as fn

D = dt.date


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_repair_sales_and_price(spark):
    rows = [(20, 2, 10), (None, 2, 10), (-20, 2, 10), (25, 2, 10), (20, 2, None), (20, 2, -10),
            (21, 2, None), (30, 2, -10), (20, 2, 0), (None, 2, None), (20, 0, None), (-21, 2, None)]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(fn.repair_sales("s", "q", "p").alias("s2"), fn.repair_price("s", "q", "p").alias("p2"))
    got = [(r.s2, r.p2) for r in out.collect()]
    assert got == [(20, 10), (20, 10), (20, 10), (20, 10), (20, 10), (20, 10),
                   (21, 10), (20, 15), (0, 10), (None, None), (20, None), (None, -10)]


def test_code_mappings(spark):
    assert one(spark, [(" f",), ("X",), ("Female",), (None,), ("m ",)], "g string",
               fn.map_gender("g")) == ["Female", "n/a", "n/a", "n/a", "Male"]
    assert one(spark, [("s ",), ("X",), (None,), ("r",)], "c string",
               fn.map_product_line("c")) == ["Outher Sales", None, None, "Road"]
    assert one(spark, [(" DE ",), ("de",), ("USA",), ("  ",), (None,), (" France ",)], "c string",
               fn.map_country("c")) == ["Germany", "de", "United States", "n/a", "n/a", "France"]


def test_key_rules(spark):
    assert one(spark, [("NASCU1",), ("nasCU1",), ("NASNAS1",)], "c string",
               fn.strip_prefix("c")) == ["CU1", "nasCU1", "NAS1"]
    assert one(spark, [("CU-00-1",)], "c string", fn.remove_separator("c")) == ["CU001"]
    df = spark.createDataFrame([("AB-CD-XY-1",), ("AB-CD",)], "k string")
    cat, num = fn.split_product_key("k")
    assert [(r[0], r[1]) for r in df.select(cat, num).collect()] == [("AB_CD", "XY-1"), ("AB_CD", "")]


def test_trim_only_spaces(spark):
    assert one(spark, [("  a b  ",), ("\ta\t",)], "c string", fn.trim_spaces("c")) == ["a b", "\ta\t"]


def test_parse_int_date(spark):
    got = one(spark, [(20130105,), (0,), (5489,), (None,), (20130230,)], "d int", fn.parse_int_date("d"))
    assert got == [D(2013, 1, 5), None, None, None, None]


def test_cast_with_default(spark):
    assert one(spark, [(None,), (" 12 ",), ("-5",)], "c string", fn.cast_with_default("c")) == [0, 12, -5]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "F"), ("n/a", None), ("n/a", "")], "p string, f string")
    assert [r[0] for r in df.select(fn.prefer_source("p", "f")).collect()] == ["Male", "F", "n/a", ""]
