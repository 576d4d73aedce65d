"""Operators on small hand-built frames."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import (
    broadcast_if_small, current_versions, dedupe_latest, derive_validity, surrogate_key, version_as_of,
)

D = dt.date


def test_dedupe_latest_null_date_wins_and_null_keys_drop(spark):
    df = spark.createDataFrame(
        [(1, D(2020, 1, 1), "a"), (1, D(2021, 1, 1), "b"), (1, None, "c"), (None, D(2022, 1, 1), "d"),
         (2, D(2020, 1, 1), "z"), (2, D(2020, 1, 1), "y")], "id long, d date, v string")
    out = dedupe_latest(df, ["id"], [F.col("d").desc_nulls_first(), F.col("v").asc_nulls_last()])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "c"), (2, "y")]


def test_derive_validity_and_current(spark):
    df = spark.createDataFrame([("K", 1, D(2011, 7, 1)), ("K", 2, D(2012, 7, 1)), ("J", 3, D(2010, 1, 1))],
                               "k string, id int, s date")
    out = df.select("k", "id", derive_validity(["k"], "s", ["id"]).alias("e"))
    assert sorted((r.id, r.e) for r in out.collect()) == [(1, D(2012, 6, 30)), (2, None), (3, None)]
    assert sorted(r.id for r in current_versions(out, "e").collect()) == [2, 3]


def test_version_as_of_picks_latest_start_then_largest_id(spark):
    events = spark.createDataFrame([(1, "P", D(2020, 5, 1)), (2, "P", D(2019, 1, 1)), (3, "P", None),
                                    (4, "Q", D(2020, 1, 1)), (5, "R", D(2021, 3, 1)), (6, "R", D(2020, 3, 1)),
                                    (7, "R", D(2019, 3, 1)), (8, "R", D(2021, 3, 1))], "eid int, key string, d date")
    versions = spark.createDataFrame(
        [("P", 10, D(2020, 1, 1), None), ("P", 11, D(2020, 1, 1), D(2020, 12, 31)),
         ("P", 9, D(2018, 1, 1), D(2019, 12, 31)),
         ("R", 20, D(2020, 1, 1), D(2020, 12, 31)), ("R", 21, D(2021, 1, 1), None),
         ("R", 22, D(2021, 1, 1), D(2019, 1, 1))], "vkey string, vid int, s date, e date")
    for eid in ("eid", None):
        out = version_as_of(events, versions, "key", "d", "vkey", "s", "e", ["s", "vid"], eid)
        assert sorted((r.eid, r.vid) for r in out.collect()) == [
            (1, 11), (2, 9), (3, None), (4, None), (5, 21), (6, 20), (7, None), (8, 21)]


def test_broadcast_if_small_only_marks_small_sides(spark):
    small = spark.range(5)
    big = spark.range(50)
    plan_small = small.join(broadcast_if_small(spark.range(3), max_rows=10), "id")
    plan_big = small.join(broadcast_if_small(big, max_rows=10), "id")
    assert "broadcast" in plan_small._jdf.queryExecution().analyzed().toString().lower() or \
        "BroadcastHashJoin" in plan_small._jdf.queryExecution().executedPlan().toString()
    assert plan_big.count() == 5


def _global_numbers(df, keys):
    w = Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return df.withColumn("expected", F.row_number().over(w))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 30)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "Zoë", ""])),
                          st.integers(0, 10_000)),
                min_size=1, max_size=120, unique_by=lambda t: t[2]))
def test_surrogate_key_is_dense_and_ordered_across_buckets(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string, c int")
    keyed = surrogate_key(df, ["a", "b", "c"], "k", partitions=5)
    got = {(r.a, r.b, r.c): r.k for r in keyed.collect()}
    expected = {(r.a, r.b, r.c): r.expected for r in _global_numbers(df, ["a", "b", "c"]).collect()}
    assert got == expected
    assert sorted(got.values()) == list(range(1, len(rows) + 1))


def test_lookup_join_splits_hot_keys_and_keeps_every_line(spark):
    from salesmart.operators import lookup_join
    # One key holds a third of the lines; the lookup is too big to broadcast here.
    lines = spark.createDataFrame([(i, 7 if i % 3 == 0 else 1000 + i) for i in range(600)] + [(1000, None)],
                                  "line int, k int")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(0, 1500, 2)] + [(7, "dup")], "dk int, v string")
    got = lookup_join(lines, dim, "k", "dk", max_broadcast_rows=10)
    expected = lines.join(dim, lines["k"] == dim["dk"], "left")
    cols = ["line", "k", "dk", "v"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in expected.select(*cols).collect())
    assert "Union" in got._jdf.queryExecution().optimizedPlan().toString()
