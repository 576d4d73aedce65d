"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                  drop_null_keys: bool = True) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by``.

    Rows with a NULL key are dropped first when ``drop_null_keys``.  The rank
    filter is written directly on ``row_number() == 1`` so that Spark plans a
    partial group limit before the shuffle: a key repeated on many rows is cut
    down to one row per input partition before it is exchanged.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
