"""Versioned records: validity ranges, current versions and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small


def derive_validity(keys: Sequence[str], start: str, tiebreak: Sequence[str]) -> Column:
    """End of each version: the next version's start minus one day, NULL for the
    last version of a key.  Versions are ordered by ``start`` (NULLs last), then
    ``tiebreak``.  The source's own end dates are ignored."""
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_last(),
                                          *[F.col(t).asc_nulls_last() for t in tiebreak])
    return F.date_sub(F.lead(F.col(start)).over(w), 1)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open (NULL end)."""
    return df.where(F.col(end).isNull())


def version_as_of(events: DataFrame, versions: DataFrame, event_key: str, event_date: str,
                  version_key: str, start: str, end: str, order: Sequence[str],
                  event_id: str | None = None) -> DataFrame:
    """Attach to each event the version of its key valid on the event date.

    A version matches when ``start <= event_date <= end`` (a NULL end is open).
    When several match, the first under ``order`` (descending) wins.  Events
    without a match keep NULL version columns.

    Only keys whose valid ranges overlap can match twice.  They are found on
    the versions side (a running maximum of earlier ends per key, no pairs),
    so events of all other keys are joined with no exchange of the events; the
    events of overlapping keys get a per-event pick.  ``event_id`` must
    identify events uniquely; without it an id is generated.
    """
    valid = versions.where(F.col(start).isNotNull()
                           & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    by_start = Window.partitionBy(version_key).orderBy(F.col(start), *[F.col(o) for o in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    open_end = F.coalesce(F.col(end), F.lit("9999-12-31").cast("date"))
    overlapping = (valid.withColumn("__prev_end", F.max(open_end).over(by_start))
                   .where(F.col(start) <= F.col("__prev_end"))
                   .select(F.col(version_key).alias("__amb_key")).distinct()
                   .withColumn("__amb", F.lit(True)))
    tagged = events.join(broadcast_if_small(overlapping), F.col(event_key) == F.col("__amb_key"), "left") \
        .drop("__amb_key")
    cond = ((F.col(event_key) == F.col(version_key))
            & F.col(event_date).isNotNull()
            & (F.col(start) <= F.col(event_date))
            & (F.col(end).isNull() | (F.col(event_date) <= F.col(end))))
    vb = broadcast_if_small(valid)
    simple = tagged.where(F.col("__amb").isNull()).join(vb, cond, "left")
    amb = tagged.where(F.col("__amb").isNotNull())
    if event_id is None:
        event_id = "__event"
        amb = amb.withColumn(event_id, F.monotonically_increasing_id())
    w = Window.partitionBy(event_id).orderBy(*[F.col(o).desc_nulls_last() for o in order])
    picked = (amb.join(vb, cond, "left").withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))
    if event_id == "__event":
        picked = picked.drop("__event")
    return simple.unionByName(picked).drop("__amb")
