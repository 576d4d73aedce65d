"""Dense surrogate keys numbered in a global order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import materialize

#: Bits of a generated id that count rows inside a partition.
PLACE_BITS = 33


def surrogate_key(df: DataFrame, order_by: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: row numbers 1 to N in the order of ``order_by`` (ascending,
    NULLs last), dense and gap-free.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are dealt to partitions by ranges of the order, numbered inside each
    and written once; what reads them adds the number of rows in earlier
    partitions, one number per partition.  ``partitions`` only changes how the
    work is split, never the numbers.  Rows that tie on every ``order_by``
    column are numbered in an arbitrary order among themselves.
    """
    ordering = [F.col(k).asc_nulls_last() for k in order_by]
    dealt = df.repartitionByRange(*([partitions] if partitions else []), *ordering).sortWithinPartitions(*ordering)
    # The id holds the partition in its upper bits and the place in it in the lower ones.
    rows = materialize(dealt.withColumn("__id", F.monotonically_increasing_id()), "numbered-rows")
    partition, place = F.shiftright("__id", PLACE_BITS), F.col("__id").bitwiseAND((1 << PLACE_BITS) - 1)
    sizes = {row[0]: row[1] for row in rows.groupBy(partition).count().collect()}
    earlier = list(accumulate((sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=0))
    offset = F.get(F.lit(earlier).cast("array<bigint>"), partition.cast("int"))
    return rows.withColumn(name, offset + place + 1).drop("__id")
