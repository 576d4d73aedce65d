"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a dimension may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The size is proven by counting at most ``max_rows + 1`` rows before the
    join; a larger side is returned unmarked and joined by shuffle (sort-merge,
    or a broadcast chosen by adaptive execution from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


#: Share of the left side's rows above which a join key is treated as hot.
HOT_KEY_SHARE = 0.01


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                hot_share: float = HOT_KEY_SHARE, extra=None, how: str = "left") -> DataFrame:
    """Left outer equi-join of a large table to a lookup table, safe under skew.

    * A lookup side of proven small size is broadcast: no shuffle of ``left``.
    * Otherwise the keys that hold at least ``hot_share`` of ``left``'s rows
      are found in one pass (``freqItems``, at most ``1 / hot_share`` keys).
      Lines with a hot key are joined against a broadcast of only those keys'
      lookup rows; the remaining lines take the shuffle join, whose partitions
      no longer hold the hot keys.  The two parts are concatenated.

    ``right_key`` must not share a name with a column of ``left``.  ``extra``
    is an optional further join condition; ``how`` may be 'left' or 'inner'.
    """
    cond = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    if right.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return left.join(F.broadcast(right), cond, how)
    found = left.stat.freqItems([left_key], hot_share).first()[0]
    hot = [k for k in found if k is not None]
    if not hot:
        return left.join(right, cond, how)
    hot_right = right.where(F.col(right_key).isin(hot))
    if hot_right.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        return left.join(right, cond, how)
    is_hot = F.col(left_key).isin(hot)
    hot_part = left.where(is_hot).join(F.broadcast(hot_right), cond, how)
    cold_part = left.where(~is_hot | F.col(left_key).isNull()).join(right, cond, how)
    return hot_part.unionByName(cold_part)
