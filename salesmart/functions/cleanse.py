"""Cleansing rules of the silver layer, one Column expression each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.codes import ColumnOrName, _col


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def trim_columns(df, cols):
    """``df`` with outer spaces stripped from each of ``cols``."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def split_product_key(c: ColumnOrName) -> tuple[Column, Column]:
    """Split a product key into (category id, product number).

    The category id is characters 1 to 5 with '-' read as '_'; the product
    number is character 7 onward (empty when the key is shorter).
    """
    c = _col(c)
    cat_id = F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_"))
    number = F.substring(c, 7, 1 << 30)
    return cat_id, number


def cast_with_default(c: ColumnOrName, dtype: str = "int", default=0) -> Column:
    """Cast text to ``dtype`` ignoring outer spaces; NULL gives ``default``.

    Text that is not a valid number raises (ANSI cast), failing the job.
    """
    return F.coalesce(F.trim(_col(c)).cast(dtype), F.lit(default).cast(dtype))


def parse_int_date(c: ColumnOrName, strict: bool = False) -> Column:
    """``YYYYMMDD`` integer to a date.

    0, NULL and values whose decimal text is not 8 characters give NULL.  An
    impossible calendar date (30 February) gives NULL, or raises when ``strict``.
    The date is assembled from integer parts (no text parsing); ``make_date``
    only runs once year, month and day are known to be valid.
    """
    v = _col(c).cast("long")
    if strict:
        text = v.cast("string")
        return F.when(F.length(text) == 8, F.to_date(text, "yyyyMMdd"))
    year = F.call_function("div", v, F.lit(10000)).cast("int")
    month = (F.call_function("div", v, F.lit(100)) % 100).cast("int")
    day = (v % 100).cast("int")
    month_ok = (v >= 10000000) & (v <= 99999999) & month.between(1, 12) & (day >= 1)
    day_ok = day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day_ok, F.make_date(year, month, day)))


def repair_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales amount, recomputed as ``qty * |price|`` when missing, not positive,
    or inconsistent with a known quantity and price."""
    s, q, p = _col(sales), _col(qty), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repair_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price, derived from the raw sales amount divided by quantity
    (truncated toward zero) when missing or not positive; NULL for a zero quantity."""
    s, q, p = _col(sales), _col(qty), _col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q).cast("int")).otherwise(p)


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL."""
    b = _col(b)
    return F.call_function("div", _col(a), F.nullif(b, F.lit(0)))


def null_future_dates(c: ColumnOrName, as_of) -> Column:
    """Dates after ``as_of`` become NULL; ``as_of`` itself and old dates stay."""
    c = _col(c)
    return F.when(c <= F.lit(as_of).cast("date"), c)
