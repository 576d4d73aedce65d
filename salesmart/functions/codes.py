"""Code mappings and banding rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Gender codes of the CRM customer master.
GENDER_CODES = {"F": "Female", "M": "Male"}

#: Product line codes of the CRM product master; "Outher Sales" keeps the
#: spelling the warehouse has always published.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Outher Sales", "T": "Touring"}

#: Country codes of the ERP location extract (compared case-sensitively).
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(key: ColumnOrName, mapping: Mapping[str, str], default=None) -> Column:
    """Look ``key`` up in ``mapping``; unmatched values (NULL included) give ``default``."""
    key = _col(key)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == F.lit(code), F.lit(label)) if expr is None
                else expr.when(key == F.lit(code), F.lit(label)))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def map_gender(c: ColumnOrName, mapping: Mapping[str, str] = GENDER_CODES,
               unknown: str = "n/a") -> Column:
    """'F' or 'M' after trimming and upper-casing; everything else is ``unknown``."""
    return map_codes(F.upper(F.trim(_col(c))), mapping, unknown)


def map_product_line(c: ColumnOrName, mapping: Mapping[str, str] = PRODUCT_LINE_CODES) -> Column:
    """Product line code after trimming and upper-casing; unknown codes give NULL."""
    return map_codes(F.upper(F.trim(_col(c))), mapping, None)


def map_country(c: ColumnOrName, mapping: Mapping[str, str] = COUNTRY_CODES,
                unknown: str = "n/a") -> Column:
    """Case-sensitive country code on the trimmed value; blank or NULL is ``unknown``;
    anything else passes through trimmed."""
    v = F.trim(_col(c))
    expr = F.when(v.isNull() | (v == F.lit("")), F.lit(unknown))
    for code, label in mapping.items():
        expr = expr.when(v == F.lit(code), F.lit(label))
    return expr.otherwise(v)


def band(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First rule whose predicate holds names the band; otherwise ``default``.

    ``rules`` pairs a predicate Column with a label; NULL predicates do not hold.
    """
    expr = None
    for predicate, label in rules:
        expr = (F.when(predicate, F.lit(label)) if expr is None
                else expr.when(predicate, F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = "n/a") -> Column:
    """The primary source's value unless it is ``unknown`` or NULL; then the
    fallback's; then ``unknown``.  A blank fallback value is kept."""
    p, f = _col(primary), _col(fallback)
    return F.when(p.isNotNull() & (p != F.lit(unknown)), p).otherwise(F.coalesce(f, F.lit(unknown)))
