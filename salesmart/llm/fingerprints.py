"""Fingerprints of documents that follow edit distance: order MinHash.

Of all runs of words, each numbered by its occurrence, those with the smallest
hashes are selected. They keep their order in the text, and neighbours among
them are hashed together, so moved passages change a fingerprint as well as
changed ones. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Selected word runs of a fingerprint.
SELECTED = 64
#: Longer words are cut into pieces, so texts without spaces have word runs too.
WORD = r"\S{1,16}"
#: A hash and a position share a number: the position takes the low bits.
POSITION_BITS = 24
POSITION_MASK = (1 << POSITION_BITS) - 1
POWERS = ", ".join(str(1 << k) for k in reversed(range(POSITION_BITS)))


def add_fingerprint(rows: DataFrame, text: str, name: str, selected: int = SELECTED) -> DataFrame:
    """Add the fingerprint of a text column as an array of hashes.

    NULL and texts without words have an empty fingerprint; equal texts have
    equal ones. Texts of more than 16 million words keep a fixed result, but
    positions start anew after as many.
    """
    others = [F.col(c) for c in rows.columns]
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    # Sorting brings equal runs together, in the order of their positions.
    hashed = F.expr(f"""
        sort_array(transform(__words, (w, i) ->
            (xxhash64(w, get(__words, i + 1), get(__words, i + 2)) & ~{POSITION_MASK}L) | (i & {POSITION_MASK})))
    """)
    # The occurrence number is the distance to the first of the equal runs, found by binary search.
    same = f"shiftright(get(__hashed, i - {{}}), {POSITION_BITS}) = shiftright(h, {POSITION_BITS})"
    numbered = F.expr(f"""
        sort_array(transform(__hashed, (h, i) -> (xxhash64(shiftright(h, {POSITION_BITS}),
            CASE WHEN i > 0 AND {same.format(1)}
                 THEN aggregate(array({POWERS}), 0, (n, p) ->
                     CASE WHEN i - n - p >= 0 AND {same.format('n - p')} THEN n + p ELSE n END)
                 ELSE 0 END) & ~{POSITION_MASK}L) | (h & {POSITION_MASK})))
    """)
    # From hash and position to position and hash.
    ordered = F.expr(f"""
        sort_array(transform(slice(__numbered, 1, {selected}), h ->
            shiftleft(h & {POSITION_MASK}, {64 - POSITION_BITS}) | shiftrightunsigned(h, {POSITION_BITS})))
    """)
    hash_of = f"shiftleft({{}}, {POSITION_BITS})"
    pairs = F.expr(f"transform(__ordered, (h, i) -> hash({hash_of.format('h')}, {hash_of.format('get(__ordered, i + 1)')}))")
    return (
        rows.select(*others, words.alias("__words")).select(*others, hashed.alias("__hashed"))
        .select(*others, numbered.alias("__numbered")).select(*others, ordered.alias("__ordered"))
        .select(*others, pairs.alias(name))
    )


def likeness(a: str, b: str) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1. Two empty ones are alike."""
    larger = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / larger)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string."""
    return F.array_join(F.transform(fingerprint, lambda h: h.cast("string")), " ")
