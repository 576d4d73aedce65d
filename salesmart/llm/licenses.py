"""License notices in documents, found by diagonal voting.

Every run of three words of a document is joined to the places where it stands
in known notices. Places that lie on one diagonal (position in the document
minus position in the notice) are votes for the same copy of the notice.
Neighbouring diagonals are merged, so a word more or less does not split a copy.
Notices of different licenses share most of their words, so a copy must also
hold the words that tell its license from the others.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table

GRAM_WORDS = 3
#: Diagonals closer than this belong to one copy of a notice.
NEIGHBOURS = 3
#: Share of a notice's word runs that a copy must hold.
LEAST_COVERAGE = 0.6

#: ASCII other than letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Short phrases that name a license; each place where all their words stand counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Longer notices, recognised in part or with small changes.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    *[(label, text.format(name)) for label, name in (("gpl", ""), ("lgpl", "lesser "), ("agpl", "affero ")) for text in (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu {}"
        "general public license as published by the free software foundation",
        "licensed under the gnu {}general public license")],
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    *[(label, text.format(terms)) for label, terms in (
        ("cc-by", ""), ("cc-by-sa", "sharealike "), ("cc-by-nd", "noderivatives "), ("cc-by-nc", "noncommercial "),
        ("cc-by-nc-sa", "noncommercial sharealike "), ("cc-by-nc-nd", "noncommercial noderivatives ")) for text in (
        "licensed under a creative commons attribution {}license",
        "licensed under a creative commons attribution {}4 0 international license")],
)

#: Words by which licenses are named; what stands around them tells licenses apart.
NAMES = ("attribution", "general", "gpl", "lgpl", "agpl", "apache", "mozilla", "mpl")
#: Words looked at from the one before a name on.
NAME_WORDS = 8
GPL = r"^(?!lesser |library |affero )\S+ (?:general public|gpl)\b"
SHARE, TRADE, CHANGE = "share ?alike", "non ?commercial", "no ?deriv"
#: What a copy of a notice must say around a name, by label. Other labels need nothing more.
TELLING = {
    "apache-2": r"^\S+ apache\b",
    "mpl-2": r"^\S+ (?:mozilla|mpl)\b",
    "gpl": GPL,
    "gpl-3": rf"{GPL}(?: license)?(?: \S+)? (?:version |gpl ?v|v ?)?3\b",
    "lgpl": r"^(?:lesser|library) (?:general public|gpl)\b|^\S+ lgpl",
    "agpl": r"^affero (?:general public|gpl)\b|^\S+ agpl",
    "cc-by": rf"^\S+ attribution\b(?! {SHARE}| {TRADE}| {CHANGE})",
    "cc-by-sa": rf"^\S+ attribution {SHARE}",
    "cc-by-nd": rf"^\S+ attribution {CHANGE}",
    "cc-by-nc": rf"^\S+ attribution {TRADE}(?! {SHARE}| {CHANGE})",
    "cc-by-nc-sa": rf"^\S+ attribution {TRADE} {SHARE}",
    "cc-by-nc-nd": rf"^\S+ attribution {TRADE} {CHANGE}",
}

MATCH = "struct(label, phrase, start, end, coverage, places)"


def with_words(rows: DataFrame) -> DataFrame:
    """Add the lower-cased words of `text`."""
    return rows.withColumn("words", F.filter(F.split(F.lower("text"), SEPARATORS), lambda w: w != ""))


def with_grams(rows: DataFrame) -> DataFrame:
    """One row per run of GRAM_WORDS words: its position and hash, beside the other columns.

    A text with fewer words gives one row of NULLs. (An inner `posexplode` would make
    Spark filter on the array's size first, which computes the words anew for each run.)
    """
    grams = F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))")
    others = [c for c in rows.columns if c not in ("text", "words")]
    return rows.select(*others, grams.alias("grams")).select(*others, F.posexplode_outer("grams").alias("position", "gram"))


def named_places() -> Column:
    """Where `words` name a license: the position of the name and the words around it."""
    around = F.expr(f"""transform(words, (w, i) -> CASE WHEN i > 0 AND w IN {NAMES}
        THEN struct(i AS at, array_join(slice(words, i, {NAME_WORDS}), ' ') AS said) END)""")
    return F.filter(around, lambda n: n.isNotNull())


def find_notices(documents: DataFrame, phrases=PHRASES, notices=NOTICES, telling=TELLING) -> DataFrame:
    """Find license phrases and notices, of three words or more, in documents (doc_id, text).

    A notice whose label is in `telling` counts only where a name within the
    copy, or up to NEIGHBOURS words beside it, fits the pattern given there.

    Returns doc_id, n_words and matches: label, phrase (whether it is one of
    `phrases`), first and last word (from 0), coverage (share of the notice's
    word runs found) and places (starts of complete copies). NULL text is
    empty; without matches the array is empty. Rows with equal id and text get
    equal results.
    """
    spark = documents.sparkSession
    known = [(n, label, text, n < len(phrases), telling.get(label) if n >= len(phrases) else None) for n, (label, text) in enumerate((*phrases, *notices))]
    templates = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(phrase).alias("phrase"),
                 F.lit(tells).cast("string").alias("tells"))
        for n, label, text, phrase, tells in known])))
    template_grams = with_grams(with_words(templates).withColumn("size", F.size("words") - GRAM_WORDS + 1)).select(
        "template", "label", "phrase", "tells", "size", "gram", F.col("position").alias("place"))

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    votes = (
        with_grams(with_words(texts.select("key", "text")))
        .join(F.broadcast(template_grams), "gram")
        .groupBy("key", "template", "label", "phrase", "tells", "size", (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("found"))
    )
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) >= NEIGHBOURS, F.lit(True))
    copies = (
        votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(order))
        .groupBy("key", "template", "label", "phrase", "tells", "size", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("covered"),
            F.min(F.col("diagonal") + F.array_min("found")).alias("start"),
            (F.max(F.col("diagonal") + F.array_max("found")) + GRAM_WORDS - 1).alias("end"),
            F.collect_list(F.when(F.size("found") == F.col("size"), F.col("diagonal"))).alias("places"),
            # Where the whole notice would lie, changed edges included.
            (F.min("diagonal") - NEIGHBOURS).alias("low"),
            (F.max("diagonal") + F.col("size") + GRAM_WORDS - 2 + NEIGHBOURS).alias("high"))
        .withColumn("coverage", F.col("covered") / F.col("size"))
        # A phrase must stand complete; a notice must be there for the most part, on a span of about its length.
        .where(F.when(F.col("phrase"), F.size("places") > 0).otherwise(
            (F.col("coverage") >= LEAST_COVERAGE) & (F.col("end") - F.col("start") <= 2 * (F.col("size") + GRAM_WORDS))))
        .groupBy("key").agg(F.collect_list(F.struct(F.expr(MATCH).alias("match"), "tells", "low", "high")).alias("copies"))
    )
    counted = with_words(texts).select(
        "doc_id", "key", F.size("words").cast("long").alias("n_words"), named_places().alias("names"))
    told = F.expr("""transform(filter(copies, c -> c.tells IS NULL
        OR exists(names, n -> n.at BETWEEN c.low AND c.high AND n.said RLIKE c.tells)), c -> c.match)""")
    return counted.join(copies, "key", "left").select("doc_id", "n_words", F.coalesce(told, F.expr(
        "CAST(array() AS array<struct<label:string,phrase:boolean,start:int,end:int,coverage:double,places:array<int>>>)"
    )).alias("matches"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the places of license phrases, and the labels of all notices found."""
    found = find_notices(read_table(spark, folder, "documents"))
    labels = "array_join(array_sort(array_distinct(transform({}, m -> m.label))), ',')"
    return found.selectExpr(
        "doc_id", "n_words", "matches", "filter(matches, m -> m.phrase) AS named",
        "flatten(transform(filter(matches, m -> m.phrase), m -> m.places)) AS places",
    ).selectExpr(
        "doc_id", "n_words", "CAST(size(places) AS bigint) AS n_base", "CAST(array_min(places) AS bigint) AS first_word",
        "CAST(array_max(places) AS bigint) AS last_word", f"{labels.format('named')} AS base_labels",
        f"{labels.format('matches')} AS labels", "coalesce(array_max(transform(matches, m -> m.coverage)), 0D) AS score")
