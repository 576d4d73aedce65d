"""Personal data in documents: fixed patterns, extended by bootstrapping.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
check digits. They are the seeds of the second part: the words before them are
lexical patterns, patterns and the values they introduce form a graph, and
scores pass along it in a few rounds. Confident patterns then mark values that
no fixed pattern knows. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import BROADCAST_IDS, read_table
from salesmart.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

# The patterns start only where a run of their characters does (or where the last
# match ended) and never give characters back, so odd texts take linear time and no deep stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single spaces or hyphens between them, of the right length.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Values that lexical patterns can introduce: words with a digit, together with the groups of digits
#: that follow, and words put together like addresses, with '@', '_' or a dot before a letter.
VALUE = (r"(?<!\S)(?:[^\s0-9]*+[0-9]++(?:(?:[ .-]|\)[ -]?| \()[0-9]++(?!\w))*+\S*+"
         r"|[^\s@_.]*+(?:[@_]|\.(?=[A-Za-z]))\S*+)")
QUOTES = "\"'.,;:!?()[]{}<>"
#: Rounds of scoring, and what a pattern needs to mark new values.
SCORING_ROUNDS = 3
LEAST_CONFIDENCE, LEAST_SEEDS = 0.6, 3

#: A text is redacted in pieces of so many code points and groups of so many spans.
PIECE_CHARS, SPANS_TOGETHER = 64, 256
SPANS_DDL = "array<struct<kind:string,start:int,end:int>>"


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match meets the conditions of its kind; those that fail are dropped."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.filter(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) > 0)
    small = F.forall(parts, lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    # From the right, every second digit is doubled and counts as the sum of its digits.
    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double")),
                        lambda a, d: F.struct(
                            (a["sum"] + F.when(a["double"], F.substring(F.lit("0246813579"), d.cast("int") + 1, F.lit(1)).cast("int"))
                             .otherwise(d.cast("int"))).alias("sum"), (~a["double"]).alias("double")),
                        lambda a: a["sum"])
    return (
        F.when(kind == "ip", small).when(kind == "card", total % 10 == 0)
        .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True))


def matches_of(kind: str, pattern: str, hint: str) -> Column:
    """All matches of a pattern in `text`: kind, value, the length of the text since the match before, and its end."""
    tried = F.col("text").rlike("[0-9@_.]" if kind == OTHER else "[0-9@]") & F.contains(F.col("text"), F.lit(hint))
    found = F.filter(F.zip_with(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1),
        lambda value, gap: F.struct(
            F.lit(kind).alias("kind"), value.alias("value"), F.length(gap).alias("gap"),
            (F.right(gap, F.lit(80)) if kind == OTHER else F.lit("")).alias("context"))),
        lambda m: m["value"].isNotNull())
    return F.when(tried, found)


def located_values(texts: DataFrame) -> DataFrame:
    """Where known kinds and values of the form VALUE stand in texts (key, text): key, kind, value, context, start, end.

    A match's place is the running sum of what lies before it, so a text with
    many matches takes time in proportion to them. Rows with equal keys count once.
    """
    found = None
    for kind, pattern, hint in (*((k, PATTERNS[k], HINTS[k]) for k in KINDS), (OTHER, VALUE, "")):
        each = F.coalesce(matches_of(kind, pattern, hint), F.expr(
            "CAST(array() AS array<struct<kind:string,value:string,gap:int,context:string>>)"))
        found = each if found is None else F.concat(found, each)
    rows = texts.select("key", F.posexplode_outer(found).alias("place", "m")).where(F.col("m").isNotNull()).select(
        "key", "place", "m.*")
    order = Window.partitionBy("key", "kind").orderBy("place")
    once = rows.withColumn("again", F.lag("place").over(order).eqNullSafe(F.col("place"))).where(~F.col("again"))
    ends = once.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order).cast("int"))
    return ends.where(is_valid(F.col("kind"), F.col("value"))).select(
        "key", "kind", "value", "context", (F.col("end") - F.length("value")).alias("start"), "end")


def with_patterns(values: DataFrame) -> DataFrame:
    """Add to located values the two words before them, and whether they overlap a known kind.

    Values of no known kind lose the quotes and punctuation around them.
    """
    words = F.filter(F.split(F.lower("context"), r"\s+"), lambda w: w != "")
    trimmed = values.withColumn("core", F.when(F.col("kind") == OTHER, F.btrim("value", F.lit(QUOTES))).otherwise(F.col("value")))
    start = F.col("start") + F.when(
        F.col("kind") == OTHER, F.length("value") - F.length(F.ltrim("value", F.lit(QUOTES)))).otherwise(0)
    rows = trimmed.where(F.col("core") != "").select(
        "key", "kind", F.col("core").alias("value"), start.alias("start"), (start + F.length("core")).alias("end"),
        F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), F.lit(2)), " ").alias("pattern"))
    known = F.col("kind") != OTHER
    forward = Window.partitionBy("key").orderBy("start", F.desc(known)).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("key").orderBy(F.desc("start"), known).rowsBetween(Window.unboundedPreceding, 0)
    inside = F.coalesce(F.max(F.when(known, F.col("end"))).over(forward) > F.col("start"), F.lit(False))
    reaches = F.coalesce(F.min(F.when(known, F.col("start"))).over(backward) < F.col("end"), F.lit(False))
    return rows.withColumn("seed", inside | reaches)


def confident_patterns(values: DataFrame) -> DataFrame:
    """Score patterns by the values they introduce and values by their patterns, in turn.

    A seed's score is 1, another value's that of its best pattern; a pattern's
    is the mean over its distinct values, with one unknown value added.
    Returns the patterns with enough seeds and confidence.
    """
    # One row per pattern and value: repeated copies of a document add nothing.
    edges = materialize(
        values.groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")), "pattern-values")
    seeds = edges.groupBy("pattern").agg(F.sum(F.col("seed").cast("int")).alias("seeds"))
    scores = edges.select("pattern", "value", "seed", F.col("seed").cast("double").alias("score"))
    for _ in range(SCORING_ROUNDS - 1):
        patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count("score") + 1)).alias("confidence"))
        best = edges.join(patterns, "pattern").groupBy("value").agg(
            F.max("confidence").alias("best"), F.max("seed").alias("known"))
        scores = edges.join(best, "value").select(
            "pattern", "value", "seed", F.when(F.col("known"), 1.0).otherwise(F.col("best")).alias("score"))
    patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count("score") + 1)).alias("confidence"))
    return patterns.join(seeds, "pattern").where(
        (F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern")


def find_personal_data(documents: DataFrame, name: str = "spans") -> DataFrame:
    """Find personal data in documents (doc_id, text, and any columns to keep).

    Returns the documents with NULL texts as '' and, as column `name`, spans of (kind, start,
    end): the fixed kinds by kind and start, then values found through lexical
    patterns as kind 'other'. Offsets are code points, ends exclusive. Rows with
    equal id and text get equal results.
    """
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    values = materialize(
        with_patterns(located_values(documents.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text")))),
        "personal-values")
    candidates = values.where((F.col("kind") == OTHER) & (F.col("pattern") != ""))
    new = candidates.where(~F.col("seed")).join(confident_patterns(candidates), "pattern")
    rank = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, OTHER)]), F.col("kind"))
    spans = values.where(F.col("kind") != OTHER).select("key", "kind", "start", "end").unionByName(
        new.select("key", "kind", "start", "end"))
    per_text = materialize(spans.groupBy(F.col("key").alias("__key")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("__spans")), "text-spans")
    kept = [F.coalesce("text", F.lit("")).alias("text") if c == "text" else F.col(c) for c in documents.columns]
    return with_spans(documents.select(*kept, key.alias("__key")), per_text).select(
        *documents.columns, F.coalesce("__spans", F.expr(f"CAST(array() AS {SPANS_DDL})")).alias(name))


def with_spans(texts: DataFrame, per_text: DataFrame) -> DataFrame:
    """All texts with the __spans of their __key, or NULL.

    While the keys with spans are few enough to broadcast, only texts that have spans are shuffled.
    """
    keys = per_text.select("__key")
    if keys.limit(BROADCAST_IDS + 1).count() > BROADCAST_IDS:
        return texts.join(per_text, "__key", "left")
    found = texts.join(F.broadcast(keys), "__key", "left_semi").join(per_text, "__key")
    return found.unionByName(texts.join(F.broadcast(keys), "__key", "left_anti"), allowMissingColumns=True)


def redact(rows: DataFrame, text: str, spans: str) -> DataFrame:
    """Replace every span of a text column by its kind in brackets; of overlapping spans the first and longest names it.

    Texts are cut into short pieces and spans handled in groups, so a text with
    very many spans takes time in proportion to them.
    """
    others = [F.col(c) for c in rows.columns if c != text]
    kept = "substring(array_join(slice(__pieces, {0} div {2} + 1, ({1} - 1) div {2} - {0} div {2} + 1), ''), {0} % {2} + 1, {1} - {0})"
    cut = rows.select(
        *others, text, F.length(text).alias("__length"),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0)).alias("__pieces"),
        F.expr(f"""array_sort({spans}, (a, b) -> CASE WHEN a.start < b.start OR a.start = b.start AND a.end > b.end THEN -1
                                                      WHEN a.start = b.start AND a.end = b.end THEN 0 ELSE 1 END)""").alias("__sorted"))
    replaced = F.expr(f"""
        aggregate(
            transform(sequence(0, (size(__sorted) - 1) div {SPANS_TOGETHER}), k -> slice(__sorted, k * {SPANS_TOGETHER} + 1, {SPANS_TOGETHER})),
            named_struct('at', 0, 'out', ''),
            (done, together) -> aggregate(together, named_struct('at', done.at, 'out', ''),
                (r, s) -> CASE WHEN s.start >= r.at
                    THEN named_struct('at', s.end, 'out', concat(r.out, {kept.format('r.at', 's.start', PIECE_CHARS)}, '[', s.kind, ']'))
                    ELSE named_struct('at', greatest(r.at, s.end), 'out', r.out) END,
                r -> named_struct('at', r.at, 'out', concat(done.out, r.out))),
            r -> concat(r.out, {kept.format('r.at', '__length', PIECE_CHARS)}))""")
    return cut.select(*others, F.when(F.size("__sorted") > 0, replaced).otherwise(F.col(text)).alias(text))


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents (doc_id, text, n_chars and others) with personal data replaced by its kind.

    NULL texts become empty; repeated rows are all kept.
    """
    redacted = redact(find_personal_data(documents, "__spans_found"), "text", "__spans_found")
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of each fixed kind, a digest of these spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}" for kind in KINDS]
    base = f"filter(spans, s -> s.kind <> '{OTHER}')"
    return found.selectExpr(
        "doc_id", *counts, f"sha2({listed.format(base)}, 256) AS base_sha256", f"{listed.format('spans')} AS spans")
