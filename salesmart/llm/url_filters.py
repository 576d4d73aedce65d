"""Allow or block web addresses by written rules and by learned path templates.

Per host, the segments of all paths form a tree. A segment that few addresses
share is variable and becomes a wildcard; branches of one parent whose pages
are labelled bad about equally often are merged. A template, the way from a
host to a leaf, is blocked when the labels of its pages, smoothed towards those
of all pages, speak against it. The tree grows one level at a time by grouped
counts and joins, so no host has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.operators.joins import broadcast_if_small
from salesmart.sources.storage import materialize

#: (verdict, host, start of the path); a rule also holds for the host's subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: A segment stays as it is if so many addresses and such a share of its parent's have it. Others become a wildcard.
LEAST_ADDRESSES, LEAST_SHARE = 20, 0.02
#: Templates have so many segments at most; what follows in a path doesn't matter.
DEEPEST = 8
#: Branches are merged if their shares of bad pages differ by less than so many standard errors.
STANDARD_ERRORS = 2.0
#: The pages of all templates count as so many of each template's own.
SMOOTHING = 5.0
MOST_BAD = 0.5


def address_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without '://' or for NULL."""
    rest = F.expr(f"IF(locate('://', {url}) > 0, substring({url}, locate('://', {url}) + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: str, path: str, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or NULL. Rules are a short list written by hand."""
    fits = [
        F.when(((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start),
               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def merged_branches(children: DataFrame) -> DataFrame:
    """Name the branches that a node (template) keeps, from the counts of its segments.

    Returns template, segment and branch. At most 1 / LEAST_SHARE segments of a
    node are left, so a node's branches are compared in one window.
    """
    totals = children.groupBy("template").agg(F.sum("n").alias("total"))
    kept = children.where(F.col("n") >= LEAST_ADDRESSES).join(totals, "template").where(
        F.col("n") >= LEAST_SHARE * F.col("total"))
    by_share = Window.partitionBy("template").orderBy("share", "segment")
    shared = kept.withColumn("share", (F.col("bad") + 0.5) / (F.col("labelled") + 1.0))
    for column in ("share", "bad", "labelled"):
        shared = shared.withColumn(f"last_{column}", F.lag(column).over(by_share))
    both = (F.col("bad") + F.col("last_bad") + 1.0) / (F.col("labelled") + F.col("last_labelled") + 2.0)
    error = F.sqrt(both * (1 - both) * (1 / (F.col("labelled") + 1.0) + 1 / (F.col("last_labelled") + 1.0)))
    apart = F.coalesce(F.col("share") - F.col("last_share") > STANDARD_ERRORS * error, F.lit(False))
    grouped = shared.withColumn("group", F.sum(apart.cast("int")).over(by_share))
    names = F.array_sort(F.collect_set("segment").over(Window.partitionBy("template", "group")))
    return grouped.select("template", "segment", F.array_join(names, "|").alias("branch"))


def add_templates(addresses: DataFrame) -> DataFrame:
    """Add the path template to rows of (host, path, bad), where bad is 1, 0 or NULL for pages without a label."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = materialize(addresses.withColumn("template", F.col("host")), "addresses")
    depth = rows.agg(F.max(F.size(segments))).first()[0] or 0
    for level in range(min(depth, DEEPEST)):
        at_level = rows.withColumn("segment", F.get(segments, F.lit(level)))
        children = at_level.where(F.col("segment").isNotNull()).groupBy("template", "segment").agg(
            F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        branches = broadcast_if_small(materialize(merged_branches(children), "branches"))
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        rows = materialize(
            at_level.join(branches, ["template", "segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("segment", "branch"), "templates")
    return rows


def judge_addresses(addresses: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Judge rows of (page_id, url, bad); `bad` is 1 or 0 where a page is labelled, else NULL.

    Returns page_id, host, path, rule (the longest that fits, or NULL), verdict
    ('allow' or 'block'), template and bad_share (smoothed). Without a rule,
    the template decides; without any label, everything is allowed. Addresses
    that are NULL or lack '://' share one template with an empty host. Repeated
    rows are judged, and counted, one by one.
    """
    host, path = address_parts("url")
    rows = add_templates(addresses.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("int").alias("bad")))
    counts = materialize(rows.groupBy("template").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("of_these_bad")), "template-labels")
    labelled, bad = counts.agg(F.sum("labelled"), F.sum("of_these_bad")).first()
    overall = (bad or 0) / max(1, labelled or 0)
    shares = counts.select("template", (
        (F.col("of_these_bad") + SMOOTHING * overall) / (F.col("labelled") + SMOOTHING)).alias("bad_share"))
    judged = rows.join(broadcast_if_small(shares), "template").withColumn("fitting", fitting_rule("host", "path", rules))
    learned = F.when(F.col("bad_share") > MOST_BAD, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", learned).alias("verdict"), "template", "bad_share")


def labelled_addresses(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """page_id, url and bad of pages; the last number of a path names the document taken from the page.

    A page is bad if its document is labelled as toxic or of low quality.
    """
    bad = F.greatest(1 - F.col("quality"), F.col("toxic")).cast("int")
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(bad).alias("bad"))
    document = F.regexp_extract(address_parts("url")[1], r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    numbered = pages.select("page_id", "url", F.nullif(document, F.lit("")).cast("long").alias("doc_id"))
    return numbered.join(known, "doc_id", "left").select("page_id", "url", "bad")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(labelled_addresses(read_table(spark, folder, "pages"), read_table(spark, folder, "labels")))
