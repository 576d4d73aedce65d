"""Rules and learned path templates for web addresses."""

import re

from salesmart.llm.url_filters import RULES, judge_addresses, labelled_addresses

# Addresses made up for the test.
ADDRESSES = [
    "https://Www.Example.com/en/1?x=/fr/#y", "http://example.com/en/", "http://sub.example.com/en/a", "http://example.com",
    "http://example.com/EN/", "ftp://a.net/es/1", "http://net/fr/", "http://anet/fr/", "http://b.org/es/", "http://c.com?u=http://d.net/fr/",
    "no address", "", None, "a://b://c/d", "://", "http://user@e.com:80/x#f", "http://f.net/fr" + "/x" * 400, "http://É.com/É?é",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_parts_match_plain_code(spark):
    rows = spark.createDataFrame(list(enumerate(ADDRESSES)), "page_id int, url string").selectExpr(
        "*", "CAST(NULL AS int) AS bad", "'x' AS host", "'x' AS template")
    found = judge_addresses(rows.unionByName(rows)).collect()
    assert len(found) == 2 * len(ADDRESSES)
    for row in found:
        host, path, rule, verdict = plain(ADDRESSES[row.page_id])
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow")


def test_templates_learn_from_labels(spark):
    # On one host, /shop/<number> is bad; /news/<number>/<date> and /blog/<number> are good. Every third page has a label.
    rows = [(k, f"http://h.org/{kind}", int(kind.startswith("shop")) if k % 3 == 0 else None)
            for k in range(300) for kind in (f"shop/{k}", f"news/{k}/2024", f"blog/{k}")]
    rows += [(1000 + k, f"http://other.org/{k}/shop", None) for k in range(50)]
    found = judge_addresses(spark.createDataFrame(rows, "page_id int, url string, bad int")).collect()
    templates = {(r.template, r.verdict) for r in found}
    assert templates == {
        ("h.org/shop/*", "block"), ("h.org/blog|news/*/2024", "allow"), ("h.org/blog|news/*", "allow"),
        ("other.org/*/shop", "allow")}


def test_labels_reach_pages_by_number(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/en/7.html?n=8"), (2, "http://a.org/en/8/"), (3, "http://a.org/9"), (4, None), (5, "http://a.org/x")],
        "page_id int, url string")
    labels = spark.createDataFrame([(7, 1, 0), (8, 1, 1), (8, 1, 0), (9, 0, None), (None, 0, 1)], "doc_id int, quality int, toxic int")
    found = {r.page_id: r.bad for r in labelled_addresses(pages, labels).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: None, 5: None}


def test_no_addresses(spark):
    assert judge_addresses(spark.createDataFrame([], "page_id int, url string, bad int")).count() == 0
