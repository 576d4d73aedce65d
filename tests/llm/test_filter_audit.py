"""The filter audit against a plain count, filter by filter and order by order."""

import random
import re
from itertools import permutations

from salesmart.llm.filter_audit import audit_filters, measure

# Texts made up for the test: each fails another mix of filters.
LONG = " ".join(f"w{k}" for k in range(60))
TEXTS = ["", None, "A", LONG, LONG + " & more", "same " * 70, "CAPS " * 20 + LONG, "é𝄞 " * 80, "\x0b\x0c a\x1cb\u00a0c", LONG + "\n"]


def plain_measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_transducer_measures_like_patterns():
    chance = random.Random(7)
    texts = [t or "" for t in TEXTS] + ["".join(chance.choices("aB |#é𝄞\t\n\r\x0b\x1f\x85", k=k)) for k in range(40)]
    texts.append("word Word " * 100_000)
    for text in texts:
        assert measure(text.encode()) == plain_measure(text)


def plain_audit(rows, labels):
    failed = []
    for doc_id, text, _, in rows:
        words, distinct, capitals, points, symbols = plain_measure(text or "")
        copy = any(i is not None and (doc_id is None or i < doc_id) and (t or "") == (text or "") for i, t, _ in rows)
        flags = (words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * points, symbols > 0, copy)
        failed.append({f for f, flag in zip("ABCDE", flags) if flag})
    result, shapley = {}, {}
    for part in {source or "" for _, _, source in rows}:
        for order in permutations("ABCDE"):
            for step, own in enumerate(order):
                counts = [0] * 6
                for (doc_id, _, source), fails in zip(rows, failed):
                    if (source or "") != part:
                        continue
                    earlier = bool(fails & set(order[:step]))
                    quality, toxic = labels.get(doc_id, (None, None))
                    removed = own in fails and not earlier
                    for k, hit in enumerate((not earlier and own not in fails, removed, own in fails and earlier,
                                             fails == {own}, removed and quality == 1, removed and toxic == 1)):
                        counts[k] += hit
                shapley[part, own] = shapley.get((part, own), 0) + counts[1]
                result[part, "".join(order), step + 1] = counts
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_every_order_matches_a_plain_count(spark):
    chance = random.Random(3)
    rows = [(k, chance.choice(TEXTS), chance.choice(["a", "b", None])) for k in range(60)]
    rows += [rows[5], rows[5], (None, LONG, "b"), (None, "nowhere else", "b"), (None, "nowhere else", "b"), (99, "", "")]
    labels = {k: (chance.choice([0, 1, None]), chance.choice([0, 1, None])) for k in range(0, 60, 2)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS part", "1 AS failed")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(documents, known.unionByName(known)).collect()
    expected = plain_audit(rows, labels)
    assert len(found) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
