"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from salesmart.llm.spelling import spelling_variants, words_of


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[k + 1:] == (b[k + 1:] if len(a) == len(b) else b[k:])


def expected(counts):
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        found[word] = (n, len(near), form, counts[form] if form else None)
    roots = {}
    for word in found:
        root = word
        while found[root][2]:
            root = found[root][2]
        roots[word] = root
    return {word: (*found[word], roots[word]) for word in found}


def check(spark, counts):
    # A row in five repeats the rest, so that counts come from several partitions.
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("short",)]
    result = spelling_variants(spark.createDataFrame(rows, "word string").repartition(5)).collect()
    assert len(result) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in result} == expected(counts)


def test_random_words_match_all_pairs(spark):
    chance = random.Random(4)
    words = {"".join(chance.choices("abé", k=chance.randint(6, 8))) for _ in range(500)}
    check(spark, {word: chance.choice((5, 6, 25, 40, 130)) for word in sorted(words)})


def test_long_words_and_chains(spark):
    runs = ["x" * k for k in (38, 39, 40, 41, 42, 300)] + ["x" * 200 + "y" + "x" * 99, "y" + "x" * 299, "z" + "x" * 299]
    chain = ["colour", "colours", "coloours", "coloourz"]
    check(spark, {**{word: 5 + k for k, word in enumerate(runs)}, **dict(zip(chain, (625, 125, 25, 5)))})


def test_words_of_texts(spark):
    texts = [(1, "Été-ÀB c3d\n"), (2, None), (3, ""), (None, "Ω x")]
    documents = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "1 AS word")
    assert [tuple(r) for r in words_of(documents).collect()] == [
        (1, "Été"), (1, "Àb"), (1, "c"), (1, "d"), (None, "x")]


@pytest.mark.parametrize("rows", [[], [("only",)], [("singular",)] * 9])
def test_few_words(spark, rows):
    found = spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert [tuple(r) for r in found] == ([("singular", 9, 0, None, None, "singular")] if len(rows) == 9 else [])
