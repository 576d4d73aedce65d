"""Groups of spelling variants: frequent words one edit apart, found by walking a trie that is a table.

The vocabulary's trie is a distributed table with a row per node. Words walk it
level by level: a frontier of (word, position, node, edits) is joined with the
nodes it stands on, and an edit leads a word off its own path. Whoever is at
the end of another word after one edit has found a neighbour.

An edit leaves one half of a word as it was. So every word is in the trie twice,
forwards and backwards, and starts at the end of its unchanged half, where few
words are left, instead of at the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import materialize

#: Runs of these letters are words.
LETTERS = r"[A-Za-z\u00C0-\u00FF]++"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A neighbour so many times as frequent as a word is the word's usual form.
MORE_FREQUENT = 5
#: Words this long or longer (in code points) are compared by the hashes of what remains without one letter.
LONG_WORD = 40
FORWARDS, BACKWARDS = ">", "<"
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(documents: DataFrame) -> DataFrame:
    """doc_id and every word of documents (doc_id, text), with A-Z in lower case. NULL texts have none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def trie_nodes(words: DataFrame) -> DataFrame:
    """The trie of marked words (word): node (its path), depth and ahead.

    `ahead` holds the next two letters of the words below a node, fewer where a
    word ends. Only nodes in the second half of some word are needed.
    """
    depth = F.explode(F.sequence(F.ceil(F.length("word") / 2).cast("int"), F.length("word")))
    return words.select("word", depth.alias("depth")).groupBy(F.expr("left(word, depth)").alias("node"), "depth").agg(
        F.collect_set(F.expr("substring(word, depth + 1, 2)")).alias("ahead"))


#: Where a word at `at` on a node can go. Words with an edit follow their letters. Others follow them too, replace a
#: letter by a smaller one, or leave one out (the last of equal ones), so each pair is found from one side.
#: A look at the letters ahead keeps out steps that lead nowhere.
STEPS = """
    CASE WHEN edits = 1 THEN IF(array_contains(ahead, substring(word, at + 1, 2)),
            array(named_struct('node', concat(node, substring(word, at + 1, 1)), 'at', at + 1, 'edits', 1)),
            CAST(array() AS array<struct<node:string,at:int,edits:int>>))
    WHEN at >= length(word) THEN CAST(array() AS array<struct<node:string,at:int,edits:int>>)
    ELSE concat(
        array(named_struct('node', concat(node, substring(word, at + 1, 1)), 'at', at + 1, 'edits', 0)),
        transform(filter(ahead, a -> a <> '' AND left(a, 1) < substring(word, at + 1, 1)
                                     AND substring(a, 2, 1) = substring(word, at + 2, 1)),
                  a -> named_struct('node', concat(node, left(a, 1)), 'at', at + 1, 'edits', 1)),
        IF(substring(word, at + 1, 1) <> substring(word, at + 2, 1) AND array_contains(ahead, substring(word, at + 2, 2)),
           array(named_struct('node', concat(node, substring(word, at + 2, 1)), 'at', at + 2, 'edits', 1)),
           CAST(array() AS array<struct<node:string,at:int,edits:int>>)))
    END"""


def trie_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Pairs (a, b) of words of a vocabulary (word) that are one edit apart, each from one side."""
    ways = F.explode(F.array(
        F.struct(F.concat(F.lit(FORWARDS), "word").alias("word"), (1 + F.floor(F.length("word") / 2)).cast("int").alias("at")),
        F.struct(F.concat(F.lit(BACKWARDS), F.reverse("word")).alias("word"),
                 (1 + F.ceil(F.length("word") / 2)).cast("int").alias("at"))))
    marked = materialize(vocabulary.select(ways.alias("w")).select("w.*"), "marked-words")
    nodes = materialize(trie_nodes(marked), "trie", "depth")
    first, last = marked.agg(F.min("at"), F.max(F.length("word"))).first()
    starts = marked.select("word", "at", F.expr("left(word, at)").alias("node"), F.lit(0).alias("edits"))
    frontier, found = None, None
    for depth in range(first or 0, last or 0):
        here = starts.where(F.col("at") == depth)
        frontier = here if frontier is None else frontier.unionByName(here)
        level = nodes.where(F.col("depth") == depth).select("node", "ahead")
        steps = frontier.join(level, "node").select("word", F.explode(F.expr(STEPS)).alias("step")).select("word", "step.*")
        reached = materialize(steps, "frontier")
        ended = reached.where((F.col("edits") == 1) & (F.col("at") >= F.length("word"))).select("word", "node")
        found = ended if found is None else found.unionByName(ended)
        frontier = reached.where((F.col("edits") == 0) | (F.col("at") < F.length("word")))
    if found is None:
        return vocabulary.select(F.col("word").alias("a"), F.col("word").alias("b")).where("false")
    unmarked = [F.when(F.col(c).startswith(FORWARDS), F.substring(c, 2, 1 << 30)).otherwise(
        F.reverse(F.substring(c, 2, 1 << 30))) for c in ("word", "node")]
    return found.select(unmarked[0].alias("a"), unmarked[1].alias("b"))


def without_one_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word (id, word): whole (at = -1), and without the letter at each place."""
    with np.errstate(over="ignore"):
        for batch in batches:
            for number, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist()):
                letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
                powers = np.concatenate([[np.uint64(1)], np.full(len(letters), BASE).cumprod(dtype=np.uint64)])
                before = np.concatenate([[np.uint64(0)], np.cumsum(letters * powers[:-1], dtype=np.uint64)])
                # What follows the missing letter moves forward by one place.
                after = np.concatenate([[np.uint64(0)], np.cumsum(letters[1:] * powers[:-2], dtype=np.uint64)])
                rest = before[:-1] + after[-1] - after
                hashes = np.concatenate([[before[-1]], rest]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(hashes), number, np.int64)), pa.array(np.arange(-1, len(rest), dtype=np.int32)),
                    pa.array(hashes)], names=["id", "at", "hash"])


def long_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Pairs (a, b) of long words of a vocabulary (word) that are one edit apart.

    Words that differ in one letter are equal without it; a word that is one
    letter shorter equals the longer one without that letter.
    """
    words = materialize(vocabulary.select(F.xxhash64("word").alias("id"), "word"), "long-words")
    rests = materialize(words.mapInArrow(without_one_letter, "id bigint, at int, hash bigint"), "long-word-hashes")
    left, right = rests.where("at >= 0").alias("l"), rests.alias("r")
    same = (F.col("l.hash") == F.col("r.hash")) & (
        ((F.col("l.at") == F.col("r.at")) & (F.col("l.id") < F.col("r.id"))) | (F.col("r.at") == -1))
    pairs = left.join(right, same).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("id").alias(side), F.col("word").alias(f"word_{side}")), side)
    return pairs.where(F.levenshtein("word_a", "word_b", 1) == 1).select(F.col("word_a").alias("a"), F.col("word_b").alias("b"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form (word, form) to the last one: word, root.

    Each round doubles the steps. Every form is several times as frequent as
    the word before it, so chains end after a few rounds.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return reached
        reached = materialize(moved.select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(
    words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, more_frequent: int = MORE_FREQUENT
) -> DataFrame:
    """Group the spellings of words, given as every occurrence (word) in a text collection.

    Words shorter than `least_length` code points or rarer than `least_count`
    are left out, NULLs too. Two words are near if they differ by one inserted,
    deleted or replaced code point. Returns word, n (occurrences), n_near (near
    words), form (the near word of largest n, the smallest of equal ones, if it
    is `more_frequent` times as frequent, else NULL), form_n, and root: the last
    form that a word's forms lead to, or the word itself.
    """
    counts = materialize(
        words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count), "word-counts")
    length = F.length("word")
    pairs = trie_neighbours(counts.where(length <= LONG_WORD)).unionByName(long_neighbours(counts.where(length >= LONG_WORD)))
    once = materialize(pairs.distinct(), "near-words")
    both = once.unionByName(once.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(counts.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy(
        F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "b")).alias("best"))
    form = F.when(-F.col("best.order") >= more_frequent * F.col("n"), F.struct(
        F.col("best.b").alias("form"), (-F.col("best.order")).alias("form_n")))
    judged = materialize(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("usual")).select(
        "word", "n", "n_near", "usual.*"), "word-forms")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
