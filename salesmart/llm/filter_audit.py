"""How text filters interact: what each removes alone, in any order, and at which cost.

One pass of a byte transducer over a text's UTF-8 form counts words, capitals,
code points and symbols, and hands the spans of the words to a hash table that
compares bytes before it calls two words equal. Each document becomes a set of
failed filters. Counts per set are all that the 120 orders of five filters need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.sources.storage import materialize

#: Too few words, too few different words, too many capitals, symbols of markup, copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
COPY = FILTERS.index("E")

WHITE_SPACE, SYMBOLS = b"\t\n\v\f\r ", b"#$%&*|"
#: What a transition puts out, as bits.
WORD_STARTS, WORD_ENDS, CODE_POINT, CAPITAL, SYMBOL = (1 << k for k in range(5))
OUTSIDE, INSIDE = 0, 1
#: Spans that go to the hash table together.
SPANS_TOGETHER = 1 << 16


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the output for each state and byte.

    White space leads outside a word and all else inside, whatever the state
    was; so all states of a text can be looked up at once.
    """
    after = np.full(256, INSIDE, np.uint8)
    after[list(WHITE_SPACE)] = OUTSIDE
    output = np.zeros((2, 256), np.uint8)
    for byte in range(256):
        out = CODE_POINT * (byte & 0xC0 != 0x80) | CAPITAL * (65 <= byte <= 90) | SYMBOL * (byte in SYMBOLS)
        output[OUTSIDE, byte] = out | WORD_STARTS * (after[byte] == INSIDE)
        output[INSIDE, byte] = out | WORD_ENDS * (after[byte] == OUTSIDE)
    return after, output


AFTER, OUTPUT = transitions()


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text."""
    raw = np.frombuffer(text, np.uint8)
    before = np.empty(len(raw), np.uint8)
    before[:1] = OUTSIDE
    before[1:] = AFTER[raw[:-1]]
    output = OUTPUT[before, raw]
    starts, ends = (np.flatnonzero(output & edge) for edge in (WORD_STARTS, WORD_ENDS))
    if len(ends) < len(starts):
        ends = np.append(ends, len(raw))
    words: set[bytes] = set()
    for at in range(0, len(starts), SPANS_TOGETHER):
        spans = zip(starts[at:at + SPANS_TOGETHER].tolist(), ends[at:at + SPANS_TOGETHER].tolist())
        words.update(text[start:end] for start, end in spans)
    capitals, points, symbols = (int(np.count_nonzero(output & kind)) for kind in (CAPITAL, CODE_POINT, SYMBOL))
    return len(starts), len(words), capitals, points, symbols


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits in the order of FILTERS."""
    words, distinct, capitals, points, symbols = measure(text)
    fails = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words,
             100 * capitals > MOST_CAPITALS_PERCENT * points, symbols > 0)
    return sum(1 << k for k, failed in enumerate(fails) if failed)


def judge_documents(documents: DataFrame) -> DataFrame:
    """doc_id, part (the source, '' for NULL) and failed filters (bits) of documents (doc_id, text, source).

    A document is a copy if one with a smaller doc_id has the same text. NULL
    texts are empty. Rows without doc_id come after all others, and rows that
    share an id aren't copies of each other.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_buffer().to_pybytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["part"], pa.array([failed_filters(text) for text in texts], pa.int32()),
                pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()),
            ], names=["doc_id", "part", "failed", "digest"])

    last = F.lit((1 << 63) - 1)
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = materialize(rows.mapInArrow(judge, "doc_id bigint, part string, failed int, digest binary"), "judged-texts")
    # Joined by text and id, so that the copies of a frequent text don't meet in one task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 1 << COPY).otherwise(0)
    return judged.join(first, ["digest", "doc_id"], "left").select(
        F.nullif("doc_id", last).alias("doc_id"), "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, from rows of (part, failed, good, toxic).

    `failed` holds the failed filters as bits; `good` and `toxic` are 1 for
    documents labelled so. Returns a row per part, filter_order and step, with
    counts of documents kept after the step, removed by it, redundant (removed
    earlier, would fail here), unique_fails (fail this filter only), good_lost
    and toxic_lost, and shapley: the filter's removed over all orders.
    """
    spark = judged.sparkSession
    sets = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    # What a filter removes depends on which filters ran before, not on their order.
    every_set = F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))
    cases = sets.withColumn("before", F.explode(every_set)).withColumn(
        "bit", F.explode(F.array(*[F.lit(1 << k) for k in range(len(filters))]))).where("before & bit = 0")
    fails, earlier = F.expr("failed & bit != 0"), F.expr("failed & before != 0")

    def total(count: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(count)).otherwise(0))

    results = cases.groupBy("part", "before", "bit").agg(
        total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"),
        total("n", fails & earlier).alias("redundant"), total("n", F.col("failed") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost"))
    steps = [
        ("".join(order), step + 1, sum(1 << filters.index(f) for f in order[:step]), 1 << filters.index(order[step]))
        for order in permutations(filters) for step in range(len(filters))
    ]
    orders = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, before int, bit int"))
    return results.join(orders, ["before", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of the five filters on documents (doc_id, text, source), with labels (doc_id, quality, toxic)."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    return interactions(judge_documents(documents).join(known, "doc_id", "left"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, per source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
