"""Finding benchmark passages in documents.

The windows of all test items go into one Aho-Corasick automaton over
normalised words, and every document is scanned once. Hits are mapped back to
word numbers and to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import in_small_batches, read_table, without

WINDOW_WORDS = 10
#: Characters of test items that go into one automaton (about a hundred times as many bytes of memory).
AUTOMATON_CHARS = 2_000_000

#: Bytes that separate words: ASCII other than letters and digits. Others are kept, so words of any script count.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
NORMALISE = bytes.maketrans(SEPARATORS + UPPER, b" " * len(SEPARATORS) + LOWER)
WORD = re.compile(rb"[^ ]+")

SPANS_DDL = "array<struct<start:bigint,end:bigint,first_word:bigint,last_word:bigint>>"
SPAN = pa.struct([(name, pa.int64()) for name in ("start", "end", "first_word", "last_word")])


def normal_words(text: str) -> list[bytes]:
    """The lower-cased words of a text as bytes."""
    return text.encode("utf-8", "surrogatepass").translate(NORMALISE).split()


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """An automaton of all windows; a window's value is its number of words and the items that hold it."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k:k + window]
            # One character per byte: the automaton takes text, and offsets stay those of the bytes.
            key = f" {b' '.join(part).decode('latin-1')} "
            windows.setdefault(key, (len(part), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def merge_spans(text: str, n_words: int, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Join overlapping and adjacent word spans (both ends inclusive) and add their character offsets."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for first, last in spans:
        change[first] += 1
        change[last + 1] -= 1
    hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
    raw = text.encode("utf-8", "surrogatepass")
    places = np.array([m.span() for m in WORD.finditer(raw.translate(NORMALISE))])
    # Continuation bytes start no character.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [
        {"start": int(chars[places[first][0]]), "end": int(chars[places[after - 1][1]]),
         "first_word": int(first), "last_word": int(after - 1)}
        for first, after in edges
    ]


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_chars: int = AUTOMATON_CHARS
) -> DataFrame:
    """Mark the passages of documents (doc_id, text) that occur in test items (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it
    has fewer. Returns doc_id, text, n_words, items (distinct ids as strings,
    sorted) and spans: the merged runs of words inside any occurrence, with
    their character offsets. A NULL or empty text has no words and no spans;
    items without words match nothing. Test sets larger than `automaton_chars`
    are scanned in parts, one automaton and one pass each.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // automaton_chars
    found = in_small_batches(documents).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"), F.array().cast(SPANS_DDL).alias("spans"))
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, text string, n_words bigint, items array<string>, spans {SPANS_DDL}"
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = found.mapInArrow(scanner([tuple(row) for row in rows], window), schema)
    return found


def scanner(items: list[tuple[str, str]], window: int):
    """A function over Arrow batches that adds the items' hits to those already found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, window)
        for batch in batches:
            counts, found, spans = [], [], []
            for text, old_items, old_spans in zip(batch["text"], batch["items"], batch["spans"]):
                text = text.as_py() or ""
                words = normal_words(text)
                line = f" {b' '.join(words).decode('latin-1')} "
                hits = list(automaton.iter(line)) if len(automaton) else []
                counts.append(len(words))
                if not hits:
                    found.append(old_items.as_py())
                    spans.append(old_spans.as_py())
                    continue
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                last = np.searchsorted(spaces, [end for end, _ in hits]) - 1
                runs = [(int(b) - n + 1, int(b)) for b, (_, (n, _)) in zip(last, hits)]
                runs += [(s["first_word"], s["last_word"]) for s in old_spans.as_py()]
                found.append(sorted(set(old_items.as_py()).union(*(ids for _, (_, ids) in hits))))
                spans.append(merge_spans(text, len(words), runs))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()),
                 pa.array(found, pa.list_(pa.string())), pa.array(spans, pa.list_(SPAN))],
                names=["doc_id", "text", "n_words", "items", "spans"])

    return scan


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of a test item occurs. Rows without doc_id stay."""
    found = find_benchmark_text(documents, benchmark).where(F.size("spans") > 0)
    return without(documents, found, "benchmark-hits")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    found = find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
