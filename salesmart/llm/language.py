"""Language identification from several kinds of evidence.

The likelihood of a text under character n-gram models is combined by Bayes'
rule with the language that its markup declares, the suffix of its address and
a prior of its host. Host priors are counts smoothed towards those of the
host's domain, and these towards those of all rows, from grouped aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import id_list, in_small_batches, read_table, without
from salesmart.sources.storage import materialize

HASH_BITS = 16
#: Documents to learn a language's n-gram model from, at most, and the fewest for a language to be known.
TRAINING_ROWS, LEAST_ROWS = 1_000, 10
#: A language's sample is drawn in so many parts first.
SAMPLE_PARTS = 32
#: Every trigram counts as seen so many times more than it was.
UNSEEN = 0.1
#: A text is in no known language if its n-grams are so far on the way from the usual ones to random ones.
UNFAMILIAR = 0.7
#: N-grams of a text overlap and repeat, so they count as so many independent ones at most.
TEXT_WEIGHT = 60.0
#: Rows that a domain's or the whole table's shares count for in a host's prior.
SMOOTHING = 20.0
LEAST_CONFIDENCE = 0.5

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Whole words; letters between digits belong to codes and numbers.
LETTERS = re.compile(r"\b[^\W\d_]++\b")
#: What is never closed runs to the end of the page, so broken pages take linear time too.
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)")


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of three characters in a row over lower-cased words, with one space between words."""
    words = LETTERS.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int64)
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = ((chars[:-2] * MULTIPLIER + chars[1:-1]) * MULTIPLIER + chars[2:]) * MULTIPLIER
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def visible_text(html: str | None) -> str:
    """The text of a page without tags, comments, scripts and styles."""
    return unescape(HIDDEN.sub(" ", html or ""))


class LanguageModel:
    """Log-probabilities of hashed trigrams in each known language, from their counts."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        smoothed = counts + UNSEEN
        self.languages, self.table = languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
        usual = (self.table * counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
        self.least = usual + UNFAMILIAR * (-HASH_BITS * np.log(2) - usual)

    def likelihoods(self, text: str | None) -> tuple[list[float] | None, bool]:
        """Log-likelihood of the text in each language, weighted as TEXT_WEIGHT says; None without letters.

        Also whether the text reads like the most likely of them at all.
        """
        found = trigrams(text)
        if not len(found):
            return None, False
        mean = self.table[found].mean(axis=0, dtype=np.float64)
        return (mean * min(len(found), TEXT_WEIGHT)).tolist(), bool(mean.max() >= self.least[mean.argmax()])


def train_languages(documents: DataFrame, rows: int = TRAINING_ROWS, least_rows: int = LEAST_ROWS) -> LanguageModel:
    """Learn trigram models from documents (doc_id, text, lang) that name their language.

    Each language is learnt from a sample of its own of at most `rows` texts,
    so a rare one is known as well as a common one, however large the table is.
    """
    chosen = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.lower("lang").alias("language"), F.xxhash64("doc_id").alias("order"))
    # The first of each part, then the first of those: one task never sees more than the parts' samples of a language.
    for group in (["language", F.pmod("order", F.lit(SAMPLE_PARTS))], ["language"]):
        first = Window.partitionBy(*group).orderBy("order", "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(first)).where(F.col("place") <= rows).drop("place")
    chosen = chosen.drop("order")
    sample = in_small_batches(documents).select("doc_id", "text").join(id_list(chosen, "language-sample"), "doc_id").select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of language, trigram and its number; texts count as trigram -1."""
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
                found = np.append(trigrams(text), -1) + 1
                totals[language] = totals.get(language, 0) + np.bincount(found, minlength=(1 << HASH_BITS) + 1)
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used)), pa.array(used - 1), pa.array(counts[used])], names=["language", "trigram", "n"])

    counted = sample.mapInArrow(count, "language string, trigram bigint, n bigint").groupBy("language", "trigram").agg(
        F.sum("n").alias("n")).toPandas()
    texts = counted[counted["trigram"] == -1]
    languages = sorted(texts.loc[texts["n"] >= least_rows, "language"])
    totals = np.zeros((1 << HASH_BITS, max(1, len(languages))))
    used = counted[(counted["trigram"] >= 0) & counted["language"].isin(languages)]
    totals[used["trigram"], np.searchsorted(languages, used["language"])] += used["n"]
    return LanguageModel(languages, totals)


def identify_languages(rows: DataFrame, model: LanguageModel, markup: bool = False) -> DataFrame:
    """Identify the language of rows of (id, text, declared, suffix, host, domain).

    Any column may hold NULLs; such evidence is left out, and so is a text
    without letters. `declared` is compared by its first subtag in lower case.
    With `markup`, texts are HTML. Returns id, has_text, language and
    confidence (its probability). Where a text reads like no known language, or
    none is known, language is NULL and confidence 0.
    """
    languages = model.languages
    known = F.array(*[F.lit(name) for name in languages]) if languages else F.array().cast("array<string>")

    @F.pandas_udf("evidence array<double>, familiar boolean")
    def likelihoods(texts: pd.Series) -> pd.DataFrame:
        found = [model.likelihoods(visible_text(t) if markup else t) for t in texts]
        return pd.DataFrame(found, columns=["evidence", "familiar"])

    declared = F.nullif(F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]+)", 1)), F.lit(""))
    scored = in_small_batches(rows).select(
        "id", declared.alias("declared"), F.lower("suffix").alias("suffix"), F.lower("host").alias("host"),
        F.lower("domain").alias("domain"), likelihoods("text").alias("read")).select(
        "*", F.col("read.evidence").alias("text_evidence"), F.col("read.familiar").alias("familiar")).drop("read")
    if not languages:
        return scored.select(
            "id", F.col("text_evidence").isNotNull().alias("has_text"), F.lit(None).cast("string").alias("language"),
            F.lit(0.0).alias("confidence"))
    # A few numbers per row, read by the counts below and by the result.
    scored = materialize(scored, "language-evidence")
    best = F.element_at(known, F.expr("int(array_position(text_evidence, array_max(text_evidence)))"))
    guessed = scored.where("familiar").withColumn("guess", best)

    def counts(*keys: str) -> DataFrame:
        """Rows guessed to be in each language, as an array, per key."""
        each = [F.sum((F.col("guess") == name).cast("double")) for name in languages]
        return guessed.groupBy(*keys).agg(F.array(*each).alias("n")) if keys else guessed.agg(F.array(*each).alias("n"))

    def shares(n, above):
        """Counts smoothed towards the shares of the level above."""
        total = F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(n, above, lambda x, p: (x + SMOOTHING * p) / (total + SMOOTHING))

    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    none = F.array(*[F.lit(0.0)] * len(languages))
    # One row each: what all rows say, and how often each language is guessed.
    overall = [float(x or 0) for x in counts().first()["n"]]
    total = sum(overall)
    base = F.array(*[F.lit((x + SMOOTHING / len(languages)) / (total + SMOOTHING)) for x in overall])

    def evidence(column: str) -> DataFrame:
        """Log-probability of a value of the column given each language, smoothed towards saying nothing."""
        likelihood = F.zip_with("n", F.array(*[F.lit(x) for x in overall]), lambda x, of: (x + 1.0) / (of + 2.0))
        return counts(column).where(F.col(column).isNotNull()).select(
            column, F.transform(likelihood, lambda x: F.log(x)).alias(f"{column}_evidence"))

    domains = counts("domain").where(F.col("domain").isNotNull()).select("domain", shares("n", base).alias("domain_prior"))
    hosts = counts("host").where(F.col("host").isNotNull()).select("host", F.col("n").alias("host_counts"))
    joined = scored
    for table, key in ((evidence("declared"), "declared"), (evidence("suffix"), "suffix"), (domains, "domain"), (hosts, "host")):
        joined = joined.join(table, key, "left")
    prior = shares(F.coalesce("host_counts", none), F.coalesce("domain_prior", base, even))
    posterior = F.transform(prior, lambda p: F.log(p))
    for column in ("text_evidence", "declared_evidence", "suffix_evidence"):
        posterior = F.zip_with(posterior, F.coalesce(column, none), lambda a, b: a + b)
    has_text = F.col("text_evidence").isNotNull()
    # Hints still speak for a text without letters, but not for one that reads like no known language.
    weighed = joined.select("id", has_text.alias("has_text"), (~has_text | F.col("familiar")).alias("known"), posterior.alias("posterior"))
    top = F.array_max("posterior")
    rest = F.aggregate("posterior", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return weighed.select(
        "id", "has_text", F.when(F.col("known"), F.element_at(known, F.array_position("posterior", top).cast("int"))).alias("language"),
        F.when(F.col("known"), 1.0 / rest).otherwise(0.0).alias("confidence"))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents (doc_id, text, lang, source) whose language can be told.

    `lang` is what a document declares and `source` serves as its host. Texts
    without letters, those that read like no known language and those that fit
    no language better than the others together are left out. Rows without
    doc_id stay.
    """
    nothing = F.lit(None).cast("string")
    rows = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), nothing.alias("suffix"),
        F.col("source").alias("host"), nothing.alias("domain"))
    model = train_languages(documents)
    if not model.languages:
        return documents
    found = identify_languages(rows, model)
    rejected = found.where(~F.col("has_text") | (F.col("confidence") < LEAST_CONFIDENCE)).select(F.col("id").alias("doc_id"))
    return without(documents, rejected, "rejected-languages")


def address_parts(url) -> tuple:
    """Suffix, host and domain (the last two labels) of an address."""
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    return F.substring_index(host, ".", -1), host, F.substring_index(host, ".", -2)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with text models learnt from the folder's documents."""
    model = train_languages(read_table(spark, folder, "documents"))
    suffix, host, domain = address_parts(F.col("url"))
    declared = F.regexp_extract(F.regexp_extract("html", r"(?i)<html\b[^>]*+", 0), r"(?i)\blang\s*+=\s*+[\"']?([A-Za-z-]+)", 1)
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), F.col("html").alias("text"), declared.alias("declared"),
        suffix.alias("suffix"), host.alias("host"), domain.alias("domain"))
    found = identify_languages(pages, model, markup=True)
    return found.select(F.col("id").alias("page_id"), "has_text", "language", "confidence")
