"""Reading the text tables and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.sources.storage import materialize

#: One fold in three is held out of every training set.
FOLDS, HELD_OUT_FOLD = 3, 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Bytes of rows that go to Python together. A task holds them several times over, in Spark and in Python.
BATCH_BYTES = 4 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The rows; from now on their session hands a few MB at a time to Python, however long texts are.

    A limit that was set for the session stays.
    """
    conf = rows.sparkSession.conf
    if BATCH_LIMIT not in conf.getAll:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return rows


#: A list of ids may have so many rows (16 bytes each) to be broadcast; a longer one is joined by shuffle.
BROADCAST_IDS = 1_000_000


def id_list(ids: DataFrame, name: str) -> DataFrame:
    """Ids written once and, if they are few, marked for broadcast, so that texts joined to them need no shuffle."""
    return broadcast_if_small(materialize(ids, name), BROADCAST_IDS)


def without(documents: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id is not among the ids (doc_id)."""
    return documents.join(id_list(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(documents.columns)


def held_out(doc_id="doc_id"):
    """Whether a document is held out of training, by a checksum of its id. A NULL id is not."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels (0 or 1) to learn from: at most `rows` labelled documents outside the held-out fold.

    The sample is the labelled rows with the smallest hashed ids, so it is the
    same on every run. Its ids and labels are few enough to broadcast, so the
    documents are scanned once and never shuffled.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
