"""Packing tokenised documents into sequences of a fixed length.

Documents are dealt at random over partitions. Each partition tokenises its
documents and packs them group by group: whole sequences are cut off long
documents first, and what remains is placed by first-fit decreasing, with a
tournament tree over the free room of the bins to find the first that fits.
A group is bounded by its tokens, so memory does not depend on the input.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.tables import in_small_batches, read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_TOKENS = 4_000_000
RANKS_FILE, VOCABULARY_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PIECES_DDL = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


class FreeRoom:
    """Bins of equal capacity under a tournament tree: every node knows the largest free room below it."""

    def __init__(self, bins: int, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin that has room for it; returns the bin and the offset in it."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        offset = self.capacity - room[node]
        found = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, offset


def pack_group(sizes: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place every item in bins, cutting items longer than a bin.

    Returns (item, start, length, bin, offset) per piece and the number of bins.
    """
    pieces, rest = [], []
    bins = 0
    for item, size in enumerate(sizes):
        whole = size // capacity
        for k in range(whole):
            pieces.append((item, k * capacity, capacity, bins + k, 0))
        bins += whole
        if size % capacity:
            rest.append((-(size % capacity), item, whole * capacity))
    tree = FreeRoom(len(rest), capacity)
    used = 0
    for size, item, start in sorted(rest):
        place, offset = tree.place(-size)
        pieces.append((item, start, -size, bins + place, offset))
        used = max(used, place + 1)
    return pieces, bins + used


def load_encoding(tokenizer_folder: str, control: tuple[str, ...] = ()) -> tiktoken.Encoding:
    """The byte-level vocabulary with its added tokens, followed by an id for each control string."""
    with open(os.path.join(tokenizer_folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(tokenizer_folder, VOCABULARY_FILE), encoding="utf-8") as vocabulary:
        special = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    first = max(*ranks.values(), *special.values()) + 1
    special |= {text: first + k for k, text in enumerate(control)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of any text; the vocabulary's added tokens and the control strings are single ids.

    The fast encoder gives up on hundreds of thousands of white-space characters
    in a row. Such texts go to a slower one with the same vocabulary.
    """

    def __init__(self, tokenizer_folder: str, control: tuple[str, ...] = ()):
        self.fast = load_encoding(tokenizer_folder, control)
        self.vocabulary, self.control = os.path.join(tokenizer_folder, VOCABULARY_FILE), control

    @cached_property
    def steady(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.vocabulary)
        tokenizer.add_special_tokens(list(self.control))
        return tokenizer

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.steady.encode(text, add_special_tokens=False).ids


def pack_documents(
    documents: DataFrame,
    tokenizer_folder: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Tokenise documents (doc_id, text) and pack them into sequences of `sequence_tokens`.

    A document is its token ids and an end-of-document id; NULL text is empty.
    The vocabulary's added tokens are single ids wherever a text holds them.
    Returns one row per piece: doc_id, start and length in the document's ids,
    doc_tokens, sequence_id, offset in the sequence and the ids as
    little-endian unsigned 32-bit numbers. Pieces fill a sequence without gaps
    from 0. Repeated rows are packed as separate documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_folder)
        next_sequence = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        encoded: list[np.ndarray] = []
        waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, waiting
            pieces, bins = pack_group([len(ids) for ids in encoded], sequence_tokens)
            for at in range(0, len(pieces), 4096):
                part = pieces[at:at + 4096]
                item, start, length, place, offset = zip(*part)
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[i] for i in item], pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([len(encoded[i]) for i in item], pa.int64()),
                    pa.array([next_sequence + b for b in place], pa.int64()),
                    pa.array(offset, pa.int64()),
                    pa.array([encoded[i][s:s + n].tobytes() for i, s, n, _, _ in part], pa.binary()),
                ], schema=PIECES)
            next_sequence += bins
            waiting = 0
            doc_ids.clear()
            encoded.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py())
                ids.append(END_OF_DOCUMENT)
                doc_ids.append(doc_id)
                encoded.append(np.array(ids, dtype="<u4"))
                waiting += len(ids)
                if waiting >= group_tokens:
                    yield from flush()
        if encoded:
            yield from flush()

    texts = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The order inside a partition is fixed, so a task that runs again packs the same sequences.
    dealt = texts.repartition(F.xxhash64(F.lit("packing"), "doc_id")).sortWithinPartitions("doc_id", "text")
    return dealt.mapInArrow(pack, PIECES_DDL)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
