"""Chat training text with a loss mask aligned to tokens.

A conversation is rendered whole and encoded once. Tokens are runs of bytes, so
their lengths add up to their offsets in the text. The sorted spans of the turns and the offsets are then intersected by
binary search: tokens inside the texts of the trained roles carry loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.packing import Encoder, load_encoding

#: A turn is START, role, TEXT, text, END. All three are single tokens, so no token crosses a text's edge.
START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = (START, TEXT, END)
TRAINED_ROLES = ("assistant",)
#: Conversations of so many tokens leave a task together.
TOKENS_TOGETHER = 500_000

FORMATTED_DDL = "conv_id bigint, n_turns bigint, text string, ids array<int>, loss array<boolean>"
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
DIGESTS_DDL = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: str) -> str:
    """Break every control string: a backslash goes between '<' and '|', one more where some are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation of (role, text) and the span of each turn's text in it, in UTF-8 bytes."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        parts += [head, body, END]
        start = at + len(head.encode())
        spans.append((start, start + len(body.encode())))
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns that `render` wrote."""
    turns = [turn.split(TEXT) for turn in text.replace(START, "").split(END)[:-1]]
    return [(unescape(role), unescape(body)) for role, body in turns]


def token_lengths(encoding: tiktoken.Encoding) -> np.ndarray:
    """The number of bytes of each id."""
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in [*encoding.token_byte_values(), *encoding.special_tokens_set]:
        lengths[encoding.encode_single_token(token)] = len(token)
    return lengths


def loss_mask(ends: np.ndarray, lengths: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by their ends and lengths, lie inside one of the sorted, disjoint spans."""
    if not len(ends) or not spans:
        return np.zeros(len(ends), dtype=bool)
    edges = np.array(spans)
    turn = np.searchsorted(edges[:, 0], ends - lengths, side="right") - 1
    return (turn >= 0) & (ends <= edges[np.maximum(turn, 0), 1])


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list for each array."""
    edges = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(arrays), kind))


def format_conversations(
    conversations: DataFrame, tokenizer_folder: str, trained_roles: tuple[str, ...] = TRAINED_ROLES
) -> DataFrame:
    """Render and encode conversations from rows of (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text; NULL roles and texts are
    empty. A row without conv_id is a conversation of its own. Returns conv_id,
    n_turns, text, ids and loss (one flag per id). A conversation is one
    training example and is put together in one task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_folder, CONTROL)
        sizes = token_lengths(encoder.fast)
        done, waiting = [], 0

        def together() -> pa.RecordBatch:
            conv_ids, counts, texts, ids, masks = zip(*done)
            return pa.RecordBatch.from_arrays([
                pa.array(conv_ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(texts, pa.string()),
                lists(ids, pa.int32()), lists(masks, pa.bool_()),
            ], names=["conv_id", "n_turns", "text", "ids", "loss"])

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        alone = iter(range(1 << 62))
        for (_, conv_id), turns in groupby(rows, key=lambda r: (next(alone) if r[0] is None else None, r[0])):
            turns = [(role, text) for _, role, text in turns]
            text, spans = render(turns)
            ids = np.array(encoder.encode(text), np.int32)
            trained = [span for span, (role, _) in zip(spans, turns) if role in trained_roles]
            lengths = sizes[ids]
            done.append((conv_id, len(turns), text, ids, loss_mask(lengths.cumsum(), lengths, trained)))
            waiting += len(ids)
            if waiting >= TOKENS_TOGETHER:
                yield together()
                done, waiting = [], 0
        if done:
            yield together()

    columns = [
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ]
    # Rows without an id are spread by their text; they need no company.
    place = F.when(F.col("conv_id").isNull(), F.xxhash64("text", "role")).otherwise(F.xxhash64("conv_id"))
    rows = conversations.select(*columns).repartition(place).sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(encode, FORMATTED_DDL)


def read_back(formatted: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Digests of what formatted conversations say, taken from their text, ids and loss flags alone.

    turns_sha256 covers role, line feed, text, line feed of each turn;
    loss_sha256 and loss_chars cover the text decoded from the ids that carry loss.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_folder, CONTROL)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for conv_id, text, ids, loss in zip(*(batch[c] for c in ("conv_id", "text", "ids", "loss"))):
                conv_id, text = conv_id.as_py(), text.as_py()
                ids, under = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                turns = parse(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                edges = np.flatnonzero(np.diff(under, prepend=False, append=False)).reshape(-1, 2)
                trained = "".join(unescape(encoding.decode(ids[start:end].tolist(), errors="strict")) for start, end in edges)
                rows.append((
                    conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                    hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DIGESTS)], schema=DIGESTS)

    return formatted.mapInArrow(digest, DIGESTS_DDL)
