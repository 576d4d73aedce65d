"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

Every set's shingles are ordered rare-first. Two sets that are similar enough
share a shingle in their prefixes, so only prefixes are joined; length and
position of a shared shingle rule out most pairs, counts around pivots most of
the rest, and what remains is verified once per pair.

Large groups of copies never become all pairs. Equal sets are one set from the
start. In a first round each set is compared with the one set per shared
shingle that stands closest to the common text. Only pairs that are still in
different groups afterwards are compared in a second round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import id_list, in_small_batches, read_table, without
from salesmart.sources.storage import materialize

SHINGLE_WORDS = 5
#: Shingles known to be frequent, at most; they only decide the order, so others may be left out.
FREQUENT_SHINGLES = 1_000_000
#: Bands of sizes are this fraction of a size wide; below this size each has a band of its own.
SIZE_BANDS = 14
#: Documents whose shingles are counted together before the counts leave a task.
COUNTED_TOGETHER = 2_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
RANDOM = np.random.default_rng(5)
BYTE_HASHES = RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Shingler:
    """Hashed shingle sets, from running sums of byte hashes times powers of a base."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingle hashes of a text, sorted. Fewer words than a shingle has are one shingle."""
        line = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()) + b" "
        if line == b" ":
            return np.empty(0, np.uint64)
        raw = np.frombuffer(line, np.uint8)
        if len(self.powers) <= len(raw):
            size = 2 * len(raw)
            self.powers = np.concatenate([[np.uint64(1)], np.full(size, BASE).cumprod(dtype=np.uint64)])
            self.inverses = np.concatenate([[np.uint64(1)], np.full(size, INVERSE).cumprod(dtype=np.uint64)])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_HASHES[raw] * self.powers[:len(raw)], dtype=np.uint64)])
        ends = np.flatnonzero(raw == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        if len(ends) > SHINGLE_WORDS:
            starts, ends = starts[:1 - SHINGLE_WORDS], ends[SHINGLE_WORDS - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        return np.unique((hashes ^ (hashes >> np.uint64(31))) * BASE)


def set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def parities(shingles: np.ndarray) -> bytes:
    """Deals a set's shingles to about as many slots and says, a bit each, which slots hold an odd number."""
    slots = max(64, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """From the parities of two sets: a lower bound of how many shingles only one of them holds.

    Common shingles change both alike, so each bit that differs needs one that is not common.
    """
    few, many = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(many) > len(few):
        many = many[:len(many) // 2] ^ many[len(many) // 2:]
    return int(np.bitwise_count(few ^ many).sum())


def common_needed(size_a: int, size_b: int) -> int:
    """The fewest common shingles with which 100 * intersection >= 75 * union."""
    return -(-3 * (size_a + size_b) // 7)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, size, number and parities of each document's set."""
    shingler = Shingler()
    for batch in batches:
        sizes, numbers, bits = [], [], []
        # Texts are taken out of the batch one at a time, and only the summary of a set stays in memory.
        for text in batch["text"]:
            shingles = shingler.shingles(text.as_py())
            sizes.append(len(shingles))
            numbers.append(set_id(shingles) if len(shingles) else None)
            bits.append(parities(shingles))
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64()), pa.array(bits, pa.binary()),
        ], names=["doc_id", "n_shingles", "set", "parities"])


def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a task hold, with their number there."""
    shingler, waiting = Shingler(), []

    def counted() -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(waiting), return_counts=True)
        often = counts > 2
        waiting.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "documents"])

    for batch in batches:
        for text in batch["text"]:
            waiting.append(shingler.shingles(text.as_py()))
            if len(waiting) == COUNTED_TOGETHER:
                yield counted()
    if waiting:
        yield counted()


def prefixes(frequent: np.ndarray):
    """A function over documents that gives each new set's prefix; `frequent` shingles come last, in their order."""
    order = np.argsort(frequent)
    known = frequent[order]

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(), set()
        for batch in batches:
            sets, sizes, firsts = [], [], []
            for text in batch["text"]:
                shingles = shingler.shingles(text.as_py())
                number = set_id(shingles)
                if not len(shingles) or number in seen:
                    continue
                seen.add(number)
                rank = np.zeros(len(shingles), np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rank = np.where(known[place] == shingles, order[place] + 1, 0)
                n = len(shingles)
                length = n - (3 * n + 3) // 4 + 1
                sets.append(number)
                sizes.append(n)
                firsts.append(shingles[np.lexsort((shingles, rank))[:length]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["set", "size", "prefix"])

    return prefix


def may_be_similar(size_a: Column, at_a: Column, size_b: Column, at_b: Column) -> Column:
    """Length and positional filter: whether sets that share a shingle at these positions can reach the threshold."""
    most = F.least(size_a - at_a, size_b - at_b)
    return (4 * F.least(size_a, size_b) >= 3 * F.greatest(size_a, size_b)) & (7 * most >= 3 * (size_a + size_b))


def with_size_bands(places: DataFrame) -> DataFrame:
    """Repeat each place of a shingle (size, at) for the sizes that a similar set can have, as `bands`.

    A place names its own band of sizes together with each band in its reach.
    Two sets share such a pair only if each is in the other's reach, so sets
    with a common sentence late in their order never meet.
    """
    def band(size) -> Column:
        return F.floor(F.log(size) / np.log1p(1 / SIZE_BANDS)).cast("int")

    largest = F.floor((4 * F.col("size") - 7 * F.col("at")) / 3)
    smallest = F.ceil(3 * F.col("size") / 4)
    reached = places.where(largest >= smallest).withColumn("own", band(F.col("size"))).withColumn(
        "other", F.explode(F.sequence(band(smallest), band(largest))))
    return reached.withColumn("bands", F.struct(F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other")


def where_groups_meet(sized: DataFrame) -> DataFrame:
    """The places (shingle, bands, component) whose shingle and bands are shared with another component.

    Most places share them with no other set, or only with their own group. Places that
    are dealt by shingle already are told apart where they are, so only these few move on.
    """
    meeting = Window.partitionBy("shingle", "bands")
    return sized.withColumn("low", F.min("component").over(meeting)).withColumn("high", F.max("component").over(meeting)).where(
        "low < high").drop("low", "high")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether sorted sets have 100 * intersection >= 75 * union."""
    need = common_needed(len(a), len(b))
    # Suffix filter: around pivots, the sets' counts differ at least by the shingles they do not share.
    cuts = a[len(a) // 4::max(1, len(a) // 4)]
    parts = [np.diff(np.concatenate([[0], np.searchsorted(s, cuts), [len(s)]])) for s in (a, b)]
    if np.abs(parts[0] - parts[1]).sum() > len(a) + len(b) - 2 * need:
        return False
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int((b[place] == a).sum()) >= need


def plausible(pairs: DataFrame, summary: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose parities leave room for enough common shingles.

    Parities take a fiftieth of a set's size, so whole sets travel for few pairs that turn out different.
    """
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select(F.col("b").alias("set"))).distinct()
    known = summary.join(id_list(wanted, "paired-sets"), "set").groupBy("set").agg(
        F.first("n_shingles").alias("size"), F.first("parities").alias("parities"))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(batch["size_a"].to_pylist(), batch["size_b"].to_pylist())
            bits = zip(batch["parities_a"].to_pylist(), batch["parities_b"].to_pylist())
            keep = [least_difference(*p) <= sum(n) - 2 * common_needed(*n) for n, p in zip(sizes, bits)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs
    for side in ("a", "b"):
        both = both.join(known.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"),
                                      F.col("parities").alias(f"parities_{side}")), side)
    return materialize(both.mapInArrow(bounded, "a bigint, b bigint"), "plausible-pairs")


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar; texts (set, text) hold a document of each set."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(text) for text in batch["text"].to_pylist()]
            # Another text may share the document's id.
            own = pa.array([set_id(s) == number for s, number in zip(sets, batch["set"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["set"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["set", "shingles"]).filter(own)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                    for x, y in zip(batch["shingles_a"], batch["shingles_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = materialize(texts.mapInArrow(hashed, "set bigint, shingles binary"), "compared-sets")
    both = pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("shingles_a")), "a").join(
        sets.select(F.col("set").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    return both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    Alternates between linking larger and smaller neighbours of a node to the
    smallest, which takes few rounds even on long chains.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")

    def to_smallest(rows: DataFrame, larger: bool) -> DataFrame:
        both = rows.unionByName(rows.select(F.col("to").alias("node"), F.col("node").alias("to"))) if larger else rows
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("smallest"))
        linked = both.join(smallest, "node")
        moved = linked.where(F.col("to") > F.col("node") if larger else F.lit(True)).select(
            F.col("to").alias("node"), F.col("smallest").alias("to"))
        if not larger:
            moved = moved.unionByName(smallest.select("node", F.col("smallest").alias("to")))
        return moved.where(F.col("node") != F.col("to")).distinct()

    state = None
    while True:
        edges = materialize(to_smallest(to_smallest(edges, larger=True), larger=False), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    ends = edges.select("node", F.col("to").alias("component"))
    return ends.unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets overlap by three quarters of their union or more.

    Words are runs without white space, lower-cased in A-Z. Returns doc_id,
    n_shingles and component_id: the smallest doc_id reachable over links, the
    document itself included. A NULL text or one without words has no shingles
    and no links. A row without doc_id can link others but never names a group.
    """
    texts = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = materialize(texts.mapInArrow(summarise, "doc_id bigint, n_shingles bigint, set bigint, parities binary"),
                          "shingle-sets")
    frequent = (
        texts.select("text").mapInArrow(count_repeated, "shingle bigint, documents bigint")
        .groupBy("shingle").agg(F.sum("documents").alias("documents"))
        .orderBy(F.desc("documents"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    )
    by_count = frequent["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64)
    places = texts.select("text").mapInArrow(prefixes(by_count), "set bigint, size int, prefix array<bigint>").select(
        "set", "size", F.posexplode_outer("prefix").alias("at", "shingle"))
    group = Window.partitionBy("shingle")
    # The set with the fewest rarer shingles before a shared one is closest to the common text.
    nearest = F.min(F.struct("at", "set", "size")).over(group)
    shared = materialize(
        places.withColumn("hub", nearest).withColumn("last", F.max("set").over(group)).withColumn("first", F.min("set").over(group))
        .where(F.col("first") < F.col("last")).select("shingle", "set", "size", "at", "hub").distinct(), "shared-shingles")

    def distinct_pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    one_each = summary.where(F.col("set").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set").agg(F.min("doc_id").alias("doc_id"))

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("set")).union(pairs.select(F.col("b").alias("set"))).distinct()
        return texts.join(id_list(one_each.join(wanted, "set"), "compared-ids"), "doc_id").select("set", "text")

    to_hub = shared.where((F.col("set") != F.col("hub.set")) & may_be_similar(
        F.col("size"), F.col("at"), F.col("hub.size"), F.col("hub.at")))
    first_pairs = materialize(distinct_pairs(to_hub, "set", "hub.set"), "pairs")
    close = plausible(first_pairs, summary)
    links = materialize(verify(close, texts_of(close)), "similar-pairs")
    grouped = components(links)

    members = id_list(grouped.select(F.col("node").alias("set"), "component"), "set-components")
    placed = shared.drop("hub").join(members, "set", "left").withColumn("component", F.coalesce("component", "set"))
    # Shingles whose sets are all in one group already have nothing left to compare.
    mixed = placed.withColumn("low", F.min("component").over(group)).withColumn("high", F.max("component").over(group))
    open_places = mixed.where("low < high").select("shingle", "set", "size", "at", "component")
    sized = where_groups_meet(with_size_bands(open_places))
    left, right = sized.alias("l"), sized.alias("r")
    across = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.bands") == F.col("r.bands"))
                       & (F.col("l.set") < F.col("r.set"))
                       & (F.col("l.component") != F.col("r.component"))
                       & may_be_similar(F.col("l.size"), F.col("l.at"), F.col("r.size"), F.col("r.at")))
    new_pairs = materialize(distinct_pairs(across, "l.set", "r.set").join(first_pairs, ["a", "b"], "left_anti"), "pairs")
    rest = plausible(new_pairs, summary)
    more = materialize(verify(rest, texts_of(rest)), "similar-pairs")
    grouped = components(links.unionByName(more))

    numbered = summary.join(grouped.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "group", F.coalesce("component", "set"))
    smallest = numbered.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return numbered.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays, once.

    Rows without doc_id stay.
    """
    groups = materialize(near_duplicate_groups(documents).where(F.col("doc_id").isNotNull()), "document-groups")
    kept = without(documents, groups.where(F.col("doc_id") != F.col("component_id")), "near-duplicate-ids")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(id_list(repeated, "repeated-ids"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(kept, repeated, "repeated-ids").unionByName(once.select(documents.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
