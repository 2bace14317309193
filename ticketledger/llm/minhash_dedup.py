"""Near-duplicate documents by b-bit minwise hashing.

A document's set of word runs is described by the least of its hashes under many hash
functions.  Bands of whole minima bring sets together that may be similar.  After that only
the lowest bits of each minimum are needed: packed into a few machine words, two sets are
compared by counting equal bits and taking off those that agree by chance.  What looks
similar enough is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.components import connected_components
from ticketledger.llm.hash_flags import flagged, slot_flags
from ticketledger.llm.jaccard_join import band_shape, shingle_sets
from ticketledger.llm.tables import runs, written
from ticketledger.llm.words import mix, window_hashes

#: Bits kept of each minimum.
BITS = 2
#: How many standard deviations an estimate may lie below the limit before the pair is given up.
DEVIATIONS = 5
#: Word runs and sets that one task compares; a larger block is dealt to several, each with these hubs.
PART_SHINGLES = 500_000
PART_SETS = 256
HUBS = 4
ROWS_AT_ONCE = 500


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The least hash of a set under each of ``count`` hash functions."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    factors, shifts = (seeds[:count] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds[count:].astype(np.uint32)
    values, least = shingles.astype(np.uint32), np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 256):
        hashed = (values[at : at + 256, None] + shifts) * factors
        np.minimum(least, (hashed ^ (hashed >> np.uint32(16))).min(axis=0), out=least)
    return least


def low_bits(least: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of each minimum, one row of packed words for each bit."""
    padded = np.zeros((BITS, -(-len(least) // 64) * 64), np.uint8)
    for bit in range(BITS):
        padded[bit, : len(least)] = least >> np.uint32(bit) & np.uint32(1)
    return np.packbits(padded, axis=1).view(np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Jaccard similarity of a set with others from their low bits, less what agrees by chance."""
    differs = np.bitwise_or.reduce(one ^ others, axis=1)
    equal = 1 - np.bitwise_count(differs).sum(axis=1, dtype=np.int64) / count
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def least_estimate(similarity: float, count: int) -> float:
    """An estimate that pairs of at least this similarity nearly always reach."""
    chance = 0.5**BITS
    equal = chance + (1 - chance) * similarity
    return similarity - DEVIATIONS * math.sqrt(equal * (1 - equal) / count) / (1 - chance)


class Comparer:
    """Sets with their packed bits; keeps track of which are connected."""

    def __init__(self, sets: list[np.ndarray], bits: np.ndarray, count: int, percent: int) -> None:
        self.sets, self.bits, self.count, self.percent = sets, bits, count, percent
        self.sizes, self.group = np.array([len(s) for s in sets]), np.arange(len(sets))
        self.least = least_estimate(percent / 100, count)

    def similar(self, one: int, other: int) -> bool:
        """Whether the full sets share at least ``percent`` of their union."""
        small, large = sorted((self.sets[one], self.sets[other]), key=len)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        shared = np.count_nonzero(large[at] == small)
        return 100 * shared >= self.percent * (len(small) + len(large) - shared)

    def connect(self, one: int, among: np.ndarray) -> None:
        """Join the groups of all sets that are similar to ``one``."""
        among = among[self.group[among] != self.group[one]]
        sizes = self.sizes[among]
        among = among[100 * np.minimum(sizes, self.sizes[one]) >= self.percent * np.maximum(sizes, self.sizes[one])]
        among = among[estimated_similarity(self.bits[one], self.bits[among], self.count) >= self.least]
        for other in among:
            if self.group[other] != self.group[one] and self.similar(one, other):
                self.group[self.group == self.group[other]] = self.group[one]

    def connect_all(self) -> None:
        """Find all groups.  A link shows from both ends, so sets that are all connected need not search."""
        waiting, everyone = np.ones(len(self.sets), bool), np.arange(len(self.sets))
        one = 0
        while True:
            waiting[one] = False
            self.connect(one, everyone)
            left = np.flatnonzero(waiting)
            if not len(left) or (self.group[left] == self.group[left[0]]).all():
                return
            main = np.bincount(self.group[left]).argmax()
            one = left[np.argmax(self.group[left] != main)]


def _describe(n: int, rows: int, bands: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                sets = shingle_sets(batch.column(1), n)
                least = [minima(s, rows * bands) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([None if x is None else _bands(x, rows) for x in least], pa.list_(pa.int64())),
                        pa.array([None if x is None else low_bits(x).tobytes() for x in least], pa.binary()),
                    ],
                    ["key", "n_shingles", "class", "bands", "bits"],
                )

    return describe


def _digest(shingles: np.ndarray) -> bytes:
    """16 bytes that equal sets share, and no others."""
    return np.array([np.bitwise_xor.reduce(mix(shingles + np.uint64(1))), mix(shingles ^ np.uint64(0x5DEECE66D)).sum()], np.uint64).tobytes()


def _bands(least: np.ndarray, rows: int) -> np.ndarray:
    hashed = window_hashes(least.astype(np.uint64), rows)[::rows]
    return (hashed ^ mix(np.arange(1, len(hashed) + 1, dtype=np.uint64))).view(np.int64)


def _sets(n: int, wanted):
    """The full sets of the texts whose key is flagged."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(pa.array(flagged(wanted.value, whole.column("hashed").to_numpy())))
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = shingle_sets(batch.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("hashed"), pa.array([_digest(s) for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())], ["hashed", "class", "shingles"]
                )

    return sets


def _compare(count: int, percent: int):
    """Link the similar sets of each part; where some rows are marked as late, only these search."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["block", "part", "with"]):
            if rows.num_rows < 2:
                continue
            names = rows.column("class").to_pylist()
            bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(names), BITS, -1)
            comparer = Comparer([np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()], bits, count, percent)
            if rows.column("with")[0].as_py() is None:
                comparer.connect_all()
            else:
                for one in np.flatnonzero(rows.column("late").to_numpy()):
                    comparer.connect(one, np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([names[i] for i in comparer.group], pa.binary())], ["node", "other"])

    return compare


def _links(parts: DataFrame, count: int, percent: int) -> DataFrame:
    dealt = parts.repartition("block", "part", "with").sortWithinPartitions("block", "part", "with", "class")
    return dealt.mapInArrow(_compare(count, percent), "node binary, other binary").where("node != other")


def _blocks(classes: DataFrame) -> DataFrame:
    """Sets that share a band, directly or through others, have one ``block``."""
    banded = classes.select("class", F.explode("bands").alias("band"))
    hubs = written(banded.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub != last").drop("last"), "bands")
    stars = banded.join(hubs, "band").groupBy("class").agg(F.collect_set("hub").alias("hubs"))
    edges = stars.select(F.explode(F.array_append("hubs", F.col("class"))).alias("node"), F.array_min("hubs").alias("other"))
    return connected_components(edges.distinct()).toDF("class", "block")


def minhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents link if their sets of ``n``-word runs (A-Z like a-z) share at least
    ``percent`` of the union; a pair at the limit is missed with a chance of about 1e-6.  A
    text with fewer words is one run.  ``component_id`` is the smallest key that links reach,
    and ``kept`` marks the document that has it.

    Null and empty texts, and those without a word, link with nothing.  Repeated rows belong
    to one group; rows that repeat a key with another text are compared like all others.
    Null keys are named by a group's other keys, if it has any.  An
    empty table gives an empty result.  Other columns are not read.
    """
    rows, bands = band_shape(percent / 100)
    count, kind = rows * bands, docs.schema[key].dataType.simpleString()
    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    described = written(slim.mapInArrow(_describe(n, rows, bands), f"key {kind}, n_shingles long, class binary, bands array<long>, bits binary"), "minima")
    classes = described.where("class is not null").groupBy("class").agg(
        F.min("key").alias("least"), F.max("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    )
    classes = written(classes, "classes")

    members = written(_blocks(classes).join(classes.drop("bands"), "class"), "members").withColumn("hashed", F.xxhash64("least"))
    wanted = slim.sparkSession.sparkContext.broadcast(slot_flags(members, F.col("hashed")))
    sets = slim.select(F.xxhash64("key").alias("hashed"), "text").mapInArrow(_sets(n, wanted), "hashed long, class binary, shingles binary")
    parts = members.groupBy("block").agg(F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_SETS)).alias("parts"))
    members = members.join(written(parts, "parts"), "block").select("block", "class", "bits", "hashed", "parts")
    full = written(sets.join(members, ["hashed", "class"]).dropDuplicates(["class"]).drop("hashed"), "sets")

    # Each part of a large block also gets the block's hubs, through which the parts connect.
    part = F.pmod(F.xxhash64("class"), F.col("parts"))
    hub = F.row_number().over(Window.partitionBy("block").orderBy("class"))
    hubs = full.where("parts > 1").select("block", "class", hub.alias("place")).where(F.col("place") <= HUBS).select("class")
    hubs = full.join(written(hubs, "hubs"), "class").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where(F.col("part") != part)
    alone = full.withColumn("part", part).unionByName(hubs).withColumns({"with": F.lit(None).cast("long"), "late": F.lit(False)})
    links = written(_links(alone, count, percent), "links")
    linked = connected_components(links).toDF("class", "component")

    # In a large block, sets outside its main group have yet to meet the other parts.
    split = full.where("parts > 1").select("block", "class", "parts").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    counted = split.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    late = written(split.join(counted, "block").where("component != main").select("class"), "late")
    if not late.isEmpty():
        again = full.join(late, "class").withColumn("with", part).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        pairs = again.select("block", "part", "with").distinct()
        others = full.where("parts > 1").withColumn("part", part).join(late, "class", "left_anti").join(pairs, ["block", "part"])
        later = full.join(late, "class").withColumn("part", part).join(pairs, ["block", "part"]).where(F.col("part") != F.col("with"))
        everyone = again.withColumn("late", F.lit(True)).unionByName(others.unionByName(later).withColumn("late", F.lit(False)))
        linked = connected_components(written(_links(everyone, count, percent).unionByName(links), "links")).toDF("class", "component")

    named = classes.select("class", "least").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = written(named.join(least, "component").select("class", "component_id"), "components")
    found = described.select("key", "n_shingles", "class").join(names, "class", "left").withColumn("component_id", F.coalesce("component_id", "key"))
    return found.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
