"""Near-duplicate documents: those whose sets of word n-grams overlap by a given share.

Equal sets are first made one.  Band hashes of minimum values then send sets that may be
similar to a common block.  Within a block, every set searches an inverted index for the
sets that share at least T of its n-grams: the short lists are merged and counted, and only
what they leave possible is looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.components import connected_components
from ticketledger.llm.tables import runs, with_own_names, written
from ticketledger.llm.words import mix, window_hashes, word_hashes

#: Chance that two sets just similar enough never share a band.
MISSED = 1e-7
#: N-grams that one task of a block's search holds.  A larger block is searched part against part.
BLOCK_SHINGLES = 4_000_000
#: Hash slots that tell which texts a search needs; their flags take two megabytes.
SLOTS = 1 << 24
ROWS_AT_ONCE = 500


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of ``n`` words; a shorter text is one run."""
    words, bounds = word_hashes(texts)
    windows = window_hashes(words, n)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        size = end - start
        sets.append(np.unique(windows[start : end - n + 1]) if size >= n else window_hashes(words[start:end], size) if size else words[:0])
    return sets


def band_shape(similarity: float) -> tuple[int, int]:
    """Minimum values per band and number of bands, for sets of at least this similarity."""
    rows = max(1, round(math.log(0.35) / math.log(similarity))) if similarity < 1 else 1
    return rows, max(1, math.ceil(math.log(MISSED) / math.log1p(-min(similarity**rows, 1 - 1e-12))))


def band_hashes(shingles: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """Equal in at least one place for two similar sets, but for a chance of ``MISSED``."""
    seeds = mix(np.arange(1, 2 * rows * bands + 1, dtype=np.uint64)).astype(np.uint32)
    factors, masks = seeds[::2] | np.uint32(1), seeds[1::2]
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(rows * bands, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 256):
        values = (low[at : at + 256, None] ^ masks) * factors
        np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=0), out=least)
    return window_hashes(least.astype(np.uint64), rows)[::rows] + mix(np.arange(bands, dtype=np.uint64))


def _identity(shingles: np.ndarray) -> bytes:
    """16 bytes that two equal sets share, and no others."""
    first, second = mix(shingles).sum(), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()
    return np.array([first, second ^ np.uint64(len(shingles))], np.uint64).tobytes()


class InvertedIndex:
    """The sets of one block, by shingle."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        owners, shingles = np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owners, shingles = owners[order], shingles[order]
        self.shingles, starts = np.unique(shingles, return_index=True)
        self.starts = np.append(starts, len(shingles))

    def lists(self, query: int) -> list[np.ndarray]:
        """The sorted owners of each shingle of a set, shortest list first."""
        at = np.searchsorted(self.shingles, self.sets[query])
        at = at[np.argsort(self.starts[at + 1] - self.starts[at], kind="stable")]
        return [self.owners[self.starts[i] : self.starts[i + 1]] for i in at]

    def centrality(self) -> np.ndarray:
        """Mean number of owners of each set's shingles."""
        total = np.zeros(len(self.sets))
        np.add.at(total, self.owners, np.repeat(np.diff(self.starts), np.diff(self.starts)))
        return total / np.maximum(self.sizes, 1)

    def search(self, query: int, percent: int) -> np.ndarray:
        """All other sets whose intersection with the query is at least ``percent`` of the union."""
        size = int(self.sizes[query])
        needed = max(1, -(-percent * size // 100))
        lists = self.lists(query)
        short, long = lists[: size - needed + 1], lists[size - needed + 1 :]
        found, counts = np.unique(np.concatenate(short), return_counts=True)
        possible = (found != query) & (100 * np.minimum(self.sizes[found], size) >= percent * np.maximum(self.sizes[found], size))
        found, counts = found[possible], counts[possible]
        for left, owners in zip(range(len(long), 0, -1), long):
            keep = counts + left >= needed
            if not keep.all():
                found, counts = found[keep], counts[keep]
            if not len(found):
                return found
            at = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            counts = counts + (owners[at] == found)
        return found[100 * counts >= percent * (size + self.sizes[found] - counts)]


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of one set that links reach from it, the same for all that are connected.

    A link shows up from either end.  So the search can end once all sets that have not
    searched are connected to each other.
    """
    index, group = InvertedIndex(sets), np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    order = np.argsort(-index.centrality(), kind="stable")
    query = int(order[0])
    while True:
        waiting[query] = False
        partners = index.search(query, percent)
        if len(partners):
            joined = np.unique(group[np.append(partners, query)])
            group[np.isin(group, joined)] = joined[0]
        left = group[waiting]
        if not len(left) or (left == left[0]).all():
            return group
        main = np.bincount(left).argmax()
        query = int(order[np.argmax(waiting[order] & (group[order] != main))])


def _link_blocks(percent: int):
    """Search each run of rows with the same block and part; emit a link from each set to its group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["block", "low", "high"]):
            names = rows.column("class").to_pylist()
            if len(names) > 1:
                group = link_block([np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()], percent)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([names[i] for i in group], pa.binary())], ["node", "other"])

    return link


def _describe(n: int, rows: int, bands: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                sets = shingle_sets(batch.column(1), n)
                hashes = [band_hashes(s, rows, bands).view(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_identity(s) if len(s) else None for s in sets], pa.binary()), pa.array(hashes, pa.list_(pa.int64())),
                    ],
                    ["key", "n_shingles", "class", "bands"],
                )

    return describe


def _slot_bits(slots: DataFrame) -> np.ndarray:
    """One flag for each of ``SLOTS`` hash slots: whether any row has it.  Its size is fixed."""
    found = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for row in found.toLocalIterator():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _sets(n: int, wanted):
    """Sets of the texts whose slot is flagged: all those needed, and few others."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            slot = whole.column("slot").to_numpy() - 1
            whole = whole.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = shingle_sets(batch.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([_identity(s) for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                    ["key", "actual", "shingles"],
                )

    return sets


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Two documents link if their sets of ``n``-word runs (A-Z like a-z) share at least
    ``percent`` of the union.  ``component_id`` is the smallest key that links reach.  Null
    and empty texts, and those without a word, have no n-grams and link with nothing.
    """
    rows, bands = band_shape(percent / 100)
    kind = docs.schema[key].dataType.simpleString()
    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    described = written(slim.mapInArrow(_describe(n, rows, bands), f"key {kind}, n_shingles long, class binary, bands array<long>"), "shingles")
    classes = written(
        described.where("class is not null").groupBy("class").agg(F.min("key").alias("least"), F.max("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes"
    )

    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("other"), F.max("class").alias("last")).where("other != last")
    partners = banded.join(written(shared.drop("last"), "bands"), "band").groupBy("class")
    # A set links to its smallest partner, and so do its other partners: few different links for a large group.
    partners = partners.agg(F.min("other").alias("other"), F.array_append(F.collect_set("other"), F.col("class")).alias("nodes"))
    candidates = partners.select(F.explode("nodes").alias("node"), "other").distinct()
    blocks = connected_components(candidates).withColumnsRenamed({"node": "class", "component": "block"})

    members = written(blocks.join(classes.select("class", "least", "n_shingles"), "class"), "members")
    sized = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    slot = F.pmod(F.xxhash64("key"), F.lit(SLOTS)) + 1
    wanted = slim.sparkSession.sparkContext.broadcast(_slot_bits(members.select(F.col("least").alias("key")).select(slot.alias("slot"))))
    sets = slim.select("key", slot.alias("slot"), "text").mapInArrow(_sets(n, wanted), f"key {kind}, actual binary, shingles binary")
    sets = sets.join(members.select("class", "block", "least"), F.col("key").eqNullSafe(F.col("least")) & (F.col("actual") == F.col("class"))).dropDuplicates(["class"])
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    dealt = sets.join(written(sized, "block-sizes"), "block").withColumn("part", part)
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("block", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "class", "shingles")
    tasks = dealt.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high", "class")
    links = tasks.mapInArrow(_link_blocks(percent), "node binary, other binary")
    linked = connected_components(written(links, "links")).withColumnRenamed("node", "class")

    named = classes.select("class", "least").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = written(named.join(least, "component").select("class", "component_id"), "components")
    found = described.drop("bands").join(names, "class", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest key stays.

    Rows that repeat a key with another text are documents of their own.  Texts without words
    all stay, but for repeated rows.
    """
    own, names = with_own_names(docs)
    of = {name: own_name for own_name, name in names.items()}
    own = own.withColumn("row_key", F.struct(F.col(of[key]).alias("key"), F.xxhash64(of[text]).alias("text")))
    groups = near_duplicate_groups(own, "row_key", of[text], n, percent)
    first = written(groups.where(F.col("row_key").eqNullSafe(F.col("component_id"))).select("row_key").distinct(), "kept-rows")
    kept = own.join(first, own["row_key"].eqNullSafe(first["row_key"]), "left_semi").dropDuplicates(["row_key"])
    return kept.select(*(F.col(own_name).alias(name) for own_name, name in names.items()))
