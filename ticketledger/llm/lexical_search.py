"""Ranked search for the words of a query, with the index split by term.

Every term has an owner: rare terms the first, frequent ones the last.  An owner holds the
posting lists of its terms, cut into shards of documents so that no list is ever whole in one
task.  The queries travel as bundles, one for each query and shard.  A bundle visits one owner
after the other and carries what its documents have scored so far; each owner adds the
integer contributions of its terms.  Documents that can no longer reach the best ``k`` of
their shard are left behind, so bundles stay small when the frequent terms come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.hash_flags import flagged, slot_flags
from ticketledger.llm.tables import written
from ticketledger.llm.words import text_buffer, word_hashes

#: Documents of a shard, and queries whose bundles meet a shard in one task.
SHARD_ROWS = 4096
QUERIES_AT_ONCE = 1000
#: Share of all documents up to which a term belongs to the first, second, ... owner.
OWNERS = (0.01, 0.1, 1.0)
#: A term's weight times this is more than it can add to any document.
MOST = 1_000_000

_TERM_BYTES = np.full(256, ord(" "), np.uint8)
for _first, _last in (b"09", b"AZ", b"az", (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and per row the bounds of its terms.

    A term is a maximal run of ASCII digits and letters (A-Z like a-z) and of any characters
    beyond ASCII.  Null texts have none.
    """
    raw, bounds = text_buffer(column)
    plain = pa.py_buffer(_TERM_BYTES[raw])
    return word_hashes(pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), plain))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = term_hashes(batch.column(1))
        rows = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds)))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(hashes.view(np.int64))], ["query", "term"])


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values.astype(np.int32)))


def _rows(schema: pa.Schema, count: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows with the given columns; the others are null."""
    return pa.RecordBatch.from_arrays([columns.get(field.name, pa.nulls(count, field.type)) for field in schema], schema=schema)


def _index(flags):
    """Cut documents into shards: a row with the shard's ids and sizes, and one for each term with its postings."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for whole in batches:
            ints = pa.list_(pa.int32())
            schema = pa.schema(
                {"shard": pa.int64(), "term": pa.int64(), "places": ints, "counts": ints, "ids": pa.list_(whole.column(0).type), "held": pa.int64(), "total": pa.int64()}
            )
            for at in range(0, whole.num_rows, SHARD_ROWS):
                batch = whole.slice(at, SHARD_ROWS)
                # Places follow the ids, so that ties between scores go to the smaller place.
                batch = batch.take(pc.sort_indices(batch.column(0)))
                hashes, bounds = term_hashes(batch.column(1))
                sizes = np.diff(bounds)
                yield _rows(
                    schema, 1, shard=pa.array([shard]), counts=_lists(sizes, np.zeros(1, int)), held=pa.array([np.count_nonzero(sizes)]), total=pa.array([len(hashes)]),
                    ids=pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), batch.column(0)),
                )
                asked = flagged(flags.value, hashes)
                terms, code = np.unique(hashes[asked], return_inverse=True)
                place = np.repeat(np.arange(len(sizes)), sizes)[asked]
                postings, counts = np.unique(code * len(sizes) + place, return_counts=True)
                starts = np.searchsorted(postings, np.arange(len(terms)) * len(sizes))
                yield _rows(
                    schema, len(terms), shard=pa.array(np.full(len(terms), shard)), term=pa.array(terms.view(np.int64)),
                    places=_lists(postings % len(sizes), starts), counts=_lists(counts, starts),
                )
                shard += 1

    return index


def saturation(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight: more for every occurrence, less in long documents."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, highest first, ties by place."""
    found = np.flatnonzero(scores)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.lexsort((found, -scores[found]))][:k]


def _visit(owner: int, k: int, held: int, total: int):
    """Add an owner's contributions to the bundles of a shard; the last owner picks the best documents."""
    last = owner == len(OWNERS) - 1

    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            # No query asks for any term of this shard.
            nothing = [bundles.column("query"), pa.nulls(0, postings.schema.field("ids").type.value_type), pa.nulls(0, pa.int64())]
            return pa.table(nothing, ["query", "id", "score"]) if last else bundles
        postings = postings.combine_chunks()
        places, counts, ids = (postings.column(name).chunk(0) for name in ("places", "counts", "ids"))
        terms = postings.column("term").to_pylist()
        own = terms.index(None)
        sizes = counts[own].values.to_numpy()
        different, code = np.unique(sizes, return_inverse=True)
        length = np.array([75 + 25 * int(size) * held // max(1, total) for size in different], np.int64)[code]
        added = {}
        for at, term in enumerate(terms):
            if at != own:
                where = places[at].values.to_numpy()
                added[term] = where, saturation(counts[at].values.to_numpy().astype(np.int64), length[where])
        found = []
        for bundle in bundles.drop_columns(["query"]).to_pylist():
            scores = np.zeros(len(sizes), np.int64)
            if bundle["places"]:
                scores[np.frombuffer(bundle["places"], np.int32)] = np.frombuffer(bundle["scores"], np.int64)
            rest = 0
            for term in bundle["terms"]:
                if term["owner"] == owner:
                    where, gain = added[term["term"]]
                    scores[where] += term["weight"] * gain
                elif term["owner"] > owner:
                    rest += term["weight"] * MOST
            if last:
                found.append(_best(scores, k))
            else:
                least = np.partition(scores, -k)[-k] if len(scores) >= k else 0
                found.append(np.flatnonzero((scores > 0) & (scores + rest >= least)))
            found[-1] = found[-1], scores[found[-1]]
        if last:
            rows = np.repeat(np.arange(len(found)), [len(where) for where, _ in found])
            where, scores = (np.concatenate(x) for x in zip(*found))
            return pa.table([bundles.column("query").take(pa.array(rows)), ids[own].values.take(pa.array(where)), pa.array(scores)], ["query", "id", "score"])
        places, scores = ([x.tobytes() for x in column] for column in zip(*((where.astype(np.int32), scores) for where, scores in found)))
        return bundles.drop_columns(["places", "scores"]).append_column("places", pa.array(places, pa.binary())).append_column("scores", pa.array(scores, pa.binary()))

    return visit


def rank_documents(
    docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", k: int = 20,
) -> DataFrame:
    """The ``k`` highest-scoring documents for each query: ``query_key``, ``rank``, ``key``, ``score``.

    A score adds up, over the query's terms with their repeats, a weight that falls with the
    number of documents holding the term, times a share that grows with its occurrences and
    falls with the document's length.  All of it is integer arithmetic, so reruns and other
    partitions give equal scores.  Ties go to the smaller key, null keys last.

    Each row of ``docs`` is a document of its own, also if it repeats a key.  Rows of
    ``queries`` that repeat a key are one query with the terms of all their different texts.
    Null and empty texts have no terms: such documents are never found and such queries find
    nothing.  Without documents or queries the result is empty.  Other columns are not read.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    asked = queries.select(queries[query_key].alias("query"), queries[query_text].alias("text")).distinct()
    asked = asked.mapInArrow(_query_terms, f"query {asked.schema['query'].dataType.simpleString()}, term long")
    asked = written(asked.groupBy("query", "term").agg(F.count("*").alias("repeats")), "query-terms")

    flags = spark.sparkContext.broadcast(slot_flags(asked, F.col("term")))
    slim = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    shape = f"shard long, term long, places array<int>, counts array<int>, ids array<{kind}>, held long, total long"
    postings = written(slim.mapInArrow(_index(flags), shape), "postings")
    sums = postings.agg(F.sum("held").alias("held"), F.sum("total").alias("total")).first()
    held, total = sums["held"] or 0, sums["total"] or 0

    frequency = postings.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * held + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * held).cast("int") for share in OWNERS[:-1])
    groups = F.lit(-(-asked.select("query").distinct().count() // QUERIES_AT_ONCE) or 1)
    weighed = asked.join(frequency, "term").select(
        "query", "term", (weight * F.col("repeats")).alias("weight"), owner.alias("owner"), F.pmod(F.xxhash64("query"), groups).alias("group")
    )
    weighed = written(weighed, "weighed-terms")

    present = postings.where("term is not null").select("shard", "term").join(weighed, "term")
    bundles = present.groupBy("shard", "group", "query").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("terms"))
    bundles = bundles.withColumns({"places": F.lit(None).cast("binary"), "scores": F.lit(None).cast("binary")})
    postings = postings.drop("held", "total")
    shards = postings.where("term is null").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), groups.cast("long") - 1)))
    for owner in range(len(OWNERS)):
        held_terms = weighed.where(F.col("owner") == owner).select("term", "group").distinct()
        lists = postings.join(held_terms, "term").select(*shards.columns).unionByName(shards)
        shape = f"query {asked.schema['query'].dataType.simpleString()}, id {kind}, score long" if owner == len(OWNERS) - 1 else bundles.schema
        # New names for the columns, since both sides come from the same table.
        bundles, lists = bundles.toDF(*bundles.columns), lists.toDF(*lists.columns)
        bundles = bundles.groupBy("shard", "group").cogroup(lists.groupBy("shard", "group")).applyInArrow(_visit(owner, k, held, total), shape)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = bundles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")
