"""Approximate nearest neighbours through balanced posting lists.

Clusters of nearly equal size are fitted on a sample.  Every vector joins the list of its
nearest centroid, and, near a border, those of the next ones; it finds them by walking a
neighbour graph held in memory.  A query compares itself exactly with the vectors of all
lists whose centroids are at most so many times as far as the nearest.  How many times is
measured: some queries are first compared with all vectors, and the ratio is the one that
reaches nearly all of their true neighbours.  Vectors without structure thus get most lists
searched, clustered ones a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.tables import runs, written

NEIGHBOURS = 24
BEAM = 48
STARTS = 64
ROWS_AT_ONCE = 256
#: Lists a vector can join.
COPIES = 4
#: Lists lie end to end on shelves of equal size, and a query goes once to each shelf it needs.
#: There are about ``SHELVES``, or more if one would hold over ``SHELF_ROWS[1]`` vectors.
SHELVES = 64
SHELF_ROWS = (1_000, 50_000)
#: Queries that are compared with all vectors to measure the ratio, and queries compared at once.
PROBES = 256
QUERIES_AT_ONCE = 64


@dataclass
class CentroidGraph:
    """Centroids, each with links to its nearest ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> CentroidGraph:
        """Halve the sample along its main direction until it has about ``lists`` equal parts."""
        parts = [sample]
        while len(parts) < lists:
            parts = [half for part in parts for half in _halves(part)]
        centroids = np.stack([part.mean(axis=0) for part in parts])
        links = [np.argsort(((centroids - c) ** 2).sum(axis=1), kind="stable")[: NEIGHBOURS + 1] for c in centroids]
        return cls(centroids, np.stack(links))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector up to ``BEAM`` near centroids and their distances, nearest first."""
        count, width = len(self.centroids), min(BEAM, len(self.centroids))
        starts = np.unique(np.linspace(0, count - 1, max(STARTS, width)).astype(int))
        found = np.broadcast_to(starts, (len(vectors), len(starts)))
        distance = self._distances(vectors, found)
        known = np.zeros((len(vectors), count), bool)
        known[:, starts] = True
        rows = np.arange(len(vectors))[:, None]
        while True:
            best = np.argsort(distance, axis=1, kind="stable")[:, :width]
            found, distance = found[rows, best], distance[rows, best]
            around = self.links[found[:, : max(1, width // 4)]].reshape(len(vectors), -1)
            new = ~known[rows, around]
            if not new.any():
                return found, distance
            known[rows, around] = True
            reached = np.where(new, self._distances(vectors, around), np.inf)
            # The same centroid may be linked from several others: only its first place counts.
            order = np.argsort(around, axis=1, kind="stable")
            ordered = around[rows, order]
            repeated = np.zeros_like(new)
            repeated[rows, order[:, 1:]] = ordered[:, 1:] == ordered[:, :-1]
            found, distance = np.hstack([found, around]), np.hstack([distance, np.where(repeated, np.inf, reached)])

    def spread(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of each vector to all centroids, and to the nearest (never quite 0, so that ratios exist)."""
        squares = (self.centroids**2).sum(axis=1) + (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ self.centroids.T)
        distance = np.sqrt(np.maximum(squares, 0))
        return distance, np.maximum(distance.min(axis=1), 1e-6 * distance.max(axis=1))

    def _distances(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.centroids[which] - vectors[:, None, :]) ** 2).sum(axis=2))


def _halves(part: np.ndarray) -> list[np.ndarray]:
    if len(part) < 2:
        return [part]
    centred = part - part.mean(axis=0)
    direction = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(8):
        direction = centred.T @ (centred @ direction)
        direction = direction / max(np.linalg.norm(direction), 1e-300)
    order = np.argsort(centred @ direction, kind="stable")
    return [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _assign(graph, ratio: float):
    """Emit each vector once for each list whose centroid is at most ``ratio`` times as far as the nearest."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                lists, distance = graph.value.nearest(_matrix(batch.column(1)))
                chosen = distance <= ratio * distance[:, :1]
                chosen[:, COPIES:] = False
                row, place = np.nonzero(chosen)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists[row, place], pa.int32())], ["id", "vector", "list"])

    return assign


def _send(graph, reach: float, lists: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Emit each query once for each shelf with a part of a list in reach, and how far its centroids may be."""
    shelves = int(last.max()) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                distance, nearest = graph.value.spread(_matrix(batch.column(1)))
                limit = reach * nearest
                row, place = np.nonzero(distance[:, lists] <= limit[:, None])
                # A list begins on one shelf and ends on the same or a later one: count those that are open.
                begun, ended = (np.bincount(row * (shelves + 1) + x, minlength=batch.num_rows * (shelves + 1)) for x in (first[place], last[place] + 1))
                row, shelf = np.nonzero(np.cumsum((begun - ended).reshape(batch.num_rows, -1), axis=1))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(limit[row]), pa.array(shelf, pa.int64())], ["id", "vector", "limit", "shelf"])

    return send


_FOUND = "query_id long, id long, score double"


def _closest(queries: np.ndarray, asking: np.ndarray, ids: np.ndarray, known: np.ndarray, k: int, reached: np.ndarray | None = None) -> pa.RecordBatch:
    """The ``k`` nearest of the known vectors for each query, of those that ``reached`` marks for it."""
    norms = (known**2).sum(axis=1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    # A quick form of the distance selects; the exact form ranks.
    for at, (query, vector, rough) in enumerate(zip(queries, asking, norms - 2 * (asking @ known.T))):
        open_to = np.flatnonzero((ids != query) if reached is None else (ids != query) & reached[at])
        if not len(open_to):
            continue
        rough = rough[open_to]
        most = min(k * COPIES, len(rough)) - 1
        slack = 1e-9 * (norms.max() + vector @ vector)
        near = open_to[rough <= np.partition(rough, most)[most] + slack]
        exact = np.sqrt(((known[near] - vector) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))
        near, exact = ids[near][order], exact[order]
        # A vector that is in several lists counts once.
        once = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))[:k]
        found.append((np.full(len(once), query), near[once], exact[once]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "id", "score"])


def _scan(queries: np.ndarray, asking: np.ndarray, k: int):
    """Compare a few queries with every vector."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _closest(queries, asking, batch.column(0).to_numpy(), _matrix(batch.column(1)), k)

    return scan


def _compare(graph, k: int):
    """Within each shelf: the ``k`` nearest vectors of every query, from the lists in its reach."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["shelf"]):
            asks = rows.column("list").is_null().to_numpy()
            if asks.all() or not asks.any():
                continue
            ids, vectors = rows.column("id").to_numpy(), rows.column("vector").combine_chunks()
            known, known_ids = _matrix(vectors.filter(pa.array(~asks))), ids[~asks]
            lists = rows.column("list").drop_null().to_numpy()
            asking, queries, limit = vectors.filter(pa.array(asks)), ids[asks], rows.column("limit").drop_null().to_numpy()
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                block = _matrix(asking[some])
                reached = graph.value.spread(block)[0] <= limit[some, None]
                yield _closest(queries[some], block, known_ids, known, k, reached[:, lists])

    return compare


def _best(found: DataFrame, k: int) -> DataFrame:
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return written(ranked.where(F.col("rank") <= k), "neighbours")


def _measured_reach(graph, known: DataFrame, indexed: DataFrame, k: int, recall: float) -> float:
    """The ratio of centroid distances within which ``recall`` of the true neighbours of some queries lie."""
    probes = known.where("asks").select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(PROBES).toArrow().combine_chunks()
    if not probes.num_rows:
        return 1.0
    queries, asking = probes.column("id").to_numpy(), _matrix(probes.column("vector").combine_chunks())
    true = _best(known.select("id", "vector").mapInArrow(_scan(queries, asking, k), _FOUND), k)
    pairs = indexed.select("id", "list").join(true.select("query_id", "id"), "id").toPandas()
    distance, nearest = graph.value.spread(asking)
    row = pairs["query_id"].map({query: at for at, query in enumerate(queries)}).to_numpy(int)
    pairs["ratio"] = distance[row, pairs["list"].to_numpy(int)] / nearest[row]
    ratios = pairs.groupby(["query_id", "id"])["ratio"].min()
    return float(np.quantile(ratios, recall, method="higher")) if len(ratios) else 1.0


def nearest_neighbours(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
    list_rows: int = 250, sample_rows: int = 20_000, border: float = 1.1, recall: float = 0.99,
) -> DataFrame:
    """The ``k`` nearest other rows for each row that ``queries`` selects: ``query_id``, ``rank``, ``key``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key.  The
    clusters are fitted on at most ``sample_rows`` vectors; all vectors are indexed, and as many
    lists are searched as it takes to find about ``recall`` of the true neighbours.  Rows with
    a null key, or a vector that is null, zero, not finite or of another length than most, take
    no part.  A query whose lists hold fewer than ``k`` others is compared with all vectors.
    """
    slim = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].alias("vector"), queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    width = slim.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = slim.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score")).limit(0)
    if width is None:
        return empty
    known = slim.where(F.size("vector") == width["width"])
    place = F.xxhash64("id")
    sample = known.select("vector", place.alias("place")).orderBy("place").limit(sample_rows).toArrow().column("vector").combine_chunks()
    lists = max(1, min(width["count"] // list_rows, len(sample) // 8))
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph.fit(_matrix(sample), lists))

    kind = f"id long, vector {slim.schema['vector'].dataType.simpleString()}"
    indexed = written(known.select("id", "vector").mapInArrow(_assign(graph, border), f"{kind}, list int"), "postings")
    # One row per list: its place when all lists lie end to end.
    sizes = indexed.groupBy("list").count().orderBy("list").toPandas()
    ends = sizes["count"].cumsum()
    starts = ends - sizes["count"]
    room = int(np.clip(ends.iloc[-1] // SHELVES, *SHELF_ROWS))
    spans = vectors.sparkSession.createDataFrame(list(zip(sizes["list"].tolist(), starts.tolist(), sizes["count"].tolist())), "list int, start long, size long")
    shelf = F.floor((F.col("start") + F.pmod(place, F.col("size"))) / room)
    postings = indexed.join(F.broadcast(spans), "list").select("id", "vector", "list", F.lit(None).cast("double").alias("limit"), shelf.alias("shelf"))

    def search(asking: DataFrame, reach: float) -> DataFrame:
        send = _send(graph, reach, sizes["list"].to_numpy(), (starts // room).to_numpy(), ((ends - 1) // room).to_numpy())
        asked = asking.select("id", "vector").mapInArrow(send, f"{kind}, limit double, shelf long").withColumn("list", F.lit(None).cast("int"))
        together = postings.unionByName(asked).repartition("shelf").sortWithinPartitions("shelf")
        return _best(together.mapInArrow(_compare(graph, k), _FOUND), k)

    asking = known.where("asks")
    # The nearest list is always searched, however its distance is rounded.
    first = search(asking, max(1.01, _measured_reach(graph, known, indexed, k, recall)))
    enough = first.where(F.col("rank") == min(k, width["count"] - 1)).select(F.col("query_id").alias("id"))
    rest = written(asking.join(enough, "id", "left_anti"), "unanswered")
    if not rest.isEmpty():
        first = first.join(rest.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(search(rest, float("inf")))
    return first.select("query_id", "rank", F.col("id").alias(key), "score")
