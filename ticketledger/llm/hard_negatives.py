"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Anchors are grouped by direction.  How much a row can score with any anchor of a group is
bounded by the angle between the row and the group's centre, less the group's radius.  So all
anchors of a group share one list of candidates, sorted once by that bound.  Each walks down
the list and stops where no later row can change its result, which makes the result exact.

Candidates are dealt to blocks of bounded size.  Anchors pass a block group by group, in
pieces of bounded size too, and what they find in each block is merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.tables import runs, written

#: Candidates of a block, anchors that walk a list at once, and candidates of one step.
BLOCK_ROWS = 4096
ANCHORS_AT_ONCE = 256
STEP = 256
#: Groups of anchors are fitted on a sample of at most this many; about so many anchors share a group, of which there are at most ``GROUPS``.
SAMPLE_ROWS = 4096
GROUP_ANCHORS = 64
GROUPS = 128

_PAIR = "row long, anchor long, id long, score long"


def _integers(vectors: pa.Array, scale: float) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values.reshape(len(vectors), -1) * scale)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) >= 2**53:
        left, right = left.astype(np.int64), right.astype(np.int64)
    return (left @ right.T).astype(np.int64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(norms, 1e-300)[:, None], norms


def _angles(directions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centres.T, -1, 1))


def fit_centres(sample: np.ndarray, groups: int) -> np.ndarray:
    """Unit vectors in the middle of ``groups`` sets of similar directions."""
    directions = _directions(sample)[0]
    centres = directions[np.linspace(0, len(directions) - 1, groups).astype(int)]
    for _ in range(8):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        means, norms = _directions(sums)
        centres = np.where(norms[:, None] > 0, means, centres)
    return centres


def _assign(centres, scale: float):
    """Each anchor's group and its angle to the group's centre."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angles = _angles(_directions(_integers(batch.column("vector"), scale))[0], centres.value)
                group = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int32()), pa.array(angles.min(axis=1))], [*batch.schema.names, "group", "angle"])

    return assign


class CandidateList:
    """The candidates of a block, most promising first for one group of anchors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, centre: np.ndarray, radius: float) -> None:
        directions, norms = _directions(vectors)
        bound = norms * np.cos(np.maximum(0, _angles(directions, centre[None, :])[:, 0] - radius))
        order = np.argsort(-bound, kind="stable")
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        # Angles close to 0 are only known to about 1e-8.
        self.bound = bound[order] + 1e-6 * norms.max(initial=0)

    def walk(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        """The ``k`` best candidates from ``low`` to ``high`` for each search of an anchor (``owner``): search, id, score.

        Candidates have the anchor's label if ``same``, else another one.  A search ends when the
        bound falls below ``low``, or below its last place once it has found ``k``.
        """
        norms = np.linalg.norm(vectors, axis=1)
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        needed, searching = low.copy(), np.arange(len(owner))
        for at in range(0, len(self.ids), STEP):
            searching = searching[needed[searching] <= norms[owner[searching]] * self.bound[at]]
            if not len(searching):
                break
            step = slice(at, at + STEP)
            anchors, place = np.unique(owner[searching], return_inverse=True)
            fits = (labels[anchors, None] == self.labels[step]) == same
            fits &= ids[anchors, None] != self.ids[step]
            scores = _products(vectors[anchors], self.vectors[step])
            mine = scores[place]
            row, column = np.nonzero(fits[place] & (mine >= needed[searching, None]) & (mine <= high[searching, None]))
            new = searching[row], self.ids[step][column], mine[row, column]
            search, other, score = (np.concatenate(x) for x in zip(found, new))
            order = np.lexsort((other, -score, search))
            search, other, score = search[order], other[order], score[order]
            rank = np.arange(len(search)) - np.searchsorted(search, search)
            found = search[rank < k], other[rank < k], score[rank < k]
            full = rank == k - 1
            needed[search[full]] = score[full]
        return found


def _search(centres, radii: dict[int, float], scale: float, percent: tuple[int, int] | None, k: int):
    """Let the anchors of each block walk its candidates; ``percent`` of each target score bounds what they look for."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = listed = candidates = shared = None
        for rows in runs(batches, ["block", "group", "piece"]):
            vectors, ids, labels = _integers(rows.column("vector").combine_chunks(), scale), rows.column("id").to_numpy(), rows.column("label").to_numpy()
            here, group = rows.column("block")[0].as_py(), rows.column("group")[0].as_py()
            if group is None:
                block, listed, candidates = here, None, (vectors, ids, labels)
                continue
            if here != block:
                continue
            if group != listed:
                listed, shared = group, CandidateList(*candidates, centres.value[group], radii[group])
            if percent:
                targets = rows.column("targets").combine_chunks()
                owner, target = np.repeat(np.arange(len(ids)), targets.value_lengths().to_numpy()), targets.flatten().to_numpy()
                low, high = -(-percent[0] * target // 100), percent[1] * target // 100
            else:
                owner = np.arange(len(ids))
                low, high = np.full(len(ids), -(2**62)), np.full(len(ids), 2**62)
            which, other, score = shared.walk(vectors, ids, labels, owner, low, high, percent is None, k)
            row = rows.column("row").to_numpy()[owner[which]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, ids[owner[which]], other, score)], ["row", "anchor", "id", "score"])

    return search


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: float = 256,
) -> DataFrame:
    """For each row that ``anchors`` selects and each of its positives, the hardest negatives.

    Vectors are rounded down to multiples of 1/``scale``; a score is the integer inner product
    of two of them and has to fit into 64 bits.  Positives are the ``positives`` highest-scoring
    other rows of the anchor's label.  Negatives are the ``negatives`` highest-scoring rows of
    other labels whose score lies within ``percent`` of the positive's.  Ties go to the smaller
    key.  Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows without a key, label or vector, with a component that is null or not finite, or with
    a vector of another length than most take no part.  Repeated rows count once.  Rows that
    repeat only a key are rows of their own, but no partners of each other.  Without anchors the result is empty.
    """
    spark = vectors.sparkSession
    slim = vectors.select(
        vectors[key].cast("long").alias("id"), F.xxhash64(vectors[label]).alias("label"), vectors[vector].alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"), vectors[label].isNotNull().alias("labelled")
    )
    slim = slim.where(F.col("id").isNotNull() & F.col("labelled") & _finite(F.col("vector"))).drop("labelled").distinct()
    known = written(slim.withColumn("row", F.xxhash64("id", "label", "vector")), "vectors")
    width = known.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).orderBy(F.desc("rows"), "width").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if width is None or not width["anchors"]:
        return spark.createDataFrame([], result)
    known = known.where(F.size("vector") == width["width"])

    asking = known.where("asks").select("row", "id", "label", "vector")
    sample = asking.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).toArrow().column("vector").combine_chunks()
    groups = min(GROUPS, -(-width["anchors"] // GROUP_ANCHORS), len(sample))
    centres = spark.sparkContext.broadcast(fit_centres(_integers(sample, scale), groups))
    kind = f"row long, id long, label long, vector {known.schema['vector'].dataType.simpleString()}"
    grouped = written(asking.mapInArrow(_assign(centres, scale), f"{kind}, group int, angle double"), "anchors")
    # At most ``GROUPS`` rows.
    sizes = grouped.groupBy("group").agg(F.max("angle").alias("radius"), F.count("*").alias("anchors")).collect()
    radii = {row["group"]: row["radius"] for row in sizes}
    pieces = F.create_map(*(F.lit(x) for row in sizes for x in (row["group"], -(-row["anchors"] // ANCHORS_AT_ONCE))))
    grouped = grouped.withColumn("piece", F.pmod(F.xxhash64("row"), pieces[F.col("group")]))

    blocks = -(-width["rows"] // BLOCK_ROWS)
    none = {"group": F.lit(None).cast("int"), "piece": F.lit(None).cast("long"), "targets": F.lit(None).cast("array<long>")}
    candidates = known.drop("asks").withColumns({**none, "block": F.pmod(F.xxhash64("id"), F.lit(blocks))})

    def search(asked: DataFrame, percent: tuple[int, int] | None, k: int) -> DataFrame:
        sent = asked.drop("angle").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        together = candidates.unionByName(sent).repartition("block").sortWithinPartitions("block", F.asc_nulls_first("group"), "piece")
        return together.mapInArrow(_search(centres, radii, scale, percent, k), _PAIR)

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)

    near = written(ranked(search(grouped.withColumn("targets", none["targets"]), None, positives), ["row"], positives), "positives")
    targets = near.groupBy("row").agg(F.array_distinct(F.collect_list("score")).alias("targets"))
    found = search(grouped.join(targets, "row"), percent, negatives).distinct()
    pairs = found.join(near.select("row", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "row")
    least, most = (F.lit(share) * F.col("positive_score") for share in percent)
    pairs = pairs.where((100 * F.col("score") >= least) & (100 * F.col("score") <= most))
    return ranked(pairs, ["row", "positive_id", "positive_score"], negatives).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
