"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order.  A
document's virtual finish time is the number of words its source has sent by then,
divided by the source's target.  Merging all queues by that time serves the sources in
proportion to their targets at every point, and the mix ends where the total budget is
reached.  A source whose target exceeds its size starts over.  Of the document itself
half its words count, so that a source ends at the document border nearest its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.tables import with_own_names, written

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 4096
#: Ranges of time that are summed at once, however many documents there are.
RANGES = 4096


def count_words(text: str = "text") -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeats: int, source: str = "source") -> DataFrame:
    """One row per source: ``source_size`` and ``target``, in words.

    Sources take the ``weights`` in turn, in code-point order with null last, and share the
    total size in that proportion.  No target exceeds ``max_repeats`` times its source's
    size; what this cuts off is shared by weight among the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = sized.groupBy(source).agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * float(max_repeats))
    # In order of the level at which each source is full, the first source that the remaining
    # budget cannot fill fixes the level of all sources after it.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col(source).asc_nulls_last())
    full_before = F.sum("most").over(by_level) - F.col("most")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(reached * F.col("weight"), F.col("most")))
    return levels.select(source, "source_size", target.alias("target"))


def _buckets(rows: int) -> int:
    return 1 << max(0, (rows // ROWS_PER_BUCKET).bit_length())


def plan_mix(
    docs: DataFrame,
    key: str,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    source: str = "source",
) -> DataFrame:
    """``docs``, which has a ``size`` in words per row, with each row's place in the mix.

    Added columns: ``source_size``, ``target`` (of the row's source), ``finish_times`` (one
    virtual time for each time that the mix takes the document; empty if it does not).

    A source's queue is cut into hash buckets, which are summed first, so that no task
    holds a whole source.  Rows without words are never taken.  Repeated rows queue one
    by one; an empty table gives an empty result.
    """
    targets = written(source_targets(docs, weights, max_repeats, source), "targets")
    count, budget = docs.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = _buckets(count)
    place = F.xxhash64(key, "size")
    queued = docs.withColumns({"queue_place": place, "queue_bucket": F.pmod(place, F.lit(buckets)).cast("int")})

    earlier = Window.partitionBy(source).orderBy("queue_bucket")
    sums = queued.groupBy(source, "queue_bucket").agg(F.sum("size").alias("bucket_size"))
    starts = written(
        sums.select(F.col(source).alias("start_source"), F.col("queue_bucket").alias("start_bucket"), (F.sum("bucket_size").over(earlier) - F.col("bucket_size")).alias("start")),
        "queue-starts",
    )
    within = Window.partitionBy(source, "queue_bucket").orderBy("queue_place", "size", key).rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        queued.withColumn("sent_in_bucket", F.sum("size").over(within))
        .join(starts, F.col(source).eqNullSafe(F.col("start_source")) & (F.col("queue_bucket") == F.col("start_bucket")))
        .join(targets.withColumnRenamed(source, "target_source"), F.col(source).eqNullSafe(F.col("target_source")))
    )
    sent = F.col("start") + F.col("sent_in_bucket") - F.col("size") / 2
    times = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: F.try_divide((turn * F.col("source_size") + sent).cast("double"), F.col("target"))
    )
    queued = queued.withColumn("finish_times", F.when(F.col("size") > 0, times).otherwise(F.array().cast("array<double>")))
    last = _last_time(queued.select("size", F.explode("finish_times").alias("time")), budget)
    taken = queued.withColumn("finish_times", F.filter("finish_times", lambda time: time <= F.lit(last)))
    return taken.select(*docs.columns, "source_size", "target", "finish_times")


def _range_sums(sends: DataFrame, first: float, final: float) -> DataFrame:
    """Size and bounds of the sends in each of ``RANGES`` equal ranges between two times, and of those at the final time."""
    place = F.floor((F.col("time") - first) / ((final - first) or 1.0) * RANGES)
    within = sends.where(F.col("time").between(first, final))
    return within.groupBy(place.alias("range")).agg(F.sum("size").alias("range_size"), F.min("time").alias("first"), F.max("time").alias("final"))


def _last_time(sends: DataFrame, budget: int) -> float:
    """The latest virtual time up to which all sends together stay within the budget.

    Sends are summed by ranges of time; the range where the budget runs out is divided
    again, until it is a single time.
    """
    sends = written(sends, "sends")
    first, final = sends.agg(F.min("time"), F.max("time")).first()
    last, sent = 0.0, 0
    while first is not None:
        following = None
        for row in sorted(_range_sums(sends, first, final).collect(), key=lambda row: row["range"]):
            if sent + row["range_size"] > budget:
                following = row
                break
            last, sent = row["final"], sent + row["range_size"]
        if following is None or following["first"] == following["final"]:
            break
        first, final = following["first"], following["final"]
    return last


def mix_documents(docs: DataFrame, key: str, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the documents' own columns, one row for each time a document is taken, in mixed order."""
    own, names = with_own_names(docs)
    of = {name: own_name for own_name, name in names.items()}
    planned = plan_mix(own.withColumn("size", count_words(of[text])), of[key], weights, max_repeats, of[source])
    mixed = planned.withColumn("finish_time", F.explode("finish_times")).orderBy("finish_time", of[key])
    return mixed.select(*(F.col(own_name).alias(name) for own_name, name in names.items()))
