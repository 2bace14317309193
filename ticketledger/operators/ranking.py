"""Top row per key.

Both forms reduce every key on each map task before the shuffle, so a key
holding a third of all rows never lands whole in one task: a ``row_number() =
1`` window is planned with a partial ``WindowGroupLimit`` below the exchange,
and an aggregate over a struct of sort keys and payload combines partially.
The window form is used unless a per-key row count is wanted as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """One row per ``key``: the payload of the row with the greatest ``order``.

    ``order`` columns compare left to right and NULL sorts lowest; put every
    column of ``payload`` after them so that full ties resolve deterministically.
    ``count_col`` adds the number of input rows per key.
    """
    if count_col is None:
        from pyspark.sql import Window

        w = Window.partitionBy(*key).orderBy(*[o.desc_nulls_last() for o in order],
                                             *[F.col(c).desc_nulls_last() for c in payload])
        ranked = df.select(*[F.col(k) for k in key], *[F.col(c) for c in payload if c not in key],
                           F.row_number().over(w).alias("_rn"))
        return ranked.filter(F.col("_rn") == 1).select(*key, *[c for c in payload if c not in key])
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    payload_fields = [F.col(c).alias(f"_p_{c}") for c in payload]
    best = F.max(F.struct(*sort_fields, *payload_fields)).alias("_best")
    aggs = [best]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_best._p_{c}").alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def top_ties_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row whose ``order`` tuple equals the greatest of its key (``RANK() = 1``).

    The greatest tuple per key is a partial aggregate; rows are then kept by a
    join on key and tuple, so no key is sorted whole in one task.
    """
    ranked = df.withColumn("_ord", F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)]))
    best = ranked.groupBy(*key).agg(F.max("_ord").alias("_best"))
    return ranked.join(best, list(key), "inner").filter(F.col("_ord") == F.col("_best")).drop("_ord", "_best")
