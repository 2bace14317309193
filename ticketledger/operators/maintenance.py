"""Table maintenance on immutable Parquet: each operator returns the next state.

Parquet tables take no MERGE, UPDATE or DELETE, so an upsert is a join that
computes the new version of the table, which the caller writes to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_T = "_t_present"
_S = "_s_present"


def _presence(df: DataFrame, flag: str, prefix: str, key: Sequence[str]) -> DataFrame:
    return df.select(
        *[F.col(k) for k in key],
        *[F.col(c).alias(prefix + c) for c in df.columns if c not in key],
        F.lit(True).alias(flag),
    )


def upsert_versioned(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    update_cols: Sequence[str],
    pending_col: str = "is_pending",
) -> DataFrame:
    """Insert new keys whole; update ``update_cols`` of existing keys only when
    the source's ``order`` tuple is strictly greater, and mark touched rows pending.

    ``order`` names comparable columns present on both sides (NULL lowest).
    Existing rows that the source does not beat keep every column and their flag.
    """
    cols = [c for c in target.columns if c not in key]
    t = _presence(target, _T, "t_", key)
    s = _presence(source.select(*key, *[c for c in cols if c in source.columns]), _S, "s_", key)
    j = t.join(s, on=list(key), how="full_outer")
    t_ord = F.struct(*[F.col("t_" + c) for c in order])
    s_ord = F.struct(*[F.col("s_" + c) for c in order])
    is_new = F.col(_T).isNull()
    beats = F.col(_S).isNotNull() & (is_new | F.coalesce(s_ord > t_ord, F.lit(False)))
    out = []
    for c in cols:
        if c == pending_col:
            out.append(F.when(beats, F.lit(True)).otherwise(F.col("t_" + c)).alias(c))
        elif c in update_cols or c not in source.columns:
            src_val = F.col("s_" + c) if c in source.columns else F.lit(None)
            out.append(
                F.when(is_new, src_val).when(beats & F.lit(c in update_cols), src_val)
                .otherwise(F.col("t_" + c)).cast(target.schema[c].dataType).alias(c)
            )
        else:
            out.append(F.when(is_new, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
    return j.select(*[F.col(k) for k in key], *out)


def upsert_scd1(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Insert new members and overwrite tracked attributes that differ.

    A non-NULL source value replaces a different or NULL target value; a NULL
    source value never erases one.  New members need keys from ``assign_keys``.
    """
    cols = [c for c in target.columns if c not in key]
    t = _presence(target, _T, "t_", key)
    s = _presence(source.select(*key, *[c for c in tracked]), _S, "s_", key)
    j = t.join(s, on=list(key), how="full_outer")
    out = []
    for c in cols:
        if c in tracked:
            out.append(F.coalesce(F.col("s_" + c), F.col("t_" + c)).alias(c))
        else:
            out.append(F.col("t_" + c).alias(c))
    return j.select(*[F.col(k) for k in key], *out, F.col(_T).isNull().alias("_is_new"))


def insert_missing(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append only the source rows whose key is not loaded yet."""
    fresh = source.join(target.select(*key), on=list(key), how="left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: dict[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Join update: matched rows take ``assignments`` (expressions over the
    source's columns, prefixed ``src_``); unmatched rows pass through.

    ``source`` must be unique on ``on``.
    """
    src = source.select(*on, *[F.col(c).alias("src_" + c) for c in source.columns if c not in on],
                        F.lit(True).alias("_matched"))
    j = target.join(src, on=list(on), how="left")
    hit = F.col("_matched").isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    out = [
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
         if c in assignments else F.col(c))
        for c in target.columns
    ]
    return j.select(*out)


def fill_missing_from(target: DataFrame, source: DataFrame, on: Sequence[str], guard: str,
                      cols: Sequence[str]) -> DataFrame:
    """Set a column group from the source only while ``guard`` is still NULL."""
    assignments = {c: F.col("src_" + c) for c in cols}
    return update_from(target, source.select(*on, *cols), on, assignments, F.col(guard).isNull())


def replace_groups(target: DataFrame, rows: DataFrame, groups: DataFrame, group_key: Sequence[str],
                   where: Column) -> DataFrame:
    """Delete the target rows matching ``where`` inside touched groups, then add ``rows``."""
    touched = target.join(groups.select(*group_key).distinct().withColumn("_touched", F.lit(True)),
                          on=list(group_key), how="left")
    keep = touched.filter(~(F.col("_touched").isNotNull() & F.coalesce(where, F.lit(False)))).drop("_touched")
    return keep.unionByName(rows, allowMissingColumns=True)


def assign_keys(df: DataFrame, order_by: Sequence[str], key_col: str, start_after: int = 0) -> DataFrame:
    """Dense surrogate keys ``start_after + 1 ...`` in ascending ``order_by``.

    ``df`` must be unique on ``order_by``.  Rows are range-partitioned on the
    business key and pinned with a reliable checkpoint (range sampling may
    differ between runs); each partition numbers its rows and adds the total
    count of the partitions before it.  The offsets table holds one row per
    partition, so it is safe to broadcast, and no step runs in one task.
    """
    spark = df.sparkSession
    from ticketledger.session import checkpoint_root

    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_by))
    )
    return numbered.withColumn(
        key_col, (F.col("_base") + F.col("_rn") + F.lit(int(start_after))).cast("long")
    ).drop("_pid", "_base", "_rn")


def max_key(df: DataFrame, key_col: str) -> int:
    """Current maximum surrogate key (0 for an empty table); one scalar to the driver."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def sync_dimension(target: DataFrame, source: DataFrame, key: Sequence[str], update_cols: Sequence[str],
                   insert_only: Sequence[str] = (), active_col: str = "is_active") -> DataFrame:
    """Full sync: update matches, insert new members, flag vanished members inactive.

    ``insert_only`` columns keep the value they were first published with.
    Returning members are reactivated.
    """
    cols = [c for c in source.columns if c not in key]
    t = _presence(target, _T, "t_", key)
    s = _presence(source, _S, "s_", key)
    j = t.join(s, on=list(key), how="full_outer")
    in_src = F.col(_S).isNotNull()
    out = []
    for c in cols:
        if c in insert_only:
            out.append(F.when(F.col(_T).isNull(), F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
        elif c in update_cols:
            out.append(F.when(in_src, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
        else:
            out.append(F.coalesce(F.col("t_" + c), F.col("s_" + c)).alias(c))
    out.append(in_src.alias(active_col))
    return j.select(*[F.col(k) for k in key], *out)


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Give the frame exactly ``schema``'s columns: omitted ones get their default or a typed NULL."""
    defaults = defaults or {}
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*out)
