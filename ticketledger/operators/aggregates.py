"""Grouped summaries used by the entity and booking jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def survive_attribute(df: DataFrame, key: Sequence[str], col: str, rule: str = "max") -> DataFrame:
    """One value of ``col`` per key: the smallest (``min``), greatest (``max``) or
    longest (``longest``; ties to the greatest) non-NULL value."""
    if rule == "min":
        agg = F.min(col)
    elif rule == "max":
        agg = F.max(col)
    elif rule == "longest":
        agg = F.max_by(F.col(col), F.struct(F.length(col), F.col(col)))
    else:
        raise ValueError(f"unknown survival rule {rule!r}")
    return df.filter(F.col(col).isNotNull()).groupBy(*key).agg(agg.alias(col))


def count_by_condition(df: DataFrame, key: Sequence[str], conds: dict[str, Column]) -> DataFrame:
    """Conditional counts per key, one column per named condition."""
    return df.groupBy(*key).agg(*[F.count_if(c).alias(n) for n, c in conds.items()])


def summarise_having(df: DataFrame, key: Sequence[str], aggs: dict[str, Column], cond: Column) -> DataFrame:
    """Grouped aggregates filtered on the aggregate values."""
    return df.groupBy(*key).agg(*[a.alias(n) for n, a in aggs.items()]).filter(cond)
