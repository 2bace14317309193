"""Code mappings and attribute overrides as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c, mapping: dict, default=None) -> Column:
    """Simple ``CASE``: each key of ``mapping`` maps to its value, anything else to ``default``."""
    col = _col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def override_attributes(preferred, fallback, label=None) -> Column:
    """A curated value beats the feed value; ``label`` replaces what is still NULL."""
    out = F.coalesce(_col(preferred), _col(fallback))
    return F.coalesce(out, F.lit(label)) if label is not None else out
