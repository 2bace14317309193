"""Fiscal calendar expressions (fiscal years start in a configurable month)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_start_year(d, start_month: int = 11) -> Column:
    """Calendar year in which the fiscal year containing ``d`` starts."""
    d = _col(d)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def fiscal_year_label(d, start_month: int = 11) -> Column:
    """Fiscal year label such as ``FY2025/2026``; NULL for a NULL date."""
    y = fiscal_start_year(d, start_month)
    return F.concat(F.lit("FY"), y.cast("string"), F.lit("/"), (y + 1).cast("string"))


def fiscal_month(d, start_month: int = 11) -> Column:
    """Month number within the fiscal year (the start month is 1)."""
    return F.pmod(F.month(_col(d)) - F.lit(start_month), F.lit(12)) + 1


def fiscal_quarter_label(d, start_month: int = 11) -> Column:
    return F.concat(F.lit("FQ"), (F.floor((fiscal_month(d, start_month) - 1) / 3) + 1).cast("string"))
