"""Lenient parsers for the all-text export.

Every parser returns NULL instead of failing, and accepts only plain forms, so
that values such as ``N/A``, ``1,234.00`` or ``1e2`` never become numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketledger.functions.text import trim_spaces

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NONZERO_INTEGER_PATTERN = r"^[+-]?0*[1-9][0-9]*$"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c, type_name: str = "int") -> Column:
    """Trimmed plain integer text as ``type_name``; out of range or malformed gives NULL."""
    t = trim_spaces(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def lenient_decimal(c, precision: int = 19, scale: int = 4) -> Column:
    """Trimmed plain signed decimal text as decimal(precision, scale), else NULL."""
    t = trim_spaces(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def lenient_double(c) -> Column:
    t = trim_spaces(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def version_number(c) -> Column:
    """Numeric transaction version: NULL or blank counts as 1, malformed gives NULL."""
    t = trim_spaces(_col(c))
    return F.when(t.isNull() | (t == ""), F.lit(1.0)).otherwise(lenient_double(t))


def flag_is_set(c) -> Column:
    """A text flag is set when, trimmed, it is 'true' in any case or a non-zero integer."""
    t = trim_spaces(_col(c))
    return F.coalesce(
        (F.lower(t) == "true") | t.rlike(NONZERO_INTEGER_PATTERN), F.lit(False)
    )


def parse_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; anything else, or an impossible date, gives NULL."""
    t = trim_spaces(_col(c))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else NULL.

    The text is parsed as a UTC instant (explicit offset) and the seconds are
    added to the zone-less epoch, so the result never depends on the session
    time zone.
    """
    t = trim_spaces(_col(c))
    instant = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.timestamp_add("SECOND", F.unix_seconds(instant), epoch))


def join_date_time(date_col, time_col) -> Column:
    """Date text + time text as a timestamp, only when both parts are non-blank."""
    d = trim_spaces(_col(date_col))
    t = trim_spaces(_col(time_col))
    return F.when((d != "") & (t != ""), parse_timestamp(F.concat(d, F.lit(" "), t)))
