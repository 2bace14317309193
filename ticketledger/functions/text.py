"""Text clean-up expressions.

Trimming removes spaces only (tabs and other whitespace stay), and text
compares by binary code point, which is Spark's native string order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed when raw export text lands: C0 controls, DEL and the byte-order mark.
CONTROL_CHARACTERS = "[\\x{0000}-\\x{001F}\\x{007F}\\x{FEFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing spaces (U+0020) only."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    t = trim_spaces(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def scrub_control(c) -> Column:
    """Remove control characters and byte-order marks; NULL stays NULL."""
    return F.regexp_replace(_col(c), CONTROL_CHARACTERS, "")
