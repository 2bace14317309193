"""Column expressions shared by the warehouse jobs (all JVM-side built-ins)."""

from ticketledger.functions.text import blank_to_null, scrub_control, trim_spaces
from ticketledger.functions.parse import (
    flag_is_set,
    join_date_time,
    lenient_decimal,
    lenient_int,
    parse_date,
    parse_timestamp,
    version_number,
)
from ticketledger.functions.calendar import fiscal_year_label

__all__ = [
    "blank_to_null",
    "scrub_control",
    "trim_spaces",
    "flag_is_set",
    "join_date_time",
    "lenient_decimal",
    "lenient_int",
    "parse_date",
    "parse_timestamp",
    "version_number",
    "fiscal_year_label",
]
