"""Column expressions: date and time codecs, composite keys, cleaning and changes."""

from tidemark.functions.changes import basis_point_label, change, change_rate
from tidemark.functions.cleaning import drop_null_rows, fill_nulls, null_test, restrict_domain
from tidemark.functions.dates import (
    date_to_packed,
    day_back,
    day_start,
    format_day,
    instant_text,
    packed_day_to_date,
    packed_to_date,
    packed_to_timestamp,
    parse_day_text,
    timestamp_to_packed,
)
from tidemark.functions.keys import composite_key, composite_key_of, key_part

__all__ = [
    "basis_point_label",
    "change",
    "change_rate",
    "composite_key",
    "composite_key_of",
    "date_to_packed",
    "day_back",
    "day_start",
    "drop_null_rows",
    "fill_nulls",
    "format_day",
    "instant_text",
    "key_part",
    "null_test",
    "packed_day_to_date",
    "packed_to_date",
    "packed_to_timestamp",
    "parse_day_text",
    "restrict_domain",
    "timestamp_to_packed",
]
