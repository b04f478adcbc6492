"""Column -> Column functions (all native Spark expressions)."""

from tidewater.functions.names import lower_names, split_qualified_name
from tidewater.functions.text import (
    keep_alphanumeric,
    replace_newlines,
    replace_non_word,
    strip_non_ascii,
    text_length,
)
from tidewater.functions.times import (
    archive_key,
    epoch_ms_to_timestamp,
    parse_timestamp,
    parse_utc_text,
    parse_wall_clock_text,
    time_parts,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "archive_key",
    "epoch_ms_to_timestamp",
    "keep_alphanumeric",
    "lower_names",
    "parse_timestamp",
    "parse_utc_text",
    "parse_wall_clock_text",
    "replace_newlines",
    "replace_non_word",
    "split_qualified_name",
    "strip_non_ascii",
    "text_length",
    "time_parts",
    "utc_date",
    "utc_hour_start",
]
