"""Column expressions that clean keys, names and dates.

Each function takes and returns a ``Column`` built from native Spark SQL
functions, so they run inside whole-stage code generation.
"""

from concord.functions.keys import WHITESPACE, pad_key, strip_key_prefix, trim_key
from concord.functions.names import split_name
from concord.functions.dates import (
    DAY_READINGS, DATE_NULL_TOKENS, clean_date_text, date_form, normalize_day, parse_timestamp,
    with_days, with_timestamps,
)
from concord.functions.paths import file_name_of, folder_of, extension_of

__all__ = [
    "WHITESPACE", "pad_key", "strip_key_prefix", "trim_key", "split_name",
    "DAY_READINGS", "DATE_NULL_TOKENS", "clean_date_text", "date_form", "normalize_day",
    "parse_timestamp", "with_days", "with_timestamps", "file_name_of", "folder_of", "extension_of",
]
