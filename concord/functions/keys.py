"""Identifier cleaning: trimming, family-prefix removal and zero padding."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from concord.config import KEY_WIDTH

# Characters treated as white space around identifiers: every character
# Python's str.isspace() accepts, that is the Unicode White_Space set plus
# the information separators U+001C to U+001F.
WHITESPACE: str = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS: str = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]"


def trim_key(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind; inner text is kept."""
    return F.btrim(_col(col), F.lit(WHITESPACE))


def strip_key_prefix(col: Column | str) -> Column:
    """Drop one leading capital letter followed by one white-space character, then trim.

    ``'H 12'`` and ``'H\\t12'`` give ``'12'``; ``' H 12'``, ``'h 12'`` and ``'H12'`` keep
    their letters.
    """
    return trim_key(F.regexp_replace(_col(col), "^[A-Z]" + WHITESPACE_CLASS, ""))


def pad_key(col: Column | str, width: int = KEY_WIDTH) -> Column:
    """Trim, then left-pad with zeros to ``width``; never truncate; keep a sign first."""
    t = trim_key(col)
    signed = t.startswith("+") | t.startswith("-")
    return (
        F.when(F.length(t) >= width, t)
        .when(signed, F.concat(F.substring(t, 1, 1), F.lpad(F.substring(t, 2, width), width - 1, "0")))
        .otherwise(F.lpad(t, width, "0"))
    )


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
