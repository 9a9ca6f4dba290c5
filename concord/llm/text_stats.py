"""Counts over the words and lines of a text, in built-in column functions only."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import BLANKS

SYMBOLS = "#*$%&|<>"
MARKS = "!?|"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_windows", "n_distinct_windows")


def occurrences(text: Column, signs: str) -> Column:
    """How many of a text's characters are among ``signs``, a few ASCII characters."""
    left = functools.reduce(lambda rest, sign: F.replace(rest, F.lit(sign), F.lit("")), signs, text)
    return (F.octet_length(text) - F.octet_length(left)).cast("long")


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``COUNTS`` in place of the text; null texts count as empty.

    ``n_repeat_words`` counts the words covered by a window of three words
    found twice or more.  Windows are compared by 64-bit hashes.  To find
    equal ones, the hashes are sorted with the window's position in their
    low bits, so the work grows with the number of words alone.  Every stage
    is a projection of its own: its arrays are computed once for a row.
    """
    others = [c for c in docs.columns if c != text_col]
    text, words, windows, ordered = F.col("text"), F.col("words"), F.col("windows"), F.col("ordered")
    kept = F.struct(*others).alias("kept") if others else F.lit(0).alias("kept")

    pieces = docs.select(kept, F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "kept", F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        occurrences(text, SYMBOLS).alias("n_symbols"), occurrences(text, MARKS).alias("n_marks"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = pieces.select(
        "kept", "n_symbols", "n_capitals", "n_marks", F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        .alias("windows"))
    hashed = hashed.withColumn("n_windows", F.size(windows).cast("long")) \
        .withColumn("n_distinct_windows", F.size(F.array_distinct(windows)).cast("long")) \
        .withColumn("low", F.length(F.bin("n_windows")))  # bits that hold a position
    low = F.col("low")
    none = F.array().cast("array<bigint>")
    sorted_windows = hashed.withColumn("ordered", F.when(
        F.col("n_windows") > F.col("n_distinct_windows"),
        F.sort_array(F.transform(windows, lambda h, i: F.call_function("shiftleft", F.call_function(
            "shiftrightunsigned", h, low), low).bitwiseOR(i.cast("long"))))).otherwise(none))

    def window(i: Column) -> Column:
        """Hash of the window at rank ``i``; null beyond the ends."""
        return F.get(windows, position(F.get(ordered, i)).cast("int"))

    def position(value: Column) -> Column:
        return value.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), low) - 1)

    repeated = F.filter(ordered, lambda _, i: F.coalesce(window(i) == window(i + 1), F.lit(False))
                        | F.coalesce(window(i) == window(i - 1), F.lit(False)))
    found = sorted_windows.withColumn("repeats", F.sort_array(F.transform(repeated, position)))
    covered = F.transform("repeats", lambda at, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3).cast("long"))))
    counted = found.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b))
    return counted.select(*(F.col(f"kept.{c}").alias(c) for c in others), *COUNTS)
