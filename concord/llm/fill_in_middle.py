"""Fill-in-the-middle documents: a text cut in three, with its middle moved to the end.

A model that reads the beginning and the end first learns to write what lies
between.  Cuts fall between tokens, a token being a run of letters or any
other character, at places drawn from the document's id.

To find the token at which to cut, a text is parted where a rolling hash of
its last bytes has a certain form.  Passages that texts share are then parted
alike, and a chunk's tokens are counted once: the memo looks chunks up by
their whole content.  Of each chunk it keeps the number of tokens and whether
letters touch its ends, which is all that is needed to add up the chunks.
Only the chunks that hold a cut are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import Memo, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"

WINDOW_STEPS = 5  # the rolling hash covers 2**5 bytes
CUT_BITS = 9  # a chunk has 2**9 bytes on average
BLOCK = 1 << 20  # bytes hashed at once

_BYTES = np.arange(256)
LETTER = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z"))
FIRST_OF_CHARACTER = _BYTES & 0xC0 != 0x80
MIXED = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: bytes) -> Iterator[bytes]:
    """The text in pieces that depend on what it says, not on where it says it."""
    window = 1 << WINDOW_STEPS
    start = 0
    for block in range(0, len(text), BLOCK):
        before = min(block, window)
        rolling = MIXED[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - block) + before, block - before)]
        for step in range(WINDOW_STEPS):
            shift = 1 << step
            rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
        for cut in (np.flatnonzero(rolling[before:] >> np.uint32(32 - CUT_BITS) == 0) + block + 1).tolist():
            yield text[start:cut]
            start = cut
    if start < len(text):
        yield text[start:]


def token_starts(chunk: bytes, after_letter: bool = False) -> np.ndarray:
    """Places of the bytes that begin a token; ``after_letter`` tells what comes before the chunk."""
    raw = np.frombuffer(chunk, np.uint8)
    letters = LETTER[raw]
    continued = letters & np.append(after_letter, letters[:-1])
    return np.flatnonzero(FIRST_OF_CHARACTER[raw] & ~continued)


def summary(chunk: bytes) -> tuple[int, bool, bool]:
    """Number of tokens, and whether the chunk begins and ends with a letter."""
    return len(token_starts(chunk)), bool(LETTER[chunk[0]]), bool(LETTER[chunk[-1]])


def cut_places(text: bytes, draws: tuple[int, int], summaries: Memo) -> tuple[int, int, int]:
    """Number of tokens, and the characters before and between the two cuts."""
    pieces = list(chunks(text))
    if not pieces:
        return 0, 0, 0
    counts, opens, closes = (np.array(column) for column in zip(*map(summaries.__getitem__, pieces)))
    after = np.append(False, closes[:-1])
    totals = np.cumsum(counts - (opens & after))
    tokens = int(totals[-1])
    places = []
    for cut in sorted(draw % (tokens + 1) for draw in draws):
        if cut == tokens:
            places.append(len(text))
            continue
        piece = int(np.searchsorted(totals, cut, side="right"))
        skipped = int(totals[piece - 1]) if piece else 0
        inside = token_starts(pieces[piece], bool(after[piece]))[cut - skipped]
        places.append(sum(map(len, pieces[:piece])) + int(inside))
    first, second = places
    return tokens, len(text[:first].decode()), len(text[first:second].decode())


def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    summaries = Memo(summary, limit=20_000, longest=8 << CUT_BITS)
    found = [cut_places(text.as_py(), (a.as_py(), b.as_py()), summaries) for text, a, b in zip(texts, first, second)]
    return pa.StructArray.from_arrays([pa.array(column, type=pa.int64()) for column in zip(*found)] or
                                      [pa.array([], type=pa.int64())] * 3, names=["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every document with its middle moved to the end.

    Returns one row per input row: ``id_col``, ``n`` (tokens in the text),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.  Forms:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    - ``spm``, for ``suffix_first_percent`` of the texts that are cut:
      ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
    - ``plain``, the text as it is: for ``plain_percent`` of the texts, and
      for those that are null, empty or hold one of the marks.  Their two
      lengths are null.

    Form and cuts follow from ``seed`` and the id alone, so a run can be
    repeated; null ids are drawn for as one.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    drawn = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        digest.alias("digest")).select("id", "text", *draws)
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | (F.col("draw_2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = F.arrow_udf(cuts, "struct<n: long, prefix_chars: long, middle_chars: long>")
    parted = drawn.select("id", "text", form.alias("form"), cut(utf8("text"), "draw_0", "draw_1").alias("cut"))
    before, between = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix = F.substring("text", F.lit(1), before.cast("int"))
    middle = F.substring("text", (before + 1).cast("int"), between.cast("int"))
    suffix = F.substring("text", (before + between + 1).cast("int"), F.length("text"))
    output = F.when(F.col("form") == "plain", F.col("text")) \
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)) \
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    is_cut = F.col("form") != "plain"
    return parted.select(F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form",
                         F.when(is_cut, before).alias("prefix_chars"), F.when(is_cut, between).alias("middle_chars"),
                         output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of a form was made from."""
    parts = F.split(output, ANY_MARK, -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)) \
        .when(form == "spm", F.concat(second, middle, first)).otherwise(output)
