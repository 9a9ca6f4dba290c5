"""Removing lines that repeat across documents, small edits included.

Lines within ``max_edits`` edits are found by partition: cut a line into
``max_edits + 1`` segments and at least one survives in any line that near.
So every line's segments are indexed under their line's length and number,
every line is probed with its substrings where such a segment could lie, and
an equality join gives the candidates.  Only those are compared in full, by
a banded bit-parallel edit distance.

Beside its number, a 64-bit hash, a line has a mark: its letters' counts
modulo 4, two bits each, in Gray code.  An edit changes two counts by one, and
so two bits at most: the join itself turns away nearly all lines that merely
share a passage, also those that differ in a doubled letter.

Nearness does not carry over from line to line, so lines are settled in the
corpus's order: a line stays unless it is near an earlier one that stays.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import in_parts, row_key, unused_name, utf8
from concord.session import ensure_checkpoint_dir

#: Capitals count as small letters.  Digits stay: lines of one layout with other numbers say something else.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LETTER_BIT = np.left_shift(np.uint32(1), np.arange(256, dtype=np.uint32) * 7 % 32)
LETTER_BIT[list(b" \t\r\n\x0b\f")] = 0  # blanks at a line's ends don't count

FILTER_WORDS = 1 << 16  # of 64 bits each: the fixed size of the candidates' filter
LINES_AT_ONCE = 10_000  # so many lines' keys are held at once
LINKS_AT_ONCE = 200_000  # so many links are settled in the driver's memory


def line_marks(text: bytes, lines: list[bytes]) -> list[int]:
    """For each line of a text its letters' counts modulo 4: the upper half holds the twos.

    A letter adds to the twos if an odd number of the same letter stands before it.
    """
    starts = np.cumsum([0] + [len(line) + 1 for line in lines[:-1]])
    letters = LETTER_BIT[np.frombuffer(text + b"\n", dtype=np.uint8)]
    before = np.bitwise_xor.accumulate(letters) ^ letters
    ones = np.bitwise_xor.reduceat(letters, starts)
    twos = np.bitwise_xor.reduceat(letters & before, starts) ^ ones & before[starts]
    return (twos.astype(np.uint64) << np.uint64(32) | ones ^ twos).view(np.int64).tolist()


def plain_lines(text: bytes, least_bytes: int, marked: bool = False) -> Iterator[tuple[int, int, int, bytes]]:
    """(place, number, mark, line) of a text's lines in plain form, short ones left out; marks are 0 unless asked for."""
    text = text.translate(PLAIN)
    lines = text.split(b"\n")
    marks = line_marks(text, lines) if marked else [0] * len(lines)
    for place, line in enumerate(lines):
        line = line.strip()
        if len(line) >= least_bytes:
            yield place, xxhash.xxh64_intdigest(line) - (1 << 63), marks[place], line


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """Start and size of the segments of a line, as even as they can be."""
    cuts = [length * i // (max_edits + 1) for i in range(max_edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def index_keys(line: bytes, max_edits: int) -> Iterator[int]:
    for i, (start, size) in enumerate(segments(len(line), max_edits)):
        yield xxhash.xxh64_intdigest(line[start:start + size], len(line) * 64 + i)


def probe_keys(line: bytes, max_edits: int) -> Iterator[int]:
    """Keys of the substrings that could be segments of lines as long or slightly shorter.

    The edits before a segment shift it by their number at most, and those
    behind it bound the shift from the other end.
    """
    for shorter in range(min(max_edits, len(line)) + 1):
        length = len(line) - shorter
        for i, (start, size) in enumerate(segments(length, max_edits)):
            after = max_edits - i
            low = max(start - i, start + shorter - after, 0)
            high = min(start + i, start + shorter + after, len(line) - size)
            for at in range(low, high + 1):
                yield xxhash.xxh64_intdigest(line[at:at + size], length * 64 + i)


def within_edits(a: bytes, b: bytes, max_edits: int) -> bool:
    """Whether ``max_edits`` insertions, deletions and replacements turn one line into the other.

    For each number of edits a few bits hold which of the places around the
    diagonal can be reached; each byte of ``b`` moves all of them at once.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    band = (1 << 2 * max_edits + 1) - 1
    reached = [((1 << edits + 1) - 1) << max_edits for edits in range(max_edits + 1)]
    padded = bytes(max_edits) + a + bytes(2 * max_edits + 1)
    for j, byte in enumerate(b):
        equal = sum(1 << d for d in range(2 * max_edits + 1)
                    if padded[j + d] == byte and max_edits <= j + d < max_edits + len(a))
        fewer = moved_fewer = 0
        for edits, places in enumerate(reached):
            moved = (places & equal | fewer | fewer >> 1 | moved_fewer << 1) & band
            reached[edits], fewer, moved_fewer = moved, places, moved
        if not moved_fewer:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + max_edits) & 1)


def _keys(docs: DataFrame, keys, max_edits: int, least_bytes: int) -> DataFrame:
    """(key, line, mark) for the distinct lines of each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {number: (mark, line) for part in in_parts([batch]) for text in part.column(0).to_pylist()
                     for _, number, mark, line in plain_lines(text, least_bytes, marked=True)}
            found = iter(lines.items())
            while some := list(islice(found, LINES_AT_ONCE)):
                sizes, values = [], array("Q")  # plain numbers: there are many more keys than lines
                for _, (_, line) in some:
                    before = len(values)
                    values.extend(keys(line, max_edits))
                    sizes.append(len(values) - before)
                numbers = np.fromiter((number for number, _ in some), dtype=np.int64)
                marks = np.fromiter((mark for _, (mark, _) in some), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(values, dtype=np.uint64).view(np.int64)),
                     pa.array(np.repeat(numbers, sizes)), pa.array(np.repeat(marks, sizes))],
                    names=["key", "line", "mark"])

    return docs.select("text").mapInArrow(run, "key long, line long, mark long")


def _candidate_texts(docs: DataFrame, pairs: DataFrame, least_bytes: int) -> DataFrame:
    """(line, text) of the lines in ``pairs``, and of a few others.

    A bit filter of fixed size keeps other lines from being shuffled.  Where
    it fills up more lines pass; the join that follows decides.
    """
    spot = F.xxhash64("line")
    bits = pairs.select(F.explode(F.array("a", "b")).alias("line")) \
        .groupBy(F.pmod(spot, F.lit(FILTER_WORDS)).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(line), 58)))")).alias("bits")).collect()
    words = np.zeros(FILTER_WORDS, dtype=np.int64)
    for row in bits:
        words[row.word] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {number: line for text in batch.column(0).to_pylist()
                     for _, number, _, line in plain_lines(text, least_bytes)}
            numbers = np.fromiter(lines, dtype="<i8")
            spots = np.fromiter((xxhash.xxh64_intdigest(n, 42) for n in numbers.view("V8").tolist()), dtype=np.uint64)
            word = (spots.view(np.int64) % FILTER_WORDS).astype(np.int64)
            passed = numbers[shared.value[word] >> (spots >> np.uint64(58)) & np.uint64(1) == 1]
            texts = [lines[n] for n in passed.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(passed), pa.array(texts, type=pa.binary())],
                                             names=["line", "text"])

    return docs.select("text").mapInArrow(run, "line long, text binary").dropDuplicates(["line"])


def similar_lines(docs: DataFrame, max_edits: int, least_bytes: int) -> DataFrame:
    """Pairs (a, b) of different lines within ``max_edits`` edits, each once."""
    index = _keys(docs, index_keys, max_edits, least_bytes).distinct() \
        .withColumnsRenamed({"line": "a", "mark": "mark_a"})
    probes = _keys(docs, probe_keys, max_edits, least_bytes).withColumnsRenamed({"line": "b", "mark": "mark_b"})
    differing = F.bit_count(F.col("mark_a").bitwiseXOR(F.col("mark_b")))
    pairs = index.join(probes, (index.key == probes.key) & (F.col("a") != F.col("b")) & (differing <= 2 * max_edits)) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    texts = _candidate_texts(docs, pairs, least_bytes).checkpoint()
    both = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(a, b, max_edits) for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, type=pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def settle(earlier: list[int], later: list[int]) -> list[int]:
    """The lines that are near an earlier line that stays; each link's first end comes first in the corpus."""
    followers, waits = defaultdict(list), Counter(later)
    for a, b in zip(earlier, later):
        followers[a].append(b)
    settled, gone = [line for line in followers if not waits[line]], set()
    for line in settled:  # grows as lines have no unsettled one before them
        for other in followers.get(line, ()):
            if line not in gone:
                gone.add(other)
            waits[other] -= 1
            if not waits[other]:
                settled.append(other)
    return list(gone)


def lines_near_kept(links: DataFrame) -> DataFrame:
    """(gone): the lines within reach of an earlier line that stays.

    ``links`` has ``earlier`` and ``later``, two lines near each other in the
    corpus's order.  While there are many links, each round settles the lines
    with no unsettled one before them and those near them.
    """
    links, rounds = links.checkpoint(), []
    while links.count() > LINKS_AT_ONCE:
        first = links.select("earlier").distinct().join(links.select(F.col("later").alias("earlier")), "earlier", "left_anti")
        gone = links.join(first, "earlier", "left_semi").select(F.col("later").alias("gone")).distinct().checkpoint()
        rounds.append(gone)
        links = links.join(gone, F.col("earlier") == F.col("gone"), "left_anti") \
            .join(gone, F.col("later") == F.col("gone"), "left_anti").checkpoint()
    rest = links.toArrow()
    gone = settle(rest["earlier"].to_pylist(), rest["later"].to_pylist())
    found = links.sparkSession.createDataFrame(pa.table({"gone": pa.array(gone, type=pa.int64())}))
    for part in rounds:
        found = found.union(part)
    return found


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2,
                   least_bytes: int = 20) -> DataFrame:
    """Lines that an earlier line of the corpus equals or nearly equals.

    Returns (``row_key``, ``places``): the document row and its repeated
    lines' places, from 0.  A line is repeated if it is at most ``max_edits``
    edits (in UTF-8 bytes, capitals aside) from an earlier line that stays.
    Lines come in the order of their document ids, null ids last.  Lines under ``least_bytes`` bytes are left alone.  Rows repeating
    both id and text are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                       utf8(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [[(place, number) for place, number, _, _ in plain_lines(text, least_bytes)]
                     for text in batch.column(2).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(lines) for lines in found])
            flat = np.array([pair for lines in found for pair in lines], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(flat[:, 0].astype(np.int32)), pa.array(flat[:, 1])], names=["id", "row_key", "place", "line"])

    kind = kept.schema["id"].dataType.simpleString()
    lines = kept.mapInArrow(run, f"id {kind}, row_key long, place int, line long") \
        .select("line", F.struct(F.col("id").isNull(), "id", "row_key", "place").alias("order")).checkpoint()
    firsts = lines.groupBy("line").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("lines"))
    links = similar_lines(kept, max_edits, least_bytes) \
        .join(firsts.select(F.col("line").alias("a"), F.col("first").alias("first_a")), "a") \
        .join(firsts.select(F.col("line").alias("b"), F.col("first").alias("first_b")), "b")
    ordered = F.col("first_a") < F.col("first_b")
    gone = lines_near_kept(links.select(F.when(ordered, F.col("a")).otherwise(F.col("b")).alias("earlier"),
                                        F.when(ordered, F.col("b")).otherwise(F.col("a")).alias("later")))
    marked = firsts.join(gone, F.col("line") == F.col("gone"), "left").where("lines > 1 or gone is not null") \
        .select(F.col("line").alias("of"), "first", F.col("gone").isNotNull().alias("all"))
    repeats = lines.join(marked, (F.col("line") == F.col("of")) & (F.col("all") | (F.col("order") != F.col("first"))))
    return repeats.groupBy("order.row_key").agg(F.collect_set("order.place").alias("places"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2,
                        least_bytes: int = 20) -> DataFrame:
    """The documents with their repeated lines taken out of the text, and ``lines_dropped``.

    Rows, other columns and texts without repeated lines stay as they are.  A
    column ``lines_dropped`` of an earlier run is replaced.
    """
    repeats = repeated_lines(docs, id_col, text_col, max_edits, least_bytes)
    key, gone, all_lines, staying = (unused_name(docs, name) for name in ("repeats_key", "gone", "all_lines", "staying"))
    repeats = repeats.select(F.col("row_key").alias(key), F.col("places").alias(gone))
    joined = docs.join(repeats, row_key(id_col, text_col) == F.col(key), "left")
    lines = F.split(F.col(text_col), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    left = joined.withColumn(all_lines, F.when(F.col(gone).isNotNull(), lines)) \
        .withColumn(staying, F.when(F.col(gone).isNotNull(), places))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(staying, lambda i: F.get(F.col(all_lines), i)), "\n"))
    return left.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "lines_dropped"),
                       F.coalesce(F.size(gone), F.lit(0)).alias("lines_dropped"))
