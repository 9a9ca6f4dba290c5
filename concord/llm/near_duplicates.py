"""Near-duplicate documents by SimHash and one-wildcard signatures.

Two 64-bit fingerprints that differ in at most three bits have a half in
which they differ in at most one.  So every distinct fingerprint is indexed
under each half as it is and under the half with each of its bits struck
out; an equality join of these signatures finds every pair in reach, and the
whole distance is checked within the join.  A pair of halves that differ in
one bit meets only under that bit, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import in_parts, row_key, unused_name, utf8
from concord.operators.components import linked_components
from concord.session import ensure_checkpoint_dir

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: each bit as most of its shingles' hashes have it.

    ASCII capitals count as small letters.  A text with fewer words than a
    shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        rows = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, row_key, fingerprint) for every row; ``row_key`` hashes the id and the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [simhash(text, shingle_words) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, type=pa.int64())],
                                             names=["id", "row_key", "fingerprint"])

    kept = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                       utf8(text_col).alias("text"))
    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, row_key long, fingerprint long")


def close_pairs(marks: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves guarantee distances of up to 3 bits")
    half = F.explode(F.array(
        F.struct(F.lit(0).alias("number"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("bits")),
        F.struct(F.lit(1).alias("number"), F.shiftrightunsigned("fingerprint", 32).alias("bits"))))
    halves = marks.select("fingerprint", half.alias("half")).select("fingerprint", "half.*")

    def signatures(bit: int, name: str) -> DataFrame:
        """Each half whole (place 32), and without each bit that has this value."""
        places = F.filter(F.sequence(F.lit(0), F.lit(32)),
                          lambda i: (i == 32) | (F.getbit(F.col("bits"), i) == bit))
        struck = F.expr("CASE WHEN place = 32 THEN bits ELSE bits & ~shiftleft(1L, place) END")
        return halves.select("fingerprint", "number", "bits", F.explode(places).alias("place")).select(
            F.col("fingerprint").alias(name),
            (struck + F.shiftleft((F.col("number") * 33 + F.col("place")).cast("long"), 32)).alias("signature"),
            (F.col("place") == 32).alias("whole"))

    zeros, ones = signatures(0, "a"), signatures(1, "b").drop("whole")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = ~F.col("whole") | (F.col("a") < F.col("b"))
    # Spark sizes both sides before their rows are multiplied, and would broadcast millions of signatures.
    return zeros.hint("merge").join(ones, (zeros.signature == ones.signature) & near & once).select("a", "b")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                 max_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``row_key``, ``fingerprint``
    (long), ``group`` (the same number for all documents of a group) and
    ``component_id``, the least id in the group.  Copies with equal
    fingerprints are one node, so large groups of copies make no pairs.
    Null and empty texts have fingerprint 0 and form a group; null ids count
    only where a group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = linked_components(close_pairs(distinct, max_bits), "a", "b") \
        .select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    members = distinct.join(groups, "fingerprint", "left") \
        .select("fingerprint", "first_id", F.coalesce("group", "fingerprint").alias("group"))
    least = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marks.join(members.join(least, "group").drop("first_id"), "fingerprint") \
        .select(F.col("id").alias(id_col), "row_key", "fingerprint", "group", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """The documents without near copies: of each group the one with the least id stays.

    Rows that repeat both id and text are one document and stay once.
    """
    groups = group_copies(docs, id_col, text_col, shingle_words, max_bits)
    key = unused_name(docs, "kept_key")
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row_key").alias(key))).alias("first")
    kept = groups.groupBy("group").agg(first).select(f"first.{key}").distinct()
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
