"""Helpers shared by the text operators: bounded memos, Arrow columns and shared folders."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: the six ASCII blanks that ``bytes.split`` also uses.
BLANKS = r"[\x20\x09-\x0D]+"


class Memo(dict):
    """A dictionary that computes what it lacks and forgets what is no longer asked for.

    Texts repeat most of their words, so a task looks up far more than it
    computes.  Entries live in two generations of at most ``limit`` each:
    when the younger is full the older is dropped, except for what was asked
    for meanwhile.  Keys longer than ``longest`` are not kept, so the memory
    is bounded.
    """

    def __init__(self, compute: Callable, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key, self)
        if value is self:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return read_corpus_table(spark, root, "documents")


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """One number for a row's id and text: rows that repeat both share it, and null ids have one too."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it; Spark ignores the case of names."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of so many rows: a task then holds few texts twice, as Arrow and as Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def in_parts_of_bytes(batches: Iterable[pa.RecordBatch], column: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batches cut where another ``size`` bytes of the texts in ``column`` are full."""
    for batch in batches:
        full = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def lists_of(values: np.ndarray, sizes: Iterable[int], kind: pa.DataType) -> pa.Array:
    """One list per row from the rows' values laid end to end."""
    offsets = np.concatenate(([0], np.cumsum(np.fromiter(sizes, dtype=np.int64))))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))
