"""Exact copies of documents, found by comparing their full texts in tries.

Texts are the same when they are equal after each run of blanks became one
space.  Every task first puts its own texts into a Patricia trie, whose ends
hold the least document id and the number of rows.  So a text that many rows
share leaves a task once, however many copies there are.  When a trie holds
more than its share of memory, whole subtrees leave it early; a copy that
comes later simply leaves the task again.

What is left is dealt by length and content hash, and the texts that share
both meet in a trie once more.  Its ends own the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import BLANKS
from concord.session import ensure_checkpoint_dir

TRIE_BYTES = 48 << 20  # texts that a task's trie holds before subtrees leave it
NODE_BYTES = 400  # roughly what a node takes beside its text
LARGEST = 1000  # groups whose rows are told their owner without a shuffle


class Node:
    """A place in a trie: the bytes that lead here, what follows, and the owner if a text ends here."""

    __slots__ = ("label", "after", "least", "rows")

    def __init__(self, label: bytes):
        self.label, self.after, self.least, self.rows = label, {}, None, 0


def shared_length(a: bytes, b: bytes) -> int:
    """Number of first bytes that are the same."""
    low, high = 0, min(len(a), len(b))
    size = 16
    while low < high:  # leaps grow while all is equal and shrink to the first difference
        size = min(size, high - low)
        if a[low:low + size] == b[low:low + size]:
            low, size = low + size, size * 2
        elif size == 1:
            break
        else:
            high, size = low + size, size // 2
    return low


class Trie:
    """Texts with the least id and the number of rows of each."""

    def __init__(self) -> None:
        self.root, self.held = Node(b""), 0

    def add(self, text: bytes, least: Any, rows: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.after.get(text[at])
            if child is None:
                child = node.after[text[at]] = Node(text[at:])
                self.held += len(text) - at + NODE_BYTES
            elif not text.startswith(child.label, at):
                size = shared_length(child.label, text[at:at + len(child.label)])
                fork = node.after[text[at]] = Node(child.label[:size])
                child.label = child.label[size:]
                fork.after[child.label[0]] = child
                self.held += NODE_BYTES
                child = fork
            node, at = child, at + len(child.label)
        node.rows += rows
        if least is not None and (node.least is None or least < node.least):
            node.least = least

    def take(self, most_bytes: int = 0) -> Iterator[tuple[bytes, Any, int]]:
        """Remove subtrees until at most ``most_bytes`` are held; gives their (text, least id, rows)."""
        top, prefix = self.root, b""
        while most_bytes and len(top.after) == 1 and not top.rows:
            top, = top.after.values()
            prefix += top.label
        while self.held > most_bytes and top.after:
            _, branch = top.after.popitem()
            open_nodes = [(prefix, branch)]
            while open_nodes:
                before, node = open_nodes.pop()
                text = before + node.label
                self.held -= len(node.label) + NODE_BYTES
                if node.rows:
                    yield text, node.least, node.rows
                open_nodes.extend((text, child) for child in node.after.values())
        if not most_bytes and top.rows:
            yield prefix, top.least, top.rows
            top.rows = 0


def plain_text(column: str) -> Column:
    """The text with each run of blanks as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(column), F.lit("")), BLANKS, " ")


def _owners(texts: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) of each text that more than one row holds; reads (id, text)."""
    kind = texts.schema["id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()

        def leaving(most_bytes: int) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for row in trie.take(most_bytes):
                rows.append(row)
                size += len(row[0])
                if size > 1 << 22:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

        def packed(rows: list) -> pa.RecordBatch:
            found, least, counts = zip(*rows)
            marks = [xxhash.xxh64_intdigest(text) - (1 << 63) for text in found]
            return pa.RecordBatch.from_arrays(
                [pa.array(map(len, found), type=pa.int64()), pa.array(marks, type=pa.int64()),
                 pa.array(found, type=pa.binary()), pa.array(least, type=id_type), pa.array(counts, type=pa.int64())],
                names=["size", "mark", "text", "least", "rows"])

        for batch in batches:
            id_type = batch.column(0).type
            for least, text in zip(batch.column(0), batch.column(1)):
                trie.add(text.as_py(), least.as_py())
                if trie.held > TRIE_BYTES:
                    yield from leaving(TRIE_BYTES // 2)
        yield from leaving(0)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, dealt = Trie(), None
        for batch in batches:
            owners = []
            for size, mark, text, least, rows in zip(*batch.columns):
                if (size, mark) != dealt:  # the last texts of one length and hash are complete
                    owners.extend(trie.take())
                    dealt = size, mark
                trie.add(text.as_py(), least.as_py(), rows.as_py())
            yield owned(owners, batch.column(3).type)
            id_type = batch.column(3).type
        if dealt:
            yield owned(list(trie.take()), id_type)

    def owned(owners: list, id_type: pa.DataType) -> pa.RecordBatch:
        shared = [(hashlib.sha256(text).hexdigest(), least, rows) for text, least, rows in owners if rows > 1]
        columns = list(zip(*shared)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], type=pa.string()), pa.array(columns[1], type=id_type),
             pa.array(columns[2], type=pa.int64())], names=["text_sha256", "keep_id", "group_size"])

    gathered = texts.mapInArrow(gather, f"size long, mark long, text binary, least {kind}, rows long")
    return gathered.repartition("size", "mark").sortWithinPartitions("size", "mark") \
        .mapInArrow(settle, f"text_sha256 string, keep_id {kind}, group_size long")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stays of its copies.

    Returns one row per input row: ``id_col``, ``keep_id`` (the least id among
    the rows with the same text), ``group_size`` (their number), ``kept``
    (whether this row's id is that one) and ``text_sha256`` of the text with
    each run of blanks as one space.  Null texts count as empty.  A null id
    stays only where no copy has an id.  Rows that repeat both id and text
    count each and share their verdict; other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.select(F.col(id_col).alias("id"), plain_text(text_col).alias("text"))
    owners = _owners(plain.select("id", F.col("text").cast("binary").alias("text"))).checkpoint()
    # The rows of the largest groups learn their owner by broadcast; no other group has more than a
    # thousandth of all rows, so none weighs on one task of the join.
    largest = owners.orderBy(F.desc("group_size"), "text_sha256").limit(LARGEST)
    others = owners.select(F.col("text_sha256").alias("other"), F.struct("keep_id", "group_size").alias("found"))
    marked = plain.select("id", F.sha2("text", 256).alias("text_sha256")) \
        .join(F.broadcast(largest), "text_sha256", "left") \
        .withColumn("sought", F.when(F.col("group_size").isNull(), F.col("text_sha256"))
                    .otherwise(F.xxhash64("id").cast("string")))
    found = marked.join(others, F.col("sought") == F.col("other"), "left")
    size = F.coalesce("group_size", "found.group_size")
    keep = F.when(F.col("group_size").isNotNull(), F.col("keep_id")) \
        .when(F.col("found").isNotNull(), F.col("found.keep_id")).otherwise(F.col("id"))
    return found.select("id", keep.alias("keep_id"), F.coalesce(size, F.lit(1)).alias("group_size"), "text_sha256") \
        .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")
