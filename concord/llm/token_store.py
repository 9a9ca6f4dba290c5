"""Tokenised corpora on disk: one wavelet matrix a file, in the order of document ids.

``write_tokens`` encodes texts and writes shards of a few million ids.  Every
shard is one Parquet file of one row: the documents' ids and sizes, and the
token ids as a wavelet matrix (bit-planes with a rank directory), so a reader
can take one document, count a token or find its occurrences without
decoding the shard.  Shards are written through Spark, which commits whole
files only, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from concord.llm.byte_bpe import PieceEncoder, is_word
from concord.llm.texts import in_parts_of_bytes
from concord.llm.wavelet import WaveletMatrix

END_OF_TEXT = 0

#: Byte-level tokenizers write each byte as a visible character: itself, or one from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}

#: What Python takes for white space, in the notation of Arrow's patterns.
WHITE_SPACE = "".join(rf"\x{{{code:x}}}" for code in range(0x3001) if chr(code).isspace())


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Byte-level tokenizers cut at every space before a visible character, so
    their pieces are encoded once and remembered.  Texts naming an added
    token, and texts for other tokenizers, are encoded whole.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        cut = spec["pre_tokenizer"] or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.by_piece = (spec["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                         and not cut["add_prefix_space"] and not spec["truncation"] and not spec["padding"])
        self.line_break = self._encode_whole("\n")
        self.by_piece = self.by_piece and len(self.line_break) == 4
        self.merge = self.tokenizer.model.tokenize
        self.pieces = PieceEncoder(self._encode_pieces, limit=500_000)
        self.width = max(self.tokenizer.get_vocab().values()).bit_length()
        self.kind = np.uint16 if self.width <= 16 else np.uint32
        self.apart = "|".join([f"(?:^|[ \\n])(?:[{WHITE_SPACE}]|$)", *map(re.escape, self.added)])

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return list(map(self._encode_piece, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece; Latin letters, with the space before them, are one word for the merges."""
        start, letters = piece[:1], piece[1:]
        if not (start == " " or start == "\n") or not is_word(letters):
            return self._encode_whole(piece)
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        if start == " ":
            return array("I", [token.id for token in self.merge("\u0120" + letters)]).tobytes()
        return self.line_break + array("I", [token.id for token in self.merge(letters)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if self.by_piece and not any(name in text for name in self.added):
            return self.pieces.encode(text)
        return self._encode_whole(text)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text and the end id behind them; null texts count as empty.

        Texts that can be cut at every blank are cut together, and each
        distinct piece is looked up once for all of them.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        alone = pc.match_substring_regex(texts, self.apart) if self.by_piece else pa.repeat(True, len(texts))
        # Behind a line break, a text's first piece is one like the others.  The break's id makes room for the end id.
        spaced = pc.replace_substring(texts.filter(pc.invert(alone)), "\n", " \n")
        line_break, nothing = pa.scalar("\n", texts.type), pa.scalar("", texts.type)
        cut = pc.split_pattern(pc.binary_join_element_wise(line_break, spaced, nothing), " ")
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = pa.array(list(map(self.pieces.known.__getitem__, distinct)), type=pa.binary())
        sizes = pc.binary_length(known).to_numpy(zero_copy_only=False)[pieces.indices.to_numpy()] // 4
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[cut.offsets.to_numpy()]
        ids = np.frombuffer(b"".join(known.cast(pa.large_binary()).take(pieces.indices).buffers()[2:]), dtype="<u4")
        ids = np.append(ids[1:ends[-1]], END_OF_TEXT).astype(self.kind)
        ids[ends[1:] - 1] = END_OF_TEXT
        together = iter(np.split(ids, ends[1:]))
        return [self._ended(text.as_py()) if apart else next(together) for text, apart in zip(texts, alone.to_pylist())]

    def _ended(self, text: str) -> np.ndarray:
        return np.append(np.frombuffer(self.encode(text), dtype="<u4"), END_OF_TEXT).astype(self.kind)


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 shard_tokens: int = 1 << 22) -> None:
    """Encode every text, append the end-of-text id 0, and write the shards to ``path``.

    Documents follow each other in ascending order of their ids, null ids
    first, equal ids by a hash of their text.  Null texts count as empty and
    hold the end id alone.  A shard ends with the document that reaches
    ``shard_tokens``, so a task holds one shard and one batch of texts.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        part, before, number = TaskContext.get().partitionId(), 0, 0
        ids, sizes, found, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(found), encoder.width)
            row = {"part": part, "number": number, "before": before, "n_tokens": held, "ids": ids, "sizes": sizes,
                   "zeros": matrix.zeros, "planes": matrix.planes.tobytes(), "ones": matrix.ones.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for batch in in_parts_of_bytes(batches, 1):
            schema = schema or pa.schema([
                ("part", pa.int32()), ("number", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                ("ids", pa.list_(batch.schema.field(0).type)), ("sizes", pa.list_(pa.int64())),
                ("zeros", pa.list_(pa.int64())), ("planes", pa.binary()), ("ones", pa.binary())])
            for key, tokens in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(key)
                sizes.append(len(tokens))
                found.append(tokens)
                held += sizes[-1]
                if held >= shard_tokens:
                    yield shard()
                    before, number = before + held, number + 1
                    ids, sizes, found, held = [], [], [], 0
        if ids:
            yield shard()

    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = F.col("id"), F.xxhash64("text")
    kind = kept.schema["id"].dataType.simpleString()
    shards = kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"part int, number int, before long, n_tokens long, ids array<{kind}>, sizes array<long>, "
             "zeros array<long>, planes binary, ones binary")
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(f"{path}/shards")
    # One row for each writing task: the number of tokens in all tasks before it.
    parts = spark.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("part_start")) \
        .write.parquet(f"{path}/parts")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the number of tokens in all shards before each."""
    shards = spark.read.parquet(f"{path}/shards").join(spark.read.parquet(f"{path}/parts"), "part")
    return shards.withColumn("start", F.col("part_start") + F.col("before"))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document's token ids, read back from the files.

    Returns ``id_col``, ``start`` (tokens of all documents before it) and
    ``tokens``: the ids with the end id, as little-endian 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes, zeros, planes, ones, start = (column[i] for column in batch.columns)
                ends = np.cumsum(sizes.values.to_numpy())
                values = WaveletMatrix(int(ends[-1]), zeros.as_py(), planes.as_py(), ones.as_py()).sequence()
                cuts = pa.array(np.concatenate(([0], ends)) * 4, type=pa.int64())
                tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, cuts.buffers()[1], pa.py_buffer(values)])
                starts = pa.array(start.as_py() + np.concatenate(([0], ends[:-1])), type=pa.int64())
                yield pa.RecordBatch.from_arrays([ids.values, starts, tokens.cast(pa.binary())],
                                                 names=["id", "start", "tokens"])

    shards = read_shards(spark, path).select("ids", "sizes", "zeros", "planes", "ones", "start")
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    return shards.mapInArrow(run, f"id {kind}, start long, tokens binary").withColumnRenamed("id", id_col)


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """All positions of one token in the corpus, found through rank and select.

    Shards that lack the token are left after one count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones"])
                found = [row["start"] + matrix.select(token, k) for k in range(matrix.rank(token))]
                yield pa.RecordBatch.from_arrays([pa.array(found, type=pa.int64())], names=["position"])

    return read_shards(spark, path).select("n_tokens", "zeros", "planes", "ones", "start") \
        .mapInArrow(run, "position long")
