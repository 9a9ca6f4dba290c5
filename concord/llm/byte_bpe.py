"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton.

Merging pairs one by one costs more than linear time on long words.  Here an
automaton over the vocabulary (bytes written as Latin-1 characters) finds
the longest token at each offset, and the encoder takes the longest one that
fits its left neighbour, stepping back where none does.  Two tokens fit
if merging their joined bytes would give exactly those two; a sequence whose
neighbours all fit is the one that merging produces.
"""

from __future__ import annotations

import base64
import functools
import re
import string
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import Memo, in_parts, lists_of

#: How text is cut into words before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Where the split pattern always cuts: before a blank that a visible character follows.
SAFE_CUT = re.compile(r"(?=[ \n]\S)")

SIGNS = string.punctuation  # the pattern cuts between a letter or digit and these, too
LATIN_END = "\u0250"  # below it, Python and the pattern agree on what a letter is


class BlanksInARow(Exception):
    """A text has a run of white space, which cuts at single blanks would tear apart."""


def is_word(letters: str) -> bool:
    """Whether a text is Latin letters alone, and so one word of the split pattern."""
    return letters.isalpha() and (letters.isascii() or max(letters) < LATIN_END)


class PieceEncoder:
    """Encodes texts piece by piece, remembering the pieces' ids.

    ``encode_pieces`` maps strings to their ids as little-endian 32-bit bytes.
    Texts are cut only before a space or line break that a visible character
    follows: the split pattern cuts there whatever stands around, so the
    pieces' ids laid end to end are the ids of the whole text.  Signs that end
    a piece are a word of their own, so the piece without them is encoded once
    for all signs.  At most twice ``limit`` pieces are remembered.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], limit: int = 100_000):
        self.encode_pieces = encode_pieces
        self.known = Memo(self._learn, limit)  # pieces after a space by what follows it, others as they are
        self.signs = Memo(lambda signs: encode_pieces([signs])[0])

    def encode(self, text: str) -> bytes:
        head, *rest = text.replace("\n", " \n").split(" ")
        try:
            found = list(map(self.known.__getitem__, rest))
        except BlanksInARow:  # cut by the exact rule
            head, *rest = SAFE_CUT.split(text)
            found = [self.known[piece.removeprefix(" ")] for piece in rest]
        return b"".join([*self.encode_pieces([head]), *found])

    def _learn(self, piece: str) -> bytes:
        if not piece.lstrip("\n")[:1].strip():
            raise BlanksInARow
        if piece[-1] in SIGNS:
            word = piece.rstrip(SIGNS)
            if word[-1:].isalnum() and word[-1] < LATIN_END:
                return self.known[word] + self.signs[piece[len(word):]]
        return self.encode_pieces([piece if piece[0] == "\n" else " " + piece])[0]


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings ranked in merge order.

    ``ranks`` maps each token's bytes to its id; the single bytes come first.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.sizes = [len(t) for t in self.tokens]
        self.longest = max(self.sizes)
        if max(ranks[bytes([b])] for b in range(256)) != 255:
            raise ValueError("the 256 single bytes must have the lowest ranks")
        self.pattern = regex.compile(pattern)
        self.halves: dict[int, tuple[int, int]] = {}
        self.shorter = list(map(self._shorter, self.tokens))
        self.neighbours = Memo(self._stay_apart)
        self.words = Memo(self._word_bytes, 20_000)
        self.pieces = PieceEncoder(self._encode_pieces)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens' names are ordinary text."""
        return np.frombuffer(self.pieces.encode(text), dtype="<u4")

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [self._word_bytes(piece) if piece[:1] == " " and is_word(piece[1:])
                else b"".join(map(self.words.__getitem__, self.pattern.findall(piece))) for piece in pieces]

    def _word_bytes(self, word: str) -> bytes:
        return array("I", self.encode_word(word.encode("utf-8"))).tobytes()

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word's bytes, as merging in rank order gives them.

        Every prefix has one encoding, so a token found unfit at an offset
        stays unfit there and each is tried at most once.
        """
        letters, neighbours, shorter = word.decode("latin-1"), self.neighbours, self.shorter
        longest = [token for _, token in self.automaton.iter_long(letters)]
        if all(map(neighbours.__getitem__, zip(longest, longest[1:]))):
            return longest
        # For each offset the longest token not yet found unfit.
        best: dict[int, int | None] = dict(zip(accumulate(map(self.sizes.__getitem__, longest), initial=0), longest))
        ids, at, end = [longest[0]], self.sizes[longest[0]], len(letters)
        while at < end:
            # Only as much of the word as a token can cover, so that a long word takes linear time.
            token = best[at] if at in best else next(self.automaton.iter_long(letters[at:at + self.longest]))[1]
            while token is not None and ids and not neighbours[ids[-1], token]:
                token = shorter[token]
            best[at] = token
            if token is None:
                unfit = ids.pop()
                at -= self.sizes[unfit]
                best[at] = shorter[unfit]
            else:
                ids.append(token)
                at += self.sizes[token]
        return ids

    def _shorter(self, token: bytes) -> int | None:
        """The longest token that is a proper prefix of this one."""
        return next((self.ranks[token[:i]] for i in range(len(token) - 1, 0, -1) if token[:i] in self.ranks), None)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves these two tokens standing side by side.

        Undo the two tokens' merges, latest first, looking at the parts that touch.

        If the touching parts form a token that ranks before the merge just
        undone, they would have merged first and the two tokens never arise.
        Merges of equal rank run from left to right.
        """
        left, right = pair
        undone = len(self.tokens)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < undone:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                undone, left = left, self._split(left)[1]
            else:
                undone, right = right + 1, self._split(right)[0]

    def _split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                pairs = (self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:]))
                rank, i = min((rank, i) for i, rank in enumerate(pairs))
                if rank >= token:
                    raise ValueError(f"token {token} is not the merge of two earlier ones")
                parts[i:i + 2] = [rank]
            self.halves[token] = parts[0], parts[1]
        return self.halves[token]


def read_ranks(path: str) -> bytes:
    """The text of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@functools.lru_cache(maxsize=2)
def coder(rank_file: bytes) -> ByteBpe:
    """The encoder for a rank file's text, built once in each Python process."""
    return ByteBpe(parse_ranks(rank_file))


@functools.lru_cache(maxsize=2)
def token_names(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns ``id_col`` and ``ids`` (array of int), one row per input row,
    repeated and null ids included.  Null and empty texts have no ids.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(ranks.value)
        for batch in in_parts(batches):
            found = [bpe.pieces.encode(text or "") for text in batch.column(1).to_pylist()]
            ids = lists_of(np.frombuffer(b"".join(found), dtype="<i4"), (len(x) // 4 for x in found), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, ids array<int>") \
        .withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: ``id_col``, ``ids_col`` and ``data`` (binary).

    Null ids give empty bytes.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = token_names(ranks.value).__getitem__
        for batch in in_parts(batches):  # one row's ids at a time: as Python numbers they take much memory
            data = [b"".join(map(name, ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, type=pa.binary())],
                                             names=["id", "ids", "data"])

    kept = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, ids array<int>, data binary") \
        .withColumnsRenamed({"id": id_col, "ids": ids_col})
