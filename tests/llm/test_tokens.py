"""Byte-level BPE, the wavelet-matrix token store and the token totals."""

import base64
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from concord.llm import byte_bpe, token_counts, token_store
from concord.llm.texts import in_parts_of_bytes
from concord.llm.wavelet import WaveletMatrix
from tests.llm.samples import ODD_TEXTS, documents, invented_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_merging(reference):
    rng = random.Random(2)
    letters = "abcdefghinorstu  \n\t '.,é12ßtheingtion"
    texts = [t for t in ODD_TEXTS if t] + invented_texts(50)
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    coder = byte_bpe.coder(byte_bpe.read_ranks(RANKS))
    tokenizer = Tokenizer.from_file(DEFINITION)
    encoder = token_store.text_encoder(tokenizer.to_str())
    for text in texts:
        assert coder.encode(text).tolist() == reference.encode_ordinary(text)
        stored = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert stored == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_for_all_signs_behind_it():
    asked = []

    def letters(pieces: list[str]) -> list[bytes]:
        asked.extend(pieces)
        return [piece.encode() for piece in pieces]

    text = "So été, été. été?! (été) 12, 12: été...\nété; x\u00d7, ..."
    assert byte_bpe.PieceEncoder(letters).encode(text) == text.encode()
    assert asked.count(" été") == asked.count(" 12") == asked.count("\nété") == 1
    assert not {" été,", " été.", " été?!", " 12,", " 12:"} & set(asked)


def test_pieces_of_signs_and_letters_equal_whole_texts():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        encoder = token_store.TextEncoder(file.read())
    rng = random.Random(12)
    for _ in range(5000):
        text = "".join(rng.choices(" \n\t.,;:!?'sabcZéßÖ×÷ªµ²¼1٣Ωж中\u0301\u0250\u00ad\u00a0\x00", k=rng.randint(0, 14)))
        assert encoder.encode(text) == encoder._encode_whole(text), text


def test_texts_encoded_together_equal_whole_texts():
    tokenizer = Tokenizer.from_file(DEFINITION)
    encoder = token_store.TextEncoder(tokenizer.to_str())
    rng = random.Random(5)
    signs = " \n\t.,'#sabcZé×٣Ωж中\u00a0\x1c"
    texts = [*ODD_TEXTS, *invented_texts(30), "a<|endoftext|>b", "\n", "x\n", "\nx", " x", "x  y"]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 9))) for _ in range(3000)]
    for kind in (pa.string(), pa.large_string()):
        found = encoder.encode_all(pa.array(texts, type=kind).slice(1))
        assert [ids.tolist() for ids in found] == \
            [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts[1:]]


def test_a_word_is_looked_up_once_for_all_texts_of_a_batch():
    with open(DEFINITION, encoding="utf-8") as file:
        encoder = token_store.TextEncoder(file.read())
    asked, merge = [], encoder.merge
    encoder.merge = lambda word: asked.append(word) or merge(word)
    encoder.pieces.known.limit = 2  # even where the memory is too small for the words
    encoder.encode_all(pa.array(["So one two three four"] * 20))
    assert sorted(asked) == ["So", "\u0120four", "\u0120one", "\u0120three", "\u0120two"]


def test_parts_hold_so_many_bytes_of_text():
    batch = pa.RecordBatch.from_pydict({"id": range(6), "text": ["abcd", None, "abcd", "x" * 50, "", "abcd"]})
    parts = list(in_parts_of_bytes([batch, batch.slice(0, 0)], 1, 10))
    assert [part.column(0).to_pylist() for part in parts] == [[0, 1, 2], [3, 4], [5], []]


def test_time_grows_with_a_word_not_with_its_square(reference):
    coder = byte_bpe.coder(byte_bpe.read_ranks(RANKS))
    assert coder.encode_word(b"ab" * 2000) == reference.encode_ordinary("ab" * 2000)

    def seconds(size: int) -> float:
        start = time.process_time()
        coder.encode_word(b"ab" * size)
        return time.process_time() - start

    assert seconds(120_000) < 6 * seconds(40_000)


def test_encode_and_decode_keep_every_row(spark, reference):
    texts = ODD_TEXTS + invented_texts(20)
    docs = documents(spark, texts)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    found = Counter((r.doc_id, tuple(r.ids), bytes(r.data)) for r in decoded)
    assert found == Counter((r.doc_id, tuple(reference.encode_ordinary(r.text or "")), (r.text or "").encode())
                            for r in docs.collect())
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    rng = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 3000):
        ids = rng.integers(0, 40, size).astype(np.uint16)
        matrix = WaveletMatrix.build(ids, 16)
        listed = ids.tolist()
        assert matrix.sequence().tolist() == listed
        assert [matrix[i] for i in range(0, size, 97)] == listed[::97]
        for token in (0, 7, 39, 41, 70000):
            where = [i for i, t in enumerate(listed) if t == token]
            assert matrix.rank(token) == len(where)
            assert matrix.rank(token, size // 2) == sum(i < size // 2 for i in where)
            assert [matrix.select(token, k) for k in range(len(where))] == where


def test_stored_tokens_round_trip_in_id_order(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS + invented_texts(40))
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, path, DEFINITION, shard_tokens=2000)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(DEFINITION)
    expected = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (0,))
                       for r in docs.collect())
    tokens = [tuple(np.frombuffer(r.tokens, dtype="<u4").tolist()) for r in rows]
    assert Counter(zip([r.doc_id for r in rows], tokens)) == expected
    assert [r.start for r in rows] == np.concatenate(([0], np.cumsum([len(t) for t in tokens])[:-1])).tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    everything = [t for row in tokens for t in row]
    token = Counter(everything).most_common(3)[-1][0]
    found = sorted(r.position for r in token_store.find_token(spark, path, token).collect())
    assert found == [i for i, t in enumerate(everything) if t == token]


def test_stored_tokens_of_an_empty_table(spark, tmp_path):
    token_store.write_tokens(documents(spark, ["x"]).limit(0), str(tmp_path / "tokens"), DEFINITION)
    assert token_store.read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_totals_follow_inserts_deletes_and_revisions(spark, tmp_path, reference):
    path = str(tmp_path / "totals")
    first = documents(spark, ODD_TEXTS + invented_texts(10))
    revised = documents(spark, invented_texts(4, seed=9))
    def count(docs):
        return token_counts.count_tokens(docs, RANKS, "v1")

    token_counts.commit_batch(path, "load", added=count(first))
    token_counts.commit_batch(path, "load", added=count(first))  # sent twice, counted once
    token_counts.commit_batch(path, "revise", added=count(revised), removed=count(first.where("lang = 'en'")))
    expected: Counter = Counter()
    documents_left: Counter = Counter()
    for row in [*first.where("lang is null or lang != 'en'").collect(), *revised.collect()]:
        expected[row.source, row.lang] += len(reference.encode_ordinary(row.text or ""))
        documents_left[row.source, row.lang] += 1
    found = token_counts.totals(spark, path).collect()
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in found} == \
        {key: (documents_left[key], expected[key]) for key in documents_left}
    assert {r.tokenizer for r in found} == {"v1"}
