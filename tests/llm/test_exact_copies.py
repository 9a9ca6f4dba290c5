"""Copies against a grouping of plain texts, with tries that spill and hashes that clash."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from concord.llm import exact_copies
from concord.llm.exact_copies import Trie, mark_copies, shared_length
from tests.llm.samples import ODD_TEXTS, documents, invented_texts


def test_shared_length():
    rng = random.Random(2)
    for _ in range(3000):
        a, b = (bytes(rng.choices(b"ab", (20, 1))) * rng.randint(0, 60) + rng.randbytes(rng.randint(0, 3)) for _ in "ab")
        a, b = (b"a" * rng.randint(0, 90) + x for x in (a, b))
        expected = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared_length(a, b) == expected


def test_a_trie_gives_back_what_it_was_given():
    rng = random.Random(3)
    for _ in range(200):
        trie, expected, found = Trie(), defaultdict(list), defaultdict(list)
        for number in range(rng.randint(1, 80)):
            text = bytes(rng.choices(b"ab", k=rng.randint(0, 8)))
            expected[text].append(number if number % 5 else None)
            trie.add(text, expected[text][-1])
            if rng.random() < 0.05:
                for text, least, rows in trie.take(trie.held // 2):
                    found[text].append((least, rows))
        for text, least, rows in trie.take():
            found[text].append((least, rows))
        assert trie.held == 0 and not trie.root.after
        assert {t: sum(rows for _, rows in parts) for t, parts in found.items()} == {t: len(n) for t, n in expected.items()}
        for text, parts in found.items():
            assert min((x for x, _ in parts if x is not None), default=None) \
                == min((x for x in expected[text] if x is not None), default=None)


def copies() -> list:
    rng = random.Random(9)
    texts = [*ODD_TEXTS, "a b", " a b", "a \t b", "a\x0bb", "a b", "A b", *invented_texts(15)]
    return texts + [re.sub(" ", lambda m: rng.choice((" ", "  ", "\n")), t) for t in rng.choices(texts[1:], k=60)] \
        + ["the same"] * 40


@pytest.mark.parametrize("small", [False, True])
def test_copies_equal_those_of_plain_grouping(spark, monkeypatch, small):
    if small:  # subtrees leave early, and few groups are told by broadcast
        monkeypatch.setattr(exact_copies, "TRIE_BYTES", 3000)
        monkeypatch.setattr(exact_copies, "LARGEST", 2)
    docs = documents(spark, copies()).withColumnRenamed("source", "keep_id").withColumnRenamed("lang", "text_sha256")
    groups = defaultdict(list)
    rows = [(r.doc_id, re.sub("[ \t-\r]+", " ", r.text or "")) for r in docs.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = min((i for i in groups[text] if i is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    result = mark_copies(docs)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_text_ids_and_empty_table(spark):
    docs = spark.createDataFrame([("b", "x y"), ("a", "x  y"), (None, "x y"), (None, "z")], "name string, body string")
    found = {(r.name, r.keep_id, r.group_size, r.kept) for r in mark_copies(docs, "name", "body").collect()}
    assert found == {(None, "a", 3, False), (None, None, 1, True), ("a", "a", 3, True), ("b", "a", 3, False)}
    assert mark_copies(docs.limit(0), "name", "body").count() == 0
