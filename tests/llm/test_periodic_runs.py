"""Runs of repeated words against a look at every period from every place."""

import random

import pytest
from pyspark.sql import functions as F

from concord.llm import periodic_runs as module
from concord.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.samples import ODD_TEXTS, documents


def slow_runs(words: list, least_words: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng: random.Random) -> list[bytes]:
    """Words with repeated phrases of repeated phrases, and some broken ones."""
    words = rng.choices([b"a", b"b", b"c"][:rng.randint(1, 3)], k=rng.randint(0, 12))
    for _ in range(rng.randint(0, 4)):
        at, size = rng.randint(0, len(words)), rng.randint(0, 9)
        words[at:at + size] = words[at:at + size] * rng.randint(1, 7)
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = b"x"
    return words


def test_runs_equal_those_of_all_comparisons():
    rng = random.Random(4)
    many = 0
    for _ in range(250):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 12))]
        for words, runs in zip(texts, find_runs(texts, 6)):
            expected = slow_runs(words)
            assert [tuple(r) for r in runs.tolist()] == expected, words
            many += len(expected)
    assert many > 1000


@pytest.mark.parametrize("at_once", [module.WORDS_AT_ONCE, 5])
def test_one_row_per_document_with_clashing_columns(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "WORDS_AT_ONCE", at_once)
    texts = [*ODD_TEXTS, "go go go go go go", "Go go go go go go", "x " + "one two three " * 5 + "one two end"]
    docs = documents(spark, texts).withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit("c"))
    result = periodic_runs(docs)
    assert result.columns == ["doc_id", "runs", "collapsed"]
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in result.collect()), key=str)
    expected = []
    for row in docs.collect():
        words = (row.text or "").encode().split()
        runs = slow_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        expected.append((row.doc_id, runs, kept))
    assert found == sorted(expected, key=str)
    assert "x one two three end" in {text for _, _, text in found}


def test_empty_table(spark):
    assert periodic_runs(documents(spark, ["x"]).limit(0)).count() == 0
