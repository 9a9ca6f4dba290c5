"""Repeated lines against edit distances of all pairs."""

import random

import pytest

from concord.llm import line_dedup
from concord.llm.line_dedup import (PLAIN, drop_repeated_lines, index_keys, plain_lines, probe_keys, repeated_lines,
                                    within_edits)
from concord.llm.texts import row_key
from tests.llm.samples import ODD_TEXTS, documents, invented_texts


def distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def edited(line: bytes, edits: int, rng: random.Random) -> bytes:
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice((b"", b"q", b"a")) + line[at + rng.randint(0, 1):]
    return line


def test_distance_and_keys_find_every_near_line():
    rng = random.Random(6)
    for _ in range(4000):
        a = bytes(rng.choices(b"abc ", k=rng.randint(1, 30)))
        b = edited(a, rng.randint(0, 4), rng) or b"a"
        for most in (0, 1, 2, 3):
            near = distance(a, b) <= most
            assert within_edits(a, b, most) == near
            if near:
                longer, shorter = sorted((a, b), key=len, reverse=True)
                assert set(probe_keys(longer, most)) & set(index_keys(shorter, most))


def mark_of(line: bytes) -> int:
    """The mark of a text's second line."""
    return [mark for _, _, mark, _ in plain_lines(b"first\n" + line, 1, marked=True)][1]


def test_marks_follow_edits_and_see_doubled_letters():
    rng = random.Random(8)
    for _ in range(2000):
        line = bytes(rng.choices(b"abc 12", k=rng.randint(1, 40))) + b"d"
        edits = rng.randint(0, 3)
        other = edited(line, edits, rng) + b"d"
        assert (mark_of(line + b"d") ^ mark_of(other)).bit_count() <= 2 * edits
    shared = b"a passage that both lines share "
    assert (mark_of(shared + b"ffggkk") ^ mark_of(shared + b"mmppzz")).bit_count() == 12


def repeated_texts() -> list:
    rng = random.Random(7)
    texts = list(ODD_TEXTS) + invented_texts(12)
    lines = [line for t in invented_texts(4, seed=11) for line in t.split("\n")]
    for _ in range(25):
        picked = rng.choices(lines, k=3)
        texts.append("\n".join(edited(p.encode(), rng.randint(0, 3), rng).decode(errors="ignore") for p in picked))
    return texts


@pytest.mark.parametrize("at_once", [line_dedup.LINKS_AT_ONCE, 0])
def test_repeats_equal_those_of_all_comparisons(spark, monkeypatch, at_once):
    monkeypatch.setattr(line_dedup, "LINKS_AT_ONCE", at_once)
    docs = documents(spark, repeated_texts())
    rows = {(r.doc_id is None, r.doc_id, r.key, r.text)
            for r in docs.withColumn("key", row_key("doc_id", "text")).collect()}
    placed = sorted(((absent, doc_id or 0, key, place), line) for absent, doc_id, key, text in rows
                    for place, _, _, line in plain_lines((text or "").encode(), 20))
    staying, expected = [], {}
    for (_, _, key, place), line in placed:
        if any(abs(len(line) - len(other)) <= 2 and distance(line, other) <= 2 for other in staying):
            expected.setdefault(key, set()).add(place)
        else:
            staying.append(line)
    dropped = {r.row_key: set(r.places) for r in repeated_lines(docs).collect()}
    assert dropped == expected and len(expected) > 10
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "lines_dropped"] and result.count() == docs.count()
    left = [line for text in {(r.doc_id, r.text) for r in result.collect()}
            for *_, line in plain_lines((text[1] or "").encode(), 20)]
    assert sorted(left) == sorted(staying)
    untouched = {(r.doc_id, r.text) for r in result.where("lines_dropped = 0").collect()}
    assert untouched <= {(r.doc_id, r.text) for r in docs.collect()}


def test_every_letter_may_be_the_one_that_differs(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(2 * n + more, f"{letter * 12} stands before a long passage {letter * more}{letter * 12}")
            for n, letter in enumerate(letters) for more in (0, 1)]
    dropped = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_dropped = 1")
    assert sorted(r.doc_id for r in dropped.collect()) == [2 * n + 1 for n in range(len(letters))]


def test_lines_of_one_layout_with_other_numbers_stay(spark):
    rows = ["2024-01-05 | 118.20 | 4471", "2023-11-28 | 904.75 | 1360", "1999-06-17 | 552.31 | 8829"]
    docs = spark.createDataFrame(list(enumerate([*rows, rows[0]])), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == dict(enumerate([*rows, ""]))


def test_lines_of_the_same_characters_in_another_order_stay(spark):
    # Made-up numbers whose lines share the parity of their characters and a 32-bit hash.
    rows = ["21078545 | 93031762 | 6498", "60365279 | 54427013 | 8198"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == dict(enumerate(rows))


def test_a_line_goes_only_if_a_near_one_stays(spark):
    chain = ["the line that comes first", "the line that comes firstly", "the line that comes firstlyer"]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {0: chain[0], 1: "", 2: chain[2]}


def test_plain_form_and_empty_table(spark):
    assert "Page 12 of 99".encode().translate(PLAIN) == b"page 12 of 99"
    docs = documents(spark, ["x"]).limit(0)
    assert drop_repeated_lines(docs).count() == 0
