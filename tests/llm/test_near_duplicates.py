"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from concord.llm.near_duplicates import close_pairs, group_copies, keep_one_of_each, simhash
from tests.llm.samples import ODD_TEXTS, documents, invented_texts, least_reachable


def slow_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def test_fingerprints():
    for text in [t or "" for t in ODD_TEXTS] + invented_texts(20):
        assert simhash(text.encode(), 3) == slow_simhash(text)


def test_pairs_equal_those_of_all_comparisons(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values for _ in range(6)}
    signed = [v - (v >> 63 << 64) for v in values]
    found = [tuple(sorted(r)) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()]
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert set(found) == expected and len(expected) > 50


def test_signatures_are_shuffled_however_few_the_fingerprints(spark, capsys):
    close_pairs(spark.createDataFrame([(1,), (2,)], "fingerprint long"), 3).explain()
    assert "Broadcast" not in capsys.readouterr().out


def copies() -> list:
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for text in invented_texts(12):
        texts.append(text)
        for _ in range(rng.randint(0, 4)):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_those_of_all_comparisons(spark):
    docs = documents(spark, copies())
    rows = docs.collect()
    mask = (1 << 64) - 1
    marks = [slow_simhash(r.text or "") for r in rows]
    groups = least_reachable(sorted(set(marks)), lambda a, b: ((a ^ b) & mask).bit_count() <= 3)
    least: dict = {}
    for row, mark in zip(rows, marks):
        if row.doc_id is not None:
            least[groups[mark]] = min(row.doc_id, least.get(groups[mark], row.doc_id))
    found = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in group_copies(docs).collect()), key=str)
    assert found == sorted(((r.doc_id, m, least.get(groups[m])) for r, m in zip(rows, marks)), key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    kept_marks = [groups[slow_simhash(r.text or "")] for r in kept.collect()]
    assert len(kept_marks) == len(set(kept_marks)) == len(set(groups.values()))


def test_empty_table(spark):
    assert group_copies(documents(spark, ["x"]).limit(0)).count() == 0
