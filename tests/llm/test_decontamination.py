"""Benchmark passages in documents against a comparison of all windows."""

import random
import re
from collections import Counter

from concord.llm.decontamination import benchmark_matches, drop_contaminated
from tests.llm.samples import ODD_TEXTS, documents, invented_texts


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best(text: str, item: str) -> float:
    """Highest similarity of the item to a window of its size."""
    words, wanted = re.findall(r"[^\W_]+", text.lower()), re.findall(r"[^\W_]+", item.lower())
    target = shingles(wanted)
    found = [shingles(words[i:i + len(wanted)]) for i in range(max(1, len(words) - len(wanted) + 1))]
    return max((sum((f & target).values()) / max(1, sum((f | target).values())) for f in found), default=0)


def test_matches_equal_those_of_all_windows(spark):
    rng = random.Random(14)
    items = invented_texts(12, seed=41) + ["too short", "", None]
    texts = list(ODD_TEXTS)
    for i, text in enumerate(invented_texts(40, seed=42)):
        words = text.split(" ")
        if i % 2:
            passage = rng.choice(items[:12]).upper().split()
            if i % 4 == 1:
                passage[rng.randrange(len(passage))] = "altered"
            at = rng.randrange(len(words))
            words[at:at] = passage
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = docs.collect()
    expected: dict = {}
    for row in rows:  # ids repeat
        for i, item in enumerate(items):
            pair = row.doc_id, i
            expected[pair] = max(expected.get(pair, 0), best(row.text or "", item or ""))
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {pair for pair, share in expected.items() if share >= 0.8} and len(found) >= 10
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    clean = [r for r in rows if max(best(r.text or "", item or "") for item in items) < 0.8]
    assert kept.count() == len(clean)


def test_passages_with_altered_ends_are_found(spark):
    """Every passage keeps just enough of its item, with other words at one end."""
    rng = random.Random(15)
    items = [" ".join(text.split()[:40]) for text in invented_texts(300, seed=43) if len(text.split()) >= 40]
    texts = []
    for i, item in enumerate(items):
        words, other = item.split(), [f"other{rng.randrange(10 ** 6)}" for _ in range(4)]
        texts.append(" ".join(["before"] * 9 + (other + words[4:] if i % 2 else words[:-4] + other) + ["after"] * 9))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {i for i, (text, item) in enumerate(zip(texts, items)) if best(text, item) >= 0.8}
    found = {r.doc_id for r in benchmark_matches(docs, benchmark).where("doc_id = item_id").collect()}
    assert found == expected and len(expected) > 100


def test_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    benchmark = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
