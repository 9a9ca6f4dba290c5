"""Counts against a plain recount, the quality rules and the classifier against planted junk."""

import re
from collections import Counter

from concord.llm.quality_classifier import document_quality, drop_rejected
from concord.llm.quality_rules import judge_quality
from concord.llm.text_stats import text_counts
from tests.llm.samples import ODD_TEXTS, documents, invented_texts


def recount(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), len(counts))


def test_counts(spark):
    texts = ODD_TEXTS + invented_texts(10) + ["a b c d a b c x a b c", "a a a a", "x\nx\n\nx y\n<b> &&", "a b " * 40]
    docs = documents(spark, texts)
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_distinct_windows)
                    for r in text_counts(docs).collect())
    assert found == Counter((r.doc_id, *recount(r.text)) for r in docs.collect())


def planted(spark):
    """Made-up prose, a fifth of it spoilt: every word repeated, signed or shouted."""
    rows = []
    for i, text in enumerate(invented_texts(300, seed=31)):
        text = text + " " + invented_texts(1, seed=1000 + i)[0] + "\n" + " ".join(invented_texts(4, seed=2000 + i))
        if i % 5 == 0:
            words = text.split(" ")
            text = (" ".join(w for w in words[:40] for _ in range(8)), "### ".join(words), "!! ".join(words).upper())[i // 15 % 3]
        rows.append((i, text, f"site{i % 4}", "en", int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")


def test_rules_find_planted_junk_without_labels(spark):
    rows = judge_quality(planted(spark)).collect()
    assert sum(r.kept == (r.doc_id % 5 != 0) for r in rows) >= 0.98 * len(rows)


def test_rules_on_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    judged = judge_quality(docs)
    assert judged.count() == docs.count() and judged.where("kept").count() == 0
    assert judge_quality(docs.limit(0)).count() == 0


def test_classifier_on_texts_held_out(spark):
    docs = planted(spark)
    rows = document_quality(docs.drop("quality"), docs.where("doc_id % 3 > 0"), "source", "lang").collect()
    held_out = [r for r in rows if r.doc_id % 3 == 0]
    assert sum(r.kept == (r.doc_id % 5 != 0) for r in held_out) >= 0.97 * len(held_out)


def test_classifier_on_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS + invented_texts(5))
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert document_quality(docs, none, "source", "lang").count() == docs.count()
    kept = drop_rejected(docs, none, "source", "lang")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert document_quality(docs.limit(0), none, "source", "lang").count() == 0
