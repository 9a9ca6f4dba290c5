"""Toxicity on made-up texts with planted words, checked on texts that were not learned from."""

import random

from pyspark.sql import functions as F

from concord.llm.toxicity import score_toxicity
from tests.llm.samples import ODD_TEXTS, documents, invented_texts

#: Made-up words standing for insults; the last ones share a beginning.
PLANTED = ["grubnik", "zorfel", "plimbad", "quarvosh", "quarvolin", "quarvomet"]


def test_planted_words_are_found_in_texts_held_out(spark):
    rng = random.Random(12)
    texts, toxic = [], []
    for i, text in enumerate(invented_texts(600, seed=21)):
        words = text.split(" ")
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(PLANTED))
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    held_out = [i for i in range(600) if i % 3 == 0]
    right = sum((scores[i] >= 0.7) == bool(toxic[i]) for i in held_out)
    assert right >= 0.95 * len(held_out)


def test_texts_with_one_header_are_learned_from_each(spark):
    """Every text has the same first line, and the made-up insults stand only below it."""
    texts = ["Example Site - Home\n" + text + " zorfel" * (i % 4 == 0) for i, text in enumerate(invented_texts(600, seed=22))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = score_toxicity(docs, labels).where("score >= 0.7")
    assert found.where("doc_id % 4 = 0").count() >= 145 and found.where("doc_id % 4 > 0").count() <= 20


def test_every_precise_term_votes(spark):
    """A hundred made-up insults, each in its own texts: more than a few voters must be heard."""
    rng = random.Random(3)
    insults = ["".join(rng.choices("bdfgjklmnprtvz", k=3)) for _ in range(100)]
    clean = invented_texts(1000, seed=23)
    texts = [text + f" {insults[i // 5 % 100]}" * (i < 500) for i, text in enumerate(clean)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 500).cast("int").alias("toxic"))
    scores = score_toxicity(docs, labels)
    assert scores.where("doc_id < 500 and score >= 0.7").count() >= 475
    assert scores.where("doc_id >= 500 and score >= 0.7").count() <= 25


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    scores = score_toxicity(docs, labels)
    assert scores.count() == docs.count() and scores.where("score = 0").count() == docs.count()
    few = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scored = score_toxicity(docs, few, least_texts=1)
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    assert score_toxicity(docs.limit(0), few).count() == 0
