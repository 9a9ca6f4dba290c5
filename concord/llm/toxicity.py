"""Toxicity by weak supervision.

Words and word beginnings that stand out in a sample of labelled toxic texts
become voters: a word is a lexicon voter, a beginning a pattern voter.  The
voters overlap and agree by habit, so a label model estimates from all
documents how often each votes in toxic and in other texts and how the votes
vary together, by expectation maximisation.  Its posterior, not the sparse
labels, then trains a linear classifier over all marked words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import Memo, lists_of
from concord.session import ensure_checkpoint_dir, work_dir

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
LEAST_VOTERS = 64  # below this number less precise terms vote too
PATTERNS_AT_ONCE = 50_000  # one task sums so many different votes, however many partitions hold them
TRUST = 10  # unlabelled votes that a labelled one counts as


def terms_of(piece: str) -> tuple[str, ...]:
    """The words in a piece of text, and their beginnings marked with a star."""
    words = LETTERS.findall(piece.lower())
    return tuple(words) + tuple(w[:n] + "*" for w in words for n in BEGINNINGS if len(w) > n)


def count_terms(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """(term, texts): in how many texts each term occurs, of the wanted ones or all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Memo(lambda piece: tuple(t for t in terms_of(piece) if wanted is None or t in wanted))
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update({term for piece in set((text or "").split()) for term in found[piece]})
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), type=pa.string()), pa.array(list(counts.values()), type=pa.int64())],
                names=["term", "texts"])

    return texts.select("text").mapInArrow(run, "term string, texts long").groupBy("term") \
        .agg(F.sum("texts").alias("texts"))


def marked_terms(sample: DataFrame, least_texts: int, most_terms: int) -> list[tuple[str, int, int]]:
    """(term, toxic texts, other texts) of terms at least three times as frequent in toxic texts.

    The most frequent come first.  ``sample`` has ``text`` and ``label``; rates are
    smoothed by half a text.
    """
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return []
    frequent = count_terms(sample.where("label = 1")).where(F.col("texts") >= least_texts) \
        .orderBy(F.desc("texts"), "term").limit(8 * most_terms).collect()
    clean = {r.term: r.texts for r in
             count_terms(sample.where("label = 0"), frozenset(r.term for r in frequent)).collect()}
    found = []
    for term, texts in frequent:
        rate, background = (texts + 0.5) / (toxic + 1), (clean.get(term, 0) + 0.5) / (other + 1)
        if rate >= 3 * background:
            found.append((term, texts, clean.get(term, 0)))
    return found[:most_terms]


class LabelModel:
    """How often each voter votes in toxic and in other texts, and how far votes repeat each other.

    A voter's weight is the log ratio of its two rates.  It is divided by the
    sum of its squared correlations with all voters among toxic texts, so
    several beginnings of one word weigh as one voter.  Voters that abstain say
    nothing, and a text in which all abstain counts as clean.

    Votes are lists of voter numbers, and of the voters' joint votes only those
    that occur are kept: voters that never vote together don't repeat each other.
    """

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def posterior(self, votes: list[list[int]]) -> np.ndarray:
        cast = np.array([len(v) > 0 for v in votes], dtype=bool)
        return cast / (1 + np.exp(-np.clip(sums_of(votes, self.weights) + self.bias, -30, 30)))

    @classmethod
    def from_moments(cls, a: np.ndarray, b: np.ndarray, total: np.ndarray, labelled: np.ndarray) -> LabelModel:
        """From the number of texts in which votes ``a`` and ``b`` were cast together.

        The vote after the last voter's is always cast.  Toxic texts count by
        their chance to be so; where ``a`` is one more, ``total`` counts all texts
        with vote ``b``.  ``labelled`` has each voter's labelled votes in toxic and
        other texts, which keep the rates where the unlabelled texts alone would
        let them drift.
        """
        voters = len(labelled)
        toxic, every = (np.bincount(b[a == row], weights=total[a == row], minlength=voters + 1)
                        for row in (voters, voters + 1))
        size, rest = toxic[-1] + 1, every[-1] - toxic[-1] + 1
        rate = toxic[:-1] / size
        spread = np.sqrt(np.clip(rate * (1 - rate), 1e-9, None))
        pairs = (a < voters) & (b < voters) & (a != b)
        a, b, total = a[pairs], b[pairs], total[pairs]
        correlation = (total / size - rate[a] * rate[b]) / (spread[a] * spread[b])
        repeats = 1 + np.bincount(a, weights=np.square(np.clip(correlation, 0, 1)), minlength=voters)
        right = toxic[:-1] + TRUST * labelled[:, 0] + 0.5
        wrong = (every - toxic)[:-1] + TRUST * labelled[:, 1] + 0.5
        bias = float(np.log(size / rest))
        return cls((np.log(right / wrong) - bias) / repeats, bias)


def sums_of(votes: list[list[int]], weights: np.ndarray) -> np.ndarray:
    """The sum of its votes' weights for each text."""
    rows = np.repeat(np.arange(len(votes)), [len(v) for v in votes])
    flat = np.fromiter((v for vs in votes for v in vs), dtype=np.int64)
    return np.bincount(rows, weights=weights[flat], minlength=len(votes))


def fit_label_model(patterns: DataFrame, labelled: np.ndarray, rounds: int) -> LabelModel:
    """Expectation maximisation over all texts' votes.

    ``patterns`` has ``votes`` (voter numbers) and ``texts`` that voted so;
    ``labelled`` has each voter's votes in toxic and other labelled texts.
    Each round reads them where they lie and brings back one sum for each two
    voters that vote together.  The first guess is the chance that one of the
    votes is right.
    """
    voters = len(labelled)
    patterns = patterns.coalesce(max(1, -(-patterns.count() // PATTERNS_AT_ONCE)))
    doubt = np.log(1 - 0.95 * labelled[:, 0] / labelled.sum(axis=1))

    def gathered(posterior) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((voters + 2, voters + 1))
            for batch in batches:
                votes, texts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                for cast, count, toxic in zip(votes, texts, texts * posterior(votes)):
                    cast = np.array([*cast, voters])
                    total[cast[:, None], cast] += toxic
                    total[-1, cast] += count
            a, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "total"])

        found = patterns.mapInArrow(run, "a long, b long, total double").groupBy("a", "b") \
            .agg(F.sum("total").alias("total")).toArrow()
        return tuple(found[name].to_numpy() for name in ("a", "b", "total"))

    model = LabelModel.from_moments(*gathered(lambda votes: 1 - np.exp(sums_of(votes, doubt))), labelled)
    for _ in range(rounds - 1):
        model = LabelModel.from_moments(*gathered(model.posterior), labelled)
    return model


def fit_classifier(rows: list[list[int]], targets: np.ndarray, terms: int, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on marked terms, the bias last, for soft targets."""
    sizes = np.array([len(r) for r in rows])
    index = np.repeat(np.arange(len(rows)), sizes)
    term = np.fromiter((t for r in rows for t in r), dtype=np.int64, count=int(sizes.sum()))
    weights, speed = np.zeros(terms + 1), np.zeros(terms + 1)
    weights[-1] = -2.0
    frequency = np.append(np.bincount(term, minlength=terms), len(rows)) + 1.0
    for _ in range(steps):
        z = np.bincount(index, weights=weights[term], minlength=len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - targets
        gradient = np.append(np.bincount(term, weights=error[index], minlength=terms), error.sum())
        speed = 0.9 * speed - 0.5 * (gradient + 0.05 * weights) / frequency
        weights += speed
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = 20_000, least_texts: int = 5,
                   most_terms: int = 4_000, rounds: int = 6) -> DataFrame:
    """The chance that each text is toxic: ``id_col`` and ``score``, one row per input row.

    ``labels`` are the rows to learn from: terms and classifier are fitted
    on at most ``sample_rows`` of them, picked by a hash of their ids, and the
    ``most_terms`` terms that most toxic texts hold are used; the label model is fitted on all documents.  Null and empty texts score as
    texts without marked terms.  Without toxic labels every score is 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, "toxicity")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("int").alias("label")) \
        .orderBy(F.xxhash64("labelled")).limit(sample_rows).write.parquet(f"{path}/sample")
    chosen = spark.read.parquet(f"{path}/sample")
    # Copies of one text would make all its words look telling, so equal texts are learned from once.
    texts.join(chosen, F.col("id") == F.col("labelled")).select("text", "label") \
        .withColumn("digest", F.sha2("text", 256)).dropDuplicates(["digest", "label"]) \
        .write.parquet(f"{path}/texts")
    terms = marked_terms(spark.read.parquet(f"{path}/texts"), least_texts, most_terms)
    if not terms:
        return texts.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    # Voters come first, so a text's votes are its terms below their number.
    precise = sum(toxic >= 4 * clean for _, toxic, clean in terms)
    voters = sorted(terms, key=lambda t: t[1] < 4 * t[2])[:max(precise, LEAST_VOTERS)]
    numbers = {term: i for i, (term, *_) in enumerate(voters + [t for t in terms if t not in set(voters)])}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Memo(lambda piece: tuple(numbers[t] for t in terms_of(piece) if t in numbers))
        for batch in batches:
            rows = [sorted({n for piece in set((text or "").split()) for n in found[piece]})
                    for text in batch.column(1).to_pylist()]
            flat = np.fromiter((n for row in rows for n in row), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists_of(flat, map(len, rows), pa.int32())],
                                             names=["id", "terms"])

    kind = texts.schema["id"].dataType.simpleString()
    marked = texts.mapInArrow(mark, f"id {kind}, terms array<int>").checkpoint()
    patterns = marked.groupBy(F.filter("terms", lambda t: t < len(voters)).alias("votes")) \
        .agg(F.count(F.lit(1)).alias("texts")).checkpoint()
    model = fit_label_model(patterns, np.array([counts for _, *counts in voters], dtype=float), rounds)

    learned = marked.join(chosen, F.col("id") == F.col("labelled")).select("terms", "label").collect()
    rows = [r.terms for r in learned]
    votes = [[t for t in row if t < len(voters)] for row in rows]
    # Where every voter abstains the label model knows nothing, and the label itself is the target.
    targets = np.where([len(v) > 0 for v in votes], model.posterior(votes), [r.label for r in learned])
    weights = fit_classifier(rows, targets, len(numbers))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights[row].sum() for row in batch.column(1).to_pylist()]) + weights[-1]
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    return marked.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
