"""Quality rules as weak supervision: rules vote, and their accuracies are estimated.

Filters that demand every rule to pass throw away good texts for one odd
figure.  Here each rule votes good or bad or abstains, expectation
maximisation finds how far each vote can be trusted without any labels, and
the posterior probability of good quality decides.  Everything runs in
built-in functions: one pass counts words and signs, the votes are summed to
one row for each combination that occurs (3 to the number of rules at most),
and the rounds of the estimation aggregate those few rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.text_stats import text_counts
from concord.session import ensure_checkpoint_dir

GOOD, BAD, ABSTAIN = 1, -1, 0


#: Rule: (figure in SQL, good up to, bad from); a figure in between abstains.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.01, 0.05),
    "marks": ("n_marks / greatest(n_words, 1)", 0.1, 0.2),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.1, 0.2),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.1, 0.25),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1, 0.4),
    "long_words": ("word_chars / greatest(n_words, 1)", 7.0, 12.0),
    "few_words": ("1 / greatest(n_words, 1)", 0.01, 0.02),
}


def votes() -> list[Column]:
    return [F.when(F.expr(figure) <= good, GOOD).when(F.expr(figure) >= bad, BAD).otherwise(ABSTAIN).alias(f"vote_{rule}")
            for rule, (figure, good, bad) in RULES.items()]


def estimate(patterns: DataFrame, rules: list[str], rounds: int = 20) -> dict:
    """Expectation maximisation over vote patterns.

    ``patterns`` has a ``vote_`` column for each rule and ``texts``, the number
    of texts with these votes.  Returns the log-odds of good quality before
    any vote (``prior``) and those that each vote of each rule adds.  The
    first guess takes texts without a bad vote for good ones.  One is added
    to every count, so a vote that never occurs is worth little.
    """
    any_bad = reduce(lambda a, b: a | b, (F.col(f"vote_{r}") == BAD for r in rules))
    good = F.when(any_bad, 0.1).otherwise(0.9)
    for _ in range(rounds):
        weights = {"good": F.col("texts") * good, "bad": F.col("texts") * (1 - good)}
        sums = [F.sum(F.when(F.col(f"vote_{r}") == vote, weight)).alias(f"{side}_{r}_{vote}")
                for side, weight in weights.items() for r in rules for vote in (GOOD, BAD, ABSTAIN)]
        row = patterns.agg(*(F.sum(weight).alias(side) for side, weight in weights.items()), *sums).first().asDict()
        total = {side: (row[side] or 0) + 3 for side in weights}

        def share(side: str, rule: str, vote: int) -> float:
            return ((row[f"{side}_{rule}_{vote}"] or 0) + 1) / total[side]

        model = {"prior": math.log(total["good"] / total["bad"])} | {
            (r, vote): math.log(share("good", r, vote) / share("bad", r, vote))
            for r in rules for vote in (GOOD, BAD, ABSTAIN)}
        good = posterior(model, rules)
    return model


def posterior(model: dict, rules: list[str]) -> Column:
    """Probability of good quality given the votes."""
    log_odds = reduce(lambda a, b: a + b, (
        F.when(F.col(f"vote_{r}") == GOOD, model[r, GOOD]).when(F.col(f"vote_{r}") == BAD, model[r, BAD])
        .otherwise(model[r, ABSTAIN]) for r in rules), F.lit(model["prior"]))
    return 1 / (1 + F.exp(-log_odds))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Counts, votes, probability of good quality and verdict for every text.

    Returns one row per input row: ``id_col``, the counts of ``text_counts``,
    a ``vote_`` column for each rule, ``quality``, ``base_failed`` (fewer than
    50 words, or more than half of them in repeated windows) and ``kept``: not
    ``base_failed`` and ``quality`` of ``least`` or more.  Null and empty texts
    fail.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = text_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    judged = counted.select("*", *votes()).checkpoint()
    rules = list(RULES)
    patterns = judged.groupBy(*(f"vote_{r}" for r in rules)).agg(F.count(F.lit(1)).alias("texts")) \
        .coalesce(1).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("quality", posterior(estimate(patterns, rules), rules)) \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= least)) \
        .withColumnRenamed("id", id_col)
