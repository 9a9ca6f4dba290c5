"""Probable matches between clinical-only and admin-only stay gaps.

A stay missing from one system and present in the other under a mistyped
or reissued number shows up as two gaps.  Candidate pairs share an exact
blocking key: (last name, birth day), (birth day, admission day) or
(last name, admission day), compared after trimming and upper-casing names.

How much an agreement says is learned from the exports: how often the two
records of a stay that both systems know agree on a field, against how often
any clinical and any admin record do.  The logarithm of the two shares'
ratio is the field's weight, so an agreement never speaks against a match,
and one on a rare value type like a birth day counts more than one on an
admission day.  Shares of any two records come from the counts of each value,
without pairing them.  A value missing on either side says nothing.

Patients come back.  So two records that don't belong together are now and
then those of one person's different stays, and however well names and birth
day agree, they can't say more than that.  How often this happens is counted,
too, and bounds their weight; the admission day must tell the stays apart.

Edits between the stay numbers are reported but not learned from: agreed
stays have equal numbers and gaps never do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord import config as C
from concord.functions.dates import with_days
from concord.functions.keys import trim_key
from concord.plans import reports as R
from concord.plans.prepare import MainInputs
from concord.session import ensure_checkpoint_dir

FIELDS = {"last": "last_norm", "first": "first_norm", "birth": "birth_day", "admit": "admit_date"}
BLOCKS = (("last_norm", "birth_day"), ("birth_day", "admit_date"), ("last_norm", "admit_date"))
HELD_OUT_PERCENT = 20
MATCHED_SHARE = 0.1  # of the clinical gaps, those expected to have a partner among the admin gaps


def _norm(col: Column) -> Column:
    return F.upper(trim_key(col))


def _side(df: DataFrame, prefix: str) -> DataFrame:
    """Identity columns of one side with normalised names and the birth day read."""
    typed = with_days(df.select("stay_id", "last_name", "first_name", "birth_date", "admit_date",
                                "source_path", "source_row"), {"birth_day": "birth_date"})
    return typed.select(
        *[F.col(c).alias(f"{prefix}{c}") for c in ("stay_id", "last_name", "first_name", "admit_date",
                                                   "source_path", "source_row", "birth_day")],
        _norm(F.col("last_name")).alias(f"{prefix}last_norm"),
        _norm(F.col("first_name")).alias(f"{prefix}first_norm"))


def candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-right pairs sharing at least one non-null blocking key, each pair once.

    Both sides are materialised once, since each feeds three block joins.
    """
    ensure_checkpoint_dir(left.sparkSession)
    l = _side(left, "l_").checkpoint(eager=True)
    r = _side(right, "r_").checkpoint(eager=True)
    parts = []
    for block in BLOCKS:
        cond = F.lit(True)
        for c in block:
            cond = cond & F.col(f"l_{c}").isNotNull() & (F.col(f"l_{c}") == F.col(f"r_{c}"))
        parts.append(l.join(r, cond, "inner"))
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    return pairs.dropDuplicates(["l_source_path", "l_source_row", "r_source_path", "r_source_row"])


def agreement(field: str) -> Column:
    """``same``, ``near`` (admissions a day apart) or ``other``; null if a side lacks the value."""
    a, b = F.col(f"l_{FIELDS[field]}"), F.col(f"r_{FIELDS[field]}")
    near = F.abs(F.datediff(a, b)) == 1 if field == "admit" else F.lit(False)
    return F.when(a == b, "same").when(near, "near").when(a.isNotNull() & b.isNotNull(), "other")


def _chance_shares(left: DataFrame, right: DataFrame, field: str) -> dict[str, float]:
    """How often any record of each side, both with the field, agree on it."""
    a, b = f"l_{FIELDS[field]}", f"r_{FIELDS[field]}"
    counts = left.where(F.col(a).isNotNull()).groupBy(F.col(a).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    others = right.where(F.col(b).isNotNull()).groupBy(F.col(b).alias("value")).agg(F.count(F.lit(1)).cast("double").alias("m"))
    pairs = (counts.agg(F.sum("n")).first()[0] or 0) * (others.agg(F.sum("m")).first()[0] or 0)
    moves = {"same": (0,), "near": (-1, 1)} if field == "admit" else {"same": (0,)}
    shares = {}
    for level, days in moves.items():
        met = None
        for by in days:
            moved = counts if by == 0 else counts.withColumn("value", F.date_add("value", by))
            met = moved if met is None else met.unionByName(moved)
        found = met.join(others, "value").agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0
        shares[level] = found / pairs if pairs else 0.0
    return shares | {"other": max(1 - sum(shares.values()), 0.0)}


def _same_person_share(left: DataFrame, right: DataFrame) -> float:
    """Share of the pairs of different stays whose names and birth day agree."""
    person = ("last_norm", "first_norm", "birth_day")

    def records(side: DataFrame, prefix: str, name: str, *keys: str) -> DataFrame:
        known = side.select(*[F.col(f"{prefix}{c}").alias(c) for c in (*person, "stay_id")]).dropna()
        return known.groupBy(*person, *keys).agg(F.count(F.lit(1)).cast("double").alias(name))

    def pairs(*keys: str) -> float:
        met = records(left, "l_", "n", *keys).join(records(right, "r_", "m", *keys), [*person, *keys])
        return met.agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0.0

    return max(pairs() - pairs("stay_id"), 0.0) / max(left.count() * right.count(), 1)


@dataclass(frozen=True)
class MatchModel:
    """Weight of each field's agreement levels, and how well they do on stays kept out of the learning."""

    weights: dict[str, dict[str, float]]
    same_person: float  # share of the pairs of different stays that are one person's
    held_out_accuracy: float = 0.0
    training_pairs: int = 0

    def score(self, pairs: DataFrame, chance: float) -> DataFrame:
        """Add ``probability``; ``chance`` is that of any pair to be a match before its fields are seen."""
        def weight(field: str) -> Column:
            found = F.lit(0.0)
            for name, value in self.weights[field].items():
                found = F.when(agreement(field) == name, F.lit(value)).otherwise(found)
            return found

        person = weight("last") + weight("first") + weight("birth")
        person = person - F.log(1 - self.same_person + self.same_person * F.exp(person))
        total = math.log(chance / (1 - chance)) + person + weight("admit")
        return pairs.withColumn("probability", 1 / (1 + F.exp(-total)))


def chance_of_match(expected: float, candidates: int) -> float:
    """Probability that one of ``candidates`` records is a record's partner, if ``expected`` have one."""
    return expected / (max(candidates, 1) + 1)


def learn(inputs: MainInputs) -> MatchModel:
    """Weigh the fields on agreed stays; a fifth of these are kept out to measure the accuracy."""
    ensure_checkpoint_dir(inputs.clinical_lines.sparkSession)
    stays = inputs.clinical_stays.where(F.col("stay_id").isNotNull())
    admin = inputs.admin_stays.where(F.col("stay_id").isNotNull())
    left, right = _side(stays, "l_").checkpoint(), _side(admin, "r_").checkpoint()
    held_out = F.pmod(F.xxhash64("l_stay_id"), F.lit(100)) < HELD_OUT_PERCENT
    levels = left.where(~held_out).join(right, F.col("l_stay_id") == F.col("r_stay_id")) \
        .select(*[agreement(field).alias(field) for field in FIELDS])
    names = ("same", "near", "other")
    counted = levels.agg(F.count(F.lit(1)).alias("pairs"), *[
        F.count_if(F.col(field) == name).alias(f"{field}_{name}") for field in FIELDS for name in names]).first()
    weights = {}
    for field in FIELDS:
        chance = _chance_shares(left, right, field)
        known = sum(counted[f"{field}_{name}"] for name in chance)
        # Half a pair more on each level keeps unseen ones finite.
        weights[field] = {name: math.log((counted[f"{field}_{name}"] + 0.5) / (known + 1) / max(share, 1e-9))
                          for name, share in chance.items()}
    model = MatchModel(weights, _same_person_share(left, right))
    tested = model.score(candidate_pairs(stays.where(F.pmod(F.xxhash64("stay_id"), F.lit(100)) < HELD_OUT_PERCENT), admin),
                         chance_of_match(1.0, right.count()))
    right_answers = (F.col("probability") >= 0.5) == (F.col("l_stay_id") == F.col("r_stay_id"))
    accuracy = tested.agg(F.avg(right_answers.cast("double"))).first()[0]
    return replace(model, held_out_accuracy=float(accuracy or 0.0), training_pairs=counted.pairs)


def probable_matches(inputs: MainInputs, min_probability: float = 0.5) -> DataFrame:
    """Clinical-only and admin-only stay gaps likely to be one stay, with their evidence and probability."""
    model = learn(inputs)
    gaps = R.stay_gap_rows(inputs)
    left = gaps.where(F.col("gap_origin") == C.MISSING_IN_ADMIN)
    right = gaps.where(F.col("gap_origin") == C.MISSING_IN_CLINICAL)
    scored = model.score(candidate_pairs(left, right), chance_of_match(MATCHED_SHARE, right.count()))
    edits = F.levenshtein(F.coalesce("l_stay_id", F.lit("")), F.coalesce("r_stay_id", F.lit("")))
    return scored.where(F.col("probability") >= min_probability).select(
        F.col("l_stay_id").alias("clinical_stay_id"), F.col("r_stay_id").alias("admin_stay_id"),
        F.col("l_last_name").alias("last_name"), F.col("l_first_name").alias("first_name"),
        F.col("l_admit_date").alias("clinical_admit_date"), F.col("r_admit_date").alias("admin_admit_date"),
        F.col("r_source_path").alias("admin_path"), F.col("r_source_row").alias("admin_row"),
        *[agreement(field).alias(f"{field}_agreement") for field in FIELDS], edits.alias("key_edits"),
        "probability", F.lit(model.held_out_accuracy).alias("model_held_out_accuracy"))
