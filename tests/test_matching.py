"""Probable matches between clinical-only and admin-only stay gaps."""

import datetime as dt

from pyspark.sql import functions as F

from concord.plans.matching import candidate_pairs, chance_of_match, learn, probable_matches
from concord.plans.prepare import load_main_inputs


def test_scorer_is_accurate_on_held_out_stays(spark, small_root):
    model = learn(load_main_inputs(spark, small_root))
    assert model.training_pairs > 0
    assert model.held_out_accuracy >= 0.9


def test_matches_pair_gaps_that_differ_only_by_a_number_variant(spark, small_root):
    matches = probable_matches(load_main_inputs(spark, small_root))
    assert matches.where(F.col("probability") < 0.5).count() == 0
    close = matches.where(F.col("key_edits") <= 2).count()
    assert close > 0, "prefix variants left by the strict cleaning rule are found"
    assert matches.where(F.col("clinical_stay_id").isNull()).count() == 0


def test_matches_tolerate_missing_names_and_dates(spark, odd_root):
    matches = probable_matches(load_main_inputs(spark, odd_root))
    assert matches.where(F.col("probability").isNull()).count() == 0


def test_the_same_person_outranks_namesakes_and_equal_birthdays(spark, small_root):
    # Made-up gaps, all admitted on one day.
    model = learn(load_main_inputs(spark, small_root))
    assert all(levels["same"] > 0 > levels["other"] for levels in model.weights.values())
    day = dt.date(2024, 3, 1)
    schema = "stay_id string, last_name string, first_name string, birth_date string, admit_date date, " \
             "source_path string, source_row long"
    left = spark.createDataFrame([("1", "MOREL", "Anne", "02/03/1950", day, "l", 1)], schema)
    right = spark.createDataFrame([("91", "Morel ", "ANNE", "1950-03-02", day, "r", 1), ("92", "MOREL", "Luc", "07/08/1971", day, "r", 2),
                                   ("93", "PETIT", "Luc", "02/03/1950", day, "r", 3), ("94", "MOREL", None, None, day, "r", 4)], schema)
    scored = model.score(candidate_pairs(left, right), chance_of_match(0.1, 300))
    found = {r.r_stay_id: r.probability for r in scored.collect()}
    assert found["91"] > 0.9 and found["92"] < 0.5 and found["93"] < 0.5 and found["92"] < found["94"] < found["91"]
