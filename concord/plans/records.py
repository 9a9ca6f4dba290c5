"""Records put together from the lines of both systems: whole stays, doubled stays and holes in series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord import config as C
from concord.functions.dates import with_days
from concord.functions.keys import trim_key
from concord.functions.paths import file_name_of
from concord.plans.prepare import MainInputs

STAY_FIELDS = ("last_name", "first_name", "birth_date", "admit_date", "discharge_date")


def stay_lines(inputs: MainInputs) -> DataFrame:
    """Inpatient lines of both systems in one form; absent and unreadable values are null."""
    def side(lines: DataFrame, is_admin: bool) -> DataFrame:
        return with_days(lines, {"_born": "birth_date"}).select(
            "stay_id", F.lit(is_admin).alias("is_admin"), "source_path", "source_row",
            *[F.nullif(trim_key(name), F.lit("")).alias(name) for name in ("last_name", "first_name")],
            F.col("_born").alias("birth_date"), "admit_date", "discharge_date")

    clinical = side(inputs.clinical_stay_lines, False)
    return clinical if inputs.admin_stays is None else clinical.unionByName(side(inputs.admin_stays, True))


def has_number() -> Column:
    return F.coalesce(F.col("stay_id") != "", F.lit(False))


def consolidated_stays(lines: DataFrame) -> DataFrame:
    """One record per stay number, each field from the first line that holds it.

    Clinical lines come before admin lines, each in file order.  Lines
    without a stay number belong to no stay and are left out.
    ``discharge_source`` names the system or the admin file that the
    discharge date was taken from.
    """
    def first(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("is_admin", "source_path", "source_row", name)))

    stays = lines.where(has_number()).groupBy("stay_id").agg(
        *[first(name).alias(name) for name in STAY_FIELDS],
        F.bool_or(~F.col("is_admin")).alias("in_clinical"), F.bool_or("is_admin").alias("in_admin"))
    found = F.col("discharge_date")
    source = F.when(found.isNull(), C.NO_SOURCE).when(found["is_admin"], file_name_of(found["source_path"])) \
        .otherwise(C.CLINICAL_NAME)
    return stays.select("stay_id", *[F.col(name)[name].alias(name) for name in STAY_FIELDS],
                        source.alias("discharge_source"), "in_clinical", "in_admin")


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of consolidated stays that one patient can't both have had.

    Two stays of a patient (equal birth date, equal names whatever their
    case) overlap if they share a night or have the same two dates.  Stays
    lacking a name or a date, or discharged before they begin, are left out.

    A patient's stays are first cut into stretches of time that no stay
    reaches out of, so only stays of one stretch are compared.
    """
    whole = stays.dropna(subset=list(STAY_FIELDS)).where(F.col("discharge_date") >= F.col("admit_date"))
    keyed = whole.withColumn("patient", F.struct("birth_date", F.lower("last_name").alias("last"),
                                                 F.lower("first_name").alias("first")))
    in_order = Window.partitionBy("patient").orderBy("admit_date", "discharge_date", "stay_id")
    latest_before = F.max("discharge_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("admit_date") > latest_before, F.lit(True))
    cut = keyed.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(in_order))

    one = cut.select("patient", "stretch", "stay_id", *STAY_FIELDS, "in_admin")
    other = cut.select("patient", "stretch", F.col("stay_id").alias("other_stay_id"),
                       F.col("admit_date").alias("other_admit"), F.col("discharge_date").alias("other_discharge"),
                       F.col("in_admin").alias("other_in_admin"))
    nights = F.date_diff(F.least("discharge_date", "other_discharge"), F.greatest("admit_date", "other_admit"))
    same_dates = (F.col("admit_date") == F.col("other_admit")) & (F.col("discharge_date") == F.col("other_discharge"))
    return (one.join(other, ["patient", "stretch"]).where(F.col("stay_id") < F.col("other_stay_id"))
            .where((nights > 0) | same_dates)
            .select("stay_id", "other_stay_id", "last_name", "first_name", "birth_date", nights.alias("nights"),
                    (F.col("in_admin") & F.col("other_in_admin")).alias("both_in_admin")))


def holes_in_series(inputs: MainInputs) -> DataFrame:
    """Intervals at least twice as long as usual between the session days of a stay.

    The days of both systems count, matched or not.  ``usual`` is the median
    interval of the stay's series, ``missing`` how many more sessions would
    have fitted into the hole at that rhythm.
    """
    days = inputs.clinical_sessions.select("stay_id", "visit_date")
    if inputs.admin_sessions is not None:
        days = days.unionByName(inputs.admin_sessions.select("stay_id", "visit_date"))
    # An undated line comes first in its series and bounds no interval.  Filtering it out here would repeat the
    # reading of dates in the pushed-down condition.
    series = days.where(has_number()).distinct()
    stay = Window.partitionBy("stay_id")
    steps = series.select("stay_id", F.col("visit_date").alias("last_day"),
                          F.lead("visit_date").over(stay.orderBy("visit_date")).alias("next_day"))
    interval = F.date_diff("next_day", "last_day")
    return (steps.withColumn("usual", F.median(interval).over(stay)).where(interval >= 2 * F.col("usual"))
            .select("stay_id", "last_day", "next_day", "usual",
                    (F.floor(interval / F.col("usual")) - 1).cast("long").alias("missing")))
