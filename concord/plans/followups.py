"""Following up gaps: shifted sessions, conflicting details and the value of what was not billed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord import config as C
from concord.functions.dates import with_days
from concord.functions.keys import WHITESPACE_CLASS, trim_key
from concord.operators.dedup import first_row_per_key
from concord.plans import reports as R
from concord.plans.prepare import MainInputs

READABLE_AMOUNT = r"^[0-9]{1,16}([.,][0-9]{1,2})?$"


def shifted_sessions(gaps: DataFrame) -> DataFrame:
    """Session gaps by day, with sessions that the two systems date one day apart in one row.

    ``gaps`` are session gap rows.  Within a stay, days are gone through in
    order: a day that is still free pairs with the next calendar day if that
    is a gap of the other system.  So in a chain of such neighbours every odd
    one pairs with the one behind it.  Days without a stay number or a date
    never pair.  ``lines`` counts the gap rows behind each row.
    """
    # ``dated`` is an aggregate so that no condition on the day is pushed down, which would read the dates twice.
    days = gaps.groupBy("stay_id", "visit_date", "gap_origin").agg(
        F.count(F.lit(1)).alias("lines"), F.bool_and(F.col("visit_date").isNotNull()).alias("dated"))
    can_pair = F.coalesce((F.col("stay_id") != "") & F.col("dated"), F.lit(False))
    in_order = Window.partitionBy("stay_id").orderBy("visit_date", "gap_origin")
    follows = ((F.lag("visit_date").over(in_order) == F.date_sub("visit_date", 1))
               & (F.lag("gap_origin").over(in_order) != F.col("gap_origin")))
    chained = days.where(can_pair).withColumn("opens", F.when(follows, 0).otherwise(1)) \
        .withColumn("chain", F.sum("opens").over(in_order))
    place = F.row_number().over(Window.partitionBy("stay_id", "chain").orderBy("visit_date", "gap_origin"))
    clinical = F.when(F.col("gap_origin") == C.MISSING_IN_ADMIN, F.col("visit_date"))
    admin = F.when(F.col("gap_origin") == C.MISSING_IN_CLINICAL, F.col("visit_date"))
    paired = chained.withColumn("pair", F.floor((place - 1) / 2)).groupBy("stay_id", "chain", "pair").agg(
        F.min(clinical).alias("clinical_day"), F.min(admin).alias("admin_day"),
        F.when(F.count(F.lit(1)) == 2, F.lit(C.SHIFTED)).otherwise(F.min("gap_origin")).alias("finding"),
        F.sum("lines").alias("lines"))
    columns = ("stay_id", "clinical_day", "admin_day", "finding", "lines")
    alone = days.where(~can_pair).select("stay_id", clinical.alias("clinical_day"), admin.alias("admin_day"),
                                         F.col("gap_origin").alias("finding"), "lines")
    return paired.select(*columns).unionByName(alone)


def conflicting_details(inputs: MainInputs) -> DataFrame:
    """Fields on which the records of a matched stay disagree, one row per admin line and field.

    Names are trimmed and compared whatever their case, dates as days.  A
    value that one side lacks, or that can't be read, is no conflict.
    """
    fields = ("last_name", "first_name", "birth_date", "admit_date", "discharge_date")

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return with_days(df.where(F.col("stay_id").isNotNull()), {"birth_day": "birth_date"}).select(
            "stay_id", "source_path", "source_row",
            *[F.when(trim_key(name) != "", trim_key(name)).alias(f"{prefix}_{name}") for name in fields[:2]],
            F.col("birth_day").cast("string").alias(f"{prefix}_birth_date"),
            *[F.col(name).cast("string").alias(f"{prefix}_{name}") for name in fields[3:]])

    admin = side(inputs.admin_stays, "admin").withColumnsRenamed({"source_path": "admin_path", "source_row": "admin_row"})
    pairs = admin.join(side(inputs.clinical_stays, "clinical").drop("source_path", "source_row"), "stay_id")

    def compared(name: str) -> Column:
        a, b = F.col(f"clinical_{name}"), F.col(f"admin_{name}")
        return F.when(F.lower(a) != F.lower(b), F.struct(F.lit(name).alias("field"), a.alias("clinical_value"),
                                                         b.alias("admin_value")))

    conflicts = F.explode(F.array_compact(F.array(*map(compared, fields))))
    return pairs.select("stay_id", conflicts.alias("conflict"), "admin_path", "admin_row") \
        .select("stay_id", "conflict.*", "admin_path", "admin_row")


def unbilled_value(inputs: MainInputs) -> DataFrame:
    """Number and value of the stays and sessions that the admin system lacks, per report and medical unit.

    A stay counts once, by its first line, and so does a session day of a
    stay; sessions without a stay number or a day count once per delivered
    line.  ``valued`` are those whose amount can be read: digits with up to
    two decimals after a comma or point, white space aside.
    """
    sessions = R.sessions_without_admin(inputs)
    known = F.coalesce((F.col("stay_id") != "") & F.col("visit_date").isNotNull(), F.lit(False))
    keyed = sessions.withColumn("counted", F.when(known, F.struct(
        "stay_id", "visit_date", F.lit(None).cast("string").alias("path"), F.lit(None).cast("long").alias("line")))
        .otherwise(F.struct(F.lit(None).cast("string").alias("stay_id"), F.lit(None).cast("date").alias("visit_date"),
                            F.col("source_path").alias("path"), F.col("source_row").alias("line"))))
    lone = R.stays_without_admin(inputs).select(F.lit("stay_gaps").alias("report"), "unit", "ghs_value").unionByName(
        first_row_per_key(keyed, ["counted"]).select(F.lit("session_gaps").alias("report"), "unit", "ghs_value"))
    amount = F.regexp_replace("ghs_value", WHITESPACE_CLASS, "")
    read = lone.select("report", trim_key("unit").alias("unit"), amount.alias("amount")).withColumn(
        "amount", F.when(F.col("amount").rlike(READABLE_AMOUNT), F.translate("amount", ",", ".")).cast("decimal(28,2)"))
    return read.groupBy("report", "unit").agg(
        F.count(F.lit(1)).alias("gaps"), F.count("amount").alias("valued"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("value"))
