"""Care that belongs together: maternity episodes with their cost, and hospital stays with their readmissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import MaternityStudy
from claimlens.functions.codes import in_codes
from claimlens.functions.dates import in_period_dates, ts_lit
from claimlens.functions.expressions import nvl
from claimlens.operators.joins import join_back
from claimlens.operators.spans import consecutive_runs, merged_spans
from claimlens.plans.claims import current_lines
from claimlens.plans.maternity import inpatient_deliveries
from claimlens.sources.tables import ClaimTables

#: Days of care before a delivery and after the last discharge that count towards its episode.
DAYS_BEFORE, DAYS_AFTER = 280, 60


def _in_episode(rows: DataFrame, episodes: DataFrame, day: str, before: int = 0, after: int = 0) -> DataFrame:
    """Rows in reach of one of the member's episodes, with the first day of the earliest such episode as ``delivery_dt``.

    A member's few episodes travel as one array, so no row is repeated for each of them.
    """
    number = F.unix_date(day)
    near = F.filter("episodes", lambda e: number.between(e["first"] - before, e["last"] + after))
    found = join_back(rows, episodes, "mbr_id").withColumn("delivery_dt", F.date_from_unix_date(F.get(near, F.lit(0))["first"]))
    return found.where(F.col("delivery_dt").isNotNull()).drop("episodes")


def episode_cost(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """What each maternity episode that starts in the period cost before, at and after the delivery.

    Discharges under ``separate_event_days`` after the previous one continue an episode. Cost records count from 280 days before its
    first discharge to 60 days after its last, those in reach of two episodes towards the earlier one.
    Records of a delivery's own claims are its cost; others are dated up to the delivery or after it.
    Delivery lines and cost records are stacked and summed by claim, then by episode, which needs no join between them.
    """
    deliveries = inpatient_deliveries(t, cfg).where(F.col("mbr_id").isNotNull()).select(
        "mbr_id", F.to_date("dsch_dt").alias("day"), "tcn", in_codes("apr_drg", cfg.cesarean_drgs).cast("int").alias("cesarean")
    )
    runs = consecutive_runs(deliveries, "mbr_id", F.unix_date("day"), cfg.separate_event_days - 1)
    episodes = runs.groupBy("mbr_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("episodes"))
    amount = F.coalesce("ffs_pd", F.lit(0).cast("decimal(26,8)")) + F.coalesce("mc_pd", F.lit(0).cast("decimal(20,2)"))
    reach = (
        ts_lit(cfg.period.start - dt.timedelta(days=DAYS_BEFORE)),
        ts_lit(cfg.period.end + dt.timedelta(days=DAYS_AFTER + 1)),
    )
    records = t.cost_claim.where((F.col("srv_dt") >= reach[0]) & (F.col("srv_dt") < reach[1])).select(
        "mbr_id", F.to_date("srv_dt").alias("day"), "tcn", amount.alias("paid")
    )
    lines = _in_episode(deliveries, episodes, "day").withColumn("paid", F.lit(None).cast("decimal(27,8)"))
    rows = _in_episode(records, episodes, "day", DAYS_BEFORE, DAYS_AFTER).withColumn("cesarean", F.lit(None).cast("int"))
    early = F.col("day") <= F.col("delivery_dt")
    claims = (
        lines.unionByName(rows)
        .where(in_period_dates("delivery_dt", cfg.period))
        .groupBy("mbr_id", "delivery_dt", "tcn")
        .agg(
            F.max("cesarean").alias("cesarean"),
            F.count("paid").alias("records"),
            F.sum(F.when(early, F.col("paid"))).alias("early"),
            F.sum(F.when(~early, F.col("paid"))).alias("late"),
        )
    )
    own = F.col("cesarean").isNotNull()  # only delivery lines say whether it was one

    def total(*amounts):
        return F.coalesce(F.sum(sum(nvl(a, 0) for a in amounts)), F.lit(0)).cast("decimal(37,8)")

    return claims.groupBy("mbr_id", "delivery_dt").agg(
        F.max("cesarean").alias("cesarean"),
        F.count_if(F.col("records") > 0).alias("n_claims"),
        total(F.when(~own, F.col("early"))).alias("prenatal_pd"),
        total(F.when(own, F.col("early")), F.when(own, F.col("late"))).alias("delivery_pd"),
        total(F.when(~own, F.col("late"))).alias("postpartum_pd"),
    )


def hospital_stays(claim_line: DataFrame, inpatient_class: str = "61") -> DataFrame:
    """Members' inpatient stays (mbr_id, first_dt, last_dt, bill_npi), with split claims and transfers merged into one.

    Current inpatient lines that share a day are one stay. It belongs to the hospital that discharged the member last; of
    several the least NPI is taken.
    """
    lines = current_lines(claim_line).where((F.col("claim_class_cd") == inpatient_class) & F.col("mbr_id").isNotNull())
    days = lines.select("mbr_id", F.to_date("srv_dt").alias("first_dt"), F.to_date("dsch_dt").alias("last_dt"), "bill_npi")
    return merged_spans(days.where("last_dt >= first_dt"), "mbr_id", "first_dt", "last_dt", "bill_npi")


def readmissions(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Per year of discharge and hospital: stays, and how many the member's next stay follows within ``within_days``, at any hospital."""
    following = F.lead("first_dt").over(Window.partitionBy("mbr_id").orderBy("first_dt"))
    again = F.datediff("next_dt", "last_dt") <= within_days
    counts = stays.withColumn("next_dt", following).groupBy(F.year("last_dt").alias("year"), nvl("bill_npi", "NA").alias("bill_npi")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(again).alias("readmitted")
    )
    return counts.withColumn("readmit_rate", F.col("readmitted") / F.col("stays"))
