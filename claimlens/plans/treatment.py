"""How soon members newly diagnosed with opioid use disorder receive further care."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import OpioidStudy
from claimlens.functions.codes import matches_codes
from claimlens.functions.dates import in_period, ts_lit
from claimlens.functions.expressions import flag
from claimlens.operators.joins import exclude, join_back, keep
from claimlens.plans.claims import current_lines
from claimlens.plans.coverage import enrollment_spans
from claimlens.sources.tables import ClaimTables

#: A diagnosis is new without another in so many days before it.
CLEAR_DAYS = 365
#: Care within so many days is a timely start.
START_DAYS = 14


def treatment_start(t: ClaimTables, cfg: OpioidStudy = OpioidStudy()) -> DataFrame:
    """Newly diagnosed members with their first diagnosis of the period and the first care that followed.

    Care is any mental health or substance use record from that day on, also past the period, unless its claim is one that
    made the diagnosis. ``covered`` tells whether enrollment spans the clear days before and the start days after without a
    gap, as otherwise an earlier diagnosis or care may have been paid for elsewhere.
    """
    since, until = cfg.period.start - dt.timedelta(days=CLEAR_DAYS), cfg.period.end + dt.timedelta(days=1)
    dx = t.claim_dx.where(
        matches_codes("dx_cd", cfg.dx_prefixes) & (F.col("srv_dt") >= ts_lit(since)) & (F.col("srv_dt") < ts_lit(until))
    ).select("claim_trans_id", F.col("srv_dt").alias("dx_dt"))
    lines = current_lines(t.claim_line).where(F.col("mbr_id").isNotNull()).select("claim_trans_id", "tcn", "mbr_id")
    found = dx.join(lines, "claim_trans_id")
    # Whatever lies before the period lies before the first diagnosis in it, so the latest of those tells if it is new.
    members = found.groupBy("mbr_id").agg(
        F.to_date(F.min(F.when(in_period("dx_dt", cfg.period), F.col("dx_dt")))).alias("index_dt"),
        F.to_date(F.max(F.when(F.col("dx_dt") < ts_lit(cfg.period.start), F.col("dx_dt")))).alias("earlier_dt"),
    )
    old = F.coalesce(F.datediff("index_dt", "earlier_dt") <= CLEAR_DAYS, F.lit(False))
    new = members.where(F.col("index_dt").isNotNull() & ~old).select("mbr_id", "index_dt")

    care = t.cost_claim.where((F.col("mental_health_substance_use_disorder_ind") == 1) & (F.col("srv_dt") >= ts_lit(cfg.period.start)))
    care = join_back(care.select("mbr_id", "tcn", F.to_date("srv_dt").alias("care_dt")), new, "mbr_id").where("care_dt >= index_dt")
    diagnosing = found.select("tcn", F.to_date("dx_dt").alias("index_dt"))
    first = exclude(care, diagnosing, ["tcn", "index_dt"]).groupBy("mbr_id").agg(F.min("care_dt").alias("care_dt"))

    spans = enrollment_spans(keep(t.enrollment.select("mbr_id", "calendar_date"), new, "mbr_id")).join(new, "mbr_id")
    whole = (F.col("span_start") <= F.date_sub("index_dt", CLEAR_DAYS)) & (F.col("span_end") >= F.date_add("index_dt", START_DAYS))
    covered = spans.where(whole).select("mbr_id", F.lit(1).alias("covered"))  # spans are apart, so at most one is long enough
    days = F.datediff("care_dt", "index_dt")
    return new.join(first, "mbr_id", "left").join(covered, "mbr_id", "left").select(
        "mbr_id",
        "index_dt",
        "care_dt",
        days.alias("days_to_care"),
        flag(days <= START_DAYS).alias("started_14d"),
        F.coalesce("covered", F.lit(0)).alias("covered"),
    )
