"""Continuous enrollment, and payments for services outside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import Period
from claimlens.functions.expressions import paid_by_source
from claimlens.operators.joins import join_back
from claimlens.operators.spans import consecutive_runs
from claimlens.plans.claims import current_claim_lines


def month_number(day: Column) -> Column:
    """Calendar months counted on across years."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_start(number: Column) -> Column:
    return F.make_date((F.floor(number / 12)).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def enrollment_spans(enrollment: DataFrame) -> DataFrame:
    """Each member's spans of continuous coverage, with their first and last day and their months.

    Any row covers its calendar month, and one missing month ends a span. Continuous-enrollment rules
    ("covered for the year before") then test a single span.
    """
    runs = consecutive_runs(enrollment, "mbr_id", month_number(F.col("calendar_date")))
    return runs.select(
        "mbr_id",
        _month_start(F.col("first")).alias("span_start"),
        F.last_day(_month_start(F.col("last"))).alias("span_end"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("months"),
    )


def coverage_status(claim_line: DataFrame, enrollment: DataFrame, period: Period) -> DataFrame:
    """The period's current claim lines with a ``status`` that says how the service month relates to the member's enrollment.

    COVERED; BEFORE the first or AFTER the last enrolled month; in a GAP between; NEVER ENROLLED; or NO MEMBER on the line.
    Enrollment outside the period counts too.
    """
    lines = current_claim_lines(claim_line, period)
    months = enrollment.groupBy("mbr_id").agg(F.collect_set(month_number(F.col("calendar_date"))).alias("__months"))
    month = month_number(F.col("srv_dt"))
    status = (
        F.when(F.col("mbr_id").isNull(), "NO MEMBER")
        .when(F.col("__months").isNull(), "NEVER ENROLLED")
        .when(F.array_contains("__months", month), "COVERED")
        .when(month < F.array_min("__months"), "BEFORE")
        .when(month > F.array_max("__months"), "AFTER")
        .otherwise("GAP")
    )
    return join_back(lines, months, "mbr_id", "left").withColumn("status", status).drop("__months")


def coverage_report(lines: DataFrame) -> DataFrame:
    """Lines, members and paid amount by coverage status, claim source and plan."""
    paid = paid_by_source("claim_trans_src_cd", "mc_rpt_plan_pd_amt", "net_pd_amt_without_pgp")
    return lines.groupBy("status", "claim_trans_src_cd", "plan_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("mbr_id").alias("n_members"),
        F.coalesce(F.sum(paid), F.lit(0)).cast("decimal(30,2)").alias("paid"),
    )
