"""Chronic conditions among members with opioid use disorder, statewide and in one county.

The state cohort is diagnosis based: members enrolled in the period with a
current claim line carrying an in-period opioid use disorder diagnosis,
described by their last enrolled month. The county cohort takes the given
monthly residence flag instead. The reports count distinct members per
enrollment stratum and per chronic condition; the two cohorts are never joined
or turned into rates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import OpioidStudy
from claimlens.functions.codes import matches_codes
from claimlens.functions.dates import in_own_year_period, in_period_dates
from claimlens.operators.joins import keep
from claimlens.plans.claims import (
    chronic_condition_counts,
    current_lines,
    enrollment_in_period,
    matching_diagnoses,
)
from claimlens.operators.snapshots import latest_snapshot
from claimlens.sources.sinks import replace_table, replace_tables, table_path
from claimlens.sources.tables import ClaimTables


def diagnosis_hits(t: ClaimTables, cfg: OpioidStudy) -> DataFrame:
    """One row (mbr_id) per qualifying diagnosis row on a current claim line."""
    dx = matching_diagnoses(t.claim_dx, cfg.period, prefixes=cfg.dx_prefixes).select(
        "claim_trans_id"
    )
    lines = current_lines(t.claim_line).where(F.col("mbr_id").isNotNull()).select(
        "claim_trans_id", "mbr_id"
    )
    return dx.join(lines, "claim_trans_id", "inner").select("mbr_id")


def state_cohort(t: ClaimTables, cfg: OpioidStudy = OpioidStudy()) -> DataFrame:
    """Members with an in-period OUD diagnosis, with last-month dual status and enrollment type.

    One row per (last-month enrollment row, qualifying diagnosis row): repeated
    diagnoses and repeated last months repeat the member, as the study's saved
    cohort always has. The diagnosis side is computed once and joined to the
    members' last months; narrowing enrollment to diagnosed members first would
    recompute the claim-line join for each of its uses, which costs more than
    the enrollment aggregate it saves.
    """
    hits = diagnosis_hits(t, cfg)
    last = latest_snapshot(
        enrollment_in_period(t.enrollment, cfg.period), "mbr_id", "calendar_date"
    ).select("mbr_id", "dual_ind", "enrollment")
    return last.join(hits, "mbr_id", "inner").select("mbr_id", "dual_ind", "enrollment")


def enrollment_report(cohort: DataFrame) -> DataFrame:
    """Distinct cohort members per (dual_ind, enrollment); NULL is a value of its own."""
    return cohort.groupBy("dual_ind", "enrollment").agg(F.count_distinct("mbr_id").alias("n"))


def statewide_conditions(t: ClaimTables, cohort: DataFrame, cfg: OpioidStudy = OpioidStudy()) -> DataFrame:
    """Distinct state cohort members per chronic condition, by dual status and enrollment type."""
    counts = chronic_condition_counts(
        cohort,
        t.member_condition,
        t.condition_ref,
        cfg.period.end,
        strata=("dual_ind", "enrollment"),
    )
    return counts.orderBy(F.col("n").desc())


def enrollment_by_year(t: ClaimTables, cfg: OpioidStudy = OpioidStudy()) -> DataFrame:
    """The state cohort's enrollment report for every calendar year, in one pass.

    Each year is a study period of its own: members enrolled that year with a
    current claim line carrying an opioid use disorder diagnosis dated in the
    year, counted by the dual status and enrollment type of their last enrolled
    month of the year. A year's row equals the single-year report for it.
    Diagnoses are reduced to distinct (member, year) keys before they meet
    enrollment, and the last months are found per (member, year), so the work
    is one scan of each table however many years the data spans.
    """
    dx = t.claim_dx.where(
        matches_codes("dx_cd", cfg.dx_prefixes) & in_own_year_period("srv_dt")
    ).select("claim_trans_id", F.year("srv_dt").alias("year"))
    lines = current_lines(t.claim_line).where(F.col("mbr_id").isNotNull()).select(
        "claim_trans_id", "mbr_id"
    )
    hits = dx.join(lines, "claim_trans_id", "inner").select("mbr_id", "year")
    months = t.enrollment.select(
        "mbr_id", "calendar_date", "dual_ind", "enrollment", F.year("calendar_date").alias("year")
    )
    last = latest_snapshot(months, ["mbr_id", "year"], "calendar_date")
    members = keep(last, hits, ["mbr_id", "year"])
    return (
        members.groupBy("year", "dual_ind", "enrollment")
        .agg(F.count_distinct("mbr_id").alias("n"))
        .orderBy("year", "dual_ind", "enrollment")
    )


def county_cohort(t: ClaimTables, cfg: OpioidStudy = OpioidStudy()) -> DataFrame:
    """Distinct members flagged with OUD while resident in the county in some period month.

    The county name is compared exactly, so 'erie' or 'ERIE ' do not match.
    """
    return (
        t.county_month.where(
            in_period_dates("month", cfg.period)
            & (F.col("mbr_res_county") == cfg.county)
            & (F.col("oud_ind") == 1)
        )
        .select("mbr_id")
        .distinct()
    )


def county_conditions(t: ClaimTables, cohort: DataFrame, cfg: OpioidStudy = OpioidStudy()) -> DataFrame:
    """Distinct county cohort members per chronic condition."""
    counts = chronic_condition_counts(cohort, t.member_condition, t.condition_ref, cfg.period.end)
    return counts.orderBy(F.col("n").desc())


def condition_comparison(
    t: ClaimTables,
    cfg: OpioidStudy = OpioidStudy(),
    state: DataFrame | None = None,
    county: DataFrame | None = None,
) -> DataFrame:
    """County vs statewide prevalence of each chronic condition among members with OUD.

    Both cohorts are stacked with a side tag and counted in one pass over the
    condition table; each side's count is turned into a share of that side's
    distinct members, so the county can be read against the state. The share
    ratio is NULL when the condition does not occur statewide.
    """
    state = state if state is not None else state_cohort(t, cfg)
    county = county if county is not None else county_cohort(t, cfg)
    members = (
        state.select("mbr_id").distinct().withColumn("side", F.lit("state"))
        .unionByName(county.select("mbr_id").distinct().withColumn("side", F.lit("county")))
    )
    counts = chronic_condition_counts(
        members, t.member_condition, t.condition_ref, cfg.period.end, strata=("side",)
    )
    keys = ["edc_cd", "edc_desc", "mdc_cd", "mdc_desc", "edc_type"]
    wide = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "county", F.col("n"))), F.lit(0)).alias("county_n"),
        F.coalesce(F.sum(F.when(F.col("side") == "state", F.col("n"))), F.lit(0)).alias("state_n"),
    )
    county_size = members.where(F.col("side") == "county").select(F.count(F.lit(1))).scalar()
    state_size = members.where(F.col("side") == "state").select(F.count(F.lit(1))).scalar()
    county_share = F.col("county_n") / F.nullif(county_size, F.lit(0))
    state_share = F.col("state_n") / F.nullif(state_size, F.lit(0))
    return wide.select(
        *keys,
        "county_n",
        county_size.alias("county_members"),
        county_share.alias("county_share"),
        "state_n",
        state_size.alias("state_members"),
        state_share.alias("state_share"),
        (county_share / F.nullif(state_share, F.lit(0.0))).alias("share_ratio"),
    ).orderBy(F.col("county_n").desc(), F.col("state_n").desc())


@dataclass
class OpioidResult:
    state_cohort: DataFrame
    county_cohort: DataFrame
    enrollment: DataFrame
    statewide_conditions: DataFrame
    county_conditions: DataFrame


def run_study(t: ClaimTables, out_root: str, cfg: OpioidStudy = OpioidStudy()) -> OpioidResult:
    """Save both cohorts (replacing earlier runs) and deliver the three reports.

    Reports are computed from the saved cohorts and written beside them, so a
    rerun after a stop rewrites every table from scratch and ends in the same
    state as one clean run.
    """
    state = replace_table(state_cohort(t, cfg), table_path(out_root, "oud_state_cohort"))
    county = replace_table(county_cohort(t, cfg), table_path(out_root, "oud_county_cohort"))
    reports = {
        "oud_enrollment": enrollment_report(state),
        "oud_conditions_statewide": statewide_conditions(t, state, cfg),
        "oud_conditions_county": county_conditions(t, county, cfg),
    }
    saved = replace_tables(reports, table_path(out_root, "reports"))
    return OpioidResult(
        state_cohort=state,
        county_cohort=county,
        enrollment=saved["oud_enrollment"],
        statewide_conditions=saved["oud_conditions_statewide"].orderBy(F.col("n").desc()),
        county_conditions=saved["oud_conditions_county"].orderBy(F.col("n").desc()),
    )
