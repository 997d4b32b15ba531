"""Selections over claims, enrollment and programme spans shared by all studies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import CHRONIC_TYPES, CONDITION_REF_VERSION, Period
from claimlens.functions.codes import in_codes, matches_codes
from claimlens.functions.dates import date_lit, in_period, in_period_dates, overlaps
from claimlens.functions.expressions import label
from claimlens.operators.joins import join_back
from claimlens.operators.snapshots import latest_snapshot


def current_lines(claim_line: DataFrame) -> DataFrame:
    """Current versions only: ``latest_trans_ind`` exactly 'Y' (NULL and 'N' drop out)."""
    return claim_line.where(F.col("latest_trans_ind") == "Y")


def current_claim_lines(claim_line: DataFrame, period: Period) -> DataFrame:
    """Current claim lines with ``srv_dt`` in the period, columns unchanged."""
    return current_lines(claim_line).where(in_period("srv_dt", period))


def matching_diagnoses(
    claim_dx: DataFrame,
    period: Period,
    prefixes: Sequence[str] = (),
    exact: Sequence[str] = (),
) -> DataFrame:
    """Diagnosis rows dated in the period whose code matches the prefixes or exact codes."""
    return claim_dx.where(in_period("srv_dt", period) & matches_codes("dx_cd", prefixes, exact))


def claims_with_diagnosis_codes(
    claim_line: DataFrame,
    claim_dx: DataFrame,
    period: Period,
    prefixes: Sequence[str] = (),
    exact: Sequence[str] = (),
) -> DataFrame:
    """Current lines having a matching in-period diagnosis, with the number of matching rows.

    Diagnoses are counted per line id before the join, so the join carries one
    row per line; the line's own date is not tested. The counts are joined back
    with ``join_back`` so that many copies of one line id can still be split.
    """
    counts = (
        matching_diagnoses(claim_dx, period, prefixes, exact)
        .groupBy("claim_trans_id")
        .agg(F.count(F.lit(1)).alias("n_dx"))
    )
    lines = current_lines(claim_line).select("claim_trans_id", "tcn", "mbr_id")
    return join_back(lines, counts, "claim_trans_id", "inner").select(
        "claim_trans_id", "tcn", "mbr_id", "n_dx"
    )


def active_programme_spans(member_span: DataFrame, codes: Sequence[str], period: Period) -> DataFrame:
    """Current (latest 'Y'), active (status 1) spans of the given codes overlapping the period.

    A NULL end never overlaps; open spans carry ``9999-12-31``. Repeated rows stay.
    """
    return member_span.where(
        in_codes("mbr_exc_cd", codes)
        & (F.col("exc_status_cd") == 1)
        & (F.col("latest_trans_ind") == "Y")
        & overlaps("exc_beg_dt", "exc_end_dt", period)
    )


def enrollment_in_period(enrollment: DataFrame, period: Period) -> DataFrame:
    return enrollment.where(in_period_dates("calendar_date", period))


def enrollment_last_month(enrollment: DataFrame, period: Period) -> DataFrame:
    """Every enrollment row at each member's last in-period month; repeated months stay."""
    return latest_snapshot(enrollment_in_period(enrollment, period), "mbr_id", "calendar_date", wide=True)


def member_period_summary(enrollment: DataFrame, period: Period) -> DataFrame:
    """Per enrolled member: last month, member months (rows) and dual in any month."""
    return (
        enrollment_in_period(enrollment, period)
        .groupBy("mbr_id")
        .agg(
            F.max("calendar_date").alias("calendar_date"),
            F.count(F.lit(1)).alias("member_months"),
            F.max(F.when(F.col("dual_ind") == "Dual", 1).otherwise(0)).alias("ever_dual"),
        )
    )


def young_members(enrollment: DataFrame, period: Period, min_age: int) -> DataFrame:
    """Members with any in-period month at an age under ``min_age``."""
    return enrollment_in_period(enrollment, period).where(F.col("mbr_age") < min_age).select(
        "mbr_id"
    )


def chronic_condition_counts(
    cohort: DataFrame,
    member_condition: DataFrame,
    condition_ref: DataFrame,
    period_end,
    strata: Sequence[str] = (),
    mdc_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct cohort members per chronic condition at a period end, with descriptions.

    ``cohort`` holds ``mbr_id`` and the ``strata`` columns (repeats allowed).
    Conditions are counted before the descriptions are attached: a condition
    code described twice at the grouper version yields one row per description
    pair, each with the same count, exactly as grouping after the lookup would.
    """
    strata = list(strata)
    members = cohort.select("mbr_id", *strata).distinct()
    conditions = member_condition.where(
        (F.col("per_end_dt") == date_lit(period_end))
        & in_codes("edc_type_cd", CHRONIC_TYPES.keys())
    )
    if mdc_codes is not None:
        conditions = conditions.where(in_codes("mdc_cd", mdc_codes))
    counts = (
        join_back(conditions.select("mbr_id", "edc_cd", "mdc_cd", "edc_type_cd"), members, "mbr_id")
        .groupBy(*strata, "edc_cd", "mdc_cd", "edc_type_cd")
        .agg(F.count_distinct("mbr_id").alias("n"))
    )
    descriptions = (
        condition_ref.where(F.col("crg_grpr_version") == CONDITION_REF_VERSION)
        .select("edc_cd", "edc_desc", "mdc_desc")
        .distinct()
    )
    return counts.join(descriptions, "edc_cd", "left").select(
        *strata,
        "edc_cd",
        "edc_desc",
        "mdc_cd",
        "mdc_desc",
        label("edc_type_cd", CHRONIC_TYPES).alias("edc_type"),
        "n",
    )
