"""Runnable jobs of the disability study, from the warehouse's code set, rate and provider name tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.config import DisabilityStudy, Period
from claimlens.jobs import output_root
from claimlens.operators.joins import keep
from claimlens.plans import disability
from claimlens.plans.claims import current_lines
from claimlens.sources.codes import codes_of, read_code_set
from claimlens.sources.tables import ClaimTables

STUDY = DisabilityStudy()


def _inputs(spark: SparkSession, folder: str) -> tuple[ClaimTables, DataFrame]:
    t = ClaimTables(spark, folder)
    return t, t.table("code_set")


def _base(t: ClaimTables, codes: DataFrame) -> DataFrame:
    spans = disability.waiver_spans(t, STUDY)
    lookalikes = disability.lookalike_cohort(t, codes, STUDY, spans=spans)
    waiver_members = disability.waiver_cohort(t, STUDY, spans)
    return disability.member_base(t, STUDY, lookalikes, waiver_members)


def idd_diagnosed_members(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.diagnosed_members(t, codes, STUDY)


def idd_lookalike_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.lookalike_cohort(t, codes, STUDY)


def idd_member_base(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return _base(t, codes)


def idd_cohort_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.cohort_crosstab(_base(t, codes))


def idd_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.enrollment_report(_base(t, codes))


def idd_waiver_claims(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.waiver_claims(t, codes, STUDY)


def idd_spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    extract = disability.cost_extract_rows(t, STUDY)
    return disability.spend_by_category(
        _base(t, codes), extract, disability.waiver_claims(t, codes, STUDY)
    )


def idd_spend_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.spend_by_rate(t, _base(t, codes), codes, t.table("rate_ref"), STUDY)


def idd_conditions(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.conditions(t, _base(t, codes), STUDY)


def idd_care_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.care_enrollment(
        disability.care_spans(t, STUDY), _base(t, codes), t.table("provider_name"), STUDY
    )


def idd_lookalike_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole study; returns the saved member base."""
    t, codes = _inputs(spark, folder)
    result = disability.run_study(
        t,
        codes,
        t.table("rate_ref"),
        t.table("provider_name"),
        output_root(spark, "idd_lookalike_study"),
        STUDY,
    )
    return result.member_base


def waiver_rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current claim lines of all years billed at a waiver rate of a code set that is kept as CSV."""
    t, codes = _inputs(spark, folder)
    path = output_root(spark, f"code_set-{uuid.uuid4().hex}")
    codes.write.csv(path, header=True)
    rates = codes_of(read_code_set(spark, path), STUDY.rate_code_type).withColumnRenamed("code", "rate_cd")
    return keep(current_lines(t.claim_line).select("claim_trans_id", "rate_cd"), rates, "rate_cd")


def idd_cohort_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Members by their cohort in 2020 and in 2021."""
    t, codes = _inputs(spark, folder)
    return disability.cohort_transitions(t, codes, STUDY, (Period.year(2020), Period.year(2021)))


def idd_study_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Size and cost of both cohorts in each of the years 2019 to 2021, whose member bases are saved."""
    t, codes = _inputs(spark, folder)
    periods = [Period.year(year) for year in (2019, 2020, 2021)]
    return disability.run_backfill(t, codes, output_root(spark, "idd_study_backfill"), periods, STUDY)


def idd_cost_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t, codes = _inputs(spark, folder)
    return disability.cost_comparison(_base(t, codes))
