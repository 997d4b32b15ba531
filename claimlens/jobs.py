"""Runnable jobs: each takes a session and the folder holding the warehouse tables.

Every job reads ``{folder}/{table}.parquet`` with the declared schemas, runs with
the study's default parameters and returns a DataFrame. Jobs that save tables
write them under the session's shared folder (``spark.checkpoint.dir``), in a
sub-folder named after the job, replacing what an earlier run left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DisabilityStudy, MaternityStudy, OpioidStudy
from claimlens.plans import (
    claims,
    coverage,
    disability,
    episodes,
    likeness,
    maternity,
    opioid,
    parameters,
    quality,
    reconciliation,
    treatment,
    vocabulary,
)
from claimlens.session import shared_dir
from claimlens.sources.sinks import replace_table, table_path
from claimlens.sources.tables import ClaimTables

OPIOID = OpioidStudy()


def output_root(spark: SparkSession, job: str) -> str:
    return table_path(shared_dir(spark), "claimlens", job)


# Shared selections -------------------------------------------------------------------


def current_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current claim line versions served in 2021."""
    t = ClaimTables(spark, folder)
    return claims.current_claim_lines(t.claim_line, OPIOID.period)


def claims_with_diagnosis_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with a 2021 diagnosis from the cesarean-measure exclusion list.

    That list mixes three-, four- and five-character prefixes with exact codes.
    """
    t = ClaimTables(spark, folder)
    return claims.claims_with_diagnosis_codes(
        t.claim_line,
        t.claim_dx,
        OPIOID.period,
        prefixes=MATERNITY.exclusion_prefixes,
        exact=MATERNITY.exclusion_exact,
    )


def enrollment_last_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's enrollment rows at the last enrolled month of 2021."""
    t = ClaimTables(spark, folder)
    return claims.enrollment_last_month(t.enrollment, OPIOID.period)


def member_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per member enrolled in 2021: last month, member months, ever dual."""
    t = ClaimTables(spark, folder)
    return claims.member_period_summary(t.enrollment, OPIOID.period)


def enrollment_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's spans of continuous coverage, from all enrollment months."""
    return coverage.enrollment_spans(ClaimTables(spark, folder).enrollment)


def claims_outside_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of 2021 by how the service month relates to the member's enrollment.

    The lines of members who weren't enrolled are saved as the table ``claims_outside_coverage`` for follow-up.
    """
    t = ClaimTables(spark, folder)
    lines = coverage.coverage_status(t.claim_line, t.enrollment, OPIOID.period)
    path = table_path(output_root(spark, "claims_outside_coverage"), "claims_outside_coverage")
    replace_table(lines.where(F.col("status") != "COVERED"), path)
    return coverage.coverage_report(lines)


# Opioid use disorder study -----------------------------------------------------------


def oud_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    return opioid.state_cohort(t, OPIOID)


def oud_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    return opioid.enrollment_report(opioid.state_cohort(t, OPIOID))


def oud_enrollment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct state OUD cohort members per calendar year, dual status and enrollment type."""
    return opioid.enrollment_by_year(ClaimTables(spark, folder), OPIOID)


def oud_conditions_statewide(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    return opioid.statewide_conditions(t, opioid.state_cohort(t, OPIOID), OPIOID)


def oud_county_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    return opioid.county_cohort(t, OPIOID)


def oud_conditions_county(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    return opioid.county_conditions(t, opioid.county_cohort(t, OPIOID), OPIOID)


def oud_chronic_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole opioid study, saving its tables; returns the saved state cohort."""
    t = ClaimTables(spark, folder)
    return opioid.run_study(t, output_root(spark, "oud_chronic_study"), OPIOID).state_cohort


# Maternity study ---------------------------------------------------------------------

MATERNITY = MaternityStudy()


def mat_excluded_claims(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.excluded_claims(ClaimTables(spark, folder), MATERNITY)


def mat_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.delivery_lines(ClaimTables(spark, folder), MATERNITY)


def mat_ambiguous_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    lines = maternity.delivery_lines(ClaimTables(spark, folder), MATERNITY)
    return maternity.ambiguous_deliveries(lines, MATERNITY)


def mat_delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    lines = maternity.delivery_lines(ClaimTables(spark, folder), MATERNITY)
    return maternity.delivery_events(lines, MATERNITY)


def mat_csection_measure(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    events = maternity.delivery_events(maternity.delivery_lines(t, MATERNITY), MATERNITY)
    return maternity.csection_measure(events, t.provider_npi, MATERNITY)


def mat_provider_class(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.primary_class(ClaimTables(spark, folder).provider_class)


def mat_professional_summary(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.professional_summary(ClaimTables(spark, folder), MATERNITY)


def mat_provider_class_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.class_conflicts(ClaimTables(spark, folder).provider_class)


def mat_plan_volume(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.plan_volume(ClaimTables(spark, folder), MATERNITY)


def mat_attribution_claims(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.attribution_claims(ClaimTables(spark, folder), MATERNITY)


def _lanes(spark: SparkSession, folder: str) -> DataFrame:
    claims_df = maternity.attribution_claims(ClaimTables(spark, folder), MATERNITY)
    return maternity.with_lanes(claims_df, MATERNITY)


def mat_lane_single_claim(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.lane_rows(_lanes(spark, folder), 1)


def mat_lane_single_provider(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.lane_rows(_lanes(spark, folder), 2)


def mat_lane_separate_events(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.lane_rows(_lanes(spark, folder), 3)


def mat_claim_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.claim_pairs(_lanes(spark, folder))


def mat_unresolved_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.unresolved_pairs(_lanes(spark, folder), MATERNITY)


def mat_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution rows, saved (replacing an earlier run) and read back."""
    path = table_path(output_root(spark, "mat_attribution"), "mat_attribution")
    return replace_table(maternity.attribution(_lanes(spark, folder)), path)


def mat_provider_csection(spark: SparkSession, folder: str) -> DataFrame:
    """Cesarean rates of the delivery providers that the saved attribution names, 2019 to 2021."""
    lines = maternity.delivery_lines(ClaimTables(spark, folder), MATERNITY)
    return maternity.provider_csection(maternity.delivery_events(lines, MATERNITY), mat_attribution(spark, folder), MATERNITY)


def mat_unattributed_claims(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.unattributed_claims(maternity.attribution_claims(ClaimTables(spark, folder), MATERNITY), MATERNITY)


def mat_attribution_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.attribution_coverage(maternity.attribution_claims(ClaimTables(spark, folder), MATERNITY), MATERNITY)


def mat_lane_counts(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.lane_counts(maternity.attribution(_lanes(spark, folder)), MATERNITY)


def mat_provider_panel(spark: SparkSession, folder: str) -> DataFrame:
    return maternity.provider_panel(maternity.attribution(_lanes(spark, folder)), MATERNITY)


def mat_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    lines = maternity.delivery_lines(t, MATERNITY)
    attributed = maternity.attribution(_lanes(spark, folder))
    return maternity.reconciliation(lines, attributed, MATERNITY)


def maternity_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole maternity study; returns the saved attribution table."""
    t = ClaimTables(spark, folder)
    return maternity.run_study(t, output_root(spark, "maternity_study"), MATERNITY).attribution


# Disability study (steps that need no code set) --------------------------------------

DISABILITY = DisabilityStudy()


def idd_waiver_spans(spark: SparkSession, folder: str) -> DataFrame:
    return disability.waiver_spans(ClaimTables(spark, folder), DISABILITY)


def idd_waiver_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return disability.waiver_cohort(ClaimTables(spark, folder), DISABILITY)


def idd_cost_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return disability.cost_snapshot(ClaimTables(spark, folder), DISABILITY)


def idd_care_spans(spark: SparkSession, folder: str) -> DataFrame:
    return disability.care_spans(ClaimTables(spark, folder), DISABILITY)


def active_programme_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Active spans of the waiver and care-coordination codes overlapping 2021."""
    t = ClaimTables(spark, folder)
    codes = DISABILITY.waiver_span_codes + DISABILITY.care_span_codes
    return claims.active_programme_spans(t.member_span, codes, DISABILITY.period)


def chronic_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Chronic condition counts at 2021-12-31 for the members enrolled in 2021."""
    t = ClaimTables(spark, folder)
    cohort = claims.enrollment_in_period(t.enrollment, DISABILITY.period).select("mbr_id")
    return claims.chronic_condition_counts(
        cohort, t.member_condition, t.condition_ref, DISABILITY.period.end
    )


def cost_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The 2021 cost extract, written as a table (replacing an earlier one) and read back.

    The number of rows that landed is saved beside it as the one-row table ``cost_extract_count``.
    """
    t = ClaimTables(spark, folder)
    root = output_root(spark, "cost_extract")
    extract, landed = disability.cost_extract(t, DISABILITY, table_path(root, "cost_extract"))
    replace_table(spark.createDataFrame([(landed,)], "row_count long"), table_path(root, "cost_extract_count"))
    return extract


def cost_extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The 2021 cost extract against the current claim lines, claim by claim."""
    t = ClaimTables(spark, folder)
    extract = disability.cost_extract_rows(t, DISABILITY)
    return reconciliation.cost_extract_reconciliation(t.claim_line, extract, DISABILITY.period)


def study_parameter_record(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter records of the three studies with their in-period input sizes."""
    return parameters.study_runs(ClaimTables(spark, folder))


# Data checks -------------------------------------------------------------------------


def enrollment_duplicate_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enrollment_duplicate_months(ClaimTables(spark, folder).enrollment)


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = ClaimTables(spark, folder)
    return quality.lookup_key_conflicts(
        {
            "provider_npi": (t.provider_npi, ["npi"]),
            "condition_ref": (t.condition_ref, ["edc_cd", "crg_grpr_version"]),
            "cost_run": (t.cost_run, ["prog_aud_id"]),
        }
    )


def claim_input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the claim line files; returns the good rows (bad rows are quarantined)."""
    result = quality.validate_claim_lines(
        spark, f"{folder.rstrip('/')}/claim_line.parquet", output_root(spark, "claim_input_validation")
    )
    return result.validated


def saved_current_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current claim lines of all years saved as a table under the shared folder and read back."""
    return vocabulary.replace_table_query(spark, folder, output_root(spark, "replace_table"))


def oud_condition_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """County against statewide chronic condition shares among members with OUD, 2021."""
    return opioid.condition_comparison(ClaimTables(spark, folder), OPIOID)


def mat_csection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Preventable and overall cesarean rates per encounter flag, year and hospital."""
    t = ClaimTables(spark, folder)
    events = maternity.delivery_events(maternity.delivery_lines(t, MATERNITY), MATERNITY)
    return maternity.csection_rates(maternity.csection_measure(events, t.provider_npi, MATERNITY))


# Episodes and outcomes ---------------------------------------------------------------


def mat_episode_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost before, at and after the delivery of each maternity episode of 2019 to 2021."""
    return episodes.episode_cost(ClaimTables(spark, folder), MATERNITY)


def inpatient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals' shares of inpatient stays that another stay follows within 30 days, per year."""
    return episodes.readmissions(episodes.hospital_stays(ClaimTables(spark, folder).claim_line))


def oud_treatment_start(spark: SparkSession, folder: str) -> DataFrame:
    """Members newly diagnosed with opioid use disorder in 2021 and how soon further care followed."""
    return treatment.treatment_start(ClaimTables(spark, folder), OPIOID)


def idd_lookalike_score(spark: SparkSession, folder: str) -> DataFrame:
    """How much each adult enrolled in 2021 resembles waiver members."""
    path = table_path(output_root(spark, "idd_lookalike_score"), "member_codes")
    return likeness.likeness_scores(ClaimTables(spark, folder), DISABILITY, path)
