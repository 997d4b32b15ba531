"""Adults with an intellectual or developmental disability outside the waiver ("lookalikes").

Evidence: active waiver spans and current in-period claim lines with a
disability diagnosis. Cohorts: diagnosed adults with no waiver span
(lookalikes) and adult waiver members (comparison); "adult" means no in-period
month at an age under 21. The member base holds every enrolled member with a
cost-model row, flagged by cohort, and feeds the enrollment, spend, condition
and care-coordination reports. Diagnosis and waiver rate codes come from the
programme's code set; the study has no built-in list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DisabilityStudy, Period
from claimlens.functions.dates import date_lit, in_period
from claimlens.functions.expressions import add_nulls_as_zero
from claimlens.operators.joins import (
    exclude,
    flag_membership,
    flag_memberships,
    join_back,
    join_codes,
    keep,
    lookup,
)
from claimlens.operators.snapshots import latest_row
from claimlens.plans.claims import (
    active_programme_spans,
    chronic_condition_counts,
    current_claim_lines,
    enrollment_in_period,
    young_members,
)
from claimlens.plans.parameters import parameter_record, save_runs, saved_periods
from claimlens.schemas import COST_MEASURES, ENROLLMENT_ATTRIBUTES, MEMBER_COST
from claimlens.sources.codes import codes_of
from claimlens.sources.sinks import extract_period, replace_table, replace_tables, table_path
from claimlens.sources.tables import ClaimTables

LOOKALIKE = "IDD LOOKALIKE"
WAIVER = "OPWDD"
OTHER = "OTHER"
NOT_ENROLLED = "NOT ENROLLED"

MEMBER_BASE_COLUMNS = (
    "mbr_id",
    "cohort_ind",
    "comparison_ind",
    "dual_ind",
    "member_months",
    "calendar_date",
    *ENROLLMENT_ATTRIBUTES,
    *COST_MEASURES,
)


# Evidence and cohorts -----------------------------------------------------------------


def waiver_spans(t: ClaimTables, cfg: DisabilityStudy) -> DataFrame:
    """Current active waiver spans overlapping the period; repeated rows stay."""
    return active_programme_spans(t.member_span, cfg.waiver_span_codes, cfg.period).select(
        "mbr_id", "mbr_exc_cd", "exc_beg_dt", "exc_end_dt"
    )


def care_spans(t: ClaimTables, cfg: DisabilityStudy) -> DataFrame:
    """Current active care-coordination spans overlapping the period."""
    return active_programme_spans(t.member_span, cfg.care_span_codes, cfg.period).select(
        "mbr_id", "mbr_exc_cd", "prov_id", "exc_beg_dt", "exc_end_dt"
    )


def diagnosed_members(t: ClaimTables, codes: DataFrame, cfg: DisabilityStudy) -> DataFrame:
    """Members with current in-period lines carrying a listed diagnosis dated in the period.

    Both the diagnosis date and the line date are tested. Counts: distinct
    claims, lines and line service times (two times on one day count twice).
    """
    dx_codes = codes_of(codes, cfg.dx_code_type)
    dx = t.claim_dx.where(in_period("srv_dt", cfg.period)).select("claim_trans_id", "dx_cd")
    hit_lines = dx.join(dx_codes, dx["dx_cd"] == dx_codes["code"], "left_semi").select(
        "claim_trans_id"
    )
    lines = current_claim_lines(t.claim_line, cfg.period).where(F.col("mbr_id").isNotNull())
    qualifying = keep(lines.select("claim_trans_id", "tcn", "mbr_id", "srv_dt"), hit_lines, "claim_trans_id")
    return qualifying.groupBy("mbr_id").agg(
        F.count_distinct("tcn").alias("n_tcn"),
        F.count_distinct("claim_trans_id").alias("n_ctid"),
        F.count_distinct("srv_dt").alias("n_srv_dt"),
    )


def lookalike_cohort(
    t: ClaimTables,
    codes: DataFrame,
    cfg: DisabilityStudy,
    diagnosed: DataFrame | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Diagnosed members with no waiver span and no in-period month under the minimum age.

    Members never enrolled in the period pass the age rule. Span and enrollment
    member ids are never NULL, so the anti joins equal ``NOT IN``.
    """
    diagnosed = diagnosed if diagnosed is not None else diagnosed_members(t, codes, cfg)
    spans = spans if spans is not None else waiver_spans(t, cfg)
    # Both steps keep one row per member (``diagnosed`` is a member aggregate).
    kept = exclude(diagnosed, spans, "mbr_id", unique=True)
    kept = exclude(kept, young_members(t.enrollment, cfg.period, cfg.min_age), "mbr_id", unique=True)
    return kept.select("mbr_id", "n_tcn")


def waiver_cohort(t: ClaimTables, cfg: DisabilityStudy, spans: DataFrame | None = None) -> DataFrame:
    """Distinct waiver members with no in-period month under the minimum age."""
    spans = spans if spans is not None else waiver_spans(t, cfg)
    members = spans.select("mbr_id").distinct()
    return exclude(
        members, young_members(t.enrollment, cfg.period, cfg.min_age), "mbr_id", unique=True
    )


def cost_snapshot(t: ClaimTables, cfg: DisabilityStudy) -> DataFrame:
    """Member cost rows of the latest run ending at the period end, for one model variant.

    An inner join to the run table, as the warehouse query does; the run
    table is tiny, so Spark broadcasts it.
    """
    runs = t.cost_run.where(
        (F.col("latest_msr_per_aud_ind") == "Y")
        & (F.col("srv_end_dt") == date_lit(cfg.period.end))
    ).select("prog_aud_id")
    costs = t.member_cost.where(
        (F.col("crg_model") == cfg.cost_model)
        & (F.col("price_type_cd") == cfg.price_type)
        & (F.col("mcaid_prog_type_cd") == cfg.programme_type)
    )
    return costs.join(runs, "prog_aud_id", "inner").select(*MEMBER_COST.fieldNames())


def member_base(
    t: ClaimTables,
    cfg: DisabilityStudy,
    lookalikes: DataFrame,
    waiver_members: DataFrame,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Every member enrolled in the period with a cost snapshot row, flagged by cohort.

    Per member: last in-period month, member months (rows, so a repeated month
    counts twice) and dual in any month; one output row per last-month
    enrollment row and cost snapshot row. The member aggregate combines on the
    map side; both cohort flags come from one stacked key set and one join.
    """
    enrolled = enrollment_in_period(t.enrollment, cfg.period)
    summary = enrolled.groupBy(F.col("mbr_id").alias("s_mbr_id")).agg(
        F.max("calendar_date").alias("last_month"),
        F.count(F.lit(1)).alias("member_months"),
        F.max(F.when(F.col("dual_ind") == "Dual", 1).otherwise(0)).alias("ever_dual"),
    )
    last_rows = enrolled.join(
        summary,
        (enrolled["mbr_id"] == summary["s_mbr_id"])
        & (enrolled["calendar_date"] == summary["last_month"]),
        "inner",
    ).select(
        "mbr_id",
        F.col("ever_dual").alias("dual_ind"),
        "member_months",
        "calendar_date",
        *ENROLLMENT_ATTRIBUTES,
    )
    snapshot = snapshot if snapshot is not None else cost_snapshot(t, cfg)
    with_cost = last_rows.join(snapshot.select("mbr_id", *COST_MEASURES), "mbr_id", "inner")
    flagged = flag_memberships(
        with_cost, "mbr_id", {"cohort_ind": lookalikes, "comparison_ind": waiver_members}
    )
    return flagged.select(*MEMBER_BASE_COLUMNS)


def cohort_transitions(
    t: ClaimTables, codes: DataFrame, cfg: DisabilityStudy, periods: tuple[Period, Period]
) -> DataFrame:
    """How many members went from each group in the first period to each in the second, with their share of the former.

    The groups are the study's cohorts, others enrolled, and those not enrolled. The cohorts of both periods are
    stacked with their rank, so one aggregate finds each member's group in either period.
    """
    groups = (LOOKALIKE, WAIVER, OTHER, NOT_ENROLLED)
    found = []
    for place, period in enumerate(periods):
        study = replace(cfg, period=period)
        spans = waiver_spans(t, study)
        ranked = (
            lookalike_cohort(t, codes, study, spans=spans),
            waiver_cohort(t, study, spans),
            enrollment_in_period(t.enrollment, period),
        )
        for rank, members in enumerate(ranked):
            ranks = [F.lit(rank if i == place else len(ranked)).alias(side) for i, side in enumerate(("from", "to"))]
            found.append(members.select("mbr_id", *ranks))
    members = reduce(DataFrame.unionByName, found).groupBy("mbr_id").agg(F.min("from").alias("from"), F.min("to").alias("to"))
    names = F.array(*map(F.lit, groups))
    counts = members.groupBy(F.get(names, F.col("from")).alias("from_group"), F.get(names, F.col("to")).alias("to_group")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # At most one row per two groups is left here.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_group")))


# Reports ------------------------------------------------------------------------------


def cohort_crosstab(base: DataFrame) -> DataFrame:
    """Member base rows by lookalike and comparison flags."""
    return base.groupBy("cohort_ind", "comparison_ind").agg(F.count(F.lit(1)).alias("n"))


def cohort_group(cohort_ind: str = "cohort_ind", comparison_ind: str | None = None):
    """'IDD LOOKALIKE' for lookalikes, else 'OPWDD' (or 'OTHER' when the comparison flag is given)."""
    expr = F.when(F.col(cohort_ind) == 1, F.lit(LOOKALIKE))
    if comparison_ind is None:
        return expr.otherwise(F.lit(WAIVER))
    return expr.when(F.col(comparison_ind) == 1, F.lit(WAIVER)).otherwise(F.lit(OTHER))


def study_members(base: DataFrame) -> DataFrame:
    """Member base rows in either cohort, with their cohort group."""
    return base.where((F.col("cohort_ind") == 1) | (F.col("comparison_ind") == 1)).withColumn(
        "cohort_group", cohort_group()
    )


def enrollment_report(base: DataFrame) -> DataFrame:
    """Study member rows and summed member months by group, dual flag, delivery system, type, plan."""
    return (
        study_members(base)
        .groupBy("cohort_group", "dual_ind", "mc_ffs", "enrollment", "plan_name_std")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("member_months").alias("mm"))
    )


def cost_comparison(base: DataFrame) -> DataFrame:
    """Cost per member month of each cohort group, from the member base's cost measures.

    Sums run over member base rows, as the enrollment report's member months
    do; per-member-month figures divide by those member months.
    """
    members = study_members(base)
    months = F.sum("member_months")
    total = F.sum("act_tot_amt")
    medical = F.sum("act_tot_medc_amt")
    return members.groupBy("cohort_group").agg(
        F.count_distinct("mbr_id").alias("members"),
        months.alias("member_months"),
        total.alias("act_tot_amt"),
        medical.alias("act_tot_medc_amt"),
        (total.cast("double") / F.nullif(months, F.lit(0))).alias("tot_amt_pmpm"),
        (medical.cast("double") / F.nullif(months, F.lit(0))).alias("tot_medc_amt_pmpm"),
    )


def waiver_claims(t: ClaimTables, codes: DataFrame, cfg: DisabilityStudy) -> DataFrame:
    """Distinct claims with a current in-period line billed at a waiver rate; any source."""
    rates = codes_of(codes, cfg.rate_code_type)
    lines = current_claim_lines(t.claim_line, cfg.period).where(F.col("tcn").isNotNull())
    hits = lines.select("tcn", "rate_cd").join(rates, lines["rate_cd"] == rates["code"], "left_semi")
    return hits.select("tcn").distinct()


def cost_extract_rows(t: ClaimTables, cfg: DisabilityStudy) -> DataFrame:
    """The period's categorised claim cost records, all eleven columns, without saving them."""
    return t.cost_claim.where(in_period("srv_dt", cfg.period))


def cost_extract(t: ClaimTables, cfg: DisabilityStudy, path: str) -> tuple[DataFrame, int]:
    """The period's categorised claim cost records, written as a table; returns it and its count."""
    return extract_period(t.cost_claim, "srv_dt", cfg.period, path)


def spend_by_category(base: DataFrame, extract: DataFrame, claims: DataFrame) -> DataFrame:
    """Study members' distinct claims and paid amount by group, traits, category and source.

    The cost records meet the study members first, so only those members' records are shuffled by
    claim to find out whether it is a waiver service. It is one as a whole when any of its lines is.
    """
    members = study_members(base).select("mbr_id", "cohort_group", "dual_ind", "mc_ffs", "enrollment")
    records = extract.select("mbr_id", "tcn", "level_1_category", "claim_trans_src_cd", "ffs_pd", "mc_pd")
    joined = flag_membership(records.join(members, "mbr_id", "inner"), claims, "tcn", "waiver_claim")
    category = F.when(F.col("waiver_claim") == 1, F.lit("OPWDD WAIVER SERVICE")).otherwise(
        F.col("level_1_category")
    )
    return joined.groupBy(
        "cohort_group",
        "dual_ind",
        "mc_ffs",
        "enrollment",
        category.alias("category"),
        "claim_trans_src_cd",
    ).agg(
        F.count_distinct("tcn").alias("n_claims"),
        F.sum(add_nulls_as_zero("ffs_pd", "mc_pd")).alias("tot_pd"),
    )


def spend_by_rate(
    t: ClaimTables, base: DataFrame, codes: DataFrame, rate_ref: DataFrame, cfg: DisabilityStudy
) -> DataFrame:
    """Study members' current in-period fee-for-service waiver-rate lines and net paid, by rate.

    A rate code listed twice in the code set counts its lines twice, as the
    warehouse join does.
    """
    lines = current_claim_lines(t.claim_line, cfg.period).where(
        F.col("claim_trans_src_cd") == "C"
    ).select("mbr_id", "rate_cd", "net_pd_amt_without_pgp")
    coded = join_codes(lines, "rate_cd", codes, cfg.rate_code_type)
    members = study_members(base).select("mbr_id", "cohort_group", "dual_ind")
    joined = coded.join(members, "mbr_id", "inner")
    described = lookup(joined, rate_ref.select("rate_cd", "rate_desc"), "rate_cd")
    return described.groupBy("cohort_group", "dual_ind", "rate_cd", "rate_desc").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_pd_amt_without_pgp").alias("tot_pd")
    )


def conditions(t: ClaimTables, base: DataFrame, cfg: DisabilityStudy) -> DataFrame:
    """Study members per chronic condition in the disability-related categories, by strata."""
    counts = chronic_condition_counts(
        study_members(base),
        t.member_condition,
        t.condition_ref,
        cfg.period.end,
        strata=("cohort_group", "dual_ind", "mc_ffs", "enrollment"),
        mdc_codes=cfg.mdc_codes,
    )
    return counts.orderBy(F.col("edc_type").desc())


def latest_care_span(spans: DataFrame) -> DataFrame:
    """Each member's latest care span: begin, then end date descending.

    Spans with equal dates are broken by code, then provider, ascending with
    NULLs last, so the pick is repeatable.
    """
    return latest_row(
        spans,
        "mbr_id",
        [("exc_beg_dt", "desc"), ("exc_end_dt", "desc"), ("mbr_exc_cd", "asc"), ("prov_id", "asc")],
    )


def care_enrollment(
    spans: DataFrame, base: DataFrame, provider_name: DataFrame, cfg: DisabilityStudy
) -> DataFrame:
    """Member base rows with a care span, by group (incl. 'OTHER'), code, provider and name."""
    latest = latest_care_span(spans)
    # The latest span is one row per member straight out of an aggregate; joining
    # it back keeps a member with many base rows splittable.
    joined = join_back(
        base.select("mbr_id", "cohort_ind", "comparison_ind", "dual_ind"), latest, "mbr_id", "inner"
    )
    names = provider_name.where(F.col("prov_name_type_cd") == cfg.provider_name_type).select(
        "prov_id", "prov_name"
    )
    named = lookup(joined, names, "prov_id")
    return named.groupBy(
        cohort_group("cohort_ind", "comparison_ind").alias("cohort_group"),
        "dual_ind",
        "mbr_exc_cd",
        "prov_id",
        "prov_name",
    ).agg(F.count(F.lit(1)).alias("n"))


# The whole study ----------------------------------------------------------------------


@dataclass
class DisabilityResult:
    member_base: DataFrame
    saved: dict[str, DataFrame]
    reports: dict[str, DataFrame]
    extract_rows: int


def run_study(
    t: ClaimTables,
    codes: DataFrame,
    rate_ref: DataFrame,
    provider_name: DataFrame,
    out_root: str,
    cfg: DisabilityStudy = DisabilityStudy(),
    run_date: dt.date | None = None,
    run: DataFrame | None = None,
) -> DisabilityResult:
    """Save evidence, cohorts, member base and waiver claims; deliver the six reports.

    The run is first saved as a parameter record (``idd_run``) and every step takes its period from the saved
    row. Pass an earlier or edited record as ``run`` to have its period instead of that of ``cfg``.

    Every saved table replaces the previous run's, and each step reads the
    saved tables of the steps before it, so a rerun after a stop rewrites the
    same contents and no step recomputes another's lineage.
    """
    if run is None:
        run = parameter_record(t.spark, "idd_lookalike_study", cfg.period, run_date)
    run = replace_table(run, table_path(out_root, "idd_run"))
    (period,) = saved_periods(run)
    cfg = replace(cfg, period=period)
    # Steps whose inputs are all source tables run side by side, then each
    # dependent step starts from the tables saved before it.
    first = replace_tables(
        {
            "idd_codes": codes,
            "idd_waiver_spans": waiver_spans(t, cfg),
            "cost_extract": cost_extract_rows(t, cfg),
        },
        out_root,
    )
    code_table, spans, extract = first["idd_codes"], first["idd_waiver_spans"], first["cost_extract"]
    extract_rows = extract.count()
    second = replace_tables(
        {
            "idd_diagnosed_members": diagnosed_members(t, code_table, cfg),
            "idd_waiver_cohort": waiver_cohort(t, cfg, spans),
            "idd_waiver_claims": waiver_claims(t, code_table, cfg),
        },
        out_root,
    )
    diagnosed, waiver_members, claims = (
        second["idd_diagnosed_members"],
        second["idd_waiver_cohort"],
        second["idd_waiver_claims"],
    )
    lookalikes = replace_table(
        lookalike_cohort(t, code_table, cfg, diagnosed, spans), table_path(out_root, "idd_lookalike_cohort")
    )
    base = replace_table(
        member_base(t, cfg, lookalikes, waiver_members), table_path(out_root, "idd_member_base")
    )
    saved = {"idd_run": run, **first, **second, "idd_lookalike_cohort": lookalikes, "idd_member_base": base}
    reports = {
        "idd_cohort_crosstab": cohort_crosstab(base),
        "idd_enrollment": enrollment_report(base),
        "idd_spend_by_category": spend_by_category(base, extract, claims),
        "idd_spend_by_rate": spend_by_rate(t, base, code_table, rate_ref, cfg),
        "idd_conditions": conditions(t, base, cfg),
        "idd_care_enrollment": care_enrollment(care_spans(t, cfg), base, provider_name, cfg),
    }
    delivered = replace_tables(reports, table_path(out_root, "reports"))
    # Files are read back in no fixed order.
    delivered["idd_conditions"] = delivered["idd_conditions"].orderBy(F.col("edc_type").desc())
    return DisabilityResult(member_base=base, saved=saved, reports=delivered, extract_rows=extract_rows)


def run_backfill(
    t: ClaimTables,
    codes: DataFrame,
    out_root: str,
    periods: Sequence[Period],
    cfg: DisabilityStudy = DisabilityStudy(),
    run_date: dt.date | None = None,
) -> DataFrame:
    """Build the member base of several periods and report how both cohorts' size and cost develop.

    One parameter record per run is saved first. Each run then takes its period from its saved row and saves its
    member base in a folder named after it, so a rerun, also of other periods, replaces only its own.
    """
    saved = saved_periods(save_runs(t.spark, table_path(out_root, "idd_runs"), "idd_study_backfill", periods, run_date))
    bases = {}
    for period in saved:
        study = replace(cfg, period=period)
        spans = waiver_spans(t, study)
        lookalikes = lookalike_cohort(t, codes, study, spans=spans)
        bases[f"{period.start}_{period.end}"] = member_base(t, study, lookalikes, waiver_cohort(t, study, spans))
    tables = replace_tables(bases, table_path(out_root, "idd_member_base"))
    reports = [
        run_costs(base).select(date_lit(period.start).alias("start_dt"), date_lit(period.end).alias("end_dt"), "*")
        for period, base in zip(saved, tables.values(), strict=True)
    ]
    return reduce(DataFrame.unionByName, reports)


def run_costs(base: DataFrame) -> DataFrame:
    """Members, member months and cost of each cohort in one run's member base."""
    months, total = F.sum("member_months"), F.sum("act_tot_amt")
    return study_members(base).groupBy("cohort_group").agg(
        F.count_distinct("mbr_id").alias("members"),
        months.alias("member_months"),
        total.cast("decimal(30,2)").alias("tot_amt"),
        (total.cast("double") / months).alias("cost_per_month"),
    )
