"""One query per operator of the library, each over whole warehouse tables.

The studies are compositions of a small vocabulary: scans and sinks, code and
period filters, lookups and membership joins, per-key snapshots, conditional
and distinct aggregates, pair listings and reconciliations. Each query here
applies one of them on its own to full tables with the studies' defaults, so
every operator can be read, timed and checked against plain SQL in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import CHRONIC_TYPES, MaternityStudy, OpioidStudy
from claimlens.functions import codes as fc
from claimlens.functions import dates as fd
from claimlens.functions import expressions as fx
from claimlens.operators import aggregates as agg
from claimlens.operators import joins as oj
from claimlens.operators import pairs as op
from claimlens.operators import snapshots as osn
from claimlens.plans import claims, maternity
from claimlens.plans.parameters import save_runs, saved_periods
from claimlens.session import shared_dir
from claimlens.sources.codes import code_set
from claimlens.sources.sinks import extract_period as copy_period
from claimlens.sources.sinks import read_saved, replace_table, staged, table_path
from claimlens.sources.tables import ClaimTables

YEAR = OpioidStudy().period
MAT = MaternityStudy()


def _t(spark: SparkSession, folder: str) -> ClaimTables:
    return ClaimTables(spark, folder)


# Scans, sources, sinks ----------------------------------------------------------------


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole claim line table, read with its declared schema."""
    return _t(spark, folder).claim_line


def code_set_inline(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines selected by an inline code set: delivery DRGs and delivery procedures.

    A line matches the DRG part through ``apr_drg`` and the procedure part
    through ``proc_cd_1``; one output row per matching (line, code type).
    """
    t = _t(spark, folder)
    codes = code_set(
        spark,
        [("DRG", c) for c in MAT.delivery_drgs] + [("PROC", c) for c in MAT.delivery_procedures],
    )
    lines = t.claim_line.select("claim_trans_id", "apr_drg", "proc_cd_1")
    by_drg = oj.join_codes(lines, "apr_drg", codes, "DRG").withColumn("code_type", F.lit("DRG"))
    by_proc = oj.join_codes(lines, "proc_cd_1", codes, "PROC").withColumn("code_type", F.lit("PROC"))
    return by_drg.unionByName(by_proc)


def replace_table_query(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Current claim lines of all years saved as a table (replacing an earlier one) and read back."""
    t = _t(spark, folder)
    return replace_table(claims.current_lines(t.claim_line), table_path(out_root, "current_claim_lines"))


def stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct members per claim source, from current lines staged once for both summaries.

    The summary is saved while the lines are staged; afterwards nothing of them stays in memory.
    """
    current = claims.current_lines(_t(spark, folder).claim_line).select("claim_trans_src_cd", "mbr_id")
    with staged(current, "current_claim_lines") as rows:
        lines = rows.groupBy("claim_trans_src_cd").agg(F.count(F.lit(1)).alias("lines"))
        members = spark.table("current_claim_lines").groupBy("claim_trans_src_cd").agg(F.count_distinct("mbr_id").alias("members"))
        summary = oj.join_back(lines, members, "claim_trans_src_cd", "left", null_groups=True)
        return replace_table(summary, table_path(shared_dir(spark), "claimlens", "stage_table"))


def extract_period(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnoses dated in 2021, copied to an extract table of their own and read back."""
    path = table_path(shared_dir(spark), "claimlens", "extract_period", "diagnoses")
    return copy_period(_t(spark, folder).claim_dx, "srv_dt", YEAR, path)[0]


# Projections, filters, predicates -----------------------------------------------------


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment columns renamed and extended with literals and derived values."""
    e = _t(spark, folder).enrollment
    return e.select(
        "mbr_id",
        F.col("calendar_date").alias("month"),
        F.lit("enrollment").alias("source"),
        (F.col("mbr_age") + 1).alias("age_next_year"),
        F.col("mc_ffs"),
    )


def filter_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines passing the inpatient delivery predicate (nested AND / OR, three-valued)."""
    src = F.col("claim_trans_src_cd")
    return _t(spark, folder).claim_line.where(
        (F.col("latest_trans_ind") == "Y")
        & (F.col("claim_class_cd") == "61")
        & ((src == "E") | ((src == "C") & fc.not_in_codes("rate_cd", MAT.excluded_ffs_rates)))
        & (
            fc.in_codes("pl_of_srv_bill_type_cd", MAT.inpatient_bill_types)
            | fc.in_codes("type_of_bill_digits_1_and_2_cd", MAT.inpatient_bill_types)
        )
        & (F.col("net_pd_amt_without_pgp") >= 0)
        & (F.col("claim_line_num") <= 3)
    )


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines served from 2021-01-01 00:00 to 2021-12-31 00:00 inclusive."""
    return _t(spark, folder).claim_line.where(fd.in_period("srv_dt", YEAR))


def filter_run_params(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines within the bounds of a saved run parameter record."""
    path = table_path(shared_dir(spark), "claimlens", "filter_run_params")
    save_runs(spark, path, "filter_run_params", [YEAR])
    (period,) = saved_periods(read_saved(spark, path))
    return _t(spark, folder).claim_line.where(fd.in_period("srv_dt", period))


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Fee-for-service lines whose rate is outside the excluded list; NULL rates fail."""
    return _t(spark, folder).claim_line.where(
        (F.col("claim_trans_src_cd") == "C") & fc.not_in_codes("rate_cd", MAT.excluded_ffs_rates)
    )


def filter_code_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis rows matching the measure-exclusion prefixes or exact codes."""
    return _t(spark, folder).claim_dx.where(
        fc.matches_codes("dx_cd", MAT.exclusion_prefixes, MAT.exclusion_exact)
    )


def filter_span_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Programme spans overlapping 2021; a NULL end never overlaps."""
    return _t(spark, folder).member_span.where(fd.overlaps("exc_beg_dt", "exc_end_dt", YEAR))


def filter_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current claim line versions and current active spans, counted per table."""
    t = _t(spark, folder)
    lines = claims.current_lines(t.claim_line).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "table_name", F.lit("claim_line")
    )
    spans = t.member_span.where(
        (F.col("latest_trans_ind") == "Y") & (F.col("exc_status_cd") == 1)
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit("member_span"))
    return lines.unionByName(spans).select("table_name", "n")


def filter_not_equal_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines whose payment type differs from 'A', NULL included."""
    return _t(spark, folder).claim_line.where(fx.differs("enct_pmt_type_cd", "A"))


def case_label(spark: SparkSession, folder: str) -> DataFrame:
    """Condition rows with their type label (NULL for non-chronic types) and a chronic flag."""
    mc = _t(spark, folder).member_condition
    return mc.select(
        "mbr_id",
        "edc_cd",
        "edc_type_cd",
        fx.label("edc_type_cd", CHRONIC_TYPES).alias("edc_type"),
        fx.flag(fc.in_codes("edc_type_cd", CHRONIC_TYPES.keys())).alias("chronic"),
    )


def null_test(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines with a flag for a missing billing NPI and the NPI shown as 'NA' when missing."""
    cl = _t(spark, folder).claim_line
    return cl.select(
        "claim_trans_id",
        fx.flag(F.col("bill_npi").isNull()).alias("npi_missing"),
        F.when(F.col("bill_npi").isNull(), F.lit("NA")).otherwise(F.col("bill_npi")).alias("bill_npi"),
    )


def header_amount_once(spark: SparkSession, folder: str) -> DataFrame:
    """Claim totals counted once per claim: the header amount on line 1, 0 on other lines."""
    cl = _t(spark, folder).claim_line
    return cl.groupBy("tcn").agg(
        F.sum(fx.header_amount("mc_tot_rpt_plan_pd_amt", "claim_line_num")).alias("claim_total")
    )


def paid_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Paid amount per line: plan-paid for encounters, net-paid for fee-for-service, else 0."""
    cl = _t(spark, folder).claim_line
    return cl.select(
        "claim_trans_id",
        "claim_trans_src_cd",
        fx.paid_by_source("claim_trans_src_cd", "mc_rpt_plan_pd_amt", "net_pd_amt_without_pgp").alias(
            "paid_amt"
        ),
    )


# Joins --------------------------------------------------------------------------------


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """All diagnoses joined to their claim line and to every name of its billing provider."""
    t = _t(spark, folder)
    lines = t.claim_line.select("claim_trans_id", "mbr_id", F.col("bill_npi").alias("npi"))
    found = t.claim_dx.select("claim_trans_id", "dx_cd").join(lines, "claim_trans_id", "inner").join(t.provider_npi, "npi", "inner")
    return found.select("mbr_id", "claim_trans_id", "dx_cd", "npi", "prov_name")


def join_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows joined to member month summaries on (mbr_id, calendar_date)."""
    t = _t(spark, folder)
    months = t.enrollment.groupBy("mbr_id", "calendar_date").agg(F.count(F.lit(1)).alias("rows_in_month"))
    return oj.join_back(
        t.enrollment.select("mbr_id", "calendar_date", "dual_ind"), months, ["mbr_id", "calendar_date"]
    )


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows at each member's last 2021 month, ties kept."""
    return claims.enrollment_last_month(_t(spark, folder).enrollment, YEAR)


def join_left_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Condition rows with descriptions of grouper version 2.10 (an ON-clause restriction)."""
    t = _t(spark, folder)
    described = oj.lookup(
        t.member_condition,
        t.condition_ref.select("edc_cd", "crg_grpr_version", "edc_desc", "mdc_desc"),
        "edc_cd",
        where=F.col("crg_grpr_version") == "2.10",
    )
    return described.select(*t.member_condition.columns, "edc_desc", "mdc_desc")


def join_left_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines with the billing NPI's primary class from a grouped lookup."""
    t = _t(spark, folder)
    lines = t.claim_line.select("claim_trans_id", "bill_npi")
    classed = oj.lookup(lines, maternity.primary_class(t.provider_class), {"bill_npi": "npi"})
    return classed.select("bill_npi", "claim_trans_id", "npi_prof_class_cd")


def flag_membership(spark: SparkSession, folder: str) -> DataFrame:
    """All claim lines flagged 1 when their claim carries a measure-excluding diagnosis."""
    t = _t(spark, folder)
    lines = t.claim_line.select("claim_trans_id", "tcn")
    return oj.flag_membership(lines, maternity.excluded_claims(t, MAT), "tcn", "excl_qm_denom")


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines that have at least one diagnosis row; never repeats a line."""
    t = _t(spark, folder)
    return oj.keep(t.claim_line, t.claim_dx, "claim_trans_id")


def join_code_set(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines joined to the excluded-rate code set; a code listed twice repeats its lines."""
    t = _t(spark, folder)
    codes = code_set(spark, [("RATE", c) for c in MAT.excluded_ffs_rates] + [("RATE", "3130")])
    return oj.join_codes(t.claim_line.select("claim_trans_id", "rate_cd"), "rate_cd", codes, "RATE")


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines of members with no programme span, with SQL NOT IN semantics."""
    t = _t(spark, folder)
    lines = t.claim_line.select("claim_trans_id", "mbr_id")
    return oj.exclude(lines, t.member_span.select("mbr_id"), "mbr_id", null_aware=True)


def join_anti_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines minus those of ambiguous deliveries, matched on (mbr_id, dsch_dt)."""
    t = _t(spark, folder)
    lines = maternity.delivery_lines(t, MAT)
    ambiguous = maternity.ambiguous_deliveries(lines, MAT)
    return oj.exclude_null_safe(lines, ambiguous, ["mbr_id", "dsch_dt"])


def join_self_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of a member's attribution lines less than 180 days apart."""
    t = _t(spark, folder)
    lines = maternity.attribution_claims(t, MAT).where(F.col("mbr_id").isNotNull()).select(
        "claim_trans_id", "mbr_id", "srv_dt", "bill_npi"
    )
    return op.event_pairs(lines, "mbr_id", "claim_trans_id", "srv_dt", "days", below_days=180)


def attach_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every identified member's claim lines with the member's line count and distinct NPI count."""
    lines = _t(spark, folder).claim_line.select("claim_trans_id", "mbr_id", "bill_npi")
    return agg.with_group_stats(lines, "mbr_id", "bill_npi", "n", "n_npi")


def join_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Members ever enrolled vs members with a claim line: union, one side only, both."""
    t = _t(spark, folder)
    return oj.reconcile(t.enrollment.select("mbr_id"), t.claim_line.select("mbr_id"), "mbr_id")


# Aggregations -------------------------------------------------------------------------


def agg_count_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net paid per source and class; an all-NULL sum stays NULL."""
    return _t(spark, folder).claim_line.groupBy("claim_trans_src_cd", "claim_class_cd").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_pd_amt_without_pgp").alias("net_paid")
    )


def agg_global(spark: SparkSession, folder: str) -> DataFrame:
    """One row over all lines: count, distinct members, total paid; one row even when empty."""
    return _t(spark, folder).claim_line.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("mbr_id").alias("members"),
        F.sum("net_pd_amt_without_pgp").alias("net_paid"),
    )


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members per plan over all claim lines; NULL members are not counted."""
    return _t(spark, folder).claim_line.groupBy("plan_id").agg(
        F.count_distinct("mbr_id").alias("members")
    )


def agg_multi_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct claims, members and service dates per billing NPI."""
    return _t(spark, folder).claim_line.groupBy("bill_npi").agg(
        F.count_distinct("tcn").alias("claims"),
        F.count_distinct("mbr_id").alias("members"),
        F.count_distinct("srv_dt").alias("service_times"),
    )


def agg_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (member, discharge) events per billing NPI; lines without a discharge count none."""
    cl = _t(spark, folder).claim_line
    return cl.groupBy("bill_npi").agg(agg.count_events("mbr_id", "dsch_dt").alias("discharges"))


def agg_distinct_if(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct discharges per NPI, all and cesarean only."""
    cl = _t(spark, folder).claim_line
    cesarean = fc.in_codes("apr_drg", MAT.cesarean_drgs)
    return cl.groupBy("bill_npi").agg(
        agg.count_events("mbr_id", "dsch_dt").alias("discharges"),
        agg.count_events("mbr_id", "dsch_dt", when=cesarean).alias("cesareans"),
    )


def agg_sum_if(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-paid per plan: all lines and encounter lines only (other rows count 0)."""
    cl = _t(spark, folder).claim_line
    return cl.groupBy("plan_id").agg(
        F.sum("mc_rpt_plan_pd_amt").alias("plan_paid"),
        agg.sum_if(F.col("claim_trans_src_cd") == "E", F.col("mc_rpt_plan_pd_amt")).alias(
            "encounter_plan_paid"
        ),
    )


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: first and last service time, lowest and highest line number and NPI."""
    return _t(spark, folder).claim_line.groupBy("mbr_id").agg(
        F.min("srv_dt").alias("first_srv_dt"),
        F.max("srv_dt").alias("last_srv_dt"),
        F.min("claim_line_num").alias("min_line"),
        F.max("claim_line_num").alias("max_line"),
        F.min("bill_npi").alias("min_npi"),
        F.max("bill_npi").alias("max_npi"),
    )


def agg_ever_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: dual in any month, and managed care in every month."""
    return _t(spark, folder).enrollment.groupBy("mbr_id").agg(
        agg.ever(F.col("dual_ind") == "Dual").alias("ever_dual"),
        agg.always(F.col("mc_ffs").startswith("M")).alias("always_managed"),
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (member, plan, delivery system) combinations of enrollment."""
    return _t(spark, folder).enrollment.select("mbr_id", "mc_plan_id", "mc_ffs").distinct()


def agg_filter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Claims (tcn) whose lines name more than one distinct billing NPI."""
    return agg.conflicts(_t(spark, folder).claim_line, "tcn", "bill_npi")


def agg_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines rolled up to events, then events counted per provider: the cesarean measure."""
    t = _t(spark, folder)
    events = maternity.delivery_events(maternity.delivery_lines(t, MAT), MAT)
    return maternity.csection_measure(events, t.provider_npi, MAT)


# Windows, sorts, unions ---------------------------------------------------------------


def window_latest_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's latest span of any kind: begin, then end descending; ties by code, provider."""
    spans = _t(spark, folder).member_span.select("mbr_id", "mbr_exc_cd", "prov_id", "exc_beg_dt", "exc_end_dt")
    return osn.latest_row(
        spans,
        "mbr_id",
        [("exc_beg_dt", "desc"), ("exc_end_dt", "desc"), ("mbr_exc_cd", "asc"), ("prov_id", "asc")],
    )


def window_first_event(spark: SparkSession, folder: str) -> DataFrame:
    """Lines flagged 1 at the member's earliest discharge (ties all 1), 0 without a discharge."""
    cl = _t(spark, folder).claim_line.select("claim_trans_id", "mbr_id", "dsch_dt")
    return osn.flag_first(cl, "mbr_id", "dsch_dt", "first_ind")


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per billing NPI, largest first, then by NPI."""
    return (
        _t(spark, folder)
        .claim_line.groupBy("bill_npi")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("bill_npi").asc_nulls_last())
    )


def union_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Member ids from three sources stacked with a source tag; duplicates kept."""
    t = _t(spark, folder)
    parts = {
        "enrollment": t.enrollment.select("mbr_id"),
        "claim_line": t.claim_line.select("mbr_id"),
        "member_span": t.member_span.select("mbr_id"),
    }
    stacked = None
    for tag, df in parts.items():
        tagged = df.withColumn("source", F.lit(tag))
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked


# Scalar functions ---------------------------------------------------------------------


def fn_left(spark: SparkSession, folder: str) -> DataFrame:
    """First four characters of each diagnosis code."""
    return _t(spark, folder).claim_dx.select("dx_cd", F.left("dx_cd", F.lit(4)).alias("dx4"))


def fn_substr(spark: SparkSession, folder: str) -> DataFrame:
    """Characters 2 to 4 of each diagnosis code (1-based)."""
    return _t(spark, folder).claim_dx.select("dx_cd", F.substring("dx_cd", 2, 3).alias("dx_2_4"))


def fn_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Member id and discharge time concatenated as text; NULL in, NULL out."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id", F.concat("mbr_id", F.col("dsch_dt").cast("string")).alias("delivery_key")
    )


def fn_nvl(spark: SparkSession, folder: str) -> DataFrame:
    """Missing NPIs as 'NA' and missing amounts as 0."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id",
        fx.nvl("bill_npi", "NA").alias("bill_npi"),
        F.coalesce("net_pd_amt_without_pgp", F.lit(0)).alias("net_paid"),
    )


def fn_cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Lines served on or after a text date cast to a timestamp without zone."""
    return _t(spark, folder).claim_line.where(
        F.col("srv_dt") >= F.lit("2021-01-01").cast("timestamp_ntz")
    ).select("claim_trans_id", "srv_dt")


def fn_current_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lines stamped with the run date (the session's current date)."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id", F.current_date().alias("run_dt")
    )


def fn_date_part(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month of each line's service time."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id", F.year("srv_dt").alias("year"), F.month("srv_dt").alias("month")
    )


def fn_timestamp_add(spark: SparkSession, folder: str) -> DataFrame:
    """Each discharge moved back five years, keeping the time of day; NULL in, NULL out."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id", "dsch_dt", fd.years_before("dsch_dt", 5).alias("lookback_start")
    )


def fn_datediff(spark: SparkSession, folder: str) -> DataFrame:
    """Signed calendar days from service to discharge; NULL without either."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id", fd.day_gap("srv_dt", "dsch_dt").alias("days")
    )


def fn_abs(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute calendar days between service and discharge; NULL without either."""
    return _t(spark, folder).claim_line.select(
        "claim_trans_id", F.abs(fd.day_gap("srv_dt", "dsch_dt")).alias("days")
    )


def fn_decimal_add(spark: SparkSession, folder: str) -> DataFrame:
    """Fee-for-service plus managed-care paid per cost record, NULLs taken as 0."""
    return _t(spark, folder).cost_claim.select(
        "tcn", fx.add_nulls_as_zero("ffs_pd", "mc_pd").alias("tot_pd")
    )
