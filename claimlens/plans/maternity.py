"""Maternity care: preventable cesarean measure, delivery billing and provider attribution.

Hospital side: current inpatient delivery lines since five years before the
period, flagged for measure-excluding diagnoses and for the member's first
birth, rolled up to one event per delivery and billing provider, then counted
per encounter flag, year and provider. Professional side: global obstetric
care lines, summarised per provider and plan, and used to attribute each
member's delivery to a provider in one of three lanes, with pair listings and
audits for what the lanes leave out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import MaternityStudy
from claimlens.functions.codes import in_codes, not_in_codes
from claimlens.functions.dates import date_lit, in_period, in_range, in_year
from claimlens.functions.expressions import differs, flag, header_amount, nvl, paid_by_source
from claimlens.operators.aggregates import conflicts, ever, sum_if
from claimlens.operators.joins import (
    flag_membership,
    join_back,
    keep,
    lookup,
    reconcile,
)
from claimlens.operators.nearest import attach_nearest
from claimlens.operators.pairs import event_pairs
from claimlens.operators.snapshots import flag_first
from claimlens.plans.claims import current_lines, matching_diagnoses
from claimlens.sources.sinks import replace_table, replace_tables, table_path
from claimlens.sources.tables import ClaimTables

ATTRIBUTION_COLUMNS = (
    "claim_trans_id",
    "claim_trans_src_cd",
    "mbr_id",
    "srv_dt",
    "proc_cd_1",
    "bill_npi",
    "npi_prof_class_cd",
)

# Hospital measure ---------------------------------------------------------------------


def excluded_claims(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Claims (tcn) with a current line carrying an in-period measure-excluding diagnosis."""
    dx = matching_diagnoses(
        t.claim_dx, cfg.period, cfg.exclusion_prefixes, cfg.exclusion_exact
    ).select("claim_trans_id")
    lines = current_lines(t.claim_line).where(F.col("tcn").isNotNull()).select(
        "claim_trans_id", "tcn"
    )
    return keep(lines, dx, "claim_trans_id").select("tcn").distinct()


def inpatient_deliveries(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Current inpatient delivery lines discharged from five years before the period to its end.

    A fee-for-service line needs a rate outside the excluded list (a NULL rate
    fails, as ``NOT IN`` does).
    """
    source = F.col("claim_trans_src_cd")
    lookback = cfg.period.shifted_start(-cfg.lookback_years)
    return t.claim_line.where(
        (F.col("latest_trans_ind") == "Y")
        & (F.col("claim_class_cd") == cfg.inpatient_class)
        & (
            (source == "E")
            | ((source == "C") & not_in_codes("rate_cd", cfg.excluded_ffs_rates))
        )
        & (
            in_codes("pl_of_srv_bill_type_cd", cfg.inpatient_bill_types)
            | in_codes("type_of_bill_digits_1_and_2_cd", cfg.inpatient_bill_types)
        )
        & in_codes("apr_drg", cfg.delivery_drgs)
        & in_range("dsch_dt", lookback, cfg.period.end)
    ).select(
        "claim_trans_id",
        "claim_trans_src_cd",
        "mbr_id",
        "bill_npi",
        "dsch_dt",
        "apr_drg",
        "tcn",
        "claim_line_num",
        "net_pd_amt_without_pgp",
        "mc_tot_rpt_plan_pd_amt",
    )


def delivery_lines(
    t: ClaimTables, cfg: MaternityStudy = MaternityStudy(), excluded: DataFrame | None = None
) -> DataFrame:
    """The inpatient delivery lines with their measure exclusion and first-birth flags.

    ``first_birth_ind`` marks lines at the member's earliest discharge among
    these lines, before any other filter.
    """
    if excluded is None:
        excluded = excluded_claims(t, cfg)
    lines = flag_membership(inpatient_deliveries(t, cfg), excluded, "tcn", "excl_qm_denom")
    lines = flag_first(lines, "mbr_id", "dsch_dt", "first_birth_ind", null_safe=True)
    return lines.select(
        "claim_trans_id",
        "claim_trans_src_cd",
        "mbr_id",
        "bill_npi",
        "dsch_dt",
        "apr_drg",
        "excl_qm_denom",
        "first_birth_ind",
        "net_pd_amt_without_pgp",
        header_amount("mc_tot_rpt_plan_pd_amt", "claim_line_num")
        .cast("decimal(20,2)")
        .alias("mc_tot_rpt_plan_pd_amt"),
    )


def _provider_events(lines: DataFrame, cfg: MaternityStudy) -> DataFrame:
    """Lines rolled up per (bill_npi, mbr_id, dsch_dt); a NULL NPI is a group of its own."""
    return lines.groupBy("bill_npi", "mbr_id", "dsch_dt").agg(
        F.min("first_birth_ind").alias("first_birth_ind"),
        ever(F.col("claim_trans_src_cd") == "E").alias("encounter"),
        F.max("excl_qm_denom").alias("excl_qm_denom"),
        ever(in_codes("apr_drg", cfg.cesarean_drgs)).alias("cesarean"),
        F.sum("net_pd_amt_without_pgp").alias("net_pd_amt_without_pgp"),
        F.sum("mc_tot_rpt_plan_pd_amt").alias("mc_tot_rpt_plan_pd_amt"),
    )


def _deliveries(lines: DataFrame, cfg: MaternityStudy) -> DataFrame:
    """One row per delivery (mbr_id, dsch_dt) that keeps its provider events together.

    ``n_npi`` counts the billing NPIs. ``named`` is the event of the only one if there is one, and ``unnamed``
    that of the lines without an NPI; each of them is NULL if there is none.
    """
    events = _provider_events(lines, cfg)
    event = F.struct(*[c for c in events.columns if c not in ("mbr_id", "dsch_dt")])
    named = F.col("bill_npi").isNotNull()
    return events.groupBy("mbr_id", "dsch_dt").agg(
        F.count("bill_npi").alias("n_npi"),
        F.max(F.when(named, event)).alias("named"),
        F.max(F.when(~named, event)).alias("unnamed"),
    )


def ambiguous_deliveries(lines: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Deliveries (mbr_id, dsch_dt) whose lines name no billing NPI or more than one."""
    return _deliveries(lines, cfg).where(F.col("n_npi") != 1).select("mbr_id", "dsch_dt")


def delivery_events(lines: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """One row per unambiguous delivery and billing provider, with flags and summed amounts.

    Lines are rolled up to provider events and those to deliveries, which carry their events along.
    Ambiguous deliveries drop out by their count of NPIs, without a second pass over the lines.
    """
    clear = _deliveries(lines, cfg).where(F.col("n_npi") == 1)
    events = clear.select("mbr_id", "dsch_dt", F.explode(F.array_compact(F.array("named", "unnamed"))).alias("event"))
    return events.select(
        "event.bill_npi",
        "mbr_id",
        "dsch_dt",
        "event.first_birth_ind",
        "event.encounter",
        "event.excl_qm_denom",
        "event.cesarean",
        "event.net_pd_amt_without_pgp",
        "event.mc_tot_rpt_plan_pd_amt",
    )


def csection_measure(
    events: DataFrame, provider_npi: DataFrame, cfg: MaternityStudy = MaternityStudy()
) -> DataFrame:
    """Discharges, cesareans and the first-birth denominator and numerator per provider and year.

    An event is one delivery of its provider, so deliveries are counted as rows (those without a member id only
    count in the money). Names join the finished counts. Each of a provider's names gets its
    counts, and a name that is listed twice doubles the money but not the counts.
    """
    cesarean = F.col("cesarean") == 1
    denominator = (F.col("excl_qm_denom") == 0) & (F.col("first_birth_ind") == 1)
    numerator = denominator & cesarean
    amount, known = F.col("mc_tot_rpt_plan_pd_amt"), F.col("mbr_id").isNotNull()
    counts = events.where(in_period("dsch_dt", cfg.period)).groupBy("encounter", F.year("dsch_dt").alias("year"), "bill_npi").agg(
        F.count_if(known).alias("discharges"),
        F.count_if(known & cesarean).alias("csection_discharges"),
        F.count_if(known & denominator).alias("prev_csect_den"),
        F.count_if(known & numerator).alias("prev_csect_num"),
        F.sum(amount).alias("mc_tot_rpt_plan_pd_amt"),
        sum_if(cesarean, amount).alias("csect_mc_tot_rpt_plan_pd_amt"),
        sum_if(denominator, amount).alias("prev_csect_den_mc_tot_rpt_plan_pd_amt"),
        sum_if(numerator, amount).alias("prev_csect_num_mc_tot_rpt_plan_pd_amt"),
    )
    names = provider_npi.groupBy(F.col("npi").alias("bill_npi"), "prov_name").agg(F.count(F.lit(1)).alias("listed"))
    named = lookup(counts, names, "bill_npi")
    money = [c for c in counts.columns if c.endswith("_amt")]
    return named.select(
        "encounter",
        "year",
        nvl("bill_npi", "NA").alias("bill_npi"),
        nvl("prov_name", "NA").alias("prov_name"),
        "discharges",
        "csection_discharges",
        "prev_csect_den",
        "prev_csect_num",
        *[(F.col(c) * nvl("listed", 1)).cast("decimal(38,2)").alias(c) for c in money],
    )


def csection_rates(measure: DataFrame) -> DataFrame:
    """Cesarean rates from the measure parts, per encounter flag, year and provider.

    ``preventable_csection_rate`` is the first-birth numerator over its
    denominator and ``csection_rate`` all cesareans over all discharges; each is
    NULL when its denominator is 0.
    """
    def ratio(num: str, den: str):
        return (F.col(num) / F.nullif(F.col(den), F.lit(0))).cast("double")

    return measure.select(
        "encounter",
        "year",
        "bill_npi",
        "prov_name",
        "discharges",
        "csection_discharges",
        "prev_csect_den",
        "prev_csect_num",
        ratio("prev_csect_num", "prev_csect_den").alias("preventable_csection_rate"),
        ratio("csection_discharges", "discharges").alias("csection_rate"),
    )


# Professional reports -----------------------------------------------------------------


def primary_class(provider_class: DataFrame) -> DataFrame:
    """Each NPI's greatest class code among rows flagged primary ('Y')."""
    return (
        provider_class.where((F.col("npi_prim_prof_ind") == "Y") & F.col("npi").isNotNull())
        .groupBy("npi")
        .agg(F.max("npi_prof_class_cd").alias("npi_prof_class_cd"))
    )


def class_conflicts(provider_class: DataFrame) -> DataFrame:
    """NPIs with more than one distinct primary class: ``n`` primary rows, ``u`` classes."""
    return conflicts(provider_class.where(F.col("npi_prim_prof_ind") == "Y"), "npi", "npi_prof_class_cd")


def professional_lines(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Global obstetric care lines in the period, current or superseded.

    A payment type that is NULL or anything but the excluded one passes.
    """
    return t.claim_line.where(
        in_period("srv_dt", cfg.period)
        & (F.col("claim_class_cd") == cfg.professional_class)
        & in_codes("proc_cd_1", cfg.delivery_procedures)
        & differs("enct_pmt_type_cd", cfg.excluded_payment_type)
    )


def _with_class(lines: DataFrame, provider_class: DataFrame) -> DataFrame:
    return lookup(lines, primary_class(provider_class), {"bill_npi": "npi"})


def professional_summary(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Lines, claims, members and paid amount per encounter flag, NPI, class and year."""
    lines = _with_class(
        professional_lines(t, cfg).select(
            "bill_npi",
            "claim_trans_src_cd",
            "srv_dt",
            "tcn",
            "mbr_id",
            "mc_rpt_plan_pd_amt",
            "net_pd_amt_without_pgp",
        ),
        t.provider_class,
    )
    return lines.groupBy(
        flag(F.col("claim_trans_src_cd") == "E").alias("encounter"),
        nvl("bill_npi", "NA").alias("bill_npi"),
        nvl("npi_prof_class_cd", "NA").alias("npi_prof_class_cd"),
        F.year("srv_dt").alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_distinct("tcn").alias("claims"),
        F.count_distinct("mbr_id").alias("mbr"),
        F.sum(
            paid_by_source("claim_trans_src_cd", "mc_rpt_plan_pd_amt", "net_pd_amt_without_pgp")
        ).alias("paid_amt"),
    )


def plan_volume(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Encounter professional delivery lines per year, plan and procedure, with plan context.

    Plan names come from managed-care enrollment rows of any date (a plan with
    two names repeats its row); membership counts that year's December
    managed-care members. Only Decembers of the period's years can match a
    line's year, so only those months are read.
    """
    volume = (
        professional_lines(t, cfg)
        .where(F.col("claim_trans_src_cd") == "E")
        .groupBy(F.year("srv_dt").alias("year"), "plan_id", "proc_cd_1")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    managed = t.enrollment.where(F.col("mc_ffs").startswith("M"))
    names = managed.select("plan_name_std", "mc_plan_id").distinct()
    december = (
        managed.where(
            F.col("calendar_date").between(
                date_lit(cfg.period.start.replace(month=12, day=1)),
                date_lit(cfg.period.end.replace(month=12, day=31)),
            )
            & (F.month("calendar_date") == 12)
        )
        .groupBy(F.year("calendar_date").alias("enr_year"), "mc_plan_id")
        .agg(F.count_distinct("mbr_id").alias("n_mbr_enr"))
        .withColumnRenamed("mc_plan_id", "enr_plan_id")
    )
    with_names = volume.join(names, volume["plan_id"] == names["mc_plan_id"], "left")
    joined = with_names.join(
        december,
        (with_names["plan_id"] == december["enr_plan_id"]) & (with_names["year"] == december["enr_year"]),
        "left",
    )
    return joined.select("year", "plan_id", "proc_cd_1", "n", "plan_name_std", "n_mbr_enr")


# Attribution --------------------------------------------------------------------------


def attribution_claims(t: ClaimTables, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Encounter professional delivery lines with their NPI and primary class ('NA' if none)."""
    lines = professional_lines(t, cfg).where(F.col("claim_trans_src_cd") == "E").select(
        "claim_trans_id", "claim_trans_src_cd", "mbr_id", "srv_dt", "proc_cd_1", "bill_npi"
    )
    return _with_class(lines, t.provider_class).select(
        "claim_trans_id",
        "claim_trans_src_cd",
        "mbr_id",
        "srv_dt",
        "proc_cd_1",
        nvl("bill_npi", "NA").alias("bill_npi"),
        nvl("npi_prof_class_cd", "NA").alias("npi_prof_class_cd"),
    )


def _member_stats(claims: DataFrame, cfg: MaternityStudy) -> DataFrame:
    """Per identified member the facts that decide on attribution, and whether any line is ``attributed``.

    Several NPIs means lowest != highest (the NPI is never NULL here). A line has another line at least the gap
    away exactly when the first or last day is that far, and some line has one when those two are.
    """
    day = F.col("srv_dt").cast("date")
    # A line without a transaction id is nobody's partner in the gap test (its
    # ids never compare unequal), so only identified lines set the span.
    identified = F.col("claim_trans_id").isNotNull()
    stats = claims.where(F.col("mbr_id").isNotNull()).groupBy("mbr_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("bill_npi").alias("lo_npi"),
        F.max("bill_npi").alias("hi_npi"),
        F.min(F.when(identified, day)).alias("first_day"),
        F.max(F.when(identified, day)).alias("last_day"),
    )
    apart = F.coalesce(F.datediff("last_day", "first_day") >= cfg.separate_event_days, F.lit(False))
    return stats.withColumn("attributed", (F.col("lo_npi") == F.col("hi_npi")) | apart)


def with_lanes(claims: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Attribution lines of identified members with their member statistics and lane.

    Lane 1: a single line. Lane 2: several lines, one NPI. Lane 3: several NPIs and the line is far from
    another line. NULL lane: not attributed. One aggregate per member replaces the pairwise self-join.
    """
    joined = join_back(claims.where(F.col("mbr_id").isNotNull()), _member_stats(claims, cfg), "mbr_id", "inner")
    day = F.col("srv_dt").cast("date")
    far = F.col("claim_trans_id").isNotNull() & (
        F.greatest(F.datediff(day, F.col("first_day")), F.datediff(F.col("last_day"), day))
        >= F.lit(cfg.separate_event_days)
    )
    multi = (F.col("n_lines") > 1) & (F.col("lo_npi") != F.col("hi_npi"))
    lane = (
        F.when(F.col("n_lines") == 1, F.lit(1))
        .when((F.col("n_lines") > 1) & (F.col("lo_npi") == F.col("hi_npi")), F.lit(2))
        .when(multi & far, F.lit(3))
    )
    return joined.select(*ATTRIBUTION_COLUMNS, multi.alias("multi_provider"), lane.alias("lane"))


def lane_rows(lanes: DataFrame, lane: int) -> DataFrame:
    """Distinct (mbr_id, srv_dt, bill_npi) attributed in one lane."""
    return (
        lanes.where(F.col("lane") == lane).select("mbr_id", "srv_dt", "bill_npi").distinct()
    )


def attribution(lanes: DataFrame) -> DataFrame:
    """The three lanes stacked: lanes are disjoint by member, each is distinct within."""
    return (
        lanes.where(F.col("lane").isNotNull())
        .select("mbr_id", "srv_dt", "bill_npi", "lane")
        .distinct()
    )


def multi_provider_lines(lanes: DataFrame) -> DataFrame:
    return lanes.where(F.col("multi_provider")).select(*ATTRIBUTION_COLUMNS)


def claim_pairs(lanes: DataFrame) -> DataFrame:
    """Every ordered pair of different lines of each multi-provider member, with the day gap.

    The listing itself grows with the square of a member's lines, so it is the
    one place a full self-join on the member is formed.
    """
    pairs = event_pairs(multi_provider_lines(lanes), "mbr_id", "claim_trans_id", "srv_dt", "days")
    # Ordered by member; the line ids only break ties, so that the range
    # partitioning of the sort can split a member with very many pairs.
    return pairs.orderBy("a_mbr_id", "a_claim_trans_id", "c_claim_trans_id")


def unresolved_pairs(lanes: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Pairs of a multi-provider member's lines closer than the gap, both orders, for review."""
    pairs = event_pairs(
        multi_provider_lines(lanes),
        "mbr_id",
        "claim_trans_id",
        "srv_dt",
        "days",
        below_days=cfg.separate_event_days,
    )
    return pairs.select(
        "a_mbr_id",
        "a_srv_dt",
        "a_bill_npi",
        "c_mbr_id",
        "c_srv_dt",
        "c_bill_npi",
        F.abs(F.col("days")).alias("days_between"),
    ).orderBy("a_mbr_id", "a_srv_dt", "c_srv_dt", "a_bill_npi", "c_bill_npi")


def _with_status(claims: DataFrame, cfg: MaternityStudy) -> DataFrame:
    """All attribution lines with ``attributed``: whether the member has an attribution row, NULL for lines without a member."""
    return join_back(claims, _member_stats(claims, cfg).select("mbr_id", "attributed"), "mbr_id", "left")


def unattributed_claims(claims: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Attribution lines of members without an attribution row.

    Lines without a member follow SQL ``NOT IN``: they are listed only if nobody is attributed at all.
    """
    anybody = _member_stats(claims, cfg).select(F.coalesce(F.bool_or("attributed"), F.lit(False))).scalar()
    left_out = ~F.coalesce("attributed", anybody)
    return _with_status(claims, cfg).where(left_out).select(*ATTRIBUTION_COLUMNS)


def attribution_coverage(claims: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """One row: all lines, report-year lines and members, and those left unattributed (see ``unattributed_claims``)."""
    year = in_year("srv_dt", cfg.report_year)
    left_out = year & ~F.col("attributed")
    nobody = ~F.coalesce(F.bool_or("attributed"), F.lit(False))
    return _with_status(claims, cfg).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(year).alias("year_lines"),
        F.count_distinct(F.when(year, F.col("mbr_id"))).alias("year_members"),
        (F.count_if(left_out) + F.when(nobody, F.count_if(year & F.col("mbr_id").isNull())).otherwise(0)).alias("unattributed_year_lines"),
        F.count_distinct(F.when(left_out, F.col("mbr_id"))).alias("unattributed_year_members"),
    )


def lane_counts(attributed: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Distinct members per lane in the report year, by lane."""
    return (
        attributed.where(in_year("srv_dt", cfg.report_year))
        .groupBy("lane")
        .agg(F.count_distinct("mbr_id").alias("n"))
        .orderBy("lane")
    )


def provider_panel(attributed: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Attribution rows (not members) per billing NPI in the report year, largest first."""
    return (
        attributed.where(in_year("srv_dt", cfg.report_year))
        .groupBy("bill_npi")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc())
    )


def reconciliation(
    lines: DataFrame, attributed: DataFrame, cfg: MaternityStudy = MaternityStudy()
) -> DataFrame:
    """Members with an encounter inpatient delivery in the report year vs members attributed then."""
    left = lines.where(
        (F.col("claim_trans_src_cd") == "E") & in_year("dsch_dt", cfg.report_year)
    ).select("mbr_id")
    right = attributed.where(in_year("srv_dt", cfg.report_year)).select("mbr_id")
    return reconcile(left, right, "mbr_id")


def provider_csection(events: DataFrame, attributed: DataFrame, cfg: MaternityStudy = MaternityStudy()) -> DataFrame:
    """Cesarean and preventable cesarean rates of the providers that deliveries are attributed to.

    The hospital measure knows who billed the stay, the attribution who cared for the member. Each inpatient
    delivery takes the member's attribution row nearest in time; one that has none near enough counts under a NULL provider.
    """
    held = events.where((F.col("encounter") == 1) & F.col("mbr_id").isNotNull() & in_period("dsch_dt", cfg.period))
    deliveries = held.groupBy("mbr_id", "dsch_dt").agg(
        F.min("first_birth_ind").alias("first_birth_ind"),
        F.max("excl_qm_denom").alias("excl_qm_denom"),
        F.max("cesarean").alias("cesarean"),
    )
    linked = attach_nearest(deliveries, attributed, "mbr_id", "dsch_dt", "srv_dt", ["bill_npi"], cfg.separate_event_days)
    cesarean = F.col("cesarean") == 1
    first = (F.col("first_birth_ind") == 1) & (F.col("excl_qm_denom") == 0)
    counts = linked.groupBy(F.year("dsch_dt").alias("year"), "bill_npi").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(cesarean).alias("cesareans"),
        F.count_if(first).alias("prev_csect_den"),
        F.count_if(first & cesarean).alias("prev_csect_num"),
    )
    return counts.select(
        "*",
        (F.col("cesareans") / F.col("deliveries")).alias("csection_rate"),
        (F.col("prev_csect_num") / F.nullif("prev_csect_den", F.lit(0))).alias("prev_csect_rate"),
    )


# The whole study ----------------------------------------------------------------------


@dataclass
class MaternityResult:
    attribution: DataFrame
    reports: dict[str, DataFrame]


def run_study(t: ClaimTables, out_root: str, cfg: MaternityStudy = MaternityStudy()) -> MaternityResult:
    """Deliver the hospital measure, professional reports, attribution and its audits.

    The attribution table is the one saved table and replaces an earlier run's.
    Delivery lines and attribution lines feed several reports, so they are
    persisted for the run instead of recomputed; they are not saved.
    """
    lines = delivery_lines(t, cfg).persist()
    claims = attribution_claims(t, cfg).persist()
    try:
        lanes = with_lanes(claims, cfg)
        saved = replace_table(attribution(lanes), table_path(out_root, "mat_attribution"))
        events = delivery_events(lines, cfg)
        reports = {
            "mat_csection_measure": csection_measure(events, t.provider_npi, cfg),
            "mat_professional_summary": professional_summary(t, cfg),
            "mat_provider_class_conflicts": class_conflicts(t.provider_class),
            "mat_plan_volume": plan_volume(t, cfg),
            "mat_claim_pairs": claim_pairs(lanes),
            "mat_unresolved_pairs": unresolved_pairs(lanes, cfg),
            "mat_unattributed_claims": unattributed_claims(claims, cfg),
            "mat_attribution_coverage": attribution_coverage(claims, cfg),
            "mat_lane_counts": lane_counts(saved, cfg),
            "mat_provider_panel": provider_panel(saved, cfg),
            "mat_reconciliation": reconciliation(lines, saved, cfg),
            "mat_provider_csection": provider_csection(events, saved, cfg),
        }
        delivered = replace_tables(reports, table_path(out_root, "reports"))
    finally:
        lines.unpersist()
        claims.unpersist()
    # Files are read back in no fixed order.
    order = {
        "mat_claim_pairs": [F.col("a_mbr_id")],
        "mat_unresolved_pairs": [F.col("a_mbr_id")],
        "mat_lane_counts": [F.col("lane")],
        "mat_provider_panel": [F.col("n").desc()],
    }
    delivered |= {name: delivered[name].orderBy(*keys) for name, keys in order.items()}
    return MaternityResult(attribution=saved, reports=delivered)
