"""Reports and selections on small tables built by hand, with the expected rows worked out from their definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tables import build, day, line

from claimlens.config import DisabilityStudy, Period
from claimlens.plans import claims, disability, maternity, opioid, vocabulary

D = Decimal
IN_2021 = dt.date(2021, 5, 1)


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def same(df, expected, *columns):
    assert rows(df, *columns) == sorted(expected, key=repr)


# Delivery attribution -----------------------------------------------------------------


@pytest.fixture(scope="module")
def attribution(spark):
    """M1 has one line, M2 one provider, M3 two providers within days, M4 two events far apart; one line has no member."""
    given = [("M1", "A", 0), ("M2", "A", 0), ("M2", "A", 10), ("M3", "A", 0), ("M3", "B", 5), ("M4", "A", -300), ("M4", "B", 0), (None, "A", 0)]
    t = build(spark, {"claim_line": [line(claim_trans_id=i, mbr_id=m, bill_npi=p, srv_dt=day(d)) for i, (m, p, d) in enumerate(given)]})
    lines = maternity.attribution_claims(t)
    return lines, maternity.with_lanes(lines)


def test_claim_pairs(attribution):
    columns = ("a_claim_trans_id", "c_claim_trans_id", "days")
    same(maternity.claim_pairs(attribution[1]), [(3, 4, 5), (4, 3, -5), (5, 6, 300), (6, 5, -300)], *columns)


def test_attribution_coverage(spark, attribution):
    lines, _ = attribution
    same(maternity.attribution_coverage(lines), [(8, 7, 4, 2, 1)])
    # With nobody attributed, the line without a member is left out as well.
    unresolved = lines.where("mbr_id is null or mbr_id = 'M3'")
    same(maternity.attribution_coverage(unresolved), [(3, 3, 1, 3, 1)])
    assert maternity.unattributed_claims(lines).count() == 2 and maternity.unattributed_claims(unresolved).count() == 3
    same(maternity.attribution_coverage(lines.where("false")), [(0, 0, 0, 0, 0)])
    assert maternity.unattributed_claims(lines.where("false")).count() == 0


def test_lane_counts_and_provider_panel(attribution):
    saved = maternity.attribution(attribution[1])
    assert [tuple(r) for r in maternity.lane_counts(saved).collect()] == [(1, 1), (2, 1), (3, 1)]
    assert [tuple(r) for r in maternity.provider_panel(saved).collect()] == [("A", 3), ("B", 1)]


def test_professional_summary_and_class_conflicts(spark):
    paid = dict(mc_rpt_plan_pd_amt=D(5), net_pd_amt_without_pgp=D(7))
    t = build(spark, {
        "claim_line": [
            line(tcn="T1", **paid), line(tcn="T1", latest_trans_ind="N", **paid), line(tcn="T2", mbr_id="M2", claim_trans_src_cd="C", **paid),
            line(bill_npi=None, mbr_id=None, srv_dt=day(-100), claim_trans_src_cd=None), line(enct_pmt_type_cd="A"), line(proc_cd_1="59401"),
        ],
        "provider_class": [{"npi": n, "npi_prof_class_cd": c, "npi_prim_prof_ind": p} for n, c, p in [("A", "20", "Y"), ("A", "60", "Y"), ("A", "99", "N"), ("B", "20", "Y"), ("B", "30", "N")]],
    })
    same(maternity.professional_summary(t), [
        (1, "A", "60", 2021, 2, 1, 1, D(10)), (0, "A", "60", 2021, 1, 1, 1, D(7)), (0, "NA", "NA", 2020, 1, 1, 0, D(0)),
    ], "encounter", "bill_npi", "npi_prof_class_cd", "year", "claim_lines", "claims", "mbr", F.col("paid_amt").cast("decimal(3,0)"))
    same(maternity.class_conflicts(t.provider_class), [("A", 2, 2)])


def test_csection_rates(spark):
    measure = spark.createDataFrame(
        [(1, 2021, "A", "One", 8, 2, 4, 1), (0, 2021, "B", "Two", 2, 2, 0, 0)],
        "encounter int, year int, bill_npi string, prov_name string, discharges long, csection_discharges long, prev_csect_den long, prev_csect_num long",
    )
    same(maternity.csection_rates(measure), [("A", 0.25, 0.25), ("B", None, 1.0)], "bill_npi", "preventable_csection_rate", "csection_rate")


# Opioid and condition reports ---------------------------------------------------------


def test_county_cohort(spark):
    given = [("M1", "ERIE", 1, 1), ("M1", "ERIE", 2, 1), ("M2", "erie", 1, 1), ("M3", "ERIE ", 1, 1), ("M4", "ERIE", 1, 0), ("M5", None, 1, 1), ("M6", "ERIE", 13, 1), ("M7", "ERIE", 12, 1), ("M8", "ERIE", 1, None)]
    months = [{"mbr_id": m, "mbr_res_county": c, "month": dt.date(2021 + (n > 12), (n - 1) % 12 + 1, 1), "oud_ind": o} for m, c, n, o in given]
    same(opioid.county_cohort(build(spark, {"county_month": months})), [("M1",), ("M7",)])


@pytest.fixture(scope="module")
def conditions(spark):
    """E1 is described twice at the current grouper version; M1 has it twice, M9 is in no cohort."""
    end = dt.date(2021, 12, 31)
    held = [("M1", "E1", "C", end), ("M1", "E1", "C", end), ("M2", "E1", "C", end), ("M2", "E2", "MC", end), ("M2", "E3", "A", end), ("M3", "E2", "MC", dt.date(2020, 12, 31)), ("M9", "E2", "MC", end)]
    return build(spark, {
        "member_condition": [{"mbr_id": m, "edc_cd": e, "mdc_cd": "011" if e == "E1" else "020", "edc_type_cd": k, "per_end_dt": p} for m, e, k, p in held],
        "condition_ref": [{"edc_cd": "E1", "crg_grpr_version": v, "edc_desc": d} for v, d in [("2.10", "one"), ("2.10", "uno"), ("2.1", "old")]],
    })


def test_chronic_condition_counts(spark, conditions):
    cohort = spark.createDataFrame([("M1", "a"), ("M1", "a"), ("M2", "a"), ("M2", "b"), ("M3", "b")], "mbr_id string, side string")
    count = lambda **limits: claims.chronic_condition_counts(cohort, conditions.member_condition, conditions.condition_ref, dt.date(2021, 12, 31), **limits)
    same(count(), [("E1", "one", "Chronic", 2), ("E1", "uno", "Chronic", 2), ("E2", None, "Major Chronic", 1)], "edc_cd", "edc_desc", "edc_type", "n")
    same(count(strata=("side",), mdc_codes=("020",)), [("a", "E2", 1), ("b", "E2", 1)], "side", "edc_cd", "n")


def test_condition_comparison(spark, conditions):
    members = lambda *ids: spark.createDataFrame([(i,) for i in ids], "mbr_id string")
    got = opioid.condition_comparison(conditions, state=members("M1", "M2", "M3", "M4"), county=members("M1", "M1"))
    want = [("one", 1, 1, 1.0, 2, 4, 0.5, 2.0), ("uno", 1, 1, 1.0, 2, 4, 0.5, 2.0), (None, 0, 1, 0.0, 1, 4, 0.25, 0.0)]
    same(got, want, "edc_desc", "county_n", "county_members", "county_share", "state_n", "state_members", "state_share", "share_ratio")


# Disability reports -------------------------------------------------------------------


def test_reports_of_the_member_base(spark):
    base = spark.createDataFrame(
        [("M1", 1, 0, 1, 12, "P", D(10)), ("M1", 1, 0, 1, 12, "P", D(10)), ("M2", 1, 1, 1, 6, "P", None), ("M3", 0, 1, 0, 0, None, D(3)), ("M4", 0, 0, 1, 9, "P", D(9))],
        "mbr_id string, cohort_ind int, comparison_ind int, dual_ind int, member_months long, plan_name_std string, act_tot_amt decimal(20,2)",
    ).select("*", F.lit("MC").alias("mc_ffs"), F.lit("X").alias("enrollment"), F.col("act_tot_amt").alias("act_tot_medc_amt"))
    same(disability.cohort_crosstab(base), [(1, 0, 2), (1, 1, 1), (0, 1, 1), (0, 0, 1)])
    same(disability.enrollment_report(base), [("IDD LOOKALIKE", 1, "MC", "X", "P", 3, 30), ("OPWDD", 0, "MC", "X", None, 1, 0)])
    same(disability.cost_comparison(base), [("IDD LOOKALIKE", 2, 30, 20 / 30), ("OPWDD", 1, 0, None)], "cohort_group", "members", "member_months", "tot_amt_pmpm")


def test_waiver_cohort(spark):
    def span(member, code="95", begin=IN_2021, end=dt.date(9999, 12, 31), status=1, latest="Y"):
        return {"mbr_id": member, "mbr_exc_cd": code, "exc_beg_dt": begin, "exc_end_dt": end, "exc_status_cd": status, "latest_trans_ind": latest}

    t = build(spark, {
        "member_span": [span("in"), span("in", "46"), span("care", "I5"), span("young"), span("once young"), span("late", begin=dt.date(2022, 1, 1)), span("ended", begin=dt.date(2019, 1, 1), end=dt.date(2020, 12, 31)), span("inactive", status=0), span("old version", latest="N"), span("open", end=None)],
        "enrollment": [{"mbr_id": m, "calendar_date": d, "mbr_age": a} for m, d, a in [("in", IN_2021, 21), ("young", IN_2021, 20), ("once young", dt.date(2020, 12, 1), 20)]],
    })
    same(disability.waiver_cohort(t, DisabilityStudy()), [("in",), ("once young",)])


# Selections ---------------------------------------------------------------------------


def test_lines_by_diagnosis_codes(spark):
    dx = [(1, "O300", IN_2021), (1, "Z3A30", IN_2021), (2, "Z3A301", IN_2021), (3, "o300", IN_2021), (4, "O30", dt.date(2020, 5, 1)), (5, None, IN_2021), (6, "O309", IN_2021)]
    t = build(spark, {
        "claim_dx": [{"claim_trans_id": i, "dx_cd": c, "srv_dt": dt.datetime.combine(d, dt.time())} for i, c, d in dx],
        "claim_line": [line(claim_trans_id=i, latest_trans_ind="N" if i == 6 else "Y") for i in range(1, 7)],
    })
    same(claims.claims_with_diagnosis_codes(t.claim_line, t.claim_dx, Period.year(2021), ("O30",), ("Z3A30",)), [(1, 2)], "claim_trans_id", "n_dx")
    same(vocabulary.filter_code_prefix(spark, t.folder), [("O300",), ("Z3A30",), ("O30",), ("O309",)], "dx_cd")


def test_inpatient_delivery_predicate(spark):
    stay = dict(claim_class_cd="61", pl_of_srv_bill_type_cd="11", net_pd_amt_without_pgp=D(0))
    changes = [{}, {"claim_trans_src_cd": "C", "rate_cd": "2946"}, {"pl_of_srv_bill_type_cd": None, "type_of_bill_digits_1_and_2_cd": "41"},
               {"claim_trans_src_cd": "C", "rate_cd": None}, {"claim_trans_src_cd": "C", "rate_cd": "3130"}, {"claim_trans_src_cd": None}, {"pl_of_srv_bill_type_cd": None},
               {"latest_trans_ind": None}, {"net_pd_amt_without_pgp": None}, {"net_pd_amt_without_pgp": D(-1)}, {"claim_line_num": 4}, {"claim_class_cd": "60"}]
    t = build(spark, {"claim_line": [line(**{**stay, "claim_trans_id": i, **change}) for i, change in enumerate(changes)]})
    same(vocabulary.filter_boolean(spark, t.folder), [(0,), (1,), (2,)], "claim_trans_id")


def test_group_stats_membership_flags_and_latest_spans_of_whole_tables(spark):
    given = [(1, "M1", "A", "T1"), (2, "M1", "A", "T1"), (3, "M1", None, "T2"), (4, "M1", "B", "T2"), (5, None, "A", "T3")]
    span = lambda begin, end, code, who=None: {"mbr_id": "M1", "exc_beg_dt": begin, "exc_end_dt": end, "mbr_exc_cd": code, "prov_id": who, "exc_status_cd": 0}
    t = build(spark, {
        "claim_line": [line(claim_trans_id=i, mbr_id=m, bill_npi=p, tcn=c, latest_trans_ind="N" if i == 2 else "Y") for i, m, p, c in given],
        "claim_dx": [{"claim_trans_id": i, "dx_cd": "O300", "srv_dt": day(0)} for i in (1, 1)],
        "member_span": [span(IN_2021, None, "1"), span(IN_2021, IN_2021, "3", "Q"), span(IN_2021, IN_2021, "3", "P"), span(dt.date(2020, 1, 1), IN_2021, "0")],
    })
    same(vocabulary.attach_group_stats(spark, t.folder), [(i, 4, 2) for i in (1, 2, 3, 4)], "claim_trans_id", "n", "n_npi")
    same(vocabulary.flag_membership(spark, t.folder), [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0)], "claim_trans_id", "excl_qm_denom")
    same(vocabulary.window_latest_row(spark, t.folder), [("M1", "3", "P")], "mbr_id", "mbr_exc_cd", "prov_id")
