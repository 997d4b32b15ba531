"""Hand-built cases for NULLs, ties and boundaries."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tables import build, day, line

from claimlens.config import DisabilityStudy, MaternityStudy, OpioidStudy, Period
from claimlens.functions.codes import matches_codes
from claimlens.functions.dates import in_period, overlaps
from claimlens.functions.expressions import differs
from claimlens.operators.joins import exclude, reconcile
from claimlens.plans import claims, disability, maternity, opioid
from claimlens.sources.codes import code_set
from claimlens.sources.tables import ClaimTables

MAT = MaternityStudy()
YEAR = Period.year(2021)


def _values(df, column):
    return sorted(r[column] for r in df.collect())


def test_period_end_is_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 12, 31, 0, 0),), (dt.datetime(2021, 12, 31, 8, 0),)], "t timestamp_ntz"
    )
    assert _values(df.where(in_period("t", YEAR)), "t") == [dt.datetime(2021, 12, 31, 0, 0)]


def test_exclusion_codes_prefix_and_exact(spark):
    df = spark.createDataFrame([("Z3A36",), ("Z3A361",), ("Z3A37",), ("Z3A28",), (None,)], "dx string")
    kept = df.where(matches_codes("dx", MAT.exclusion_prefixes, MAT.exclusion_exact))
    assert _values(kept, "dx") == ["Z3A28", "Z3A36"]


def test_span_overlap_and_null_end(spark):
    df = spark.createDataFrame(
        [
            ("a", dt.date(2020, 5, 1), dt.date(2021, 1, 1)),
            ("b", dt.date(2021, 12, 31), dt.date(2022, 3, 1)),
            ("c", dt.date(2021, 2, 1), None),
        ],
        "id string, b date, e date",
    )
    assert _values(df.where(overlaps("b", "e", YEAR)), "id") == ["a", "b"]


def test_differs_keeps_null(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "p string")
    kept = df.where(differs("p", "A")).collect()
    assert sorted(r["p"] or "" for r in kept) == ["", "B"]


@pytest.mark.parametrize(
    "other, expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_null_aware_not_in(spark, other, expected):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(v,) for v in other], "k int")
    got = exclude(left, right, "k", null_aware=True).collect()
    assert sorted((r["k"] is None, r["k"] or 0) for r in got) == sorted(
        (v is None, v or 0) for v in expected
    )


def test_reconcile_counts_and_empty(spark):
    left = spark.createDataFrame([("1",), ("2",)], "k string")
    right = spark.createDataFrame([("2",), ("3",)], "k string")
    assert tuple(reconcile(left, right, "k").first()) == (3, 1, 1, 1)
    empty = spark.createDataFrame([], "k string")
    assert tuple(reconcile(empty, empty, "k").first()) == (0, 0, 0, 0)


def test_oud_cohort_repeats_per_diagnosis_and_dates_only_the_diagnosis(spark):
    t = build(
        spark,
        {
            "enrollment": [
                {"mbr_id": "M1", "calendar_date": dt.date(2021, 6, 1), "dual_ind": "Dual", "mbr_age": 40, "mc_ffs": "MC", "enrollment": "X"},
                {"mbr_id": "M1", "calendar_date": dt.date(2021, 9, 1), "dual_ind": "Non-Dual", "mbr_age": 40, "mc_ffs": "MC", "enrollment": "Y"},
            ],
            "claim_line": [line(claim_trans_id=10, mbr_id="M1", srv_dt=day(-400))],
            "claim_dx": [
                {"claim_trans_id": 10, "dx_cd": "F1110", "srv_dt": day(0)},
                {"claim_trans_id": 10, "dx_cd": "F1120", "srv_dt": day(1)},
                {"claim_trans_id": 10, "dx_cd": "F1190", "srv_dt": day(2)},
                {"claim_trans_id": 10, "dx_cd": "F11.20", "srv_dt": day(3)},
            ],
        },
    )
    cohort = opioid.state_cohort(t, OpioidStudy())
    assert sorted(tuple(r) for r in cohort.collect()) == [("M1", "Non-Dual", "Y")] * 2
    report = opioid.enrollment_report(cohort).collect()
    assert [(r["dual_ind"], r["n"]) for r in report] == [("Non-Dual", 1)]


def test_oud_years_are_separate_periods_with_a_midnight_end(spark):
    def month(member, when, dual, kind):
        return {"mbr_id": member, "calendar_date": when, "dual_ind": dual, "mbr_age": 40,
                "mc_ffs": "MC", "enrollment": kind}

    t = build(
        spark,
        {
            "enrollment": [
                month("M1", dt.date(2020, 3, 1), "Dual", "A"),
                month("M1", dt.date(2020, 11, 1), "Non-Dual", "B"),
                month("M1", dt.date(2021, 2, 1), "Dual", "C"),
                month("M2", dt.date(2020, 5, 1), "Dual", "A"),
                month("M2", dt.date(2021, 5, 1), "Dual", "A"),
            ],
            "claim_line": [
                line(claim_trans_id=20, mbr_id="M1"),
                line(claim_trans_id=21, mbr_id="M2"),
            ],
            "claim_dx": [
                # Midnight of 31 December belongs to 2020; later that day to no year.
                {"claim_trans_id": 20, "dx_cd": "F1120", "srv_dt": dt.datetime(2020, 12, 31, 0, 0)},
                {"claim_trans_id": 21, "dx_cd": "F1110", "srv_dt": dt.datetime(2020, 12, 31, 9, 30)},
                {"claim_trans_id": 21, "dx_cd": "F1110", "srv_dt": dt.datetime(2021, 7, 1)},
                {"claim_trans_id": 20, "dx_cd": "F1190", "srv_dt": dt.datetime(2021, 7, 1)},
            ],
        },
    )
    rows = opioid.enrollment_by_year(t, OpioidStudy()).collect()
    assert [tuple(r) for r in rows] == [(2020, "Non-Dual", "B", 1), (2021, "Dual", "A", 1)]


def test_oud_year_report_equals_the_single_year_report_for_every_year(spark):
    t = ClaimTables(spark, data_dir("odd"))
    by_year = opioid.enrollment_by_year(t, OpioidStudy()).collect()
    years = sorted({r["year"] for r in by_year})
    assert 2021 in years
    for year in years:
        single = opioid.enrollment_report(opioid.state_cohort(t, OpioidStudy(period=Period.year(year))))
        got = Counter(tuple(r)[1:] for r in by_year if r["year"] == year)
        assert got == Counter(tuple(r) for r in single.collect()), year


def test_condition_without_current_description_keeps_row(spark):
    t = build(
        spark,
        {
            "member_condition": [
                {"mbr_id": "M1", "edc_cd": "E100", "mdc_cd": "011", "edc_type_cd": "C", "per_end_dt": dt.date(2021, 12, 31)},
                {"mbr_id": "M1", "edc_cd": "E100", "mdc_cd": "011", "edc_type_cd": "C", "per_end_dt": dt.date(2021, 12, 31)},
            ],
            "condition_ref": [{"edc_cd": "E100", "crg_grpr_version": "2.1", "edc_desc": "old"}],
        },
    )
    cohort = spark.createDataFrame([("M1",), ("M1",)], "mbr_id string")
    rows = claims.chronic_condition_counts(
        cohort, t.member_condition, t.condition_ref, dt.date(2021, 12, 31)
    ).collect()
    assert [tuple(r) for r in rows] == [("E100", None, "011", None, "Chronic", 1)]


def _disability_tables(spark, enrollment, costs=True, extra=None):
    tables = {
        "enrollment": enrollment,
        "cost_run": [{"prog_aud_id": 1, "latest_msr_per_aud_ind": "Y", "srv_end_dt": dt.date(2021, 12, 31)}],
        "member_cost": [
            {"mbr_id": m, "prog_aud_id": 1, "crg_model": "Q", "price_type_cd": "REAL",
             "mcaid_prog_type_cd": "STATEWIDE", "act_tot_amt": Decimal("1.00"), "act_tot_medc_amt": Decimal("1.00"),
             "act_ip_admit_cnt": 0, "act_ppa_cnt": 0, "act_ppr_cnt": 0, "act_pps_cnt": 0, "act_ppv_cnt": 0}
            for m in sorted({r["mbr_id"] for r in enrollment})
        ] if costs else [],
    }
    tables.update(extra or {})
    return build(spark, tables)


def _month(mbr, month, age=30, dual="Non-Dual"):
    return {"mbr_id": mbr, "calendar_date": dt.date(2021, month, 1), "dual_ind": dual,
            "mbr_age": age, "mc_ffs": "MC", "enrollment": "E"}


def test_member_base_repeated_december_and_dual_in_january(spark):
    months = [_month("M1", m, dual="Dual" if m == 1 else "Non-Dual") for m in range(1, 13)]
    months.append(_month("M1", 12))
    t = _disability_tables(spark, months)
    empty = spark.createDataFrame([], "mbr_id string")
    base = disability.member_base(t, DisabilityStudy(), empty, empty).collect()
    assert len(base) == 2
    assert {(r["member_months"], r["dual_ind"], r["cohort_ind"]) for r in base} == {(13, 1, 0)}


def test_age_rule_for_lookalikes(spark):
    enrollment = [_month("M20", 1, age=20), _month("M20", 6, age=21), _month("M21", 3, age=21)]
    dx = [{"claim_trans_id": i, "dx_cd": "F70", "srv_dt": day(0)} for i in (1, 2, 3)]
    lines = [line(claim_trans_id=1, mbr_id="M20"), line(claim_trans_id=2, mbr_id="M21"),
             line(claim_trans_id=3, mbr_id="MNONE")]
    t = _disability_tables(spark, enrollment, extra={"claim_dx": dx, "claim_line": lines})
    codes = code_set(spark, [("IDD-DX", "F70")])
    cohort = disability.lookalike_cohort(t, codes, DisabilityStudy())
    assert _values(cohort, "mbr_id") == ["M21", "MNONE"]


def test_spend_category_applies_to_whole_claim(spark):
    enrollment = [_month("M1", 5)]
    cost = [
        {"tcn": "T1", "mbr_id": "M1", "srv_dt": day(0), "claim_trans_src_cd": "C", "level_1_category": "A",
         "ffs_pd": Decimal("10"), "level_0_category": "X", "telehealth_ind": 0, "primary_care_ind": 0,
         "mental_health_substance_use_disorder_ind": 0},
        {"tcn": "T1", "mbr_id": "M1", "srv_dt": day(0), "claim_trans_src_cd": "C", "level_1_category": "B",
         "ffs_pd": Decimal("20"), "level_0_category": "X", "telehealth_ind": 0, "primary_care_ind": 0,
         "mental_health_substance_use_disorder_ind": 0},
    ]
    t = _disability_tables(spark, enrollment, extra={
        "cost_claim": cost,
        "claim_line": [line(tcn="T1", rate_cd="R001", mbr_id="M1")],
    })
    codes = code_set(spark, [("OPWDD-RATE", "R001")])
    cfg = DisabilityStudy()
    lookalikes = spark.createDataFrame([("M1",)], "mbr_id string")
    base = disability.member_base(t, cfg, lookalikes, spark.createDataFrame([], "mbr_id string"))
    report = disability.spend_by_category(
        base, disability.cost_extract_rows(t, cfg), disability.waiver_claims(t, codes, cfg)
    ).collect()
    assert [(r["category"], r["n_claims"], r["tot_pd"]) for r in report] == [
        ("OPWDD WAIVER SERVICE", 1, Decimal("30"))
    ]


def test_latest_care_span_breaks_ties_by_code(spark):
    spans = spark.createDataFrame(
        [("M1", "I6", "V1", dt.date(2021, 1, 1), dt.date(2021, 6, 1)),
         ("M1", "I5", "V2", dt.date(2021, 1, 1), dt.date(2021, 6, 1))],
        "mbr_id string, mbr_exc_cd string, prov_id string, exc_beg_dt date, exc_end_dt date",
    )
    assert [r["mbr_exc_cd"] for r in disability.latest_care_span(spans).collect()] == ["I5"]


def test_header_amount_counts_once(spark):
    lines = [
        line(claim_trans_id=i, tcn="T1", claim_line_num=i, claim_class_cd="61", apr_drg="0560",
             pl_of_srv_bill_type_cd="11", dsch_dt=day(2), mc_tot_rpt_plan_pd_amt=Decimal("900"))
        for i in (1, 2, 3)
    ]
    t = build(spark, {"claim_line": lines})
    rows = maternity.delivery_lines(t, MAT).collect()
    assert sum(r["mc_tot_rpt_plan_pd_amt"] for r in rows) == Decimal("900")


def test_first_birth_uses_the_lookback(spark):
    def stay(i, mbr, year):
        return line(claim_trans_id=i, mbr_id=mbr, claim_class_cd="61", apr_drg="0560",
                    pl_of_srv_bill_type_cd="11", dsch_dt=dt.datetime(year, 5, 1), bill_npi="H")

    t = build(spark, {"claim_line": [stay(1, "M1", 2015), stay(2, "M1", 2020),
                                     stay(3, "M2", 2013), stay(4, "M2", 2020)]})
    rows = {r["claim_trans_id"]: r["first_birth_ind"] for r in maternity.delivery_lines(t, MAT).collect()}
    assert rows == {1: 1, 2: 0, 4: 1}


def test_ambiguous_deliveries(spark):
    def stay(i, mbr, npi):
        return line(claim_trans_id=i, mbr_id=mbr, claim_class_cd="61", apr_drg="0560",
                    pl_of_srv_bill_type_cd="11", dsch_dt=day(5), bill_npi=npi)

    t = build(spark, {"claim_line": [stay(1, "M1", "A"), stay(2, "M1", "B"), stay(3, "M2", None),
                                     stay(4, "M3", "A"), stay(5, "M3", None)]})
    lines = maternity.delivery_lines(t, MAT)
    assert _values(maternity.ambiguous_deliveries(lines, MAT), "mbr_id") == ["M1", "M2"]
    events = maternity.delivery_events(lines, MAT).collect()
    assert sorted((r["mbr_id"], r["bill_npi"] or "NULL") for r in events) == [("M3", "A"), ("M3", "NULL")]


LANE_CASES = [
    ([("A", 0, "Y")], [1], 0, 0),
    ([("A", 0, "Y"), ("A", 0, "N")], [2], 0, 0),
    ([("A", 0, "Y"), ("A", 10, "Y")], [2, 2], 0, 0),
    ([("A", 0, "Y"), ("B", 180, "Y")], [3, 3], 0, 0),
    ([("A", 0, "Y"), ("B", 179, "Y")], [], 2, 2),
    ([("A", 0, "Y"), ("B", 10, "Y"), ("A", 400, "Y")], [3, 3, 3], 2, 0),
    ([("A", 0, "Y"), ("B", 100, "Y"), ("A", 200, "Y")], [3, 3], 4, 0),
    ([("A", 0, "Y"), (None, 10, "Y")], [], 2, 2),
]


@pytest.mark.parametrize("events, lanes, close_pairs, unattributed", LANE_CASES)
def test_attribution_lanes(spark, events, lanes, close_pairs, unattributed):
    rows = [line(mbr_id="M1", bill_npi=npi, srv_dt=day(d, dt.date(2020, 1, 1)), latest_trans_ind=flag)
            for npi, d, flag in events]
    t = build(spark, {"claim_line": rows})
    claims_df = maternity.attribution_claims(t, MAT)
    with_lanes = maternity.with_lanes(claims_df, MAT)
    attributed = maternity.attribution(with_lanes)
    assert sorted(r["lane"] for r in attributed.collect()) == lanes
    assert maternity.unresolved_pairs(with_lanes, MAT).count() == close_pairs
    assert maternity.unattributed_claims(claims_df).count() == unattributed


@pytest.mark.parametrize(
    "events, lanes, unattributed",
    [
        ([("A", 0, True), ("B", 200, False)], [], 2),
        ([("A", 0, True), ("B", 200, False), ("A", 400, True)], [3, 3], 0),
    ],
)
def test_line_without_id_is_no_separate_event_partner(spark, events, lanes, unattributed):
    rows = [
        line(mbr_id="M1", bill_npi=npi, srv_dt=day(d, dt.date(2020, 1, 1)),
             **({} if has_id else {"claim_trans_id": None}))
        for npi, d, has_id in events
    ]
    t = build(spark, {"claim_line": rows})
    claims_df = maternity.attribution_claims(t, MAT)
    attributed = maternity.attribution(maternity.with_lanes(claims_df, MAT))
    assert sorted(r["lane"] for r in attributed.collect()) == lanes
    assert maternity.unattributed_claims(claims_df).count() == unattributed


def test_repeated_rate_code_doubles_lines_and_spend(spark):
    enrollment = [_month("M1", 5)]
    t = _disability_tables(spark, enrollment, extra={
        "claim_line": [line(claim_trans_src_cd="C", rate_cd="R001", net_pd_amt_without_pgp=Decimal("10"))],
    })
    codes = code_set(spark, [("OPWDD-RATE", "R001"), ("OPWDD-RATE", "R001")])
    cfg = DisabilityStudy()
    base = disability.member_base(
        t, cfg, spark.createDataFrame([("M1",)], "mbr_id string"), spark.createDataFrame([], "mbr_id string")
    )
    rate_ref = spark.createDataFrame([("R001", "Rate one")], "rate_cd string, rate_desc string")
    rows = disability.spend_by_rate(t, base, codes, rate_ref, cfg).collect()
    assert [(r["rate_desc"], r["lines"], r["tot_pd"]) for r in rows] == [("Rate one", 2, Decimal("20"))]


def test_repeated_provider_name_doubles_money_not_counts(spark):
    stay = line(claim_class_cd="61", apr_drg="0540", pl_of_srv_bill_type_cd="11", dsch_dt=day(3),
                bill_npi="A", mc_tot_rpt_plan_pd_amt=Decimal("900"))
    t = build(spark, {"claim_line": [stay], "provider_npi": [{"npi": "A", "prov_name": "Hospital"}] * 2})
    events = maternity.delivery_events(maternity.delivery_lines(t, MAT), MAT)
    rows = maternity.csection_measure(events, t.provider_npi, MAT).collect()
    assert [(r["discharges"], r["csection_discharges"], r["mc_tot_rpt_plan_pd_amt"]) for r in rows] == [
        (1, 1, Decimal("1800"))
    ]


def test_plan_with_two_names_and_no_december_members(spark):
    lines = [line(plan_id="P1"), line(plan_id="P2")]
    enrollment = [
        {"mbr_id": "M1", "calendar_date": dt.date(2021, 12, 1), "mc_plan_id": "P1", "plan_name_std": "One",
         "mc_ffs": "MC", "dual_ind": "Non-Dual", "mbr_age": 30},
        {"mbr_id": "M2", "calendar_date": dt.date(2021, 6, 1), "mc_plan_id": "P1", "plan_name_std": "One again",
         "mc_ffs": "MLTC", "dual_ind": "Non-Dual", "mbr_age": 30},
        {"mbr_id": "M3", "calendar_date": dt.date(2021, 6, 1), "mc_plan_id": "P2", "plan_name_std": "Two",
         "mc_ffs": "MC", "dual_ind": "Non-Dual", "mbr_age": 30},
    ]
    t = build(spark, {"claim_line": lines, "enrollment": enrollment})
    rows = sorted(
        (r["plan_id"], r["plan_name_std"], r["n"], r["n_mbr_enr"])
        for r in maternity.plan_volume(t, MAT).collect()
    )
    assert rows == [("P1", "One", 1, 1), ("P1", "One again", 1, 1), ("P2", "Two", 1, None)]
