"""Coverage spans, nearest events, reconciled amounts, cohort moves, saved runs and published tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from tables import build, day, line

from claimlens import jobs
from claimlens.config import DisabilityStudy, MaternityStudy, Period
from claimlens.operators.nearest import attach_nearest
from claimlens.operators.reconciliation import reconcile_amounts
from claimlens.plans import coverage, disability, maternity, parameters
from claimlens.sources import sinks
from claimlens.sources.tables import ClaimTables

STUDY = DisabilityStudy()


def _rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_coverage_spans(spark):
    month = lambda y, m, d=1: dt.date(y, m, d)
    months = {
        "year's end": [month(2019, 11), month(2019, 12), month(2020, 1), month(2020, 2)],
        "gap": [month(2021, 1), month(2021, 3)],
        "repeated": [month(2021, 6), month(2021, 6), month(2021, 5, 17), month(2021, 6, 30)],
    }
    t = build(spark, {"enrollment": [{"mbr_id": m, "calendar_date": d, "mbr_age": i} for m, ds in months.items() for i, d in enumerate(ds)]})
    assert _rows(coverage.enrollment_spans(t.enrollment)) == sorted([
        ("year's end", month(2019, 11), month(2020, 2, 29), 4),
        ("gap", month(2021, 1), month(2021, 1, 31), 1),
        ("gap", month(2021, 3), month(2021, 3, 31), 1),
        ("repeated", month(2021, 5), month(2021, 6, 30), 2),
    ], key=repr)


def test_lines_outside_coverage(spark):
    months = [dt.date(2021, 3, 1), dt.date(2021, 5, 1), dt.date(2022, 2, 1)]
    served = [(2021, 2, 28), (2021, 3, 31), (2021, 4, 1), (2021, 12, 31)]
    lines = [line(mbr_id="M1", srv_dt=dt.datetime(*d)) for d in served] + [line(mbr_id=None), line(mbr_id="M2"), line(mbr_id="M1", srv_dt=dt.datetime(2022, 3, 1))]
    t = build(spark, {"enrollment": [{"mbr_id": "M1", "calendar_date": d} for d in months], "claim_line": lines})
    year = coverage.coverage_status(t.claim_line, t.enrollment, Period.year(2021))
    assert [r["status"] for r in year.orderBy("claim_trans_id").collect()] == ["BEFORE", "COVERED", "GAP", "GAP", "NO MEMBER", "NEVER ENROLLED"]
    late = coverage.coverage_status(t.claim_line, t.enrollment, Period.year(2022))
    assert [r["status"] for r in late.collect()] == ["AFTER"]


def test_uncovered_lines_are_saved(spark):
    report = jobs.claims_outside_coverage(spark, data_dir("sf0.01"))
    saved = sinks.read_saved(spark, f"{jobs.output_root(spark, 'claims_outside_coverage')}/claims_outside_coverage")
    want = {r["status"]: r["n"] for r in report.groupBy("status").agg(F.sum("n_lines").alias("n")).collect()}
    assert want.pop("COVERED") and {r["status"]: r["count"] for r in saved.groupBy("status").count().collect()} == want


def test_nearest_event_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    at = lambda: dt.datetime(2021, 1, 1) + dt.timedelta(days=int(rng.integers(0, 60)), hours=int(rng.integers(0, 3)) * 8)
    rows = [(f"M{rng.integers(4)}", at(), i) for i in range(60)] + [(None, at(), 60), ("M1", None, 61), ("M9", at(), 62)]
    events = [(f"M{rng.integers(4)}", at(), str(rng.integers(5))) for _ in range(40)] + [(None, at(), "x"), ("M1", None, "x"), ("M1", at(), None)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i int")
    other = spark.createDataFrame(events, "k string, e timestamp_ntz, who string")

    def nearest(k, t):
        near = [(abs((e.date() - t.date()).days), e, who is not None, who) for ek, e, who in events if k and t and e and ek == k]
        near = [n for n in near if n[0] < 6]
        return min(near)[3] if near else None

    got = attach_nearest(df, other, "k", "t", "e", ["who"], 6)
    assert got.columns == ["k", "t", "i", "who"]
    assert {r["i"]: r["who"] for r in got.collect()} == {i: nearest(k, t) for k, t, i in rows} and got.count() == len(rows)


def test_provider_cesareans(spark):
    """Deliveries link to the nearest attributed provider; ties go to the one before."""
    def event(member, at, npi="H", cesarean=0, first=1, excluded=0, encounter=1):
        return (npi, member, at, first, encounter, excluded, cesarean)

    events = spark.createDataFrame([
        event("tie", day(0), cesarean=1),
        event("far", day(0)),
        event("near", day(0), cesarean=1), event("near", day(0), npi=None, first=0),  # one delivery, two billing events
        event("none", day(0), excluded=1), event("fee", day(0), encounter=0), event(None, day(0)), event("tie", day(400)),
    ], "bill_npi string, mbr_id string, dsch_dt timestamp_ntz, first_birth_ind int, encounter int, excl_qm_denom int, cesarean int")
    attributed = spark.createDataFrame([
        ("tie", day(-10), "B"), ("tie", day(10), "A"), ("far", day(180), "A"), ("near", day(179), "B"), ("near", day(-179), "B"), ("fee", day(0), "B"),
    ], "mbr_id string, srv_dt timestamp_ntz, bill_npi string")
    assert _rows(maternity.provider_csection(events, attributed)) == sorted([
        (2021, "B", 2, 2, 1, 1, 1.0, 1.0),
        (2021, None, 2, 0, 1, 0, 0.0, 0.0),
    ], key=repr)


def test_deliveries_are_read_without_a_second_pass(spark):
    t = ClaimTables(spark, data_dir("sf0.01"))
    events = maternity.delivery_events(maternity.delivery_lines(t))
    for df in (events, maternity.csection_measure(events, t.provider_npi)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("latest_trans_ind#") and plan.count("claim_class_cd#") and "Expand" not in plan
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
        assert leaves.count("net_pd_amt_without_pgp") < 4


def test_measure_counts_a_repeated_name_once_but_its_money_twice(spark):
    events = spark.createDataFrame(
        [("A", "M1", day(0), 1, 1, 0, 1, Decimal(5)), ("A", None, day(0), 1, 1, 0, 0, Decimal(2)), (None, "M2", day(0), 0, 1, 0, 0, Decimal(1))],
        "bill_npi string, mbr_id string, dsch_dt timestamp_ntz, first_birth_ind int, encounter int, excl_qm_denom int, cesarean int, mc_tot_rpt_plan_pd_amt decimal(30,2)",
    )
    names = spark.createDataFrame([("A", "One"), ("A", "One"), ("A", "Two")], "npi string, prov_name string")
    got = maternity.csection_measure(events, names).select("bill_npi", "prov_name", "discharges", "prev_csect_num", F.col("mc_tot_rpt_plan_pd_amt").cast("int"))
    assert _rows(got) == [("A", "One", 1, 1, 14), ("A", "Two", 1, 1, 7), ("NA", "NA", 1, 0, 1)]


def test_reconciled_amounts_keep_every_row(spark):
    left = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), (None, 4)], "k string, x int")
    right = spark.createDataFrame([("a", 5), ("a", 5), ("c", None)], "k string, y int")
    got = reconcile_amounts(left, right, "k", F.col("x"), F.col("y"))
    assert _rows(got) == sorted([("a", 2, 2, 1, 10), ("b", 1, 0, 2, 0), ("c", 0, 1, 0, 0), (None, 1, 0, 4, 0)], key=repr)


def _members(spark):
    """M1 gets its first diagnosis in 2021, M2 joins the waiver, M3 leaves, M4 is only diagnosed, and in 2020."""
    enrolled = {"M1": (2020, 2021), "M2": (2020, 2021), "M3": (2020,)}
    diagnosed = [line(mbr_id="M1", srv_dt=dt.datetime(2021, 4, 1)), line(mbr_id="M4", srv_dt=dt.datetime(2020, 4, 1))]
    t = build(spark, {
        "enrollment": [{"mbr_id": m, "calendar_date": dt.date(y, 5, 1), "mbr_age": 40, "dual_ind": "Dual", "mc_ffs": "MC"} for m, ys in enrolled.items() for y in ys] * 2,
        "claim_line": diagnosed,
        "claim_dx": [{"claim_trans_id": x["claim_trans_id"], "dx_cd": "F70", "srv_dt": x["srv_dt"]} for x in diagnosed],
        "member_span": [{"mbr_id": "M2", "mbr_exc_cd": "95", "exc_beg_dt": dt.date(2021, 2, 1), "exc_end_dt": dt.date(9999, 12, 31), "exc_status_cd": 1, "latest_trans_ind": "Y"}],
        "cost_run": [{"prog_aud_id": y, "latest_msr_per_aud_ind": "Y", "srv_end_dt": dt.date(y, 12, 31)} for y in (2020, 2021)],
        "member_cost": [{"mbr_id": m, "prog_aud_id": 2021, "crg_model": "Q", "price_type_cd": "REAL", "mcaid_prog_type_cd": "STATEWIDE", "act_tot_amt": Decimal(10)} for m in ("M1", "M2")],
    })
    return t, spark.createDataFrame([("IDD-DX", "F70"), ("OPWDD-RATE", "R1")], "code_type string, code string")


def test_cohort_transitions(spark):
    t, codes = _members(spark)
    got = disability.cohort_transitions(t, codes, STUDY, (Period.year(2020), Period.year(2021)))
    third = 1 / 3
    assert _rows(got) == [
        ("IDD LOOKALIKE", "NOT ENROLLED", 1, 1.0), ("OTHER", "IDD LOOKALIKE", 1, third), ("OTHER", "NOT ENROLLED", 1, third), ("OTHER", "OPWDD", 1, third),
    ]


def test_study_takes_its_period_from_the_saved_run(spark, tmp_path):
    t, codes = _members(spark)
    rates, names = t.table("rate_ref"), t.table("provider_name")
    study = lambda **run: disability.run_study(t, codes, rates, names, str(tmp_path), STUDY, **run)
    assert {(r["mbr_id"], r["cohort_ind"]) for r in study().member_base.collect()} == {("M1", 1), ("M2", 0)}
    saved = sinks.read_saved(spark, f"{tmp_path}/idd_run")
    edited = saved.withColumn("start_dt", F.lit("2021-06-01").cast("timestamp_ntz"))
    assert study(run=edited).member_base.count() == 0  # nobody is enrolled after May
    assert parameters.saved_periods(sinks.read_saved(spark, f"{tmp_path}/idd_run"))[0].start == dt.date(2021, 6, 1)


def test_backfilled_runs_equal_single_ones(spark, tmp_path):
    t, codes = _members(spark)
    both = disability.run_backfill(t, codes, str(tmp_path), [Period.year(2020), Period.year(2021)], STUDY, dt.date(2022, 1, 1))
    want = [(dt.date(2021, 1, 1), dt.date(2021, 12, 31), group, 1, 4, Decimal("20.00"), 5.0) for group in ("IDD LOOKALIKE", "OPWDD")]
    assert _rows(both) == want
    alone = disability.run_backfill(t, codes, str(tmp_path), [Period.year(2021)])
    assert _rows(alone) == want
    assert sinks.read_saved(spark, f"{tmp_path}/idd_member_base/2020-01-01_2020-12-31").count() == 0


def test_a_write_that_stops_leaves_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    first = sinks.replace_table(spark.range(3), path)
    fails = F.udf(lambda i: 1 // (i - 5), "long")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        sinks.replace_table(spark.range(9).repartition(9).select(fails("id").alias("id")), path)
    assert _rows(sinks.read_saved(spark, path)) == [(0,), (1,), (2,)]
    sinks.replace_table(first.where("id > 0"), path)  # may read the version that it replaces
    assert _rows(sinks.read_saved(spark, path)) == [(1,), (2,)] and first.count() == 3
    assert len(sinks.old_versions(spark, path)) == 1
    with pytest.raises(FileNotFoundError):
        sinks.read_saved(spark, f"{tmp_path}/none")


def test_staged_rows_are_released(spark):
    with pytest.raises(ValueError), sinks.staged(spark.range(3), "staged_rows") as rows:
        assert rows.is_cached and spark.table("staged_rows").count() == 3
        raise ValueError
    assert not rows.is_cached and not spark.catalog.tableExists("staged_rows")


def test_staged_summary_of_whole_table(spark):
    from claimlens.plans import vocabulary

    folder = data_dir("sf0.01")
    lines = ClaimTables(spark, folder).claim_line.where("latest_trans_ind = 'Y'").select("claim_trans_src_cd", "mbr_id").collect()
    members = Counter(source for source, _ in {tuple(r) for r in lines if r["mbr_id"] is not None})
    want = [(s, n, members[s]) for s, n in Counter(r["claim_trans_src_cd"] for r in lines).items()]
    assert _rows(vocabulary.stage_table(spark, folder)) == sorted(want, key=repr)
    assert not spark.catalog.tableExists("current_claim_lines")
