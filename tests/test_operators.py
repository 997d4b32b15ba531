"""Operators checked against brute force on generated rows, and plan checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from support import data_dir, shuffled_bytes
from tables import build, day

from claimlens import jobs
from claimlens.config import Period
from claimlens.operators import joins
from claimlens.operators.joins import exclude, keep
from claimlens.operators.pairs import event_pairs, far_from_others
from claimlens.operators.snapshots import latest_row, latest_snapshot
from claimlens.plans.claims import enrollment_in_period, enrollment_last_month

SCHEMA = "id long, k string, t timestamp_ntz, npi string"


def _events(n: int, seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        # A few keys hold most rows, one key holds a third of them; some keys are NULL.
        k = rng.choice(["hot"] * 10 + ["a", "b", "c", "d", None] * 4)
        offset = dt.timedelta(days=rng.randint(0, 900), hours=rng.choice([0, 0, 0, 23]))
        rows.append((i, k, base + offset, rng.choice(["A", "B", "C"])))
    return rows


def _gap(a: dt.datetime, c: dt.datetime) -> int:
    return (c.date() - a.date()).days


@pytest.mark.parametrize("seed", [1, 2])
def test_band_join_equals_brute_force(spark, seed):
    rows = _events(150, seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r["a_id"], r["c_id"], r["days"])
        for r in event_pairs(df, "k", "id", "t", "days", below_days=180).collect()
    )
    want = sorted(
        (a[0], c[0], _gap(a[2], c[2]))
        for a in rows
        for c in rows
        if a[1] is not None and a[1] == c[1] and a[0] != c[0] and abs(_gap(a[2], c[2])) < 180
    )
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_far_from_others_equals_brute_force(spark, seed):
    rows = [r for r in _events(120, seed) if r[1] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["far"] for r in far_from_others(df, "k", "t", 180, "far").collect()}
    want = {
        a[0]: any(a[1] == c[1] and a[0] != c[0] and abs(_gap(a[2], c[2])) >= 180 for c in rows)
        for a in rows
    }
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_far_from_others_skips_rows_without_id(spark, seed):
    rows = [r for r in _events(120, seed) if r[1] is not None]
    # Every seventh row loses its id: SQL's ``a.id <> c.id`` never pairs such a row.
    rows = [(None if i % 7 == 0 else r[0], *r[1:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r["id"] is None, r["t"], r["far"])
        for r in far_from_others(df, "k", "t", 180, "far", id_col="id").collect()
    )

    def far(a):
        return a[0] is not None and any(
            a[1] == c[1] and c[0] is not None and a[0] != c[0] and abs(_gap(a[2], c[2])) >= 180
            for c in rows
        )

    assert got == sorted((a[0] is None, a[2], far(a)) for a in rows)


def test_latest_snapshot_keeps_ties_and_latest_row_picks_one(spark):
    rows = _events(200, 5)
    df = spark.createDataFrame(rows, SCHEMA).where(F.col("k").isNotNull())
    snap = latest_snapshot(df, "k", "t").collect()
    last = {}
    for _, k, t, _ in rows:
        if k is not None:
            last[k] = max(last.get(k, t), t)
    assert sorted(r["id"] for r in snap) == sorted(
        i for i, k, t, _ in rows if k is not None and t == last[k]
    )
    top = latest_row(df, "k", [("t", "desc"), ("id", "asc")]).collect()
    want = {}
    for i, k, t, _ in sorted(rows, key=lambda r: (-r[2].timestamp(), r[0])):
        if k is not None:
            want.setdefault(k, i)
    assert {r["k"]: r["id"] for r in top} == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.oud_conditions_statewide,
        jobs.idd_waiver_cohort,
        jobs.mat_csection_measure,
        jobs.mat_attribution_coverage,
        jobs.mat_unresolved_pairs,
        jobs.mat_reconciliation,
        jobs.member_period_summary,
    ],
)
def test_plans_have_no_cartesian_products_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{job.__name__} plans {bad}"


def test_period_filters_reach_the_scan(spark):
    df = jobs.current_claim_lines(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "srv_dt" in plan.split("PushedFilters")[1].split("]")[0]


def test_yearly_diagnosis_prefixes_reach_the_scan(spark):
    df = jobs.oud_enrollment_by_year(spark, data_dir("sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "claim_dx.parquet" in line]
    assert scans and all("StartsWith(dx_cd,F111)" in line for line in scans)
    assert all("ReadSchema: struct<claim_trans_id:bigint,dx_cd:string,srv_dt:timestamp_ntz>" in line for line in scans)


@pytest.mark.parametrize("seed", [6, 7])
def test_keep_and_exclude_equal_brute_force_with_nulls_and_repeats(spark, seed):
    rng = random.Random(seed)
    # Generated keys: one hot key, a few cold ones, NULLs, and repeats on both sides.
    pool = ["hot"] * 6 + ["a", "b", "c", None]
    left = [(i, rng.choice(pool), rng.choice([1, 2, None])) for i in range(80)]
    right = [(rng.choice(pool[5:]), rng.choice([1, 2, None])) for _ in range(30)]
    ldf = spark.createDataFrame(left, "id int, k string, j int")
    rdf = spark.createDataFrame(right, "k string, j int")
    for keys in (["k"], ["k", "j"]):
        idx = [1] if keys == ["k"] else [1, 2]
        found = {tuple(r[i - 1] for i in idx) for r in right if all(r[i - 1] is not None for i in idx)}

        def key(row):
            return tuple(row[i] for i in idx)

        want_keep = sorted(r[0] for r in left if None not in key(r) and key(r) in found)
        want_out = sorted(r[0] for r in left if None in key(r) or key(r) not in found)
        assert sorted(r["id"] for r in keep(ldf, rdf, keys).collect()) == want_keep
        assert sorted(r["id"] for r in exclude(ldf, rdf, keys).collect()) == want_out
        # The same through the plain join meant for one row per key.
        assert sorted(r["id"] for r in keep(ldf, rdf, keys, unique=True).collect()) == want_keep
        assert sorted(r["id"] for r in exclude(ldf, rdf, keys, unique=True).collect()) == want_out


@pytest.mark.parametrize("few", [0, 100])
def test_rows_are_split_by_keys_that_few_have(spark, monkeypatch, few):
    monkeypatch.setattr(joins, "FEW_KEYS", few)  # broadcasts a bitmap of the keys, or the keys
    rows = spark.createDataFrame([(i % 50 or None, str(i)) for i in range(400)], "k int, v string")
    others = spark.createDataFrame([(3,), (3,), (7,), (None,), (99,)], "k int")
    found, rest = joins.split_by_keys(rows, others, "k")
    assert sorted(int(r.v) for r in found.collect()) == [i for i in range(400) if i % 50 in (3, 7)]
    assert sorted(int(r.v) for r in rest.collect()) == [i for i in range(400) if i % 50 not in (3, 7)]


def test_rows_likely_in_a_key_set_are_all_that_are_and_few_others(spark):
    rows = spark.createDataFrame([(i % 1000 or None, i) for i in range(4000)], "k int, v int")
    others = spark.createDataFrame([(3,), (7,), (None,), (-1,)], "k int")
    found = [r.v for r in joins.likely_in(rows, others, "k").collect()]
    assert len(found) == len(set(found)) < 1000
    assert {i for i in range(4000) if i % 1000 in (0, 3, 7)} <= set(found)
    assert joins.likely_in(rows, others.where("k > 9"), "k").count() == 0


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("n", [0, 300])
def test_latest_snapshot_of_wide_rows_keeps_the_same_rows(spark, n, null_safe):
    rows = [*_events(n, 8), *_events(n, 8)[:50], *[(i, None, None, None) for i in range(n // 100)], *[(i, "", None, None) for i in range(n // 100)]]
    df = spark.createDataFrame(rows, SCHEMA)
    found = [sorted(latest_snapshot(df, "k", "t", null_safe, wide).collect(), key=str) for wide in (False, True)]
    assert found[0] == found[1] and bool(n) == bool(found[0])
    assert any(r.k is None for r in found[1]) == (null_safe and n > 0)


def test_months_before_the_last_are_not_shuffled_whole(spark, request):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more members than can be broadcast
    rows = [{"mbr_id": f"M{i % 500}", "calendar_date": day(28 * (i // 500)).date(), "plan_name_std": f"Plan {i}"} for i in range(5000)]
    rows += [{"mbr_id": "M1", "calendar_date": day(252).date()}, {"mbr_id": "M2", "calendar_date": day(400).date()}]
    enrollment, year = build(spark, {"enrollment": rows}).enrollment, Period.year(2021)
    last = enrollment_last_month(enrollment, year)
    assert sorted(r.mbr_id for r in last.where(f"calendar_date = '{day(252).date()}'").collect()) == sorted([*(f"M{i}" for i in range(500)), "M1"])
    assert last.count() == 501
    whole = latest_snapshot(enrollment_in_period(enrollment, year), "mbr_id", "calendar_date")
    assert 2 * shuffled_bytes(last) < shuffled_bytes(whole)
