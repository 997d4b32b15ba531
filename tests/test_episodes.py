"""Maternity episodes, hospital stays, treatment starts and likeness scores against plain Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from tables import build, line

from claimlens.config import DisabilityStudy
from claimlens.plans import episodes, likeness, treatment


def _days(rng, start: dt.date, days: int) -> dt.datetime:
    """A time on a random day; most are midnight."""
    return dt.datetime.combine(start, dt.time()) + dt.timedelta(days=int(rng.integers(days)), hours=int(rng.choice([0, 0, 9])))


def _tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stays_and_readmissions(spark):
    rng = np.random.default_rng(5)
    lines = []
    for _ in range(260):
        start = _days(rng, dt.date(2020, 10, 1), 200)
        end = rng.choice([None, -1, 0, 0, 1, 2, 5, 20])
        lines.append(line(
            mbr_id=rng.choice(["M1", "M2", "M3", "M4", None, *[f"N{i}" for i in range(30)]]), claim_class_cd=str(rng.choice(["61", "61", "61", "60"])),
            latest_trans_ind=rng.choice(["Y", "Y", "Y", "N", None]), bill_npi=rng.choice(["A", "B", "C", None]),
            srv_dt=start, dsch_dt=None if end is None else start + dt.timedelta(days=int(end)),
        ))
    lines += [line(**lines[0] | {"claim_trans_id": -1}), line(**lines[1] | {"claim_trans_id": -2})]

    counts = {}
    used = [x for x in lines if x["latest_trans_ind"] == "Y" and x["claim_class_cd"] == "61" and x["mbr_id"] and x["dsch_dt"] and x["dsch_dt"].date() >= x["srv_dt"].date()]
    for member in {x["mbr_id"] for x in used}:
        held = [({x["srv_dt"].date() + dt.timedelta(days=i) for i in range((x["dsch_dt"].date() - x["srv_dt"].date()).days + 1)}, [x]) for x in used if x["mbr_id"] == member]
        stays = []
        for days, of in held:  # a new line joins all stays that it shares a day with
            near = [s for s in stays if s[0] & days]
            stays = [s for s in stays if not s[0] & days] + [(days.union(*[s[0] for s in near]), of + [x for s in near for x in s[1]])]
        stays.sort(key=lambda s: min(s[0]))
        for i, (days, of) in enumerate(stays):
            names = [x["bill_npi"] for x in of if x["dsch_dt"].date() == max(days) and x["bill_npi"]]
            n = counts.setdefault((max(days).year, min(names, default="NA")), [0, 0])
            n[0] += 1
            n[1] += i + 1 < len(stays) and (min(stays[i + 1][0]) - max(days)).days <= 30
    got = episodes.readmissions(episodes.hospital_stays(build(spark, {"claim_line": lines}).claim_line))
    assert _tuples(got) == sorted([(*k, n, again, again / n) for k, (n, again) in counts.items()], key=repr)
    assert sum(again for _, again in counts.values()) > 5
    assert got.columns == ["year", "bill_npi", "stays", "readmitted", "readmit_rate"]


def test_episode_cost(spark):
    rng = np.random.default_rng(6)
    members = ["M1", "M2", "M3", "M4", "M5", "M6"]
    delivery = dict(claim_class_cd="61", pl_of_srv_bill_type_cd="11")
    lines = [
        line(**delivery, mbr_id=rng.choice([*members, None]), tcn=f"D{rng.integers(14)}", dsch_dt=_days(rng, dt.date(2018, 1, 1), 1400), apr_drg=rng.choice(["0539", "0541", "0560"]))
        for _ in range(30)
    ]
    first = dt.datetime(2019, 5, 1)  # 179 days go on with an episode, 180 start the next
    lines += [line(**delivery, mbr_id="M7", tcn=f"E{d}", dsch_dt=first + dt.timedelta(days=d), apr_drg="0541") for d in (0, 179, 359)]
    costs = [
        {"mbr_id": rng.choice([*members, "M7", "M8"]), "tcn": rng.choice([f"D{rng.integers(14)}", f"O{rng.integers(60)}", "E0"]), "srv_dt": _days(rng, dt.date(2017, 6, 1), 1900),
         "ffs_pd": rng.choice([None, Decimal("1.25")]), "mc_pd": rng.choice([None, Decimal("-3.50"), Decimal("10.00")])}
        for _ in range(700)
    ]
    costs += costs[:40]
    t = build(spark, {"claim_line": lines, "cost_claim": costs})

    want = []
    for member in {x["mbr_id"] for x in lines} - {None}:
        own = [x for x in lines if x["mbr_id"] == member]
        runs = []
        for day in sorted({x["dsch_dt"].date() for x in own}):
            if runs and (day - runs[-1][-1]).days < 180:
                runs[-1].append(day)
            else:
                runs.append([day])
        rows = {run[0]: [] for run in runs}
        for c in costs:
            at = c["srv_dt"].date()
            reach = [r[0] for r in runs if c["mbr_id"] == member and r[0] - dt.timedelta(days=280) <= at <= r[-1] + dt.timedelta(days=60)]
            if reach:
                rows[reach[0]].append((c["tcn"], at, (c["ffs_pd"] or 0) + (c["mc_pd"] or 0)))
        for run in runs:
            if not 2019 <= run[0].year <= 2021:
                continue
            of = [x for x in own if x["dsch_dt"].date() in run]
            tcns, found = {x["tcn"] for x in of}, rows[run[0]]
            want.append((
                member, run[0], int(any(x["apr_drg"] == "0539" for x in of)), len({r[0] for r in found}),
                sum(p for c, at, p in found if c not in tcns and at <= run[0]), sum(p for c, _, p in found if c in tcns), sum(p for c, at, p in found if c not in tcns and at > run[0]),
            ))
    got = episodes.episode_cost(t)
    by_key = lambda rows: {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert by_key(got.collect()) == by_key(want) and got.count() == len(want)
    assert got.where("mbr_id = 'M7'").count() == 2
    assert {f.dataType.simpleString() for f in got.schema if f.name.endswith("_pd")} == {"decimal(37,8)"}


def test_treatment_start(spark):
    rng = np.random.default_rng(7)
    members = [f"M{i}" for i in range(60)]
    lines = [line(mbr_id=rng.choice([*members, None]), tcn=f"T{rng.integers(90)}", latest_trans_ind=str(rng.choice(["Y", "Y", "Y", "N"]))) for _ in range(160)]
    dx = [{"claim_trans_id": x["claim_trans_id"], "dx_cd": str(rng.choice(["F1110", "F112", "F1120", "f1110", "E11"])), "srv_dt": _days(rng, dt.date(2019, 10, 1), 850)} for x in lines]
    # Diagnosed 365 and 366 days before, and late on the last day, which is past the period's end.
    for member, days in {"old": [0, 365], "new": [0, 366]}.items():
        for d in days:
            lines.append(line(mbr_id=member))
            dx.append({"claim_trans_id": lines[-1]["claim_trans_id"], "dx_cd": "F111", "srv_dt": dt.datetime(2020, 5, 1) + dt.timedelta(days=d)})
    lines.append(line(mbr_id="late"))
    dx.append({"claim_trans_id": lines[-1]["claim_trans_id"], "dx_cd": "F111", "srv_dt": dt.datetime(2021, 12, 31, 9)})
    costs = [
        {"mbr_id": str(rng.choice(members)), "tcn": f"T{rng.integers(90)}", "srv_dt": _days(rng, dt.date(2020, 12, 1), 500), "mental_health_substance_use_disorder_ind": int(rng.integers(2))}
        for _ in range(500)
    ]
    costs += [dict(mbr_id=x["mbr_id"], tcn=x["tcn"], srv_dt=d["srv_dt"], mental_health_substance_use_disorder_ind=1) for x, d in zip(lines, dx, strict=True) if x["mbr_id"]]
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(26)]
    enrolled = {m: [d for d in months if rng.random() < rng.choice([0.97, 1.0])] for m in [*members, "new"]}
    t = build(spark, {"claim_line": lines, "claim_dx": dx, "cost_claim": costs, "enrollment": [{"mbr_id": m, "calendar_date": d} for m, ds in enrolled.items() for d in ds]})

    hits = [(x["mbr_id"], x["tcn"], d["srv_dt"]) for x, d in zip(lines, dx, strict=True) if x["latest_trans_ind"] == "Y" and x["mbr_id"] and d["dx_cd"].startswith(("F111", "F112"))]
    want = []
    for member in {h[0] for h in hits}:
        own = [at for m, _, at in hits if m == member]
        index = min((at.date() for at in own if dt.datetime(2021, 1, 1) <= at <= dt.datetime(2021, 12, 31)), default=None)
        if index is None or any(1 <= (index - at.date()).days <= 365 for at in own):
            continue
        made = {tcn for _, tcn, at in hits if at.date() == index}
        care = min((c["srv_dt"].date() for c in costs if c["mbr_id"] == member and c["mental_health_substance_use_disorder_ind"] and c["srv_dt"].date() >= index and c["tcn"] not in made), default=None)
        needed = {(d.year, d.month) for d in (index + dt.timedelta(days=i) for i in range(-365, 15))}
        covered = needed <= {(d.year, d.month) for d in enrolled.get(member, [])}
        days = None if care is None else (care - index).days
        want.append((member, index, care, days, int(days is not None and days <= 14), int(covered)))
    got = treatment.treatment_start(t)
    assert _tuples(got) == sorted(want, key=repr)
    assert {w[0] for w in want} >= {"new"} and not {"old", "late"} & {w[0] for w in want}
    assert {w[4] for w in want} == {w[5] for w in want} == {0, 1}
    assert treatment.treatment_start(build(spark, {})).count() == 0


def _waiver_tables(spark, without: str | None = None):
    """Members M0 to M199: every fifth is in the waiver, and most of these have the made-up code Q90."""
    members = [f"M{i}" for i in range(200)]
    waiver = [m for m in members[::5] if m != without]
    lines = [line(mbr_id=m, srv_dt=dt.datetime(2021, 4, 1), claim_trans_id=i) for i, m in enumerate(members)]
    codes = ["Q90.9" if i % 5 == 0 and i % 4 else "q909" if i % 37 == 0 else f"J{i % 7}" for i in range(200)]
    return build(spark, {
        "enrollment": [{"mbr_id": m, "calendar_date": dt.date(2021, 5, 1), "mbr_age": 40} for m in [*members, "no codes", "young"]] * 2
        + [{"mbr_id": "young", "calendar_date": dt.date(2021, 1, 1), "mbr_age": 20}],
        "member_span": [{"mbr_id": m, "mbr_exc_cd": "95", "exc_beg_dt": dt.date(2021, 2, 1), "exc_end_dt": dt.date(9999, 12, 31), "exc_status_cd": 1, "latest_trans_ind": "Y"} for m in waiver],
        "claim_line": lines,
        "claim_dx": [{"claim_trans_id": i, "dx_cd": c, "srv_dt": dt.datetime(2021, 4, 1)} for i, c in enumerate(codes)] + [{"claim_trans_id": 1, "srv_dt": dt.datetime(2021, 4, 1)}],
        "member_condition": [{"mbr_id": "M3", "edc_cd": "E001", "mdc_cd": None, "per_end_dt": dt.date(2021, 12, 31)}],
    })


def test_likeness_never_knows_its_own_member(spark, tmp_path):
    cfg = DisabilityStudy()
    scores = {r["mbr_id"]: r for r in likeness.likeness_scores(_waiver_tables(spark), cfg, f"{tmp_path}/a").collect()}
    assert len(scores) == 201 and "young" not in scores and 0 <= scores["no codes"]["score"] <= 1
    coded = {f"M{i}" for i in range(200) if (i % 5 == 0 and i % 4) or i % 37 == 0}
    assert sum(r["in_waiver"] for r in scores.values()) == 40
    assert min(scores[m]["score"] for m in coded) > max(r["score"] for m, r in scores.items() if m not in coded)
    changed = {r["mbr_id"]: r for r in likeness.likeness_scores(_waiver_tables(spark, without="M5"), cfg, f"{tmp_path}/b").collect()}
    assert (scores["M5"]["in_waiver"], changed["M5"]["in_waiver"]) == (1, 0)
    assert abs(scores["M5"]["score"] - changed["M5"]["score"]) < 1e-9
    assert any(abs(scores[m]["score"] - changed[m]["score"]) > 1e-6 for m in scores)


def test_likeness_without_anything_to_learn(spark, tmp_path):
    assert likeness.likeness_scores(build(spark, {}), DisabilityStudy(), f"{tmp_path}/none").count() == 0
    alone = build(spark, {"enrollment": [{"mbr_id": "M1", "calendar_date": dt.date(2021, 5, 1), "mbr_age": 40}]})
    assert _tuples(likeness.likeness_scores(alone, DisabilityStudy(), f"{tmp_path}/one")) == [("M1", 0, 0.0)]
