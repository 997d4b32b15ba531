"""Data checks: the split of claim lines into good and quarantined rows, and repeated enrollment months."""

from __future__ import annotations

import tempfile

import pytest
from support import shuffled_bytes
from tables import build, day, line

from claimlens.operators.aggregates import repeated_keys
from claimlens.plans.quality import enrollment_duplicate_months, validate_claim_lines
from claimlens.sources.sinks import read_saved


def test_validation_quarantines_missing_and_shared_ids_and_saves_counts(spark):
    t = build(
        spark,
        {
            "claim_line": [
                line(claim_trans_id=1, apr_drg="0539"),
                line(claim_trans_id=2, mbr_id=None),
                line(claim_trans_id=None),
                line(claim_trans_id=3),
                line(claim_trans_id=3, latest_trans_ind="N"),
                line(claim_trans_id=4),
            ]
        },
    )
    source = f"{t.folder}/claim_line.parquet"
    out = tempfile.mkdtemp(prefix="claimlens-validate-")
    first = validate_claim_lines(spark, source, out)
    first_rows = sorted(tuple(r) for r in first.validated.collect())
    assert [r[0] for r in first_rows] == [1, 4]
    assert [r["apr_drg"] for r in first.validated.where("claim_trans_id = 1").collect()] == ["0539"]
    assert first.quarantine.count() == 4
    assert (first.good_rows, first.bad_rows) == (2, 4)
    repeated = read_saved(spark, f"{out}/claim_line_repeated_ids").collect()
    assert [tuple(r) for r in repeated] == [(3, 2)]
    counts = read_saved(spark, f"{out}/claim_line_counts").collect()
    assert [tuple(r) for r in counts] == [(2, 4, 6)]
    again = validate_claim_lines(spark, source, out)
    assert sorted(tuple(r) for r in again.validated.collect()) == first_rows
    assert (again.good_rows, again.bad_rows) == (2, 4)


def test_validation_without_broadcast_gives_the_same_split(spark, request):
    rows = [line(claim_trans_id=5), line(claim_trans_id=5), line(claim_trans_id=6), line(mbr_id=None)]
    t = build(spark, {"claim_line": rows})
    source = f"{t.folder}/claim_line.parquet"
    wide = validate_claim_lines(spark, source, tempfile.mkdtemp(prefix="claimlens-validate-"))
    wide_good = sorted(r["claim_trans_id"] for r in wide.validated.collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    narrow = validate_claim_lines(spark, source, tempfile.mkdtemp(prefix="claimlens-validate-"))
    assert sorted(r["claim_trans_id"] for r in narrow.validated.collect()) == wide_good == [6]
    assert (narrow.good_rows, narrow.bad_rows) == (wide.good_rows, wide.bad_rows) == (1, 3)


def test_repeated_months_count_rows_and_variants_with_nulls(spark):
    def row(member, month, plan=None, group=None):
        return {"mbr_id": member, "calendar_date": month, "plan_name_std": plan, "plan_group": group}

    may, june = day(61).date(), day(92).date()
    rows = [
        *[row("M1", may, "A")] * 2,  # copies
        *[row("M2", may, "A"), row("M2", may, None, "A"), row("M2", may), row("M2", may)],
        *[row(None, may, "A"), row(None, may, "B"), row("M3", None), row("M3", None), row(None, None), row(None, None, "A")],
        *[row("", june), row("", june), row("M1", june), row("M2", june), row(None, june), row("M4", None)],
    ]
    found = enrollment_duplicate_months(build(spark, {"enrollment": rows}).enrollment).collect()
    assert {tuple(r) for r in found} == {
        ("M1", may, 2, 1), ("M2", may, 4, 3), (None, may, 2, 2), ("M3", None, 2, 1), (None, None, 2, 2), ("", june, 2, 1)
    }
    assert len(found) == 6


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_repeated_months_of_no_rows_single_rows_and_a_table_loaded_twice(spark, copies):
    rows = [{"mbr_id": f"M{i}", "calendar_date": day(0).date(), "mbr_age": i} for i in range(50)] * copies
    found = enrollment_duplicate_months(build(spark, {"enrollment": rows}).enrollment).collect()
    assert sorted(r.mbr_id for r in found) == (sorted(f"M{i}" for i in range(50)) if copies == 2 else [])
    assert {(r.n, r.n_variants) for r in found} == ({(2, 1)} if copies == 2 else set())


def test_months_held_once_are_not_shuffled_whole(spark):
    rows = [{"mbr_id": f"M{i % 3000}", "calendar_date": day(0).date(), "plan_name_std": "Plan of the county"} for i in range(3030)]
    enrollment = build(spark, {"enrollment": rows}).enrollment
    whole = repeated_keys(enrollment, ["mbr_id", "calendar_date"])
    assert 3 * shuffled_bytes(enrollment_duplicate_months(enrollment)) < shuffled_bytes(whole)
