"""Whole study runs: saved tables are replaced, so a rerun over earlier output equals a clean run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from support import as_multiset, data_dir

from claimlens.config import DisabilityStudy, MaternityStudy, OpioidStudy, Period
from claimlens.plans import maternity, opioid
from claimlens.plans.parameters import study_runs
from claimlens.sources.sinks import read_saved
from claimlens.sources.tables import ClaimTables


def _saved(spark, root):
    """The current rows of every table saved under ``root``."""
    found = [path for path, folders, _ in os.walk(root) if "_versions" in folders]
    return {os.path.relpath(path, root): as_multiset(read_saved(spark, path).collect()) for path in found}


def test_opioid_rerun_over_other_output_equals_clean_run(spark):
    t = ClaimTables(spark, data_dir("sf0.01"))
    clean = tempfile.mkdtemp(prefix="claimlens-clean-")
    reused = tempfile.mkdtemp(prefix="claimlens-reused-")
    opioid.run_study(t, clean, OpioidStudy())
    opioid.run_study(t, reused, OpioidStudy(period=Period.year(2020)))
    result = opioid.run_study(t, reused, OpioidStudy())
    assert _saved(spark, clean) == _saved(spark, reused)
    assert result.state_cohort.count() > 0


def test_maternity_run_saves_attribution_and_reports(spark):
    t = ClaimTables(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="claimlens-mat-")
    first = maternity.run_study(t, root, MaternityStudy())
    assert set(first.reports) >= {"mat_csection_measure", "mat_reconciliation", "mat_claim_pairs"}
    assert {r["lane"] for r in first.attribution.collect()} <= {1, 2, 3}
    row = first.reports["mat_reconciliation"].first()
    assert row["n"] == row["left_only"] + row["right_only"] + row["both"]
    before = _saved(spark, root)
    maternity.run_study(t, root, MaternityStudy())
    assert _saved(spark, root) == before


def test_parameter_records_count_each_study_period(spark):
    """Each study's record carries its period, the given run date and its input sizes."""
    folder = data_dir("sf0.01")
    run = dt.date(2024, 5, 17)
    got = {r["study"]: r.asDict() for r in study_runs(ClaimTables(spark, folder), run).collect()}
    periods = {
        "oud_chronic_study": OpioidStudy().period,
        "idd_lookalike_study": DisabilityStudy().period,
        "maternity_study": MaternityStudy().period,
    }
    assert set(got) == set(periods)
    con = duckdb.connect()
    for name, p in periods.items():
        start = dt.datetime.combine(p.start, dt.time())
        end = dt.datetime.combine(p.end, dt.time())
        lines = con.execute(
            f"SELECT count(*) FROM read_parquet('{folder}/claim_line.parquet') "
            "WHERE srv_dt BETWEEN ? AND ?",
            [start, end],
        ).fetchone()[0]
        months = con.execute(
            f"SELECT count(*) FROM read_parquet('{folder}/enrollment.parquet') "
            "WHERE calendar_date BETWEEN ? AND ?",
            [p.start, p.end],
        ).fetchone()[0]
        assert got[name] == {
            "study": name,
            "start_dt": start,
            "end_dt": end,
            "run_dt": run,
            "claim_lines_in_period": lines,
            "enrollment_rows_in_period": months,
        }
