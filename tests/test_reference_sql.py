"""Every job with reference SQL beside its code returns the same rows as that SQL in DuckDB.

Each comparison runs on the regular tables and on the small copy with NULLs,
repeated rows and repeated keys (``odd``), where the SQL's NULL semantics bite.
"""

from __future__ import annotations

import os

import pytest

from support import PLANS, assert_same_rows, data_dir, duck_rows

from claimlens import disability_jobs, jobs
from claimlens.plans import vocabulary
from claimlens.sources.codes import read_code_set

# Jobs registered under a name other than their function's.
RENAMED = {"replace_table": "saved_current_claim_lines"}

ORDERED = {"sort_report": ("n", "desc")}


def _job(name: str):
    name = RENAMED.get(name, name)
    return getattr(jobs, name, None) or getattr(vocabulary, name, None)


NAMES = sorted(p.stem for p in PLANS.glob("*.sql") if _job(p.stem) is not None)


def test_every_reference_has_a_job():
    assert len(NAMES) == len(list(PLANS.glob("*.sql")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    columns, rows = duck_rows(folder, (PLANS / f"{name}.sql").read_text())
    df = _job(name)(spark, folder)
    assert_same_rows(df, columns, rows, ORDERED.get(name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_waiver_rate_lines_of_all_years_by_a_csv_code_set(spark, scale, monkeypatch):
    folder, read = data_dir(scale), []
    monkeypatch.setattr(disability_jobs, "read_code_set", lambda *args: read.append(args) or read_code_set(*args))
    codes = os.path.join(folder, "code_set.parquet")
    sql = """SELECT claim_trans_id, rate_cd FROM claim_line WHERE latest_trans_ind = 'Y'
        AND rate_cd IN (SELECT TRIM(code) FROM code_set WHERE TRIM(code_type) = 'OPWDD-RATE')"""
    columns, rows = duck_rows(folder, sql, {"code_set": f"SELECT * FROM read_parquet('{codes}')"})
    assert assert_same_rows(disability_jobs.waiver_rate_lines(spark, folder), columns, rows) and read
