"""The incremental claim version merge: replays, supersession and the streaming path."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tables import line

from claimlens.schemas import CLAIM_LINE
from claimlens.streaming.claim_versions import ClaimVersionTable, merge_versions, start_merge_stream


def _frame(spark, rows):
    fields = CLAIM_LINE.fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], CLAIM_LINE)


def test_merge_supersedes_and_replays_idempotently(spark):
    root = tempfile.mkdtemp(prefix="claimlens-merge-")
    table = ClaimVersionTable(spark, root)
    first = _frame(spark, [line(claim_trans_id=1, tcn="T1"), line(claim_trans_id=2, tcn="T2")])
    table.merge(first, 0)
    second = _frame(
        spark,
        [line(claim_trans_id=1, tcn="T1", latest_trans_ind="N"), line(claim_trans_id=3, tcn="T1")],
    )
    table.merge(second, 1)
    table.merge(second, 1)  # a replayed batch
    assert sorted(r["claim_trans_id"] for r in table.current().collect()) == [2, 3]
    assert table.versions().count() == 3


def test_superseded_flag_wins_within_a_batch(spark):
    empty = _frame(spark, [])
    batch = _frame(spark, [line(claim_trans_id=7), line(claim_trans_id=7, latest_trans_ind="N")])
    merged = merge_versions(empty, batch).collect()
    assert [(r["claim_trans_id"], r["latest_trans_ind"]) for r in merged] == [(7, "N")]


def test_stream_applies_landed_files(spark):
    root = tempfile.mkdtemp(prefix="claimlens-stream-")
    landing = f"{root}/landing"
    _frame(spark, [line(claim_trans_id=11), line(claim_trans_id=12, srv_dt=dt.datetime(2021, 5, 1))]).write.parquet(
        f"{landing}/a"
    )
    table = ClaimVersionTable(spark, f"{root}/table")
    query = start_merge_stream(spark, f"{landing}/a", table, f"{root}/checkpoint")
    query.awaitTermination()
    assert sorted(r["claim_trans_id"] for r in table.current().collect()) == [11, 12]


def _month_files(root):
    found = {}
    for dirpath, _, filenames in os.walk(f"{root}/versions"):
        month = os.path.basename(dirpath)
        if month.startswith("srv_month="):
            found[month] = sorted(f for f in filenames if f.endswith(".parquet"))
    return found


def test_merge_rewrites_only_touched_months_and_keeps_a_key_in_its_month(spark):
    root = tempfile.mkdtemp(prefix="claimlens-months-")
    table = ClaimVersionTable(spark, root)
    table.merge(
        _frame(
            spark,
            [
                line(claim_trans_id=1, srv_dt=dt.datetime(2021, 3, 4)),
                line(claim_trans_id=2, srv_dt=dt.datetime(2021, 5, 9)),
                line(claim_trans_id=3, srv_dt=None),
            ],
        ),
        0,
    )
    before = _month_files(root)
    assert set(before) == {
        "srv_month=2021-03-01",
        "srv_month=2021-05-01",
        "srv_month=__HIVE_DEFAULT_PARTITION__",
    }
    # Key 1 comes back superseded with another service date: it replaces the stored
    # row under March; key 4 is new in June. May and the NULL month are untouched.
    table.merge(
        _frame(
            spark,
            [
                line(claim_trans_id=1, srv_dt=dt.datetime(2021, 6, 1), latest_trans_ind="N"),
                line(claim_trans_id=4, srv_dt=dt.datetime(2021, 6, 2)),
            ],
        ),
        1,
    )
    after = _month_files(root)
    assert after["srv_month=2021-05-01"] == before["srv_month=2021-05-01"]
    assert after["srv_month=__HIVE_DEFAULT_PARTITION__"] == before["srv_month=__HIVE_DEFAULT_PARTITION__"]
    assert after["srv_month=2021-03-01"] != before["srv_month=2021-03-01"]
    rows = {r["claim_trans_id"]: r for r in table.versions().collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["latest_trans_ind"] == "N" and rows[1]["srv_month"] == dt.date(2021, 3, 1)
    assert rows[4]["srv_month"] == dt.date(2021, 6, 1)
    assert rows[3]["srv_month"] is None
    assert sorted(r["claim_trans_id"] for r in table.current().collect()) == [2, 3, 4]
