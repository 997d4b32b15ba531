"""The claim version table doesn't depend on how versions fall into batches, and loses none."""

from __future__ import annotations

import datetime

import pytest

from claimlens.schemas import CLAIM_LINE
from claimlens.sources.sinks import table_path
from claimlens.streaming.claim_versions import ClaimVersionTable


def lines(spark, *rows):
    """Made-up claim line versions: (id, latest flag, claim number)."""
    values = [
        {"claim_trans_id": key, "latest_trans_ind": flag, "tcn": tcn, "srv_dt": datetime.datetime(2021, 3, 4)}
        for key, flag, tcn in rows
    ]
    return spark.createDataFrame([[v.get(c) for c in CLAIM_LINE.fieldNames()] for v in values], CLAIM_LINE)


def stored(table):
    return sorted((r.claim_trans_id, r.latest_trans_ind, r.tcn) for r in table.versions().collect())


@pytest.fixture
def new_table(spark, tmp_path):
    made = iter(range(100))
    return lambda: ClaimVersionTable(spark, table_path(str(tmp_path), str(next(made))))


def test_batches_and_order_make_no_difference(spark, new_table):
    versions = [(1, "Y", "a"), (1, "N", "a"), (2, "Y", "b"), (2, "Y", "c"), (3, "N", "d"), (3, "Y", "d")]
    results = []
    for batches in ([versions], [versions[:3], versions[3:]], [versions[::-1][:3], versions[::-1][3:]], [[v] for v in versions]):
        table = new_table()
        for i, batch in enumerate(batches):
            table.merge(lines(spark, *batch), i)
        results.append(stored(table))
    assert results == [[(1, "N", "a"), (2, "Y", "b"), (3, "N", "d")]] * 4


def test_rows_without_id_are_all_set_aside(spark, new_table):
    table = new_table()
    for _ in range(2):  # a replay sets nothing aside twice
        table.merge(lines(spark, (None, "Y", "a"), (None, "Y", "a"), (None, "N", "b"), (4, "Y", "c")), 0)
    assert stored(table) == [(4, "Y", "c")]
    assert table.without_id().count() == 3


def test_left_over_staging_does_not_replace_a_new_batch(spark, new_table):
    table = new_table()
    table._remove_own = lambda path: None  # as after a crash: staging stays
    table.merge(lines(spark, (1, "Y", "a")), 0)
    table.merge(lines(spark, (2, "Y", "b")), 0)
    assert stored(table) == [(1, "Y", "a"), (2, "Y", "b")]


def test_left_over_staging_does_not_replace_a_batch_with_another_repeated_row(spark, new_table):
    table = new_table()
    table._remove_own = lambda path: None  # as after a crash: staging stays
    table.merge(lines(spark, (1, "Y", "a"), (1, "Y", "a")), 0)
    table.merge(lines(spark, (2, "Y", "b"), (2, "Y", "b")), 0)
    assert stored(table) == [(1, "Y", "a"), (2, "Y", "b")]


def test_rows_without_id_survive_a_new_batch_of_the_same_number(spark, new_table):
    table = new_table()
    table.merge(lines(spark, (None, "Y", "a")), 0)
    table.merge(lines(spark, (None, "Y", "b")), 0)  # after a fresh checkpoint numbers begin again
    assert sorted(r.tcn for r in table.without_id().collect()) == ["a", "b"]
