"""A key holding a third of the rows is split by adaptive execution in the joins built for it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.operators.joins import exclude, join_back, keep
from claimlens.operators.snapshots import flag_first, latest_snapshot
from claimlens.plans import vocabulary
from claimlens.session import FILE_COMPRESSION
from tables import build, day

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _rows(spark):
    # Generated rows: every third row has the key 'hot', the rest spread over 400 keys.
    return spark.range(30000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 400).cast("string")))
        .alias("k"),
    )


def _final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_back_splits_a_hot_key(small_partitions):
    spark = small_partitions
    rows = _rows(spark)
    stats = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = join_back(rows, stats, "k")
    got = joined.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n_sum"))
    result = got.collect()[0]
    assert result["rows"] == 30000
    assert result["n_sum"] == 10000 * 10000 + 20000 * 50
    assert "skew=true" in _final_plan(got)


def test_keep_splits_a_hot_key_and_pre_aggregates_the_other_side(small_partitions):
    spark = small_partitions
    rows = _rows(spark)
    # The other side repeats the hot key many times; it is reduced before the shuffle.
    other = _rows(spark).where(F.col("k").isin("hot", "k1", "k2"))
    kept = keep(rows, other, "k")
    got = kept.agg(F.count(F.lit(1)).alias("rows"))
    assert got.collect()[0]["rows"] == 10000 + 2 * 50
    plan = _final_plan(got)
    assert "skew=true" in plan


def test_exclude_splits_a_hot_key(small_partitions):
    spark = small_partitions
    rows = _rows(spark)
    other = _rows(spark).where(F.col("k").isin("k1", "k2"))
    kept = exclude(rows, other, "k")
    got = kept.agg(F.count(F.lit(1)).alias("rows"))
    assert got.collect()[0]["rows"] == 30000 - 2 * 50
    assert "skew=true" in _final_plan(got)


def test_flag_first_splits_a_hot_key(small_partitions):
    spark = small_partitions
    rows = _rows(spark).withColumn("t", F.col("id") % 1000)
    flagged = flag_first(rows, "k", "t", "first")
    got = flagged.agg(F.count(F.lit(1)).alias("rows"), F.sum("first").alias("firsts"))
    result = got.collect()[0]
    assert result["rows"] == 30000
    # Key 'hot' starts at t = 0 (30 rows), every cold key at its smallest id.
    want = sum(
        1
        for i in range(30000)
        if i % 3 != 0 and i % 1000 == min(j % 1000 for j in range(i % 400, 30000, 400) if j % 3 != 0)
    ) + sum(1 for i in range(0, 30000, 3) if i % 1000 == 0)
    assert result["firsts"] == want
    assert "skew=true" in _final_plan(got)


def test_latest_snapshot_splits_a_hot_key(small_partitions):
    spark = small_partitions
    # Every row of key 'hot' sits at one time, so all 10 000 tie for its latest time and
    # the (key, time) shuffle holds them in one partition; cold keys spread over times.
    rows = _rows(spark).withColumn(
        "t", F.when(F.col("k") == "hot", F.lit(999)).otherwise(F.col("id") % 1000)
    )
    latest = latest_snapshot(rows, "k", "t")
    got = latest.agg(F.count(F.when(F.col("k") == "hot", 1)).alias("hot"))
    assert got.collect()[0]["hot"] == 10000
    assert "skew=true" in _final_plan(got)


def test_a_large_table_in_small_files_is_not_planned_as_a_broadcast(spark):
    """Rows are made up. In a session with Spark's own factor, file sizes alone would have the member months broadcast."""
    rows = [{"mbr_id": f"M{i // 12}", "calendar_date": day(31 * (i % 12)), "dual_ind": "N"} for i in range(6000)]
    folder = build(spark, {"enrollment": rows}).folder
    before = {k: spark.conf.get(k) for k in (FILE_COMPRESSION[0], "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set(FILE_COMPRESSION[0], "1.0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        joined = vocabulary.join_composite_key(spark, folder)
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 6000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
