"""Runs of nearby positions, such as months of coverage without a gap, and spans merged where they overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, key: str, position: Column, reach: int = 1) -> DataFrame:
    """Each key's longest runs of whole numbers that lie at most ``reach`` from the one before: (key, first, last).

    Repeated positions count once; rows without a key or position are ignored. A key's distinct
    positions are collected into one array, which combines on the map side, so a key repeated in very many rows costs no
    more than its positions. Use it for positions that are few by nature (months, days), not for row numbers.
    """
    placed = df.select(key, position.cast("int").alias("at")).dropna()
    held = placed.groupBy(key).agg(F.array_sort(F.collect_set("at")).alias("at"))
    first = F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) < p - reach))
    last = F.filter("at", lambda p, i: (i == F.size("at") - 1) | (F.get("at", i + 1) > p + reach))
    runs = held.select(key, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run"))
    return runs.select(key, "run.first", "run.last")


def merged_spans(df: DataFrame, key: str, first: str, last: str, at_end: str) -> DataFrame:
    """Each key's spans of days, merged where they share a day, directly or through others: (key, first, last, at_end).

    Both ends of a span belong to it. ``at_end`` is the least value among the spans that end on the merged span's last day, NULL if
    they have none. Spans that start on one day are reduced to one before they are put in order, so a key has at most as many
    rows in the window as there are days.
    """
    # The latest end comes first, then the least value.
    end = F.struct((-F.unix_date(last)).alias("before"), F.col(at_end).isNull().alias("none"), F.col(at_end).alias("value"))
    daily = df.select(key, first, end.alias("end")).dropna(subset=[key, first]).groupBy(key, first).agg(F.min("end").alias("end"))
    order = Window.partitionBy(key).orderBy(first)
    reached = F.max(-F.col("end.before")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.unix_date(first) <= reached, 0).otherwise(1)
    placed = daily.withColumn("opens", opens).withColumn("at", F.sum("opens").over(order))
    merged = placed.groupBy(key, "at").agg(F.min(first).alias(first), F.min("end").alias("end"))
    return merged.select(key, first, F.date_from_unix_date(-F.col("end.before")).alias(last), F.col("end.value").alias(at_end))
