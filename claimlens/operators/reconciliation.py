"""Comparing two record sets of the same things, key by key, without joining them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile_amounts(left: DataFrame, right: DataFrame, key: str, left_amount: Column, right_amount: Column) -> DataFrame:
    """Per key on either side: left_rows, right_rows, left_sum, right_sum. NULL amounts count as 0.

    Both sides are stacked and summed in one aggregate. It combines before the only shuffle, so a key with very many rows on
    both sides never multiplies them, as a join would, and never lands whole in one task. NULL keys form one group.
    """
    one, none = F.lit(1), F.lit(0)
    a = left.select(key, one.alias("l"), none.alias("r"), left_amount.alias("left"), F.lit(None).alias("right"))
    b = right.select(key, none.alias("l"), one.alias("r"), F.lit(None).alias("left"), right_amount.alias("right"))
    return a.unionByName(b).groupBy(key).agg(
        F.sum("l").alias("left_rows"),
        F.sum("r").alias("right_rows"),
        F.coalesce(F.sum("left"), F.lit(0)).alias("left_sum"),
        F.coalesce(F.sum("right"), F.lit(0)).alias("right_sum"),
    )
