"""Joining each row to the event nearest to it in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import join_back


def attach_nearest(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    event_time: str,
    columns: Sequence[str],
    below_days: int,
) -> DataFrame:
    """Add ``columns`` of the key's event that is the fewest calendar days away, before or after.

    Only events under ``below_days`` days away count; without one the columns are NULL. Ties go to the earlier
    ``event_time``, then to the least ``columns`` in order, NULLs first. Rows are kept as they are, repeated ones too.

    Of the events of one day only the first can ever be chosen, and all rows of one day choose the same. Both sides are
    therefore reduced to one row per key and day before they meet, so that the pairs of a key are bounded by
    the days of the period, however many rows it has.
    """
    day = F.col(time).cast("date")
    choice = F.struct(F.col(event_time).alias("__time"), *columns)
    per_day = (
        events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
        .groupBy(F.col(key).alias("__key"), F.col(event_time).cast("date").alias("__event_day"))
        .agg(F.min(choice).alias("__event"))
    )
    days = df.select(key, day.alias("__day")).dropna().distinct()
    gap = F.abs(F.datediff("__event_day", "__day"))
    pairs = days.join(per_day, (F.col(key) == F.col("__key")) & (gap < below_days))
    nearest = pairs.groupBy(key, "__day").agg(F.min(F.struct(gap.alias("gap"), "__event")).alias("__best"))
    joined = join_back(df.withColumn("__day", day), nearest, [key, "__day"], "left")
    return joined.select(*df.columns, *[F.col(f"__best.__event.{c}").alias(c) for c in columns])
