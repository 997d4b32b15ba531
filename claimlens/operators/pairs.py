"""Pairs of events of the same key, and gap tests between them.

A full self-join on the key is only used when every pair is the wanted output.
When only pairs closer than a gap are wanted, events are cut into day buckets
of the gap's width and joined on (key, bucket) against the same and the two
neighbouring buckets: pairs further apart are never formed, and a key with many
events spreads over many join keys. When a test needs only the farthest
partner, it compares against the key's first and last day and forms no pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.dates import day_gap
from claimlens.operators.joins import join_back


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def event_pairs(
    df: DataFrame,
    key: str,
    id_col: str,
    time_col: str,
    gap_name: str = "days",
    below_days: int | None = None,
    prefixes: Sequence[str] = ("a_", "c_"),
) -> DataFrame:
    """Every ordered pair (a, c) of rows with equal ``key`` and different ``id_col``.

    Adds ``gap_name`` = signed calendar-day gap from a to c. With
    ``below_days`` only pairs with ``|gap| < below_days`` are formed, through
    the bucketed band join described above. Rows with a NULL key pair with
    nothing.
    """
    pa, pc = prefixes
    a = _prefixed(df, pa)
    c = _prefixed(df, pc)
    a_key, c_key = f"{pa}{key}", f"{pc}{key}"
    a_id, c_id = f"{pa}{id_col}", f"{pc}{id_col}"
    a_t, c_t = f"{pa}{time_col}", f"{pc}{time_col}"
    if below_days is None:
        cond = (a[a_key] == c[c_key]) & (a[a_id] != c[c_id])
        pairs = a.join(c, cond, "inner")
    else:
        if below_days <= 0:
            raise ValueError("below_days must be positive")
        width = int(below_days)
        epoch = F.lit("1970-01-01").cast("date")
        a = a.withColumn("__ab", F.floor(F.datediff(F.col(a_t).cast("date"), epoch) / width))
        c = c.withColumn(
            "__cb",
            F.explode(
                F.array(
                    *[
                        F.floor(F.datediff(F.col(c_t).cast("date"), epoch) / width) + d
                        for d in (-1, 0, 1)
                    ]
                )
            ),
        )
        cond = (a[a_key] == c[c_key]) & (a["__ab"] == c["__cb"]) & (a[a_id] != c[c_id])
        pairs = a.join(c, cond, "inner").where(F.abs(day_gap(F.col(a_t), F.col(c_t))) < width)
    return pairs.select(
        *[F.col(f"{pa}{x}") for x in df.columns],
        *[F.col(f"{pc}{x}") for x in df.columns],
        day_gap(F.col(a_t), F.col(c_t)).alias(gap_name),
    )


def far_from_others(
    df: DataFrame, key: str, time_col: str, min_days: int, name: str, id_col: str | None = None
) -> DataFrame:
    """Flag rows that lie at least ``min_days`` calendar days from another row of the key.

    The farthest partner of any row is the key's first or last day, so the test
    is ``max(day - first_day, last_day - day) >= min_days``. That equals "some
    other row at least ``min_days`` away" when row ids are unique and
    ``min_days > 0`` (a row is 0 days from itself). With ``id_col`` a row whose
    id is NULL is neither flagged nor anyone's partner, as in ``a.id <> c.id``.
    """
    if min_days <= 0:
        raise ValueError("min_days must be positive")
    day = F.col(time_col).cast("date")
    identified = F.lit(True) if id_col is None else F.col(id_col).isNotNull()
    bounds = df.groupBy(key).agg(
        F.min(F.when(identified, day)).alias("__first"),
        F.max(F.when(identified, day)).alias("__last"),
    )
    joined = join_back(df, bounds, key, "inner")
    far = F.greatest(F.datediff(day, F.col("__first")), F.datediff(F.col("__last"), day))
    flag = identified & F.coalesce(far >= min_days, F.lit(False))
    return joined.withColumn(name, flag).drop("__first", "__last")
