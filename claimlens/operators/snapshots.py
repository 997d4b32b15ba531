"""Per-key "latest" and "first" selections.

Every selection here is an aggregate joined back to its rows, not a window:
an aggregate combines on the map side, so a key that holds a large share of all
rows never lands whole in one task, and adaptive execution can split the hot
partition of the join that follows. A window over that key could not be split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.joins import join_back, likely_in


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _key_match(left: DataFrame, right: DataFrame, pairs, null_safe: bool) -> Column:
    cond = None
    for lk, rk in pairs:
        test = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = test if cond is None else cond & test
    return cond


def latest_snapshot(
    df: DataFrame, keys: str | Sequence[str], time: str, null_safe: bool = False, wide: bool = False
) -> DataFrame:
    """Rows at each key's greatest ``time``; ties are all kept.

    Filter ``df`` to the period before calling: rows outside it must not set the
    latest time. With ``null_safe`` a NULL key is a key of its own, otherwise
    rows with a NULL key are dropped, as an equality join drops them. Set ``wide``
    for rows of many columns: most earlier rows are then dropped before the
    join's shuffle, at the cost of testing every row (``joins.likely_in``).
    """
    keys = _keys(keys)
    renamed = [f"__key{i}" for i in range(len(keys))]
    if wide and not null_safe:
        # Dropped here, NULL keys don't make the join compute the latest times again without them.
        df = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    last = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.max(time).alias("__last")
    )
    if wide:
        latest = last.select(*[F.col(r).alias(k) for k, r in zip(keys, renamed)], F.col("__last").alias(time))
        df = likely_in(df, latest, [*keys, time])
    cond = _key_match(df, last, zip(keys, renamed), null_safe) & (df[time] == last["__last"])
    return df.join(last, cond, "inner").drop(*renamed, "__last")


def with_group_extreme(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    name: str,
    fn: str = "min",
    null_safe: bool = True,
) -> DataFrame:
    """Add the group's min or max of ``value`` to every row of the group."""
    keys = _keys(keys)
    agg = F.min(value) if fn == "min" else F.max(value)
    ext = df.groupBy(*keys).agg(agg.alias(name))
    return join_back(df, ext, keys, "left", null_groups=null_safe)


def flag_first(
    df: DataFrame, keys: str | Sequence[str], time: str, name: str, null_safe: bool = True
) -> DataFrame:
    """1 on every row at its key's earliest ``time`` (ties all 1), else 0.

    Evaluated over the rows of ``df`` as given, so filter first. A NULL key forms
    one group, as ``PARTITION BY`` groups NULLs.
    """
    with_min = with_group_extreme(df, keys, time, "__first", "min", null_safe)
    return with_min.withColumn(
        name, F.when(F.col(time) == F.col("__first"), F.lit(1)).otherwise(F.lit(0))
    ).drop("__first")


def _ascending_key(df: DataFrame, column: str, descending: bool) -> list[Column]:
    """Struct fields whose ascending order is the wanted order, NULLs last."""
    c = F.col(column)
    fields = [c.isNull()]
    if not descending:
        return fields + [c]
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return fields + [-F.unix_date(c)]
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return fields + [-F.unix_micros(c.cast("timestamp"))]
    if isinstance(dtype, T.NumericType):
        return fields + [-c]
    raise TypeError(f"cannot order {column} ({dtype}) descending inside an aggregate")


def latest_row(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[tuple[str, str]]
) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (``[(column, "asc"|"desc"), ...]``).

    NULLs sort last in either direction. Add tie-breaking columns to ``order``
    to make the pick deterministic. Runs as a ``min`` of an ordering struct, a
    map-side-combinable aggregate, so a hot key costs no more than a cold one.
    """
    keys = _keys(keys)
    fields = []
    for i, (column, direction) in enumerate(order):
        for j, expr in enumerate(_ascending_key(df, column, direction.lower() == "desc")):
            fields.append(expr.alias(f"__o{i}_{j}"))
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*fields, F.struct(*payload).alias("__row"))).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )
