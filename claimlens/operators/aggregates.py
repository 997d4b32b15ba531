"""Aggregations that the studies and their data checks share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import join_back


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_events(*columns: str, when: Column | None = None) -> Column:
    """Distinct count of a multi-column event identity, optionally of rows meeting ``when``.

    A row with a NULL in any part is not counted, as a concatenated identity
    would be NULL.
    """
    cols = [F.col(c) for c in columns]
    if when is not None:
        cols = [F.when(when, c) for c in cols]
    return F.count_distinct(*cols)


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum of ``amount`` over rows meeting ``condition``, other rows counting 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(F.when(condition, a).otherwise(F.lit(0)))


def ever(condition: Column) -> Column:
    """1 if any row of the group meets ``condition``, else 0."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def always(condition: Column) -> Column:
    """1 if every row of the group meets ``condition``, else 0."""
    return F.min(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def with_group_stats(
    df: DataFrame, keys: str | Sequence[str], column: str, count_name: str, distinct_name: str
) -> DataFrame:
    """Add the group's row count and distinct count of ``column`` to each row.

    An aggregate joined back on the key (``joins.join_back``): partial
    aggregation keeps a hot key cheap, and adaptive execution can split its
    partition in the join. Rows with a NULL key are dropped, as an equality
    join drops them.
    """
    keys = _keys(keys)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.count_distinct(column).alias(distinct_name)
    )
    return join_back(df, stats, keys, "inner")


def conflicts(
    df: DataFrame, keys: str | Sequence[str], column: str, more_than: int = 1
) -> DataFrame:
    """Keys whose distinct count of ``column`` exceeds ``more_than``: n rows, u values."""
    keys = _keys(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(column).alias("u"))
        .where(F.col("u") > more_than)
    )


def repeated_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys held by more than one row: ``n`` rows and ``n_variants`` distinct full rows.

    Full rows are compared as one struct, so NULL fields are compared as values
    and a row with NULLs still counts as a variant.
    """
    keys = _keys(keys)
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(row).alias("n_variants"))
        .where(F.col("n") > 1)
    )
