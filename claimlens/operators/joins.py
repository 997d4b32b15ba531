"""Joins the studies are built from: lookups, membership flags, semi and anti joins.

None of them forces a broadcast. Spark broadcasts a side by itself when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-plans with the measured size after a shuffle, so a dimension that
grows past the limit falls back to a shuffled join instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    keys: str | Sequence[str] | Mapping[str, str],
    where: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Left join to a dimension; ``where`` restricts only the dimension (an ON-clause test).

    ``keys`` maps fact columns to dimension columns when their names differ.
    Duplicate dimension keys repeat fact rows, as the warehouse lookups do;
    ``key_conflicts`` finds such keys. A NULL fact key finds nothing. The join
    goes through ``join_back`` so that, when the dimension is too large to
    broadcast, a hot fact key (one provider billing a large share of lines)
    can still be split by adaptive execution.
    """
    if where is not None:
        dim = dim.where(where)
    if isinstance(keys, Mapping):
        for fact_col, dim_col in keys.items():
            if fact_col != dim_col:
                dim = dim.withColumnRenamed(dim_col, fact_col)
        keys = list(keys.keys())
    return join_back(df, dim, _keys(keys), how)


def join_back(
    df: DataFrame,
    stats: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    null_groups: bool = False,
) -> DataFrame:
    """Join per-key statistics back onto the rows they were computed from.

    ``stats`` comes out of an aggregate on ``keys`` and is already partitioned
    by them, so a plain equi-join would shuffle only the rows and leave
    adaptive execution no pair of shuffles it can rebalance: a key holding a
    third of all rows would land whole in one task. Matching the keys NULL-safely
    makes Spark shuffle both sides on the same fresh key expressions, and the
    skew-join rule can then split the hot partition of the rows and repeat the
    one matching statistics row. The extra shuffle moves one row per key.

    With ``null_groups`` a NULL key matches the NULL group's statistics (as
    ``PARTITION BY`` groups NULLs); otherwise rows with a NULL key find no match.
    """
    keys = _keys(keys)
    renamed = stats.select(
        *[F.col(k).alias(f"__s{i}") for i, k in enumerate(keys)],
        *[c for c in stats.columns if c not in keys],
    )
    cond = None
    for i, k in enumerate(keys):
        test = df[k].eqNullSafe(renamed[f"__s{i}"])
        if not null_groups:
            test = test & df[k].isNotNull()
        cond = test if cond is None else cond & test
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"__s{i}" for i in range(len(keys))])


def flag_membership(
    df: DataFrame, members: DataFrame, keys: str | Sequence[str], name: str
) -> DataFrame:
    """Add ``name`` = 1 when the row's key is in ``members``, else 0; never multiplies rows."""
    return flag_memberships(df, keys, {name: members})


def flag_memberships(
    df: DataFrame, keys: str | Sequence[str], sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Several membership flags on the same key with one join.

    The key sets are stacked with one indicator column each and reduced to one
    row per key, so the fact side is shuffled once however many flags there are.
    """
    keys = _keys(keys)
    names = list(sets)
    stacked = None
    for name, members in sets.items():
        part = members.select(*keys).select(
            *keys, *[F.lit(1 if n == name else 0).alias(n) for n in names]
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    flags = stacked.groupBy(*keys).agg(*[F.max(n).alias(n) for n in names])
    joined = join_back(df, flags, keys, "left")
    return joined.select(
        *[joined[c] for c in df.columns],
        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names],
    )


def _key_set_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str, unique: bool = False
) -> DataFrame:
    """Semi or anti join of ``df`` to the distinct keys of ``other``.

    ``other`` is reduced to its distinct keys first, combining on the map side,
    so a key repeated many times there is shuffled once per partition rather
    than once per row. The keys are then matched as in ``join_back``: both
    sides are shuffled on fresh key expressions, so adaptive execution can
    split a hot key on ``df``'s side. A NULL key in ``df`` never matches.

    With ``unique`` the caller states that ``df`` holds at most one row per
    key (it comes out of an aggregate or a distinct on the keys), so none of
    its keys can be hot: a plain equi-join then reuses the partitioning both
    sides already have and adds no shuffle.
    """
    if unique:
        return df.join(other.select(*keys).distinct(), list(keys), how)
    found = other.select(*[F.col(k).alias(f"__m{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        test = df[k].eqNullSafe(found[f"__m{i}"]) & df[k].isNotNull()
        cond = test if cond is None else cond & test
    return df.join(found, cond, how)


def keep(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str], unique: bool = False
) -> DataFrame:
    """Rows whose key is in ``other`` (``IN (subquery)``); never multiplies rows.

    Pass ``unique`` when ``df`` has at most one row per key (see ``_key_set_join``).
    """
    return _key_set_join(df, other, _keys(keys), "left_semi", unique)


#: Up to so many keys ``split_by_keys`` broadcasts. Of more it broadcasts a bitmap, with these bits for each key as long as 32 MB suffice.
FEW_KEYS, BITS_PER_KEY, BITMAP_BITS = 100_000, 32, 1 << 28


def _may_be_in(df: DataFrame, others: DataFrame, n: Column, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, which is false only where the row's key is surely not one of the ``n`` in ``others``.

    Keys are hashed to the bits of a bitmap of bounded size, which is broadcast instead of the keys.
    """
    bits = F.least(F.lit(BITMAP_BITS), BITS_PER_KEY * n.cast("long"))
    # It is never null. Told so, Spark adds no test for nulls to ``others``, and can reuse a shuffle of theirs that ``n`` was counted from.
    place = F.coalesce(F.pmod(F.xxhash64(*keys), bits), F.lit(0))
    marks = others.select(F.bitmap_bucket_number(place).alias("__bucket"), F.bitmap_bit_position(place).alias("__bit"))
    # Moving the bits first spares every task a bitmap of its own.
    bitmaps = marks.repartition("__bucket").groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__bitmap"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    found = df.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "__bucket", "left")
    return found.select(*df.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias(name))


def split_by_keys(df: DataFrame, others: DataFrame, keys: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is in ``others``, and the rest: ``keep`` and ``exclude`` for keys that few rows have.

    A bitmap tells most rows of the rest apart where they are, so only the others and a few more are shuffled. ``others``
    is read several times; persist or save it if it is costly.
    """
    keys = _keys(keys)
    n = others.count()
    if n <= FEW_KEYS:
        found = F.broadcast(others.select(*keys))
        return df.join(found, keys, "left_semi"), df.join(found, keys, "left_anti")
    marked = _may_be_in(df, others, F.lit(n), keys, "__may")
    likely = marked.where("__may").drop("__may")
    rest = marked.where(~F.col("__may")).drop("__may")
    return keep(likely, others, keys), rest.unionByName(exclude(likely, others, keys))


def likely_in(df: DataFrame, others: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose key is in ``others``, and a few more, picked out where they are by a bitmap of bounded size.

    It goes before a step that would shuffle all rows to keep only these. ``others`` has one row per key, and a NULL key
    is found like any other.
    """
    keys = _keys(keys)
    # The count only sizes the bitmap. As it reads a key column, it can share the shuffle that ``others`` comes from.
    n = F.greatest(others.select(F.count(keys[-1])).scalar(), F.lit(1))
    return _may_be_in(df, others, n, keys, "__may").where("__may").drop("__may")


def not_in_flag(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str], name: str
) -> DataFrame:
    """Add ``name`` = 1 where SQL ``key NOT IN (SELECT key FROM other)`` holds, else 0.

    ``NOT IN`` keeps every row when ``other`` is empty, no row when ``other``
    holds a NULL key, and otherwise rows whose key is non-NULL and absent. The
    two global facts about ``other`` are scalar subqueries and the membership
    test is a hash or sort-merge left join, never the nested-loop join Spark
    plans for a literal ``NOT IN`` it cannot broadcast.
    """
    keys = _keys(keys)
    found = other.select(*keys).where(_all_not_null(keys)).distinct().withColumn("__found", F.lit(1))
    total = other.select(F.count(F.lit(1))).scalar()
    complete = other.where(_all_not_null(keys)).select(F.count(F.lit(1))).scalar()
    joined = join_back(df, found, keys, "left")
    absent = (total == 0) | ((total == complete) & _all_not_null(keys) & F.col("__found").isNull())
    return joined.select(
        *[joined[c] for c in df.columns], F.when(absent, 1).otherwise(0).alias(name)
    )


def exclude(
    df: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    null_aware: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Rows whose key is not in ``other``.

    Plain form: an anti join, where a NULL key is simply never found. With
    ``null_aware`` it follows SQL ``NOT IN`` (see ``not_in_flag``). Pass
    ``unique`` when ``df`` has at most one row per key (see ``_key_set_join``).
    """
    keys = _keys(keys)
    if not null_aware:
        return _key_set_join(df, other, keys, "left_anti", unique)
    return not_in_flag(df, other, keys, "__not_in").where(F.col("__not_in") == 1).drop("__not_in")


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        test = F.col(k).isNotNull()
        cond = test if cond is None else cond & test
    return cond


def exclude_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key tuple is not in ``other``, treating NULL as an ordinary value."""
    keys = _keys(keys)
    renamed = other.select(*[F.col(k).alias(f"__r{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        test = df[k].eqNullSafe(renamed[f"__r{i}"])
        cond = test if cond is None else cond & test
    return df.join(renamed, cond, "left_anti")


def join_codes(
    df: DataFrame, column: str, codes: DataFrame, code_type: str, code_column: str = "code"
) -> DataFrame:
    """Inner join to the codes of one type; a code listed twice repeats the row."""
    chosen = codes.where(F.col("code_type") == code_type).select(
        F.col(code_column).alias("__code")
    )
    return df.join(chosen, df[column] == chosen["__code"], "inner").drop("__code")


def reconcile(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row comparing two key sets: union size, left only, right only, both.

    Each side is reduced to distinct keys and marked; a full outer join on the
    key then classifies every key. A NULL key never matches the other side and
    is counted on its own side, as an equality join would. Always one row;
    zeros on empty input.
    """
    a = left.select(F.col(key).alias("__k")).distinct().withColumn("__l", F.lit(1))
    b = right.select(F.col(key).alias("__k")).distinct().withColumn("__r", F.lit(1))
    both = a.join(b, a["__k"] == b["__k"], "full_outer")
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(b["__r"].isNull(), 1)).alias("left_only"),
        F.count(F.when(a["__l"].isNull(), 1)).alias("right_only"),
        F.count(F.when(a["__l"].isNotNull() & b["__r"].isNotNull(), 1)).alias("both"),
    )
