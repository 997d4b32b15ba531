"""Small column expressions shared by the studies."""

from __future__ import annotations

from collections.abc import Mapping
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label(col: Column | str, mapping: Mapping[object, object], default=None) -> Column:
    """First matching value wins; NULL (or ``default``) when none matches."""
    c = _col(col)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(
            c == F.lit(key), F.lit(value)
        )
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def differs(col: Column | str, value) -> Column:
    """``col <> value`` that keeps NULL, i.e. ``NVL(col, sentinel) <> value``."""
    return ~_col(col).eqNullSafe(F.lit(value))


def nvl(col: Column | str, default) -> Column:
    return F.coalesce(_col(col), F.lit(default))


def header_amount(amount: Column | str, line_num: Column | str) -> Column:
    """A claim-level amount repeated on every line counts once: on line 1, 0 elsewhere."""
    return F.when(_col(line_num) == 1, _col(amount)).otherwise(F.lit(0))


def paid_by_source(source: Column | str, plan_paid: Column | str, net_paid: Column | str) -> Column:
    """Paid amount of a line: plan-paid for encounters, net-paid for fee-for-service, else 0."""
    s = _col(source)
    return (
        F.when(s == "E", _col(plan_paid))
        .when(s == "C", _col(net_paid))
        .otherwise(F.lit(0))
    )


def add_nulls_as_zero(*amounts: Column | str) -> Column:
    """Sum of decimal amounts of any scale, each NULL taken as 0."""
    total = None
    for amount in amounts:
        term = F.coalesce(_col(amount), F.lit(0))
        total = term if total is None else total + term
    return total
