"""Code-list matching on text columns.

Codes are compared exactly: case, dots and blanks matter, and a NULL code
matches nothing. Prefix tests are ``startswith`` so the Parquet reader can skip
row groups; exact lists become one hashed ``IN`` set.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def in_codes(col: Column | str, codes: Iterable[str]) -> Column:
    """``col IN (codes)``; NULL is never in the list."""
    return _col(col).isin(list(codes))


def not_in_codes(col: Column | str, codes: Iterable[str]) -> Column:
    """``col NOT IN (codes)``; NULL is not kept either (three-valued logic)."""
    return ~_col(col).isin(list(codes))


def matches_codes(
    col: Column | str, prefixes: Iterable[str] = (), exact: Iterable[str] = ()
) -> Column:
    """True when the code starts with one of ``prefixes`` or equals one of ``exact``."""
    c = _col(col)
    tests = [c.startswith(p) for p in prefixes]
    exact = list(exact)
    if exact:
        tests.append(c.isin(exact))
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def starts_with_any(col: Column | str, prefixes: Iterable[str]) -> Column:
    return matches_codes(col, prefixes=prefixes)
