"""Helpers for comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parents[1] / "claimlens" / "plans"

TABLES = (
    "claim_line",
    "claim_dx",
    "cost_claim",
    "enrollment",
    "county_month",
    "member_span",
    "member_condition",
    "member_cost",
    "cost_run",
    "condition_ref",
    "provider_npi",
    "provider_class",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duck_rows(folder: str, sql: str, extra_views: dict[str, str] | None = None):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for name, view_sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {view_sql}")
    rel = con.execute(sql)
    columns = [d[0].lower() for d in rel.description]
    return columns, rel.fetchall()


def norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, columns, rows, ordered_by=None):
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == columns, f"columns differ: {got_cols} vs {columns}"
    got = spark_df.collect()
    a, b = as_multiset(got), as_multiset(rows)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{len(got)} vs {len(rows)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
    if ordered_by is not None:
        idx = got_cols.index(ordered_by[0])
        values = [r[idx] for r in got]
        descending = ordered_by[1] == "desc"
        keyed = [(v is None, v) for v in values]
        assert keyed == sorted(keyed, reverse=descending) or values == sorted(
            values, reverse=descending
        ), f"not ordered by {ordered_by}"
    return len(got)


def shuffled_bytes(df) -> int:
    """Runs the query and sums the sizes of its shuffles before compression; a reused shuffle counts once."""
    df.collect()

    def total(plan) -> int:
        name, below = plan.nodeName(), plan.children()
        if name == "ReusedExchange":
            return 0
        if name == "AdaptiveSparkPlan":
            return total(plan.executedPlan())
        if name.endswith("QueryStage"):
            return total(plan.plan())
        own = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
        return own + sum(total(below.apply(i)) for i in range(below.size()))

    return total(df._jdf.queryExecution().executedPlan())
