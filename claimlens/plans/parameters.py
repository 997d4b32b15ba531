"""Run parameters: each study run's period and run date as a one-row table.

Later steps read the bounds from the saved record rather than repeating them,
and the record says which data a run saw: it carries the number of in-period
claim lines and enrollment rows at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DisabilityStudy, MaternityStudy, OpioidStudy, Period
from claimlens.functions.dates import date_lit, in_period, in_period_dates, ts_lit
from claimlens.sources.sinks import replace_table
from claimlens.sources.tables import ClaimTables


def parameter_record(
    spark: SparkSession, study: str, period: Period, run_date: dt.date | None = None
) -> DataFrame:
    """One row: study name, start and end (timestamps at midnight) and the run date.

    ``run_date`` defaults to the session's current date; pass one to make a
    rerun reproduce a record exactly.
    """
    run = F.current_date() if run_date is None else date_lit(run_date)
    return spark.range(1).select(
        F.lit(study).alias("study"),
        ts_lit(period.start).alias("start_dt"),
        ts_lit(period.end).alias("end_dt"),
        run.alias("run_dt"),
    )


def save_runs(
    spark: SparkSession, path: str, study: str, periods: Sequence[Period], run_date: dt.date | None = None
) -> DataFrame:
    """Save one parameter record per run of a study, replacing the table's earlier rows."""
    records = [parameter_record(spark, study, period, run_date) for period in periods]
    return replace_table(reduce(DataFrame.unionByName, records), path)


def saved_periods(runs: DataFrame) -> list[Period]:
    """The periods of saved run records, in order.

    There is a row per run, so they are read here and become literals in later filters, which reach the scans.
    """
    rows = runs.select(F.col("start_dt").cast("date"), F.col("end_dt").cast("date")).distinct().collect()
    return sorted((Period(*row) for row in rows), key=lambda p: (p.start, p.end))


def study_runs(t: ClaimTables, run_date: dt.date | None = None) -> DataFrame:
    """The parameter records of the three studies, each with its in-period input sizes."""
    studies = {
        "oud_chronic_study": OpioidStudy().period,
        "idd_lookalike_study": DisabilityStudy().period,
        "maternity_study": MaternityStudy().period,
    }
    # One pass over each table counts the rows of every study period.
    line_counts = t.claim_line.agg(
        *[
            F.count(F.when(in_period("srv_dt", p), 1)).alias(name)
            for name, p in studies.items()
        ]
    )
    enrollment_counts = t.enrollment.agg(
        *[
            F.count(F.when(in_period_dates("calendar_date", p), 1)).alias(name)
            for name, p in studies.items()
        ]
    )
    rows = None
    for name, period in studies.items():
        row = parameter_record(t.spark, name, period, run_date).select(
            "*",
            line_counts.select(name).scalar().alias("claim_lines_in_period"),
            enrollment_counts.select(name).scalar().alias("enrollment_rows_in_period"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
