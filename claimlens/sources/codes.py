"""Code sets: ``(code_type, code)`` rows that select claims.

A programme's code list usually arrives as a CSV with a header; short fixed
lists can be given inline. Either way the result is a small DataFrame used in
joins, so the codes never pass through the driver and Spark broadcasts the set
when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.schemas import CODE_SET


def read_code_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``code_type,code`` CSV with a header; both columns stay text.

    Surrounding blanks are trimmed, since code lists are typed by hand; blank
    lines and rows without a code are dropped.
    """
    raw = spark.read.csv(path, schema=CODE_SET, header=True, mode="PERMISSIVE")
    return raw.select(
        F.trim("code_type").alias("code_type"), F.trim("code").alias("code")
    ).where(F.col("code_type").isNotNull() & F.col("code").isNotNull() & (F.col("code") != ""))


def code_set(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """An inline code set from literal ``(code_type, code)`` pairs; repeats are kept."""
    return spark.createDataFrame([(t, c) for t, c in pairs], schema=CODE_SET)


def codes_of(codes: DataFrame, code_type: str) -> DataFrame:
    """The codes of one type, as a one-column DataFrame ``code``."""
    return codes.where(F.col("code_type") == code_type).select("code")
