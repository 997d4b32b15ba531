"""Saving results: replaced tables, staged session results and period extracts."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import Period
from claimlens.functions.dates import in_period

log = logging.getLogger("claimlens")


def table_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a saved table, oldest first. Spark marks a finished write with ``_SUCCESS``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_versions/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the new version of the Parquet table at ``path``, and read it back.

    Each write goes to a folder of its own and becomes the table once it is complete. A write that stops half-way
    leaves the version before it in place, running a job again gives the same contents as one
    clean run, and whoever still reads an older version is not disturbed. Reading back also cuts the lineage: later steps
    start from the saved files. ``old_versions`` names the folders that a clean-up may remove.
    """
    spark = df.sparkSession
    done = _versions(spark, path)
    number = int(done[-1].rpartition("/")[2].partition("-")[0]) + 1 if done else 1
    version = f"{path}/_versions/{number:08d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return spark.read.parquet(version)


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table that ``replace_table`` keeps at ``path``."""
    done = _versions(spark, path)
    if not done:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(done[-1])


def old_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete versions that a newer one has replaced, oldest first."""
    return _versions(spark, path)[:-1]


def replace_tables(
    frames: dict[str, DataFrame], root: str, max_parallel: int = 4
) -> dict[str, DataFrame]:
    """Replace several independent tables under ``root`` (one folder per name).

    The writes are submitted from a few threads at once: each report is a small
    job that leaves most of the cluster idle, and Spark runs concurrent jobs of
    one session side by side. Results are read back, as ``replace_table`` does.
    """
    if not frames:
        return {}
    workers = max(1, min(max_parallel, len(frames)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {
            name: pool.submit(replace_table, df, table_path(root, name)) for name, df in frames.items()
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Share a result with several steps of the session, by its rows or as the view ``name``.

    The rows are kept (in memory, spilling to disk) until the block ends, when the view goes as well. Save or
    collect within the block whatever is computed from them.
    """
    rows = df.persist()
    rows.createOrReplaceTempView(name)
    try:
        yield rows
    finally:
        df.sparkSession.catalog.dropTempView(name)
        rows.unpersist()


def extract_period(source: DataFrame, time_col: str, period: Period, path: str) -> tuple[DataFrame, int]:
    """Copy the period's rows into a typed extract table and count what landed.

    Returns the extract read back from its files and its row count, taken from
    the written table so that it reflects what later steps will read.
    """
    rows = source.where(in_period(time_col, period) & F.col(time_col).isNotNull())
    extract = replace_table(rows, path)
    landed = extract.count()
    log.info("extract %s (%s to %s): %d rows", path, period.start, period.end, landed)
    return extract, landed
