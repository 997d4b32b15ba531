"""Spark session settings for the claims jobs, and where jobs keep their tables.

Adaptive execution is always on: it coalesces small shuffle partitions, turns a
sort-merge join into a broadcast join once the real size of a side is known, and
splits a skewed join partition (one billing provider bills a large share of all
lines, and any member or key may be hot). Broadcasts are left to Spark's size
checks; the jobs never force one on a table whose size grows with the data.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Parquet packs members, months and codes that repeat to about a hundredth of their size in memory. Spark takes a table to be as large as its
#: files times this factor, and would otherwise send tens of millions of rows through the driver to broadcast them.
FILE_COMPRESSION = ("spark.sql.sources.fileCompressionFactor", "100")

DEFAULTS = {
    FILE_COMPRESSION[0]: FILE_COMPRESSION[1],
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Coalesce shuffle partitions to the advisory size instead of keeping one per
    # core: on a large cluster this turns thousands of tiny reducers into fewer
    # well-sized ones, while a large shuffle keeps its partition count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "claimlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above.

    On a cluster leave ``master`` unset (spark-submit supplies it) and size
    ``shuffle_partitions`` from the largest shuffle: its bytes divided by about
    128 MB (tens of thousands of partitions for claim-line shuffles at 100 TB),
    so one partition stays well inside executor memory. Adaptive execution then
    merges the partitions that come out small and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def expect_compressed_files(spark: SparkSession) -> None:
    """Let a session that wasn't built here estimate table sizes in memory as well, unless it has a factor of its own."""
    name, factor = FILE_COMPRESSION
    if float(spark.conf.get(name)) == 1:
        spark.conf.set(name, factor)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for saved tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one (tests, a laptop) gets a fresh folder of its own; on a cluster the
    setting is required, because a machine-local folder would vanish with the
    executor that wrote it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for saved tables")
    folder = tempfile.mkdtemp(prefix="claimlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder
