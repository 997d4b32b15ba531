"""Keep a claims table current by merging claim line versions as they arrive.

The feed delivers claim line versions keyed by ``claim_trans_id``: new versions
flagged current ('Y') and earlier versions re-sent with the superseded flag
('N'). Instead of rebuilding the table from the whole history, each
micro-batch upserts its versions into a table partitioned by service month,
and only the months the batch touches are rewritten. Corrections mostly concern
recent services, so a batch rewrites a few months, not the whole history (a
hash of the random line id would spread every batch over every partition).
The current claims are the rows flagged 'Y'.

A version already in the table stays in the month it is stored under, even if
a re-sent copy carries another service date: the batch's keys are looked up in
the table's key column (the only column that lookup reads), so an upsert always
replaces the stored row and a rewritten month never loses its rows. Only rows
whose key comes more than once, in the batch or in it and the table, are
brought together by key. Other stored rows are copied without a shuffle.

Each batch first writes its merged months to a staging folder of its own and
then replaces those months in the table. A batch that is replayed after a
failure finds its completed staging output and only repeats the replacement,
so a replay never reads a half-replaced table. Upserts by key are idempotent,
so applying a batch twice leaves the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from claimlens.operators.joins import join_back, split_by_keys
from claimlens.schemas import CLAIM_LINE
from claimlens.sources.sinks import table_path

KEY = "claim_trans_id"
PART = "srv_month"


def service_month(column: str = "srv_dt") -> Column:
    """First day of the service month; NULL service dates form a partition of their own."""
    return F.trunc(F.col(column).cast("date"), "month")


def newest_versions(batch: DataFrame) -> DataFrame:
    """One row per key from a batch; a superseded flag beats a current one.

    Supersession is final, so when a batch carries a version both as current
    and as superseded, the superseded row wins. Remaining ties pick the
    least row, so the order in which versions arrive makes no difference. Rows
    without a key identify no line and are left out.
    """
    rank = F.when(F.col("latest_trans_ind") == "Y", F.lit(1)).otherwise(F.lit(0))
    payload = [c for c in batch.columns if c != KEY]
    best = F.min(
        F.struct(rank.alias("__rank"), F.struct(*payload).alias("__row"))
    ).alias("__best")
    return batch.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(best).select(
        KEY, *[F.col(f"__best.__row.{c}").alias(c) for c in payload]
    ).select(*batch.columns)


def merge_versions(table: DataFrame, batch: DataFrame) -> DataFrame:
    """One version of each key from ``table`` and the batch; a stored superseded version stays so."""
    return newest_versions(table.unionByName(batch))


class ClaimVersionTable:
    """A Parquet table of claim line versions partitioned by service month, upserted batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = table_path(self.root, "versions")
        self.staging = table_path(self.root, "_staging")
        self.quarantine = table_path(self.root, "without_id")
        self._written_here: set[str] = set()

    # Files ----------------------------------------------------------------------------

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def _remove_own(self, path: str) -> None:
        if path in self._written_here:
            fs, hpath = self._fs_path(path)
            fs.delete(hpath, True)
            self._written_here.discard(path)

    # Reading --------------------------------------------------------------------------

    def versions(self) -> DataFrame:
        """Every stored version with its service month; empty before the first batch."""
        schema = StructType([*CLAIM_LINE.fields, StructField(PART, DateType())])
        if not self._exists(self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def current(self) -> DataFrame:
        """The current claim lines: versions flagged 'Y', without the month column."""
        return self.versions().where(F.col("latest_trans_ind") == "Y").select(*CLAIM_LINE.fieldNames())

    def without_id(self) -> DataFrame:
        """Rows that arrived without a line id, of all batches; their count is the number set aside."""
        if not self._exists(self.quarantine):
            return self.spark.createDataFrame([], CLAIM_LINE)
        return self.spark.read.schema(CLAIM_LINE).parquet(f"{self.quarantine}/*/*")

    def _repeated(self, batch: DataFrame) -> DataFrame:
        """The batch's keys that have several rows, in the batch or the table: (key, held, stored month)."""
        stored = self.versions().select(KEY, F.lit(0).alias("new"), F.lit(1).alias("old"), PART)
        new = batch.select(KEY, F.lit(1).alias("new"), F.lit(0).alias("old"), F.lit(None).cast("date").alias(PART))
        keys = stored.unionByName(new).groupBy(KEY).agg(
            F.sum("new").alias("new"), F.sum("old").alias("old"), F.max(PART).alias("__stored")
        )
        return keys.where((F.col("new") > 0) & (F.col("new") + F.col("old") > 1)).select(
            KEY, (F.col("old") > 0).alias("__held"), "__stored"
        )

    def _in_months(self, months: DataFrame) -> DataFrame:
        """The stored versions of the service months in ``months``."""
        # One date per service month touched (a few hundred at most) reaches the driver.
        found = [r[0] for r in months.distinct().collect()]
        dated = [m for m in found if m is not None]
        chosen = F.col(PART).isin(dated) if dated else F.lit(False)
        return self.versions().where(chosen | F.col(PART).isNull() if len(dated) < len(found) else chosen)

    # Writing --------------------------------------------------------------------------

    def merge(self, batch: DataFrame, batch_id: int, stream: str = "default") -> None:
        """Upsert one batch of versions, rewriting only the service months it touches.

        Rows without a line id are set aside, whole, in the batch's part of the quarantine table.

        ``stream`` names the feed (one per checkpoint) so that batch ids of two
        feeds never share a staging folder.
        """
        # The content is part of the name: a replay finds its own output, another batch of the same number doesn't.
        columns = CLAIM_LINE.fieldNames()
        # Hashes are added, so that a row that comes twice counts twice.
        n_rows, mark = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))).first()
        content = f"content={n_rows}_{mark or 0}"
        staged = table_path(self.staging, f"stream={stream}", f"batch={batch_id}", content)
        loose = batch.where(F.col(KEY).isNull()).select(*columns)
        if not loose.isEmpty():
            loose.write.mode("overwrite").parquet(table_path(self.quarantine, f"stream={stream}", f"batch={batch_id}-{content}"))
        if not self._exists(table_path(staged, "_SUCCESS")):
            rows = batch.where(F.col(KEY).isNotNull()).select(*columns)
            if rows.isEmpty():
                return
            repeated = self._repeated(rows).persist()
            several, single = split_by_keys(rows, repeated, KEY)
            single = single.withColumn(PART, service_month())
            held, _ = split_by_keys(self._in_months(repeated.where("__held").select("__stored")), repeated, KEY)
            newest = merge_versions(held.select(*columns), several)
            # New keys go under their own service month, others stay where they are.
            several = join_back(newest, repeated, KEY).select(
                *columns, F.when(F.col("__held"), F.col("__stored")).otherwise(service_month()).alias(PART)
            ).persist()
            changed = several.unionByName(single)
            _, others = split_by_keys(self._in_months(changed.select(PART)), repeated, KEY)
            # Rebalancing on the month gives each month few files: adaptive execution
            # packs small months together and splits a large month into pieces of
            # the advisory size, instead of one file per task and month.
            merged = others.unionByName(changed.hint("rebalance", PART))
            merged.write.mode("overwrite").partitionBy(PART).parquet(staged)
            self._written_here.add(staged)
            several.unpersist()
            repeated.unpersist()
        (
            self.spark.read.parquet(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART)
            .parquet(self.path)
        )
        self._remove_own(staged)


def start_merge_stream(
    spark: SparkSession,
    landing: str,
    table: ClaimVersionTable,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream Parquet files of claim line versions from ``landing`` into ``table``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps polling. The checkpoint records which files each batch took, so a
    restarted query replays an unfinished batch with the same id.
    """
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    reader = spark.readStream.schema(CLAIM_LINE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id, stream))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
