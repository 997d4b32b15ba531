"""Helpers shared by the training data operators."""

from __future__ import annotations

import string
import uuid
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import shared_dir

#: The six ASCII white space characters.
SPACES = " \t\n\x0b\x0c\r"
#: Tables of so many short rows, some 100 MB in memory, are sent to all executors rather than moving texts to them.
BROADCAST_ROWS = 1_000_000
#: Spark removes a query's shuffle files at its end, rather than when the driver happens to collect garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it, besides their own path."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation, several
    uses share one computation, and Spark knows the table's real size when it plans joins.
    The shuffle files behind the table are of no more use and are removed at once.
    """
    return saved_at(df, new_folder(df.sparkSession, name))


def saved_at(df: DataFrame, path: str) -> DataFrame:
    """As ``saved``, to a new folder of the caller's choice."""
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """A saved table of keys, marked for broadcast if it has at most BROADCAST_ROWS rows. Otherwise joins shuffle both sides."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


class Scratch:
    """Tables that a long job saves on its way and removes as soon as later tables replace them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, list[str]] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """As ``saved``."""
        folder = new_folder(self.spark, name)
        self.folders.setdefault(name, []).append(folder)
        return saved_at(df, folder)

    def remove(self, *names: str) -> None:
        """Remove the tables saved so far under these names. No frame that is still to be computed may read them."""
        for folder in [f for name in names for f in self.folders.pop(name, [])]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, whatever other letters the text has."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    """A 128-bit fingerprint of a text, as a struct of two longs."""
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def sample_by_label(labelled: DataFrame, texts: DataFrame, each: int) -> pd.DataFrame:
    """Of ``labelled`` (label, order) the ``each`` lowest orders of every label, or all if it has fewer, with their text.

    ``order`` is a hash of the whole text, by which ``texts`` (order, text) has it. Copies are one row and the choice is a random one.
    Texts are fetched once it is known which are needed, so no others are moved. Labels are as many as the driver can hold.
    """
    # A quarter more than wanted makes up for the estimated counts. Spark then needn't bring a label's rows together to rank them.
    share = F.lit(1.25 * each) / F.approx_count_distinct("order")
    shares = labelled.groupBy("label").agg(share.alias("share"))
    low = labelled.join(F.broadcast(shares), "label").where(F.col("order") / F.lit(2.0**63) <= 2 * F.col("share") - 1)
    chosen = low.select("label", "order").distinct().toPandas().sort_values(["order", "label"]).groupby("label").head(each)
    if chosen.empty:
        return chosen.assign(text="")
    wanted = texts.sparkSession.createDataFrame(chosen[["order"]].drop_duplicates())
    found = texts.join(F.broadcast(wanted), "order").dropDuplicates(["order"]).toPandas()
    return chosen.merge(found, on="order")
