"""Exact deduplication that takes frequent texts out of the shuffle.

A Misra-Gries summary names the digests that may be frequent. Their winners are found by an
aggregate that combines before the shuffle, and are broadcast, so the copies of a very common text
are decided where they lie. All other digests are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import SPACES, broadcast_if_few, saved, table
from claimlens.operators.joins import exclude_null_safe

#: Digests with a larger share of the rows are certain to be found frequent; 1 / SUPPORT bounds their number.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest the longest original text, then the smallest id, then one of repeated rows."""
    order = F.struct(-F.col("size"), F.col("id").isNull(), F.col("id"), F.col("row"))
    best = F.min(order).alias("best")
    return rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("group_size")).select(
        "digest", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size"
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: id, digest, keep_id, group_size, kept.

    Texts are equal when they are without white space. Exactly one row of a group is kept, also among
    rows repeated with the same id; a null id comes after all others. An empty table gives an empty result. Other
    columns are ignored.
    """
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("row"),  # fixed by saving
        ),
        "digests",
    )
    frequent = saved(
        rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest")), "frequent"
    )
    # Both broadcasts hold at most 1 / support rows.
    common = rows.join(F.broadcast(frequent), "digest", "left_semi")
    common = common.join(F.broadcast(_winners(common)), "digest")
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti")
    rest = rest.join(_winners(rest), "digest")
    return common.unionByName(rest).select(
        "id", "digest", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "size"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged."""
    groups = saved(duplicate_groups(docs, id_col, text_col), "groups")
    kept = groups.where("kept").select("id", "digest", "size")
    dropped = saved(groups.where("not kept").select("id", "digest", "size").distinct(), "dropped")
    names = {"id": F.col(id_col), "digest": text_digest(F.col(text_col)), "size": F.coalesce(F.length(text_col), F.lit(0))}
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[v.alias(k) for k, v in names.items()])
    whole = exclude_null_safe(keyed, broadcast_if_few(dropped), ["id", "digest", "size"])
    # A row repeated with its id is among the dropped and the kept ones: one of its copies stays.
    repeated = dropped.withColumn("found", F.lit(True)).join(
        kept.select(*[F.col(c).alias(f"k_{c}") for c in kept.columns]),
        F.col("id").eqNullSafe(F.col("k_id")) & (F.col("digest") == F.col("k_digest")) & (F.col("size") == F.col("k_size")),
        "left_semi",
    )
    repeated = saved(repeated.drop("found"), "repeated")
    if not repeated.isEmpty():
        again = keyed.join(
            repeated.select(F.col("id").alias("r_id"), F.col("digest").alias("r_digest"), F.col("size").alias("r_size")),
            F.col("id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest")) & (F.col("size") == F.col("r_size")),
            "left_semi",
        )
        whole = whole.unionByName(again.groupBy("id", "digest", "size").agg(F.first("doc").alias("doc")).select(*keyed.columns))
    return whole.select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of ``documents`` stands for each text, dropped copies included."""
    return duplicate_groups(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
