"""Best-fit packing of documents into training sequences, with conflicts.

A bin is one training sequence. It carries a bitmap of the sources and one of the duplicate clusters it holds, and takes no second
document of either. Bins are ordered by their residual space; the search goes from the smallest residual that fits to the
next, until a bin without conflict is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import SPACES, saved, table
from claimlens.llm.exact_dedup import text_digest

#: Words in a training sequence.
CAPACITY = 2048
#: Documents packed together. It bounds the memory and time of a task, not what is packed.
SHARD = 4000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Place items (largest first is best): each one's bin and offset, and the number of bins."""
    open_bins: list[tuple[int, int]] = []  # (residual, bin) in order
    held: list[tuple[int, int]] = []  # bitmaps of sources and clusters by bin
    bins, offsets = [], []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        s, c = 1 << source, 1 << cluster
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and (held[open_bins[at][1]][0] & s or held[open_bins[at][1]][1] & c):
            at += 1
        if at < len(open_bins):
            left, chosen = open_bins.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append((0, 0))
        held[chosen] = (held[chosen][0] | s, held[chosen][1] | c)
        bins.append(chosen)
        offsets.append(capacity - left)
        if left > size:
            insort(open_bins, (left - size, chosen))
    return bins, offsets, len(held)


def pack(docs: DataFrame, id_col: str, source_col: str, cluster: Column, size: Column, capacity: int = CAPACITY, shard: int = SHARD) -> DataFrame:
    """Pack every document: doc_id, piece, first, size, shard, bin, offset.

    A document longer than ``capacity`` is cut into pieces: full ones fill a bin each, the rest is packed like a document. ``first`` is
    the piece's first word in the document and ``offset`` its place in the bin, which (shard, bin) names. A null source or cluster is one of its own kind
    and conflicts with nothing. Empty documents take no space and are
    listed with piece 0, size 0 and no bin. Repeated rows are packed each.
    Documents are dealt to shards at random, so copies and large sources are spread evenly.
    """
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), cluster.alias("cluster"), size.cast("long").alias("words"),
            F.monotonically_increasing_id().alias("row"),  # fixed by saving
        ),
        "sizes",
    )
    shards = max(1, -(-rows.count() // shard))
    filled = F.floor(F.col("words") / capacity)
    full = rows.where(filled > 0).select("doc_id", "row", F.explode(F.sequence(F.lit(0).cast("long"), filled - 1)).alias("piece"))
    full = full.select(
        "doc_id", "piece", (F.col("piece") * capacity).alias("first"), F.lit(capacity).cast("long").alias("size"),
        F.lit(-1).cast("long").alias("shard"), F.concat_ws("-", "row", "piece").alias("bin"), F.lit(0).cast("long").alias("offset"),
    )
    empty = rows.where("words = 0").selectExpr("doc_id", "0L piece", "0L first", "0L size", "-1L shard", "cast(null as string) bin", "cast(null as long) offset")
    rest = rows.withColumns(
        {"piece": filled, "first": filled * capacity, "size": F.col("words") % capacity, "shard": F.pmod(F.xxhash64("row"), F.lit(shards))}
    ).where("size > 0")

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "row"], ascending=[False, True])
        kinds = []
        for name in ("source", "cluster"):
            codes, found = pd.factorize(part[name])
            alone = codes < 0
            codes[alone] = len(found) + np.arange(alone.sum())
            kinds.append(codes.tolist())
        bins, offsets, _ = best_fit(part["size"].tolist(), *kinds, capacity)
        return part.assign(bin=[str(b) for b in bins], offset=offsets)[list(order)]

    order = {c: full.schema[c].dataType.simpleString() for c in full.columns} | {"doc_id": rows.schema["doc_id"].dataType.simpleString()}
    packed = rest.groupBy("shard").applyInPandas(place, ", ".join(f"{k} {v}" for k, v in order.items()))
    return packed.unionByName(full).unionByName(empty)


def count_words(text: Column) -> Column:
    """Words between ASCII white space, and an end mark for each text that has any."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")
    return F.when(F.size(words) > 0, F.size(words) + 1).otherwise(0)


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack(docs, "doc_id", "source", text_digest(F.col("text")), count_words(F.col("text")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of all documents, without two of a source or two copies in one."""
    return pack_documents(table(spark, folder, "documents"))
