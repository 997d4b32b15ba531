"""Exact top-k search by inner product: a Voronoi join of queries and data.

Every row belongs to the cell of its nearest pivot. A cell's summary (the pivot and how far its rows lie from it) bounds the score that a
query can reach in it, and the query's k-th best score among a few sampled rows is one it is sure to reach. A block of queries
is sent to those cells alone in which one of them may do better. There it is solved block by block, and each query's
best rows are merged. As queries are fewer than data, they are what is copied to several cells; the data is moved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.common import let_workers_import, saved, table
from claimlens.llm.vectors import dimensions, finite_vectors, matrix

PIVOTS = 32
#: Rows sampled for pivots and for the scores that queries are sure to reach. More of them save work; results don't depend on it.
SAMPLE = 4096
#: Rows in a block of queries or data, and data blocks that share one copy of a query block.
BLOCK, SHARED = 2048, 8
#: Scores computed at once.
SCORES = 1 << 20

RESULT = "query_id long, rank int, id long, score long"


def _assigned(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Rows with the nearest pivot's number, the distance from it, and the vector as bytes."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.square(pivots).sum(axis=1)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("vector"))
            cell = np.argmin(squares - 2 * (x.astype(np.float64) @ pivots.T), axis=1)
            far = np.linalg.norm(x - pivots[cell], axis=1)
            stops = pa.array(np.arange(len(x) + 1, dtype=np.int32) * (8 * x.shape[1]))
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(x), [None, stops.buffers()[1], pa.py_buffer(x.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("asks"), pa.array(cell, pa.int32()), pa.array(far), packed],
                names=["id", "asks", "cell", "far", "vector"],
            )

    return rows.mapInArrow(assign, "id long, asks boolean, cell int, far double, vector binary")


def _place(cell: Column, starts: list[int], counts: list[int]) -> Column:
    """A row's place if all were put in a line cell by cell, each cell's rows in random order."""
    lists = [F.array(*[F.lit(v).cast("long") for v in values]) for values in (starts, counts)]
    share = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 20)) / F.lit(1 << 20)
    return F.get(lists[0], cell) + share * F.get(lists[1], cell)


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per ``cell``, ``part``: its rows' ids in ascending order, their vectors, and the largest distance from the pivot."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("vector", "ascending")])
        far = group.column("far").to_numpy().max()
        ids = group.column("id").to_numpy().tobytes()
        return pa.table({
            "cell": group.column("cell")[:1].cast(pa.int32()), "part": group.column("part")[:1], "far": [far], "ids": [ids],
            "vectors": [b"".join(group.column("vector").to_pylist())],
        })

    return rows.groupBy("cell", "part").applyInArrow(pack, "cell int, part long, far double, ids binary, vectors binary")


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as fast as their size allows. They must fit 64 bits."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return queries.astype(kind) @ data.astype(kind).T


def _sure(ids: np.ndarray, x: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` rows other than the query's own reach, for every query."""
    out = np.full(len(x), -np.inf)
    if len(sample) <= k:
        return out
    for i in range(0, len(x), max(1, SCORES // len(sample))):
        part = slice(i, i + max(1, SCORES // len(sample)))
        s = _scores(x[part], sample).astype(np.float64)
        s[ids[part, None] == sample_ids] = -np.inf
        out[part] = np.partition(s, -k, axis=1)[:, -k]
    return out


def _reach(x: np.ndarray, pivot: np.ndarray, far: np.ndarray | float) -> np.ndarray:
    """No row within ``far`` of ``pivot`` has a higher score with a query than this."""
    x = x.astype(np.float64)
    size = np.linalg.norm(x, axis=1)[:, None]
    return (x @ np.atleast_2d(pivot).T + size * far) + 1e-9 * size * (far + np.linalg.norm(np.atleast_2d(pivot), axis=1)) + 1e-6


def _solve(pivots: np.ndarray, k: int):
    """The best rows of one data block for each query of one query block that may do better there than it is sure to."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                get = {name: batch.column(name)[pair] for name in batch.schema.names}
                read = {c: np.frombuffer(get[c].as_buffer(), np.float64 if c == "sure" else np.int64) for c in ("q_ids", "q_vectors", "sure", "ids", "vectors")}
                q_ids, ids, sure = read["q_ids"], read["ids"], read["sure"]
                x, y = read["q_vectors"].reshape(len(q_ids), -1), read["vectors"].reshape(len(ids), -1)
                asks = np.flatnonzero(_reach(x, pivots[get["cell"].as_py()], get["far"].as_py())[:, 0] >= sure)
                for i in range(0, len(asks), max(1, SCORES // len(ids))):
                    some = asks[i : i + max(1, SCORES // len(ids))]
                    s = _scores(x[some], y)
                    q, at = np.nonzero((s >= sure[some, None]) & (q_ids[some, None] != ids))
                    found = s[q, at].astype(np.int64)
                    order = np.lexsort((at, -found, q))  # ids ascend with their place in the block
                    q, at, found = q[order], at[order], found[order]
                    first = np.searchsorted(q, q)
                    best = np.arange(len(q)) - first < k
                    q, at = some[q[best]], at[best]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(q), get["query_block"].as_py())), pa.array(q), pa.array(q_ids[q]), pa.array(ids[at]), pa.array(found[best])],
                        names=["query_block", "place", "query_id", "id", "score"],
                    )

    return solve


def nearest_rows(rows: DataFrame, asks: Column, k: int = 5, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """For each row that ``asks``, the ``k`` rows with the highest inner product: query_id, rank (from 1), id, score.

    ``rows`` has a long ``id_col`` and an array ``vector_col`` of whole numbers. Ties go to the smaller id. A row is never its own
    answer, nor is another one with its id. Repeated queries are each answered, repeated data rows each take a rank. Rows take no part without an
    id, or if the vector is null, empty, has nulls, or is shorter than the longest one. Fewer than ``k`` other rows are all returned.
    """
    spark = rows.sparkSession
    let_workers_import(spark)
    usable = finite_vectors(rows.where(F.col(id_col).isNotNull()), vector_col)
    d, n = dimensions(usable, vector_col)
    if not n:
        return spark.createDataFrame([], RESULT)
    usable = usable.where(F.size(vector_col) == d).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<long>").alias("vector")
    )
    share = min(1.0, SAMPLE / n)
    low = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = usable.where(low).select("id", "vector").limit(2 * SAMPLE).toArrow()
    if not len(sample):
        sample = usable.select("id", "vector").limit(PIVOTS).toArrow()
    sample_ids, known = sample.column("id").to_numpy(), matrix(sample.column("vector").combine_chunks())
    distinct = np.unique(known, axis=0)
    pivots = distinct[np.linspace(0, len(distinct) - 1, min(PIVOTS, len(distinct))).astype(int)].astype(np.float64)

    placed = saved(_assigned(usable, pivots), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.count_if("asks").alias("asks")).toPandas()
    cells = cells.set_index("cell").reindex(range(len(pivots)), fill_value=0)
    parts = np.ceil(cells["n"] / BLOCK).astype(int)

    # Data blocks stay within a cell; its rows are dealt evenly to as many as it needs.
    part = F.floor(_place(F.col("cell"), [0] * len(pivots), parts.tolist()))
    data = _blocks(placed.withColumn("part", part)).withColumn("share", F.floor(F.col("part") / SHARED))

    # Query blocks are cut from the line of all cells, so that few cells with few queries share a block.
    starts = (cells["asks"].cumsum() - cells["asks"]).tolist()
    block = F.floor(_place(F.col("cell"), starts, cells["asks"].tolist()) / BLOCK)
    queries = _blocks(placed.where("asks").withColumn("part", block).withColumn("cell", F.lit(0)))
    radius, shares = cells["far"].to_numpy(), np.ceil(parts.to_numpy() / SHARED).astype(int)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids_, vectors in zip(batch.column("part"), batch.column("ids"), batch.column("vectors"), strict=True):
                ids = np.frombuffer(ids_.as_buffer(), np.int64)
                x = np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(ids), -1)
                sure = _sure(ids, x, sample_ids, known, k)
                for cell in np.flatnonzero((_reach(x, pivots, radius) >= sure[:, None]).any(axis=0)):
                    for share in range(shares[cell]):
                        yield pa.RecordBatch.from_pydict({
                            "q_cell": pa.array([cell], pa.int32()), "q_share": [share], "query_block": [block.as_py()],
                            "q_ids": [ids.tobytes()], "q_vectors": [x.tobytes()], "sure": [sure.tobytes()],
                        })

    schema = "q_cell int, q_share long, query_block long, q_ids binary, q_vectors binary, sure binary"
    sent = queries.mapInArrow(send, schema)
    pairs = data.join(sent, (F.col("cell") == F.col("q_cell")) & (F.col("share") == F.col("q_share")))
    found = pairs.mapInArrow(_solve(pivots, k), "query_block long, place long, query_id long, id long, score long")
    best = Window.partitionBy("query_block", "place").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, by inner product of components in 1/256."""
    rows = table(spark, folder, "embeddings")
    fixed = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    usable = finite_vectors(rows, "embedding").select("vec_id", fixed.alias("fixed"))
    found = nearest_rows(usable, F.col("vec_id") % 50 == 0, 5, "vec_id", "fixed")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
