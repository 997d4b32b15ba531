"""Whitening of embeddings by their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. A block of vectors Q is multiplied by the
covariance in passes over the centred rows X, each of which sums XᵀXQ and never forms the covariance itself.
A Chebyshev polynomial of the covariance, built up by its recurrence over such passes, damps the part of the spectrum
that isn't wanted. QR and a Rayleigh-Ritz step then give the best components within the block, and the next round starts
from them, until their residuals certify that they are as exact as doubles allow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import let_workers_import, saved
from claimlens.llm.vectors import dimensions, finite_vectors, matrix

COMPONENTS = 32
#: Further vectors in the block: the wider the gap between the wanted spectrum and what lies below the block, the fewer passes.
GUARD = 24
#: Passes over the rows in each round.
DEGREE = 8
#: Residuals, relative to the largest variance, that no longer matter and that must be reached.
EXACT, CERTIFIED = 4e-15, 1e-10
#: Bytes of a block of rows, and partial sums that are added up in one task.
BLOCK, FAN = 4 << 20, 64


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors: ``components`` has unit columns by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened rows' covariance minus the identity.
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.sums, self.n)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows minus their mean. Whole numbers lose the mean's whole part first, so large ones keep all their digits."""
    if x.dtype.kind != "i":
        return x - sums / n
    whole = sums // n
    return (x - whole).astype(np.float64) - (sums - whole * n) / n


def _total(
    rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], decode: Callable[[pa.Array], Iterator[np.ndarray]], tasks: int
) -> np.ndarray:
    """The sum over all rows of ``part`` of their matrices, in a pass of ``tasks`` tasks.

    Each task sends one partial sum. Where tasks are many these are added up in groups first, so the driver never receives more than a few.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in decode(batch.column(0)):
                found = part(x)
                total = found if total is None else total + found
        if total is not None:
            yield _packed(total)

    def added(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_packed(_unpacked(group.to_pylist()))])

    schema = "sum binary, shape array<long>, kind string"
    sums = rows.mapInArrow(partial, schema)
    if tasks > FAN:
        sums = sums.groupBy(F.pmod(F.spark_partition_id(), F.lit(FAN))).applyInArrow(added, schema)
    return _unpacked([r.asDict() for r in sums.collect()])


def _packed(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"sum": [total.tobytes()], "shape": [list(total.shape)], "kind": [total.dtype.str]})


def _unpacked(parts: list[dict]) -> np.ndarray:
    return sum(np.frombuffer(p["sum"], p["kind"]).reshape(p["shape"]) for p in parts)


def _blocks(sums: np.ndarray, n: int):
    """Centred rows as matrices of doubles, so that passes read few large values."""
    size = max(1, BLOCK // (8 * len(sums)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), size):
                x = _centred(matrix(batch.column(0).slice(i, size)), sums, n)
                yield pa.RecordBatch.from_pydict({"block": [x.tobytes()]})

    return blocks


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Fit on the array column ``vector_col``, of whole numbers or of doubles.

    Takes no part: a vector that is null, empty, or has a null, NaN or infinite component, or fewer components than the longest one.
    Repeated rows count again. There are fewer components if the rows have fewer directions in which they
    vary (none if all are equal), and no whitening without rows.
    """
    let_workers_import(vectors.sparkSession)
    usable = finite_vectors(vectors, vector_col)
    d, n = dimensions(usable, vector_col)
    if not n:
        return None
    rows = usable.where(F.size(vector_col) == d).select(vector_col)
    sums = _total(rows, lambda x: x.sum(axis=0), lambda column: [matrix(column)], rows.rdd.getNumPartitions())
    blocks = saved(rows.mapInArrow(_blocks(sums, n), "block binary"), "centred")
    tasks = blocks.rdd.getNumPartitions()

    def decode(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(b.as_buffer(), np.float64).reshape(-1, d) for b in column)

    def product(q: np.ndarray) -> np.ndarray:
        """The covariance times ``q``, in one pass."""
        return _total(blocks, lambda x: x.T @ (x @ q), decode, tasks) / n

    total = float(_total(blocks, lambda x: np.square(x).sum(keepdims=True), decode, tasks)[0, 0]) / n
    vectors_, variances = _leading(product, d, min(components, d), total)
    whitened = vectors_ / np.sqrt(variances)
    identity = whitened.T @ product(whitened) if len(variances) else np.zeros((0, 0))
    error = float(np.abs(identity - np.eye(len(variances))).max(initial=0.0))
    return Whitening(n, sums, vectors_, variances, total, error)


def _leading(product: Callable[[np.ndarray], np.ndarray], d: int, k: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` leading eigenvectors of a covariance of trace ``total`` that is known by its products alone."""
    width = min(d, k + GUARD)
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((d, width)))[0]
    before = np.inf
    while True:
        # Rayleigh-Ritz: the best eigenvectors within the block.
        moved = product(block)
        inner = block.T @ moved
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        wanted = int(np.sum(values[:k] > d * np.finfo(float).eps * max(values[0], 0)))
        if not wanted:
            return block[:, :0], values[:0]
        worst = np.linalg.norm(moved - block * values, axis=0)[:wanted].max() / values[0]
        if worst <= EXACT or worst > before / 2 and worst <= CERTIFIED:
            return block[:, :wanted], values[:wanted]
        before = worst
        # Those below the block share the rest of the trace and none exceeds the block's least, so none is smaller than ``low``.
        high = min(max(values[-1], 1e-6 * values[0]), 0.999 * values[0])
        low = min(max(0.0, total - values.sum() - (d - width - 1) * 1.001 * high), 0.99 * high)
        block = np.linalg.qr(_filtered(product, block, moved, low, high, values[0]))[0]


def _filtered(product, block: np.ndarray, moved: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small on [low, high], scaled to 1 at ``top``.

    ``moved`` is the covariance times ``block``.
    """
    half, centre = (high - low) / 2, (high + low) / 2
    first = half / (top - centre)
    scale = first
    older, newer = block, (moved - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        older, newer = newer, (product(newer) - centre * newer) * (2 * following / half) - scale * following * older
        scale = following
    return newer


def whitened(fit: Whitening, vector: Column) -> Column:
    """The whitened coordinates of a vector as an array of doubles, one for each component.

    Every vector must be one that took part in a fit, or like it: without nulls and of the same length.
    """
    weights = fit.components / np.sqrt(fit.variances)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        if not len(column) or not weights.shape[1]:
            return pa.array([[]] * len(column), pa.list_(pa.float64()))
        values = fit.centred(matrix(column)) @ weights
        stops = np.arange(0, values.size + 1, weights.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(stops), pa.array(values.ravel()))

    return project(vector)
