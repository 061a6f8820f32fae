"""Whitening of embeddings: their strongest independent directions, each scaled to variance 1.

The covariance matrix is never built. A small block of directions is multiplied by it in passes over the
table, in which every task centres its vectors and returns one small matrix. Between Rayleigh-Ritz steps,
which take the best directions out of the block, a Chebyshev polynomial of the covariance damps the
unwanted part of the spectrum. It ends when the residuals certify the wanted directions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import pin

#: Steps of the grid that vectors are rounded down to, in one unit.
SCALE = 256
#: Directions carried beside the wanted ones.
GUARD = 28
BLOCK_BYTES = 4 << 20
PARTITION_BYTES = 64 << 20
#: Residual of a certified direction, as a share of the largest eigenvalue; grows with the rounding of long sums.
TOLERANCE = 1e-13
_LONG = (1 << 63) - 1


@dataclass
class Whitening:
    """``n`` different vectors with ``sums`` by dimension, and the ``values`` and ``directions`` (by column)."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    directions: np.ndarray
    passes: int

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, x`` with whole numbers ``x``: entries times ``SCALE``, rounded down.

    Vectors that are null or empty, or hold entries that are null or not finite, are left out.
    """
    v = F.col("v")
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where((F.size(v) > 0) & finite).select("id", F.transform(v, lambda c: F.floor(c * SCALE)).alias("x"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled with zeros."""
    ends = column.offsets.to_numpy()
    sizes, data = np.diff(ends), column.values.to_numpy(zero_copy_only=False)
    data = data[: ends[-1]] if not ends[0] else data[ends[0] : ends[-1]]
    if (sizes == width).all():
        return data.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = data
    return out


def _pack(width: int) -> Callable:
    """Vectors of a partition as a few binary blocks, so that later passes read little else."""
    size = max(1, BLOCK_BYTES // (8 * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("x"), width)
            parts = [x[at : at + size].astype("<i8").tobytes() for at in range(0, len(x), size)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["block"])

    return run


def _reduce(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
    """The sum over all blocks of the small matrix that ``work`` makes of one."""
    names = [f"c{i}" for i in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column("block"):
                total = total + work(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), *map(pa.array, total.T)], ["row", *names])

    parts = blocks.mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return np.array([tuple(r)[1:] for r in sorted(rows)])


def _lowest(times: Callable, width: int, steps: int = 8) -> float:
    """A lower bound of the spectrum, from a few Lanczos steps and the size of what they leave."""
    rng = np.random.default_rng(1)
    basis = [rng.standard_normal(width)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(steps, width)):
        w = times(basis[-1][:, None])[:, 0]
        diagonal.append(w @ basis[-1])
        for _ in range(2):
            for v in basis:
                w = w - (w @ v) * v
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(w / beside[-1])
    matrix = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(matrix)[0] - beside[-1])


def leading_directions(times: Callable, width: int, wanted: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric, nowhere negative matrix and their unit vectors, by column.

    ``times(q)`` multiplies the matrix with a block of columns. The degree of each filter is held so low
    that the strongest direction does not drown the others in rounding.
    """
    size = min(width, wanted + GUARD)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    low = _lowest(times, width) if size < width else 0.0
    best, stuck = math.inf, 0
    while True:
        z = times(q)
        product = q.T @ z
        values, turn = np.linalg.eigh((product + product.T) / 2)
        turn = turn[:, ::-1]
        values, q, z = values[::-1], q @ turn, z @ turn
        error = np.linalg.norm(z[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        if error <= tolerance * values[0] or size == width:
            return values[:wanted], q[:, :wanted]
        stuck = 0 if error < best / 2 else stuck + 1
        best = min(best, error)
        if stuck > 20:
            raise RuntimeError(f"directions stay uncertain by {error / values[0]:.1g}")
        high = max(values[-1], low + 1e-9 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        degree = int(min(16, max(2, math.log(1e8) / math.acosh(max(values[0] - centre, 1.001 * half) / half))))
        before, now = q, (z - centre * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) - centre * now) / half - before
        q = np.linalg.qr(now)[0]


def fit_whitening(grid: DataFrame, components: int = 4) -> tuple[Whitening | None, DataFrame | None]:
    """Learn the directions from the different vectors of ``grid`` (see ``on_grid``); also returns them, in blocks.

    Shorter vectors count as ending in zeros. Directions without variance are left out, and a table without
    vectors has no whitening.
    """
    size = grid.agg(F.max(F.size("x")).alias("width"), F.count(F.lit(1)).alias("rows")).first()
    if not size.rows:
        return None, None
    width = size.width
    full = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    parts = max(1, math.ceil(size.rows * width * 8 / PARTITION_BYTES))
    spread = max(parts, min(grid.sparkSession.sparkContext.defaultParallelism, size.rows * width * 8 // BLOCK_BYTES))
    different = grid.select(full.alias("x")).distinct().coalesce(spread)
    blocks = pin(different.mapInArrow(_pack(width), "block binary"))

    # Whole sums are exact in two halves, each far below the 53 bits of a double.
    def sums(x: np.ndarray) -> np.ndarray:
        return np.stack([(x >> 20).sum(axis=0), (x & 0xFFFFF).sum(axis=0), np.full(width, len(x))], axis=1).astype(float)

    total = _reduce(blocks, width, sums, 3)
    n = int(total[0, 2])
    whitening = Whitening(n, [(int(h) << 20) + int(s) for h, s, _ in total], 0.0, np.zeros(0), np.zeros((width, 0)), 0)
    mean = whitening.mean
    whitening.trace = float(_reduce(blocks, width, lambda x: np.square(x - mean).sum(axis=0)[:, None], 1).sum()) / n
    if whitening.trace == 0:
        return whitening, blocks

    def times(q: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            y = x - mean
            return y.T @ (y @ q)

        whitening.passes += 1
        return _reduce(blocks, width, work, q.shape[1]) / n

    wanted = min(components, width)
    values, directions = leading_directions(times, width, wanted, TOLERANCE * max(1.0, math.sqrt(n) / 1e3))
    real = values > 1e-12 * whitening.trace
    whitening.values, whitening.directions = values[real], directions[:, real]
    return whitening, blocks


def identity_error(whitening: Whitening, blocks: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    scaled, mean, width = whitening.directions / np.sqrt(whitening.values), whitening.mean, len(whitening.sums)
    k = len(whitening.values)

    def work(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.hstack([w.T @ w, w.sum(axis=0)[:, None]])

    total = _reduce(blocks, width, work, k + 1) / whitening.n
    return float(np.abs(total[:, :k] - np.outer(total[:, k], total[:, k]) - np.eye(k)).max())


def whiten(grid: DataFrame, whitening: Whitening) -> DataFrame:
    """``id``, the vector in whitened coordinates (``whitened``) and its ``deviation`` from the mean.

    The deviation is the exact sum of ``(n * x - sums) ** 2`` over all dimensions, null where it does not
    fit 64 bits.
    """
    scaled, mean, width = whitening.directions / np.sqrt(whitening.values), whitening.mean, len(whitening.sums)
    n, sums = whitening.n, whitening.sums

    def deviation(x: np.ndarray) -> list[int | None] | np.ndarray:
        reach = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, sums))
        if width * reach**2 <= _LONG:
            return np.square(n * x - np.array(sums)).sum(axis=1)
        exact = np.square(n * x.astype(object) - np.array(sums, object)).sum(axis=1)
        return [d if d <= _LONG else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("x"), width)
            flat = pa.array(((x - mean) @ scaled).ravel(), pa.float64())
            ends = pa.array(np.arange(len(x) + 1) * scaled.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(ends, flat), pa.array(deviation(x), pa.int64())],
                ["id", "whitened", "deviation"],
            )

    kind = grid.schema["id"].dataType.simpleString()
    return grid.mapInArrow(run, f"id {kind}, whitened array<double>, deviation long")
