"""Whitening of vectors by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm import vectors
from chunkwise.llm.common import stored

SCALE, OFFSET = 1024, 100_000
_LARGEST = float(1 << 36)  # of an entry, so that its integer and sums over a batch stay exact


def whiten(rows: DataFrame, components: int = 8, passes: int = 3, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector on the principal components of all, scaled to unit variance.

    Entries become integers, floor(1024 * entry) + 100000, so sums and `deviation`, the
    squared length of n * x - (sum of all x), are exact. The centred rows are made
    orthogonal by Cholesky QR: the Gram matrix of all rows, plus a small shift that keeps
    it positive, gives a triangular factor, the rows are solved through it, and the next
    pass repeats this on the result. The product R of the factors has the singular values
    of the centred rows, and its right singular vectors are the components.

    Returns id, component (from 1, by falling variance), n, deviation, whitened, explained
    (share of the whole variance) and identity_error: the largest difference between the
    covariance of the whitened rows and the identity. Rows whose vector is null or empty,
    or has a null, non-finite or absurdly large entry (over 2^36) are left out, as are rows
    of another length than the longest. A deviation of over 38 digits is null. Directions without variance make no components;
    equal rows count each, and no rows give no rows.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    usable = (vectors.finite(vector_col) & ~F.exists(vector_col, lambda x: F.abs(x) > _LARGEST))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    entries = F.transform("vector", lambda x: (F.floor(x.cast("double") * SCALE) + OFFSET).cast("long"))
    rows = stored(rows.filter(F.size("vector") == width).select("id", entries.alias("x")), "integers")
    n, sums = rows.count(), _sums(rows, width)
    # x - mean, with the integer part of the mean taken off first, keeps all digits.
    whole = np.array([s // max(n, 1) for s in sums], np.float64)
    rest = np.array([s % max(n, 1) / max(n, 1) for s in sums])

    def centre(x: np.ndarray) -> np.ndarray:
        return x - whole - rest

    factor = np.eye(width)
    for _ in range(passes):
        total = vectors.gram(rows, "x", width, lambda x, r=factor: np.linalg.solve(r.T, centre(x).T).T)
        if not np.trace(total):  # no rows, or all are equal
            return rows.sparkSession.createDataFrame([], _schema(id_col, id_type))
        shift = 1e-13 * np.trace(total) * np.eye(width)
        factor = np.linalg.cholesky(total + shift).T @ factor
    _, singular, axes = np.linalg.svd(factor)
    variance = singular ** 2 / n
    used = min(components, int((variance > 1e-12 * variance.sum()).sum()))
    to_white = axes[:used].T / np.sqrt(variance[:used])
    explained = variance[:used] / variance.sum()
    spread = vectors.gram(rows, "x", width, lambda x: centre(x) @ to_white) / n
    error = float(np.abs(spread - np.eye(used)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors.matrix(batch.column("x"), width)
            row = np.repeat(np.arange(len(x)), used)
            yield pa.record_batch([
                batch.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, used + 1), len(x)), pa.int32()),
                pa.array(np.full(len(row), n)), pa.array(_deviations(x, n, sums), pa.decimal128(38, 0)).take(pa.array(row)),
                pa.array((centre(x) @ to_white).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, _schema(id_col, id_type))


def _schema(id_col: str, id_type: str) -> str:
    return (f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
            "explained double, identity_error double")


def _sums(rows: DataFrame, width: int) -> list[int]:
    """The exact sum of each dimension over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = vectors.matrix(batch.column(0), width).astype(np.int64).sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(width), pa.int32()), pa.array(total)], names=["at", "total"])

    found = (rows.select("x").mapInArrow(add, "at int, total long").groupBy("at")
             .agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).orderBy("at").collect())
    return [int(r.total) for r in found] or [0] * width


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """Exact squared lengths of n * x - sums, from parts that fit 64 bits."""
    near = np.array([round(s / n) for s in sums])
    rest = [n * int(m) - s for m, s in zip(near, sums)]
    apart = x.astype(np.int64) - near
    if n * len(sums) * float(np.abs(apart).max(initial=1)) ** 2 < 2 ** 62:
        squares, mixed = (apart ** 2).sum(axis=1).tolist(), (apart @ np.array(rest, np.int64)).tolist()
    else:  # rare, slower
        squares = [sum(d * d for d in row) for row in apart.tolist()]
        mixed = [sum(d * r for d, r in zip(row, rest)) for row in apart.tolist()]
    last = sum(r * r for r in rest)
    exact = [n * n * s + 2 * n * m + last for s, m in zip(squares, mixed)]
    return [Decimal(d) if d < 10 ** 38 else None for d in exact]
