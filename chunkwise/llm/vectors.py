"""Vector columns as matrices, and sums over all their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are numbers; an empty one counts as missing."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles; shorter rows end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = pa.compute.list_value_length(column).to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def gram(rows: DataFrame, vector: str, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the outer product of each changed row with itself.

    `change` turns a matrix of rows into the rows to sum over. Every task adds up its own
    rows; only one number per pair of dimensions and task is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = change(matrix(batch.column(0).slice(at, 4096), width))
                total = part.T @ part + (0 if total is None else total)
        if total is not None:
            a, b = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])],
                                  names=["a", "b", "total"])

    found = (rows.select(vector).mapInArrow(add, "a int, b int, total double")
             .groupBy("a", "b").agg(F.sum("total").alias("total")).toArrow())
    if not found.num_rows:
        return np.zeros((0, 0))
    a, b, total = (found.column(name).to_numpy() for name in ("a", "b", "total"))
    whole = np.zeros((a.max() + 1, a.max() + 1))
    whole[a, b] = whole[b, a] = total
    return whole
