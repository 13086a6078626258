"""Ask the whole corpus about hashes, block by block.

Documents are dealt to blocks of a few MB. Each block sends every distinct hash it
asks about once, packed with its neighbours into one binary value per bucket; a
bucket sees the requests of all blocks for its share of the hashes and answers
each block. However frequent a hash is, it reaches its bucket at most once per
block, and no table of all hashes exists anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUESTS = "bucket int, block int, keys binary, notes binary"
ANSWERS = "block int, bucket int, answers binary"
_REQUESTS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()),
                       ("keys", pa.binary()), ("notes", pa.binary())])
_ANSWERS = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("answers", pa.binary())])


def in_blocks(docs: DataFrame, key: str, blocks: int) -> DataFrame:
    """Deal documents to blocks by their id; all rows of an id share a block."""
    return docs.withColumn("block", F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int"))


def _bucket_order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, and the order that sorts by bucket; narrow integers sort fastest."""
    share = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    return share, np.argsort(share, kind="stable")


def pack(block: int, keys: np.ndarray, notes: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with the keys (and a note on each) that fall into it, in given order."""
    share, order = _bucket_order(keys, buckets)
    keys, notes = keys[order], notes[order]
    used, first = np.unique(share[order], return_index=True)
    last = np.append(first[1:], len(keys))
    return pa.table([
        pa.array(used, pa.int32()), pa.array(np.full(len(used), block), pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
        pa.array([notes[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
    ], schema=_REQUESTS)


def unpack(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and how many each row has."""
    parts = [np.frombuffer(x, dtype) for x in column.to_pylist()]
    return np.concatenate(parts or [np.zeros(0, dtype)]), np.array([len(x) for x in parts], np.int64)


def answer(requests: DataFrame, decide: Callable[[np.ndarray, np.ndarray], np.ndarray],
           note_type, only_chosen: bool) -> DataFrame:
    """Answer every request of a bucket at once.

    `decide(keys, notes)` sees the requests of all blocks in one bucket and returns
    a value for each. With `only_chosen` the values are true or false, and a block
    gets back the keys for which it is true; otherwise it gets the values, in the
    order of its request.
    """
    def reply(table: pa.Table) -> pa.Table:
        keys, sizes = unpack(table.column("keys"), np.uint64)
        values = decide(keys, unpack(table.column("notes"), note_type)[0])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        packed = [keys[a:b][values[a:b]].tobytes() if only_chosen else values[a:b].tobytes()
                  for a, b in zip(edges[:-1], edges[1:])]
        return pa.table([table.column("block"), table.column("bucket"),
                         pa.array(packed, pa.binary())], schema=_ANSWERS)

    return requests.groupBy("bucket").applyInArrow(reply, ANSWERS)


def align(answers: pa.Table, keys: np.ndarray, buckets: int, dtype) -> np.ndarray:
    """The answers to a request for `keys`, in the order of `keys`."""
    rows = answers.sort_by("bucket")
    values, _ = unpack(rows.column("answers"), dtype)
    aligned = np.empty(len(keys), dtype)
    aligned[_bucket_order(keys, buckets)[1]] = values
    return aligned
