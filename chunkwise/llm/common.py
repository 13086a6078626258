"""Pieces the corpus operators share: stored intermediates, word boundaries, hashes.

Words are maximal runs of bytes other than the space and U+0009-U+000D. Texts
travel as UTF-8 bytes, so one Arrow buffer holds a whole batch of them and NumPy
finds the words of all its documents at once.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.session import ensure_checkpoint_dir, run_folder

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32


_BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it back.

    Later steps then depend on a table that every executor can read instead of on
    shuffle files of executors that may be lost. `batch_rows` limits how many rows are
    read and handed to Python workers at once while `df` is written, for long arrays.
    """
    spark = df.sparkSession
    if spark.sparkContext.master.startswith("local["):
        ensure_checkpoint_dir(spark, spark.conf.get("spark.checkpoint.dir", None)
                              or spark.sparkContext.getCheckpointDir()
                              or tempfile.mkdtemp(prefix="chunkwise-"))
    path = run_folder(spark, name)
    before = {name: spark.conf.get(name) for name in _BATCH_ROWS if batch_rows}
    try:
        for name in before:
            spark.conf.set(name, str(batch_rows))
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str | Column) -> Column:
    """The bytes of a text column; a null text counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def text_pieces(batch: pa.RecordBatch | pa.Table, column: str,
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `max_bytes` of text each.

    Working arrays take some dozen bytes per byte of text, so this bounds them;
    a single longer text makes a run of its own.
    """
    for part in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        ends = np.cumsum(np.diff(buffers(part.column(column))[1]))
        first = 0
        while first < part.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield part.slice(first, last - first)
            first = last


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each row starts in them (and the end)."""
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def find_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each row (and the end)."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~SPACE[data]
    starts = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    starts[edges] = solid[edges + 1]
    ends[edges - 1] = solid[edges]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is fit for bucketing."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Substrings:
    """Hashes of any parts of a byte buffer, the same wherever the part stands.

    Prefix sums of byte values times powers of one odd base give the sum over any part;
    dividing by the power at its start makes the sum independent of its place.
    `fold_case` treats A-Z as a-z.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = _BYTE_VALUES[_FOLDED] if fold_case else _BYTE_VALUES
        self.sums = np.full(len(data) + 1, _BASE)
        np.cumprod(self.sums, out=self.sums)
        for at in range(0, len(data), 1 << 18):  # keeps temporary arrays small
            self.sums[at + 1:at + 1 + (1 << 18)] *= values[data[at:at + (1 << 18)]]
        self.sums[0] = 0
        np.cumsum(self.sums, out=self.sums)
        self.scale = np.full(len(data) + 1, _BASE_INVERSE)
        np.cumprod(self.scale, out=self.scale)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])


def stretches(starts: np.ndarray, ends: np.ndarray, size: int = 1 << 19) -> Iterator[slice]:
    """Runs of neighbouring parts of a text that span about `size` bytes, so that work on them is small."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + size, side="right")))
        yield slice(first, last)
        first = last


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word (or other part of the text, in order)."""
    hashes = np.empty(len(starts), np.uint64)
    for some in stretches(starts, ends):
        begin = starts[some.start]
        part = Substrings(data[begin:ends[some.stop - 1]], fold_case)
        hashes[some] = part.hashes(starts[some] - begin, ends[some] - begin)
    return hashes


def places_of(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Indices of the hashes that occur in `known`; a table of their low bits rules out most others."""
    low = np.uint64((1 << 22) - 1)
    seen = np.zeros(1 << 22, dtype=bool)
    seen[known & low] = True
    maybe = np.flatnonzero(seen[hashes & low])
    return maybe[np.isin(hashes[maybe], known)]


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two parts."""
    return mix(left * np.uint64(0x2545F4914F6CDD1D) + (right ^ np.uint64(0xA0761D6478BD642F)))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` consecutive words, built by doubling."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return words
    half = window_hashes(words, length // 2)
    even = join_hashes(half[:len(half) - length // 2], half[length // 2:])
    if length % 2 == 0:
        return even
    return join_hashes(even[:len(words) - length + 1], words[length - 1:])


def inside(first: np.ndarray, length: int) -> np.ndarray:
    """Which runs of `length` words lie within one row; `first` is from `find_words`."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return (room >= length)[:max(0, int(first[-1]) - length + 1)]


def text_blocks(docs: DataFrame, text: str, block_bytes: int = 8 << 20) -> int:
    """How many blocks of about `block_bytes` of text the documents make."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return int(total // block_bytes) + 1


def in_cells(rows: DataFrame, group: list[str], item: str, cell: int) -> DataFrame:
    """Cut groups of over `cell` rows so that every pair of rows still meets.

    A group's rows are dealt to parts by `item`; each pair of parts is a cell of its own,
    named by the new columns low and high. Groups of one row are left out.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / cell).cast("int")
    return (rows.join(sizes, group)
            .withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("n", "part", "other"))


def by_cell(batches: Iterator[pd.DataFrame], place: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each cell, from batches sorted by `place`."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if held is None or held.empty:
            continue
        keys = held[place].to_numpy()
        edges = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
        for a, b in itertools.pairwise(edges + [len(held)] * (batch is None)):
            yield held.iloc[a:b]
        held = held.iloc[edges[-1]:]
