"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.common import by_cell, in_cells, stored, utf8
from chunkwise.llm.components import smallest_reachable

BITS = 64
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The SimHash of a text as a 64-bit integer.

    Shingles are `shingle` consecutive words, A-Z lower-cased, joined by one space, with
    repeats; a shorter text is one shingle. A bit is set if it is set in over half of
    the shingles' XXH64 values (seed 42). A text without words has fingerprint 0.
    """
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([_fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
                        .view(np.int64))

    return compute(utf8(text))


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:max(0, len(words) - shingle)]]
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(BITS, np.int64), len(starts)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(
            starts[at:at + (1 << 16)], ends[at + min(shingle, len(words)) - 1:])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def band_masks(max_bits: int, equal: int = 2) -> list[int]:
    """Bit masks of which at least one covers no differing bit of any linked pair.

    The 64 bits are cut into max_bits + equal bands. At most `max_bits` of them hold
    a difference, so some `equal` bands are the same in both fingerprints.
    """
    edges = np.linspace(0, BITS, max_bits + equal + 1).astype(int)
    bands = [(1 << int(b)) - (1 << int(a)) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(bands, equal)]


def similar_fingerprints(prints: DataFrame, max_bits: int = 3, cell: int = 1000) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint` values within `max_bits` bits.

    Fingerprints that agree on a mask of bits meet in a bucket. There, a table of their
    distances to fixed reference fingerprints (pivots) discards pairs: distances to
    one pivot can't differ by more than the pair's own distance. What survives is
    compared bit by bit. A bucket emits links that connect what it found, not all pairs,
    and one of over `cell` fingerprints is cut into cells for every pair of its parts.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in band_masks(max_bits)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))
    place = ["mask", "key", "low", "high"]

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = (_link(rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
                 for rows in by_cell(batches, place))
        while some := list(itertools.islice(links, 10_000)):
            yield pd.DataFrame(np.concatenate(some).view(np.int64), columns=["a", "b"])

    return (in_cells(keyed, ["mask", "key"], "fingerprint", cell).repartition(*place)
            .sortWithinPartitions(*place).mapInPandas(connect, "a long, b long"))


def _link(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that connect the fingerprints of one cell, at most one less than there are."""
    distances = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    left, right = np.triu_indices(len(values), 1)
    for pivot in range(len(PIVOTS)):
        near = np.abs(distances[left, pivot] - distances[right, pivot]) <= max_bits
        left, right = left[near], right[near]
    near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
    left, right = left[near], right[near]
    root = np.arange(len(values))
    while True:
        least = root.copy()
        np.minimum.at(least, left, root[right])
        np.minimum.at(least, right, root[left])
        least = least[least]
        if (least == root).all():
            break
        root = least
    linked = np.flatnonzero(root != np.arange(len(values)))
    return np.stack([values[linked], values[root[linked]]], axis=1)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For every row its id, `fingerprint` (16 hex digits) and `component_id`.

    The component is the smallest id reachable over fingerprints that differ in at
    most `max_bits` bits. Equal texts share a fingerprint and are compared once. Texts
    without words have fingerprint 0 and are linked like any other. Ids may repeat;
    a null id is never a component's id unless all its members lack one.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(text_col, shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    roots = smallest_reachable(similar_fingerprints(distinct, max_bits))
    grouped = (distinct.join(roots, F.col("node") == F.col("fingerprint"), "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    All columns stay. Documents without an id count as the largest; rows that agree
    in id and text count as one.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.struct(
        F.col(id_col).isNull().alias("missing"), F.coalesce(id_col, F.lit(0)).alias("id"),
        F.xxhash64(text_col).alias("text")).alias("key"))
    kept = near_duplicates(keyed, shingle, max_bits, "key").select("component_id").distinct()
    return (keyed.join(kept, F.col("key") == F.col("component_id"), "left_semi")
            .dropDuplicates(["key"]).select("row.*"))
