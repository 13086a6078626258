"""Near-duplicate vectors by an epsilon grid order join.

Vectors are sorted by the cells of a grid on their leading principal dimensions. In this
order neighbours lie close together, so the join recurses over pairs of intervals of the
sequence and leaves out those whose bounding boxes are provably too far apart. All pairs of
one level are one DataFrame: the recursion is a join per level, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.llm import vectors
from chunkwise.llm.common import stored
from chunkwise.llm.components import smallest_reachable

_FAN_OUT = 8
_GROUP = ["label", "size"]


def near_duplicates(rows: DataFrame, similarity: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label", axes: int = 6,
                    block_rows: int = 1024) -> DataFrame:
    """For every row how many others lie within a cosine of `similarity`, and its group.

    Only rows with equal, non-null labels and vectors of equal length are compared, in
    double precision. Returns id, n_links, component_id (the smallest id reachable over
    links, itself included) and kept (whether it is that row). Equal vectors are compared
    once and count as often as they occur, so large groups of copies make no pairs.

    Vectors that are null, empty or zero, or hold null or non-finite entries, link with
    nothing. Ids may repeat: each row counts, and shares its id's group. A row without an
    id links like others, but its id never names a group with another id in it. Other
    columns are ignored and no rows give no rows.
    """
    vector = F.col(vector_col)
    usable = vectors.finite(vector_col) & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull()
    rows = stored(rows.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.size(vector).alias("size"),
        F.when(usable, vector.cast("array<double>")).alias("vector")), "vectors")
    distinct = stored(rows.filter("vector IS NOT NULL").groupBy(*_GROUP, "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = stored(_linked_blocks(distinct, similarity, axes, block_rows), "vector-links",
                   batch_rows=4)  # each row holds two blocks
    roots = smallest_reachable(found.filter("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    told = (distinct.join(counts, "node", "left").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    named = told.groupBy("root").agg(F.min("first").alias("component_id"))
    told = told.join(named, "root").select(*_GROUP, "vector", "n_links", "component_id")
    alone = rows.filter("vector IS NULL").select("id", F.lit(0).cast("long").alias("n_links"),
                                                 F.col("id").alias("component_id"))
    joined = rows.join(told, [*_GROUP, "vector"]).select("id", "n_links", "component_id").unionByName(alone)
    return joined.select(F.col("id").alias(id_col), "n_links", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked_blocks(distinct: DataFrame, similarity: float, axes: int, block_rows: int) -> DataFrame:
    """Links of every node (weighted by copies), and enough of them as pairs to connect the same groups."""
    width = distinct.agg(F.max("size")).first()[0] or 1
    # Unit vectors at that cosine are this far apart; the rest covers rounding.
    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-7
    spread = vectors.gram(distinct, "vector", width, _unit)
    basis = np.linalg.eigh(spread)[1][:, ::-1][:, :axes] if len(spread) else np.eye(width, axes)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _unit(vectors.matrix(batch.column("vector"), width)) @ basis
            lists = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * basis.shape[1], places.ravel())
            yield pa.record_batch([*batch.columns, lists], names=[*batch.schema.names, "place"])

    columns = ", ".join(f"{name} {kind}" for name, kind in distinct.drop("first").dtypes)
    cells = F.transform("place", lambda x: F.floor(x / reach))
    placed = (distinct.drop("first").mapInArrow(locate, f"{columns}, place array<double>"))
    order = [*_GROUP, "cells", "place", "node"]
    ranked = stored(placed.withColumn("cells", cells).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "grid-order")
    # Number the rows of each label in grid order, and cut the sequence into blocks.
    part = F.shiftright("at", 33)
    parts = ranked.groupBy(*_GROUP, part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("start"))
    before = F.sum("n").over(Window.partitionBy(*_GROUP).orderBy("part")) - F.col("n")
    parts = parts.select(*_GROUP, "part", (before - F.col("start")).alias("shift"))
    numbered = ranked.withColumn("part", part).join(parts, [*_GROUP, "part"]).withColumn(
        "block", F.floor((F.col("at") + F.col("shift")) / block_rows).cast("long"))
    blocks = stored(numbered.groupBy(*_GROUP, "block").agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("members"),
        F.array(*[F.min(F.get("place", F.lit(i))) for i in range(basis.shape[1])]).alias("low"),
        F.array(*[F.max(F.get("place", F.lit(i))) for i in range(basis.shape[1])]).alias("high")), "blocks")
    return (_close_blocks(blocks, reach, basis.shape[1])
            .join(blocks.select(*_GROUP, F.col("block").alias("left"), F.col("members").alias("left_members")),
                  [*_GROUP, "left"])
            .join(blocks.select(*_GROUP, F.col("block").alias("right"), F.col("members").alias("right_members")),
                  [*_GROUP, "right"])
            .select("left", "right", "left_members", "right_members")
            .mapInArrow(_compare(similarity, width), "node long, links long, other long"))


def _close_blocks(blocks: DataFrame, reach: float, axes: int) -> DataFrame:
    """Pairs of blocks (left <= right) of one label whose bounding boxes lie within `reach`."""
    boxes = [blocks.select(*_GROUP, F.col("block").alias("interval"), "low", "high")]
    last = blocks.agg(F.max("block")).first()[0] or 0
    while last > 0:
        last //= _FAN_OUT
        bound = lambda pick, side: F.array(*[pick(F.get(side, F.lit(i))) for i in range(axes)]).alias(side)
        boxes.append(boxes[-1].withColumn("interval", F.floor(F.col("interval") / _FAN_OUT))
                     .groupBy(*_GROUP, "interval").agg(bound(F.min, "low"), bound(F.max, "high")))
    gap = F.aggregate(F.zip_with(
        F.zip_with("left_low", "right_high", lambda a, b: a - b), F.zip_with("right_low", "left_high", lambda a, b: a - b),
        lambda a, b: F.greatest(a, b, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x * x)
    pairs = boxes.pop().select(*_GROUP, F.col("interval").alias("left"), F.col("interval").alias("right"))
    while boxes:
        inner = boxes.pop().withColumn("above", F.floor(F.col("interval") / _FAN_OUT))
        side = lambda name: inner.select(*_GROUP, F.col("above").alias(name), F.col("interval").alias(f"{name}_in"),
                                         F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high"))
        pairs = (pairs.join(side("left"), [*_GROUP, "left"]).join(side("right"), [*_GROUP, "right"])
                 .filter((F.col("left_in") <= F.col("right_in")) & (gap <= reach * reach))
                 .select(*_GROUP, F.col("left_in").alias("left"), F.col("right_in").alias("right")))
    return pairs


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, scaled by their largest entry first so that no square overflows."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def _compare(similarity: float, width: int):
    """Compare all vectors of two blocks.

    A node's row holds how many rows it links to, and another node of its group unless it
    is the group's first here: enough to connect the group without a row per pair.
    """
    def members(column: pa.Array, row: int) -> tuple[np.ndarray, ...]:
        node, copies, vector = column.slice(row, 1).flatten().flatten()
        return node.to_numpy(), copies.to_numpy(), _unit(vectors.matrix(vector, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, copies, rows = members(batch.column("left_members"), row)
                if batch.column("left")[row] == batch.column("right")[row]:
                    linked = rows @ rows.T >= similarity
                    np.fill_diagonal(linked, False)
                    links = linked @ copies
                    ends = np.nonzero(linked)
                else:
                    others, more, columns = members(batch.column("right_members"), row)
                    linked = rows @ columns.T >= similarity
                    links = np.concatenate([linked @ more, copies @ linked])
                    ends = np.nonzero(linked)
                    ends = ends[0], ends[1] + len(nodes)
                    nodes = np.concatenate([nodes, others])
                root = _first_reachable(*ends, len(nodes))
                some = np.flatnonzero(links)
                yield pa.record_batch([
                    pa.array(nodes[some]), pa.array(links[some], pa.int64()),
                    pa.array(nodes[root[some]], mask=root[some] == some)], names=["node", "links", "other"])

    return run


def _first_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` nodes the first one it can reach over the links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        lower = root.copy()
        np.minimum.at(lower, root[left], low)
        np.minimum.at(lower, root[right], low)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        lower = lower[root]
        if (lower == root).all():
            return root
        root = lower
