"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import bisect
import itertools
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.common import stored, utf8

# How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG_SPACE = 50_000  # characters
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Encoder:
    """Token ids of texts by the merges of a byte-level `tokenizers` file.

    The file's vocabulary runs in tiktoken, which gives the same ids several times faster.
    Its split pattern can't pass very long runs of white space; the file's own tokenizer
    encodes texts that have one.
    """

    def __init__(self, tokenizer_file: str, split: str = SPLIT):
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        model = json.loads(self.tokenizer.to_str())
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in model["model"]["vocab"].items() if token not in special}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.encoding = tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks,
                                          special_tokens=special)

    def encode(self, text: str, added_tokens: bool = True) -> np.ndarray:
        """The text's ids. The file's added tokens get their own, or count as plain text."""
        if len(text) > LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
            self.tokenizer.encode_special_tokens = not added_tokens
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        ids = self.encoding.encode_to_numpy(text, allowed_special="all" if added_tokens else set(),
                                            disallowed_special=())
        return ids.astype("<u4")


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and an end mark, cut where they exceed `capacity`.

    All pieces but the first are full. A null text is empty, so only its end mark is
    left. `keep_ids` adds the token ids themselves as packed 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py().decode("utf-8", "replace")), np.uint32(end_id))
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(itertools.pairwise(edges)):
                    part = ids[a:b].tobytes()
                    rows.append((key, piece, a, b - a, zlib.crc32(part), part if keep_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            last = 6 if keep_ids else 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns[:last], types)],
                                  names=names[:last])

    return (docs.select(F.col(id_col).cast("long"), utf8(text_col))
            .mapInArrow(cut, _PIECE + (", ids binary" if keep_ids else "")))


class Sweep:
    """Which documents of one round go to which gaps, decided size by size.

    Documents are taken from the longest down; each length goes to its successor, the
    smallest gap that holds it, and fills that gap as often as it fits. Within a length,
    and within a gap size, the rank decides who goes where. A gap takes one length per
    round; documents that only fit gaps changed in this round wait for the next. What the sweep keeps in memory are
    counts by size: at most `capacity` of documents and of gaps, for any corpus.
    """

    def __init__(self, documents: dict[int, int], gaps: dict[int, int], capacity: int, first_new: int):
        self.next_sequence = first_new
        self.moves = []  # length, first rank, documents, gap size (0: new), first gap rank, per gap
        free = dict(gaps)
        taken: dict[int, int] = defaultdict(int)
        changed: dict[int, int] = defaultdict(int)
        sizes = sorted(free)
        changed_sizes: list[int] = []

        def give_back(size: int, count: int) -> None:
            if size and count:
                if not changed[size]:
                    bisect.insort(changed_sizes, size)
                changed[size] += count

        for length in sorted(documents, reverse=True):
            rank, left = 0, documents[length]
            while left:
                at, other = bisect.bisect_left(sizes, length), bisect.bisect_left(changed_sizes, length)
                size = sizes[at] if at < len(sizes) else None
                later = changed_sizes[other] if other < len(changed_sizes) else None
                waits = later is not None and size is None
                target = later if waits else size or capacity
                per = target // length
                supply = changed[later] if waits else free[size] if size else left
                used = min(supply, -(-left // per))
                placed = min(left, used * per)
                if waits:
                    changed[later] -= used
                    if not changed[later]:
                        changed_sizes.pop(other)
                elif size:
                    self.moves.append((length, rank, placed, size, taken[size], per))
                    taken[size] += used
                    free[size] -= used
                    if not free[size]:
                        sizes.pop(at)
                else:
                    self.moves.append((length, rank, placed, 0, self.next_sequence, per))
                    self.next_sequence += used
                last = placed - (used - 1) * per
                give_back(target - per * length, used - (last < per))
                give_back(target - last * length, int(last < per))
                rank, left = rank + placed, left - placed


_ROLES = {"waits": 0, "gap": 1, "placed": 2, "matched": 3, "used": 4}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece in a sequence of at most `capacity` tokens, best fit first.

    Adds sequence_id and offset to the columns of `tokenised_pieces`. Each round sorts the
    waiting documents and the gaps of open sequences by size over the whole cluster,
    sweeps over the sizes (see `Sweep`), lets ranks decide between documents that want the
    same gap, and goes on with the changed gaps. Equal lengths are spread over tasks.
    """
    pieces = stored(pieces, "pieces")
    columns = pieces.columns
    # Ids travel as strings: pandas turns integers with nulls into floats.
    state = pieces.withColumn("doc_id", F.col("doc_id").cast("string")).select(
        F.col("length").cast("int").alias("size"), F.lit(False).alias("gap"),
        F.lit(-1).cast("long").alias("sequence_id"), *columns)
    schema = ", ".join(f"{n} {t}" for n, t in state.dtypes)
    rounds, next_sequence = [], 0
    while True:
        order = ["size", "gap", F.xxhash64("doc_id", "piece", "sequence_id")]
        ranked = stored(state.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id()), "packing")
        runs = ranked.groupBy("size", "gap", F.shiftright("at", 33).alias("part")).agg(
            F.count("*").alias("n"), F.min("at").alias("first")).orderBy("part", "first").collect()
        counts = {True: defaultdict(int), False: defaultdict(int)}
        bases = {}
        for run in runs:
            bases[run.size, run.gap, run.part] = counts[run.gap][run.size] - run.first
            counts[run.gap][run.size] += run.n
        if not counts[False]:
            break
        sweep = Sweep(counts[False], counts[True], capacity, next_sequence)
        next_sequence = sweep.next_sequence
        applied = ranked.mapInPandas(_apply(sweep.moves, bases, capacity),
                                     schema + ", role int, slot long, rank long")
        rounds.append(applied.withColumn("round", F.lit(len(rounds))))
        state = applied.filter(F.col("role") <= _ROLES["gap"]).select(*state.columns)
    if not rounds:
        return pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"),
                             F.lit(0).cast("long").alias("offset"))
    moved = reduce(DataFrame.unionByName, rounds)
    role = F.col("role")
    used = moved.filter(role == _ROLES["used"]).select("round", "size", "rank", "sequence_id")
    matched = moved.filter(role == _ROLES["matched"]).drop("sequence_id").join(
        used, ["round", "size", "rank"])
    whole = moved.filter(role == _ROLES["placed"])
    return whole.unionByName(matched).withColumn("doc_id", F.col("doc_id").cast("long")).select(
        *columns, "sequence_id", (capacity - F.col("size") + F.col("slot") * F.col("length")).alias("offset"))


def _apply(moves: list[tuple], bases: dict, capacity: int):
    """Carry out a sweep on the sorted rows; every row finds its move by its size and rank."""
    moves = np.array(sorted(moves), np.int64).reshape(-1, 6)
    by_gap = moves[moves[:, 3] > 0]
    by_gap = by_gap[np.lexsort((by_gap[:, 4], by_gap[:, 3]))]
    wide = 1 << 44

    def find(starts: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(starts, sizes * wide + ranks, side="right") - 1

    def held(move: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """How many documents the nth gap of a move receives."""
        return np.minimum(move[:, 5], move[:, 2] - nth * move[:, 5])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = zip(rows["size"], rows["gap"], rows["at"].to_numpy() >> 33)
            rank = rows["at"].to_numpy() + np.array([bases[k] for k in keys], np.int64)
            rows = rows.drop(columns="at").assign(rank=rank, slot=0)
            gap = rows["gap"].to_numpy(bool)
            yield from _gaps(rows[gap])
            yield from _documents(rows[~gap])

    def _gaps(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        size, rank = rows["size"].to_numpy(np.int64), rows["rank"].to_numpy()
        if not len(by_gap) or rows.empty:
            yield rows.assign(role=_ROLES["gap"])
            return
        move = by_gap[np.maximum(find(by_gap[:, 3] * wide + by_gap[:, 4], size, rank), 0)]
        nth = rank - move[:, 4]
        hit = (move[:, 3] == size) & (nth >= 0) & (nth * move[:, 5] < move[:, 2])
        yield rows[~hit].assign(role=_ROLES["gap"])
        yield rows[hit].assign(role=_ROLES["used"])
        rest = size[hit] - held(move[hit], nth[hit]) * move[hit, 0]
        yield rows[hit].assign(size=rest, role=_ROLES["gap"])[rest > 0]

    def _documents(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows.empty:
            return
        size, rank = rows["size"].to_numpy(np.int64), rows["rank"].to_numpy()
        move = moves[np.maximum(find(moves[:, 0] * wide + moves[:, 1], size, rank), 0)]
        nth = rank - move[:, 1]
        hit = (move[:, 0] == size) & (nth >= 0) & (nth < move[:, 2])
        yield rows[~hit].assign(role=_ROLES["waits"])
        rows, move, nth = rows[hit], move[hit], nth[hit]
        rows = rows.assign(slot=nth % move[:, 5])
        target, new = move[:, 4] + nth // move[:, 5], move[:, 3] == 0
        yield rows[~new].assign(size=move[~new, 3], rank=target[~new], role=_ROLES["matched"])
        opened = rows[new].assign(size=capacity, sequence_id=target[new])
        yield opened.assign(role=_ROLES["placed"])
        first = opened["slot"].to_numpy() == 0
        rest = capacity - held(move[new], nth[new] // move[new, 5])[first] * move[new, 0][first]
        yield opened[first].assign(size=rest, gap=True, role=_ROLES["gap"])[rest > 0]

    return run
