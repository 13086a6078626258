"""Removal of lines that repeat an earlier line but for a few edits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chunkwise.llm import exchange
from chunkwise.llm.common import (Substrings, by_cell, buffers, hash_words, in_cells, join_hashes,
                                  places_of, stored, stretches, text_blocks, utf8)

_NO_ID = np.iinfo(np.int64).max
_MANY = 0  # note of a segment that several different lines of one block share
_NEAR = -1  # bucket of answers about similar lines; all others are about equal ones
_EARLIER = np.dtype([("line", "<u8"), ("id", "<i8"), ("place", "<i8")])
_CANDIDATES = "key long, block int, line long, id long, place long, text binary"


def remove_similar_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20,
                         id_col: str = "doc_id", text_col: str = "text",
                         blocks: int | None = None) -> DataFrame:
    """Remove every line that is within `max_edits` edits of an earlier line.

    Lines end at newlines; blank ones stay. Lines of fewer than `min_chars` characters, which
    a few edits can turn into quite another line, go only if they equal an earlier line. Edits
    insert, delete or change one character (code point). Earlier means in a document with a
    smaller id, or further up in the same one, whether that line stays or not. Returns all
    columns of `docs`, the text without the removed lines, and n_lines and n_removed (which
    replace columns of these names).

    A line is cut into max_edits + 1 segments. At most `max_edits` edits leave one of
    them whole, so similar lines share a segment, at nearly the same place. Blocks of
    documents first ask which segments are shared by different lines; only those lines
    are brought together and compared. Equal lines are found by their hash.

    A null text stays null. Rows that share an id are read in the order of their texts;
    rows without an id come last and share a block, so they should be few.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rest = [c for c in columns if c != text_col]
    docs = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"),
                       F.struct(F.col(text_col).isNull().alias("no_text"), *rest).alias("rest"))
    blocks = blocks or text_blocks(docs, "text")
    docs = exchange.in_blocks(docs, "id", blocks)

    def ask_segments(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lines = _Lines(table, min_chars)
        keys, owners = lines.segments(max_edits)
        order, at, least, most = _extremes(keys, lines.hashes[owners].view(np.int64))
        return exchange.pack(key[0].as_py(), keys[order[at]], np.where(least == most, least, _MANY), blocks)

    def ask_lines(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lines = _Lines(table, min_chars)
        return exchange.pack(key[0].as_py(), lines.hashes[lines.distinct], lines.ids[lines.distinct], blocks)

    def candidates(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        shared, _ = exchange.unpack(answers.column("answers"), np.uint64)
        return _Lines(table, min_chars).candidates(key[0].as_py(), shared, max_edits)

    def cut(_key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        return _Lines(table, min_chars).without_earlier(answers)

    by_block = docs.groupBy("block")  # one shuffle of the texts serves all steps
    shared = exchange.answer(by_block.applyInArrow(ask_segments, exchange.REQUESTS),
                             _held_by_several_lines, np.int64, only_chosen=True)
    equal = exchange.answer(by_block.applyInArrow(ask_lines, exchange.REQUESTS),
                            _later_than_first, np.int64, only_chosen=True)
    alike = stored(by_block.cogroup(shared.groupBy("block")).applyInArrow(candidates, _CANDIDATES),
                   "similar-lines")
    place = ["key", "low", "high"]
    near = (in_cells(alike, ["key"], "line", 500).repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(lambda batches: _compare(batches, place, max_edits), exchange.ANSWERS))
    kept = by_block.cogroup(equal.unionByName(near).groupBy("block")).applyInArrow(
        cut, StructType([docs.schema["rest"], StructField("text", StringType()),
                         StructField("n_lines", LongType()), StructField("n_removed", LongType())]))
    text = F.when(~F.col("rest.no_text"), F.col("text")).alias(text_col)
    order = [text if c == text_col else F.col("rest")[c].alias(c) for c in columns]
    return kept.select(*order, "n_lines", "n_removed")


class _Lines:
    """The lines of one block's documents, in the order that decides what is earlier."""

    def __init__(self, table: pa.Table, min_chars: int):
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        texts = pa.concat_arrays(self.table.column("text").chunks or [pa.array([], pa.binary())])
        self.data, rows = buffers(texts)
        ids = self.table.column("id").fill_null(_NO_ID).to_numpy()
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([rows[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, rows[1:]]), kind="stable")
        row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, rows)) + 1)
        self.all = starts, ends, row
        self.filled = np.flatnonzero(self._count(starts, ends, lambda text: text > 32))
        self.starts, self.ends = starts[self.filled], ends[self.filled]
        self.long = self._count(self.starts, self.ends, lambda text: (text & 0xC0) != 0x80) >= min_chars
        self.ids, self.places = ids[row[self.filled]], self.filled - np.searchsorted(row, row)[self.filled]
        self.hashes = hash_words(self.data, self.starts, self.ends) | np.uint64(1)  # never _MANY
        self.distinct = np.sort(np.unique(self.hashes, return_index=True)[1])

    def _count(self, starts: np.ndarray, ends: np.ndarray,
               which: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """How many bytes of each line are of the kind that `which` marks."""
        counts = np.zeros(len(starts), np.int64)
        for some in stretches(starts, ends):
            begin = starts[some.start]
            upto = np.append(0, np.cumsum(which(self.data[begin:ends[some.stop - 1]]), dtype=np.int32))
            counts[some] = upto[ends[some] - begin] - upto[starts[some] - begin]
        return counts

    def segments(self, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of every different long line's segments and of the substrings that may equal them.

        Returns the key and the line's index, for lines as long as the segmented one or
        up to `max_edits` longer.
        """
        lines = self.distinct[self.long[self.distinct]]
        starts, ends = self.starts[lines], self.ends[lines]
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for some in stretches(starts, ends):
            begin = starts[some.start]
            text = self.data[begin:ends[some.stop - 1]]
            parts = Substrings(text)
            # Where each character begins, and the first character and the length of each line.
            places = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
            first = np.searchsorted(places, starts[some] - begin)
            lengths = np.searchsorted(places, ends[some] - begin) - first
            for shorter in range(max_edits + 1):
                length = lengths - shorter
                for k in range(max_edits + 1):
                    a = length * k // (max_edits + 1)
                    b = length * (k + 1) // (max_edits + 1)
                    left = max_edits - k
                    for shift in range(max(-k, shorter - left), min(k, shorter + left) + 1):
                        fits = np.flatnonzero((a + shift >= 0) & (b + shift <= lengths))
                        at = first[fits] + shift
                        part = parts.hashes(places[at + a[fits]], places[at + b[fits]])
                        keys.append(join_hashes(part, (length[fits] * 64 + k).astype(np.uint64)))
                        owners.append(some.start + fits)
        return np.concatenate(keys), lines[np.concatenate(owners)]

    def candidates(self, block: int, shared: np.ndarray, max_edits: int) -> pa.Table:
        keys, owners = self.segments(max_edits)
        chosen = places_of(keys, shared)
        at = owners[chosen]
        return pa.table({
            "key": keys[chosen].view(np.int64), "block": pa.array(np.full(len(at), block), pa.int32()),
            "line": self.hashes[at].view(np.int64), "id": self.ids[at], "place": self.places[at],
            "text": pa.array([self.data[a:b].tobytes() for a, b in zip(self.starts[at], self.ends[at])],
                             pa.binary())})

    def without_earlier(self, answers: pa.Table) -> pa.Table:
        near = pa.compute.equal(answers.column("bucket"), _NEAR)
        equal, _ = exchange.unpack(answers.filter(pa.compute.invert(near)).column("answers"), np.uint64)
        similar, _ = exchange.unpack(answers.filter(near).column("answers"), _EARLIER)
        gone = np.ones(len(self.filled), dtype=bool)
        gone[self.distinct] = np.isin(self.hashes[self.distinct], equal)
        similar = similar[np.lexsort((similar["place"], similar["id"], similar["line"]))]
        lines, first = np.unique(similar["line"], return_index=True)
        at = np.searchsorted(lines, self.hashes)
        found = np.flatnonzero(np.append(lines, 0)[at] == self.hashes) if len(lines) else []
        if len(found):
            other = similar[first[at[found]]]
            gone[found] |= (other["id"] < self.ids[found]) | (
                (other["id"] == self.ids[found]) & (other["place"] < self.places[found]))
        starts, ends, row = self.all
        removed = np.zeros(len(starts), dtype=bool)
        removed[self.filled[gone]] = True
        edges = np.searchsorted(row, np.arange(len(self.table) + 1))
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[edges])
        texts = []
        for a, b, some in zip(edges[:-1], edges[1:], n_removed):
            runs = [(starts[a], ends[b - 1])] if not some else [
                (starts[i], ends[i]) for i in a + np.flatnonzero(~removed[a:b])]
            texts.append(b"\n".join([self.data[i:j].tobytes() for i, j in runs]))
        return pa.table({"rest": self.table.column("rest"),
                         "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_lines": np.diff(edges), "n_removed": n_removed})


def _extremes(keys: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order that sorts the keys, where each different key begins in it, its least and largest note."""
    order = np.argsort(keys)
    ordered, notes = keys[order], notes[order]
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    return order, at, np.minimum.reduceat(notes, at), np.maximum.reduceat(notes, at)


def _held_by_several_lines(keys: np.ndarray, lines: np.ndarray) -> np.ndarray:
    order, at, least, most = _extremes(keys, lines)
    chosen = np.zeros(len(keys), dtype=bool)
    chosen[order] = np.repeat((least != most) | (least == _MANY), np.diff(np.append(at, len(keys))))
    return chosen


def _later_than_first(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    order, at, first, _ = _extremes(keys, documents)
    chosen = np.zeros(len(keys), dtype=bool)
    chosen[order] = documents[order] > np.repeat(first, np.diff(np.append(at, len(keys))))
    return chosen


def _compare(batches: Iterator[pd.DataFrame], place: list[str], max_edits: int) -> Iterator[pd.DataFrame]:
    """For each line of a cell, the earliest line similar to it.

    An edit changes at most two of a line's character counts by one, so most pairs are ruled
    out by their counts before they are compared.
    """
    for rows in by_cell(batches, place):
        lines = rows["line"].to_numpy()
        if (lines == lines[0]).all():
            continue
        order = np.lexsort((rows["place"].to_numpy(), rows["id"].to_numpy()))
        at = order[np.sort(np.unique(lines[order], return_index=True)[1])]
        texts = rows["text"].to_numpy()[at]
        counts = np.stack([np.bincount(_characters(t) & 31, minlength=32) for t in texts])
        earlier = {}
        for later in range(1, len(at)):
            apart = np.abs(counts[:later] - counts[later]).sum(axis=1)
            for sooner in np.flatnonzero(apart <= 2 * max_edits):
                if within_edits(texts[sooner], texts[later], max_edits):
                    earlier[lines[at[later]]] = rows["id"].iat[at[sooner]], rows["place"].iat[at[sooner]]
                    break
        if earlier:
            found = np.flatnonzero(np.isin(lines, list(earlier)))
            answers = [np.array([(line.view(np.uint64), *earlier[line])], _EARLIER).tobytes()
                       for line in lines[found]]
            yield pd.DataFrame({"block": rows["block"].to_numpy()[found], "bucket": _NEAR,
                                "answers": answers})


def _characters(text: bytes) -> np.ndarray:
    """The code points of a UTF-8 text; bytes that are none count one by one."""
    if text.isascii():
        return np.frombuffer(text, np.uint8)
    return np.frombuffer(text.decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32)


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether at most `most` characters inserted, deleted or changed turn `a` into `b`, both in UTF-8.

    Works on the part between the common beginning and end. Only diagonals within `most`
    of the main one matter; for each number of edits their states are the bits of one
    integer, moved on together for each character of `b`.
    """
    x, y = _characters(a), _characters(b)
    if abs(len(x) - len(y)) > most:
        return False
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    start = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(x[len(x) - n + start:][::-1] != y[len(y) - n + start:][::-1])
    end = int(differ[0]) if len(differ) else n - start
    a, b = x[start:len(x) - end].tolist(), y[start:len(y) - end].tolist()
    band = (1 << 2 * most + 1) - 1
    places: dict[int, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i + most
    # Bit d of state e: with e edits, i + d - most characters of `a` are used up after i of `b`.
    states = [(1 << most + 1 + e) - (1 << most) & band for e in range(most + 1)]
    for i, character in enumerate(b):
        match = places.get(character, 0) >> i & band
        moved = [states[0] & match]
        for e in range(1, most + 1):
            moved.append((states[e] & match | states[e - 1] | states[e - 1] >> 1 | moved[-1] << 1) & band)
        states = moved
        if not states[most]:
            return False
    return bool(states[most] >> len(a) - len(b) + most & 1)
