"""Removal of passages that the corpus has seen before."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm import exchange
from chunkwise.llm.common import (buffers, find_words, hash_words, inside, text_blocks, utf8,
                                  window_hashes)

_NO_ID = np.iinfo(np.int64).max
_KEPT = "{id} long, n_words long, n_removed long, kept_text string"


def window_lengths(length: int, least: int = 8) -> list[int]:
    """The lengths to test, each about twice the one before, ending with `length`."""
    lengths = [length]
    while lengths[0] // 2 >= least:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    A window is `window` consecutive words of one document. Earlier means in a
    document with a smaller id, or further ahead in the same one; windows are judged
    on the input. Returns id, n_words, n_removed and kept_text (words joined by one
    space) for every row.

    Windows are tested at doubling lengths. At each length but the last, a longer
    window is represented by the smallest hash among the shorter ones inside it:
    equal windows have equal representatives, so a window whose representative
    occurs once in the corpus can't repeat and is not asked about again.

    Null and empty texts have no words. Rows that share an id are one document, read
    in the order of their texts; rows without an id come after all others and share
    a block, so they should be few. Other columns are ignored.
    """
    lengths = window_lengths(window)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    blocks = blocks or text_blocks(docs, "text")
    docs = exchange.in_blocks(docs, "id", blocks)
    found = None
    for shorter, longer in itertools.pairwise(lengths):
        found = exchange.answer(
            _ask(docs, found, lambda words, known, a=shorter, b=longer, first=found is None:
                 _representatives(words, known, a, b, first, lengths), blocks),
            _in_several_blocks, np.int64, only_chosen=True)
    asked = _ask(docs, found, lambda words, known: _whole_windows(words, known, lengths), blocks)
    earlier = exchange.answer(asked, _later_than_first, np.int64, only_chosen=True)

    def cut(_key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table)
        known, _ = exchange.unpack(answers.column("answers"), np.uint64)
        return words.without(words.repeated(window, known), id_col)

    return docs.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        cut, _KEPT.format(id=f"`{id_col}`"))


class _Words:
    """The words of one block's documents, in the order that decides what is earlier."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table.column("id").combine_chunks()
        self.texts = table.column("text").combine_chunks()
        if isinstance(self.texts, pa.ChunkedArray):
            self.texts = pa.concat_arrays(self.texts.chunks or [pa.array([], pa.binary())])
            self.ids = pa.concat_arrays(self.ids.chunks or [pa.array([], pa.int64())])
        data, rows = buffers(self.texts)
        starts, ends, self.first = find_words(data, rows)
        self.hashes = hash_words(data, starts, ends)
        self.order = np.repeat(self.ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False),
                               np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        return window_hashes(self.hashes, length)

    def repeated(self, length: int, known: np.ndarray) -> np.ndarray:
        """Words covered by windows that start earlier in this block or, as `known`, in others."""
        inner = np.flatnonzero(inside(self.first, length))
        windows = self.windows(length)[inner]
        later = np.ones(len(inner), dtype=bool)
        later[np.unique(windows, return_index=True)[1]] = False
        later |= np.isin(windows, known)
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, inner[later], 1)
        np.add.at(change, inner[later] + length, -1)
        return np.cumsum(change)[:-1] > 0

    def without(self, removed: np.ndarray, id_col: str) -> pa.Table:
        gone = np.concatenate([[0], np.cumsum(removed)])[self.first]
        texts = []
        for i, text in enumerate(self.texts):
            words = text.as_py().split()
            if gone[i + 1] > gone[i]:
                words = itertools.compress(words, ~removed[self.first[i]:self.first[i + 1]])
            texts.append(b" ".join(words))
        return pa.table({id_col: self.ids, "n_words": np.diff(self.first),
                         "n_removed": np.diff(gone), "kept_text": pa.array(texts, pa.binary())
                         .cast(pa.string())})


def _smallest(windows: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring hashes."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        windows = np.minimum(windows[:len(windows) - step], windows[step:])
        reach += step
    return windows


def _candidates(words: _Words, length: int, known: np.ndarray | None,
                lengths: list[int]) -> np.ndarray:
    """Which windows of `length` words may repeat, by their representatives one length below."""
    inner = inside(words.first, length)
    if known is None or not len(inner):
        return inner
    below = lengths[lengths.index(length) - 1]
    return inner & np.isin(_smallest(words.windows(below), length - below + 1), known)


def _representatives(words: _Words, known, shorter: int, longer: int, first: bool,
                     lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    inner = inside(words.first, longer)
    if not len(inner):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    windows = words.windows(shorter)
    chosen = _smallest(windows, longer - shorter + 1)[inner]
    if not first:
        chosen = chosen[np.isin(chosen, windows[_candidates(words, shorter, known, lengths)])]
    keys = np.unique(chosen)
    return keys, np.zeros(len(keys), np.int64)


def _whole_windows(words: _Words, known, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    length = lengths[-1]
    chosen = np.flatnonzero(_candidates(words, length, known if len(lengths) > 1 else None, lengths))
    keys, at = np.unique(words.windows(length)[chosen], return_index=True)
    order = np.argsort(at)
    return keys[order], words.order[chosen[at[order]]]


def _ask(docs: DataFrame, found: DataFrame | None, choose, blocks: int) -> DataFrame:
    if found is None:
        def first(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return exchange.pack(key[0].as_py(), *choose(_Words(table), None), blocks)

        return docs.groupBy("block").applyInArrow(first, exchange.REQUESTS)

    def later(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known, _ = exchange.unpack(answers.column("answers"), np.uint64)
        return exchange.pack(key[0].as_py(), *choose(_Words(table), known), blocks)

    return docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        later, exchange.REQUESTS)


def _in_several_blocks(keys: np.ndarray, _notes: np.ndarray) -> np.ndarray:
    _, which, blocks = np.unique(keys, return_inverse=True, return_counts=True)
    return blocks[which] > 1


def _later_than_first(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    _, which = np.unique(keys, return_inverse=True)
    first = np.full(which.max(initial=-1) + 1, _NO_ID)
    np.minimum.at(first, which, documents)
    return documents > first[which]
