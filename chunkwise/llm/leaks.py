"""Benchmark items inside documents, also reworded ones, by latent semantic retrieval."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.common import buffers, find_words, hash_words, mix, text_pieces, utf8

FEATURES = 1 << 18  # words are hashed to this many columns
BLOCK = 16  # words; documents are searched in windows of whole blocks
_PUNCTUATION = np.array([unicodedata.category(chr(i))[0] == "P" for i in range(1 << 16)])
_ASCII_PUNCTUATION = np.where(np.arange(256) < 128, _PUNCTUATION[:256], False)


class Space(NamedTuple):
    """What executors need to search: its size is bounded by FEATURES and the group's items."""

    row_of: np.ndarray  # row of a feature in `basis`, or -1
    basis: np.ndarray  # latent vectors of weighted features; the last row is zero
    vectors: np.ndarray  # of the items in the latent space, those of equal `spans` together
    least: np.ndarray  # product with its vector that any copy of an item reaches
    spans: np.ndarray  # blocks that hold any copy of an item
    items: list[tuple[int, list[bytes], int]]  # id, words, where the answer begins
    features: list[np.ndarray]  # of each item's words


def _punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text belong to punctuation marks."""
    marks = _ASCII_PUNCTUATION[data]
    for width, low, high in (2, 0xC2, 0xE0), (3, 0xE0, 0xF0):
        at = np.flatnonzero((data >= low) & (data < high))
        at = at[at + width <= len(data)]
        code = data[at].astype(np.int64) & (0xFF >> width + 1)
        for i in range(1, width):
            code = code << 6 | data[at + i] & 63
        at = at[_PUNCTUATION[code]]
        for i in range(width):
            marks[at + i] = True
    return marks


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, start and end of every word in them, and the first word of each text.

    Punctuation around a word is left out; words of nothing else stay whole.
    """
    data, rows = buffers(texts)
    starts, ends, first = find_words(data, rows)
    marks = _punctuation(data)
    edge = np.flatnonzero(marks[starts] | marks[ends - 1])
    solid = np.append(np.flatnonzero(~marks), len(data))
    begin = solid[np.searchsorted(solid, starts[edge])]
    edge, begin = edge[begin < ends[edge]], begin[begin < ends[edge]]
    ends[edge] = solid[np.searchsorted(solid, ends[edge]) - 1] + 1
    starts[edge] = begin
    return data, starts, ends, first


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (hash_words(data, starts, ends, fold_case=True) % np.uint64(FEATURES)).astype(np.int64)


def word_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log(words / occurrences) of every feature, counted over all documents."""
    def count(batches):
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for piece in text_pieces(batch, "text"):
                total += np.bincount(_features(*_words(piece.column(0))[:3]), minlength=FEATURES)
        used = np.flatnonzero(total)
        yield pa.record_batch({"feature": used, "n": total[used]})

    counts = (docs.select(utf8(F.lower(text_col)).alias("text")).mapInArrow(count, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros(FEATURES)
    found[counts["feature"].to_numpy(np.int64)] = counts["n"]
    return np.log((found.sum() + 2) / (found + 1)).astype(np.float32)


def _item_matrix(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries (item, feature, value) with unit rows, and the length that each row had."""
    *words, first = _words(texts)
    features = _features(*words)
    cells = np.unique(np.repeat(np.arange(len(texts)), np.diff(first)) * FEATURES + features)
    item, feature = cells // FEATURES, cells % FEATURES
    value = weights[feature].astype(np.float64)
    norm = np.maximum(np.sqrt(np.bincount(item, value ** 2, minlength=len(texts))), 1e-9)
    return item, feature, value / norm[item], norm


def _signs(features: np.ndarray, rank: int) -> np.ndarray:
    """A random vector of ones and minus ones for each feature, the same in every task."""
    cells = features.astype(np.uint64)[:, None] * np.uint64(rank) + np.arange(rank, dtype=np.uint64)
    return 1.0 - 2.0 * (mix(cells + np.uint64(1)) >> np.uint64(63)).astype(np.float64)


def latent_basis(items: DataFrame, weights: np.ndarray, rank: int,
                 rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Randomised SVD of the items' weighted words: features used, and their latent vectors.

    A random start is multiplied by the item matrix and its transpose a few times.
    Tasks multiply their own items and send one partial sum per feature; only the
    orthogonalisation of the bounded result runs in the driver.
    """
    schema = "part int, feature long, sums binary"

    def packed(features: np.ndarray, sums: np.ndarray) -> dict:
        return {"part": pa.array(features % 16, pa.int32()), "feature": features,
                "sums": pa.array([row.tobytes() for row in sums], pa.binary())}

    def unpacked(table) -> tuple[np.ndarray, np.ndarray]:
        return (np.asarray(table["feature"], np.int64),
                np.frombuffer(b"".join(map(bytes, np.asarray(table["sums"], object)))).reshape(-1, rank))

    def add(table: pa.Table) -> pa.Table:
        features, sums = unpacked(table)
        used, which = np.unique(features, return_inverse=True)
        total = np.zeros((len(used), rank))
        np.add.at(total, which, sums)
        return pa.table(packed(used, total))

    def multiply(known: np.ndarray | None, vectors: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        def run(batches):
            for batch in batches:
                for piece in text_pieces(batch, "text", 1 << 19):
                    item, feature, value, _ = _item_matrix(piece.column(0), weights)
                    used, which = np.unique(feature, return_inverse=True)
                    start = _signs(used, rank) if known is None else vectors[np.searchsorted(known, used)]
                    latent, sums = np.zeros((piece.num_rows, rank)), np.zeros((len(used), rank))
                    np.add.at(latent, item, value[:, None] * start[which])
                    np.add.at(sums, which, value[:, None] * latent[item])
                    yield pa.record_batch(packed(used, sums))

        sums = (items.select(utf8("text").alias("text")).mapInArrow(run, schema)
                .groupBy("part").applyInArrow(add, schema).toPandas().sort_values("feature"))
        return unpacked(sums)

    used, sums = multiply(None, None)
    for _ in range(rounds - 1):
        basis = np.zeros((len(used), rank))
        ortho = np.linalg.qr(sums)[0]
        basis[:, :ortho.shape[1]] = ortho
        used, sums = multiply(used, basis)
    left, strength, _ = np.linalg.svd(sums, full_matrices=False)
    return used, left[:, strength > 1e-9 * strength.max(initial=0)].astype(np.float32)


def _needed(words: int, share: float) -> int:
    return max(1, int(np.ceil(share * words)))


def _longest(words: int) -> int:
    """Most words of a document over which a copy of an item may stretch."""
    return int(1.5 * words + 4)


def _least_product(features: np.ndarray, weights: np.ndarray, share: float) -> float:
    """Squared weight that stays of an item's different words when its heaviest ones are exchanged."""
    _, which, count = np.unique(features, return_inverse=True, return_counts=True)
    each = np.sort(weights[features].astype(np.float64) ** 2 / count[which])
    return each[:_needed(len(features), share)].sum()


def _space(items: DataFrame, weights: np.ndarray, share: float) -> Space:
    rows = sorted(((row.item_id, row.text.encode()) for row in items.collect()),
                  key=lambda row: (len(row[1].split()), row))
    texts = pa.array([text for _, text in rows], pa.binary())
    item, feature, value, norm = _item_matrix(texts, weights)
    # With a dimension for every item the projection loses nothing of any of them.
    used, basis = latent_basis(items, weights, len(texts) + 8)
    row_of = np.full(FEATURES, -1, np.int32)
    row_of[used] = np.arange(len(used))
    vectors = np.zeros((len(texts), basis.shape[1]), np.float32)
    np.add.at(vectors, item, value[:, None].astype(np.float32) * basis[row_of[feature]])
    data, starts, ends, first = _words(texts)
    features = np.split(_features(data, starts, ends), first[1:-1])
    known = []
    for (key, text), a, b in zip(rows, first[:-1], first[1:]):
        sentences = [i + 1 for i, w in enumerate(text.split()[:-1]) if w[-1:] in b".?!"]
        words = [data[i:j].tobytes() for i, j in zip(starts[a:b], ends[a:b])]
        known.append((key, words, sentences[-1] if sentences else len(words) // 2))
    least = np.array([_least_product(f, weights, share) for f in features]) / norm
    # A copy may begin with the last word of a block.
    spans = np.array([-(-(_longest(len(f)) - 1) // BLOCK) + 1 for f in features])
    basis = np.vstack([basis * weights[used, None], np.zeros((1, basis.shape[1]), np.float32)])
    return Space(row_of, basis, vectors, 0.999 * least, spans, known, features)


def common_length(a: list[bytes], b: list[bytes]) -> list[int]:
    """Length of the longest common subsequence of `a` and each beginning of `b`, bit-parallel."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    all_bits = (1 << len(a)) - 1
    state, lengths = all_bits, []
    for word in b:
        match = state & places.get(word, 0)
        state = ((state + match) | (state - match)) & all_bits
        lengths.append(len(a) - state.bit_count())
    return lengths


def _verify(item: list[bytes], answer_at: int, near: list[bytes], share: float) -> tuple[int, int, int] | None:
    """Where `near` holds enough of the item in order, closely spaced, with its answer."""
    need, at = _needed(len(item), share), 0
    spare, answer = len(item) - need, item[answer_at:]
    while True:
        lengths = common_length(item, near[at:])
        if not lengths or lengths[-1] < need:
            return None
        end = at + next(i for i, n in enumerate(lengths) if n >= need) + 1
        back = common_length(item[::-1], near[at:end][::-1])
        start = end - 1 - next(i for i, n in enumerate(back) if n >= need)
        found = near[max(0, start - spare):end + spare]
        if end - start <= _longest(len(item)) and 2 * common_length(answer, found)[-1] >= len(answer):
            return start, end, common_length(item, found)[-1]
        at = start + 1


_FOUND = "array<struct<item_id:long,first_word:long,end_word:long,common_words:long>>"


def _search(space: Space, text: Column, share: float) -> Column:
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found = []
        for piece in text_pieces(pa.record_batch([texts], names=["text"]), "text"):
            found += _search_piece(space, piece.column(0), share)
        names = ["item_id", "first_word", "end_word", "common_words"]
        return pa.array([[dict(zip(names, hit)) for hit in hits] for hits in found],
                        pa.list_(pa.struct([(n, pa.int64()) for n in names])))

    return search(text)


def _products(space: Space, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Products of each block's different words with all items, by way of the latent space."""
    block = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(features)))
    known = np.full((len(begin), BLOCK), -1, np.int32)
    known[block, np.arange(len(features)) - begin[block]] = space.row_of[features]
    known.sort(axis=1)
    known[:, 1:][known[:, 1:] == known[:, :-1]] = -1
    products = np.empty((len(begin), len(space.items)), np.float32)
    for at in range(0, len(begin), 500):
        latent = space.basis[known[at:at + 500, 0]]
        for column in known[at:at + 500, 1:].T:
            latent += space.basis[column]
        products[at:at + 500] = latent @ space.vectors.T
    return products


def _candidates(space: Space, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and items where the windows that begin there may hold the item."""
    blocks, items = [], []
    total, width = products.copy(), 1
    for span in np.unique(space.spans):
        own = np.flatnonzero(space.spans >= span)
        for width in range(width, min(span, len(products))):
            total[:-width, own[0]:] += products[width:, own[0]:]
        width = max(width, span)
        own = own[space.spans[own] == span]
        near = total[:, own[0]:own[-1] + 1] >= space.least[own]
        at, which = np.divmod(np.flatnonzero(near), len(own))
        blocks.append(at)
        items.append(own[which])
    blocks, items = np.concatenate(blocks), np.concatenate(items)
    order = np.lexsort((items, blocks))
    return blocks[order], items[order]


def _search_piece(space: Space, texts: pa.Array, share: float) -> list[list[tuple]]:
    data, word_starts, word_ends, first = _words(texts)
    features = _features(data, word_starts, word_ends)
    blocks = -(-np.diff(first) // BLOCK)
    row = np.repeat(np.arange(len(texts)), blocks)
    begin = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    hits: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    if not len(begin):
        return [[] for _ in hits]
    for place, item in zip(*_candidates(space, _products(space, features, begin))):
        doc = row[place]
        key, words, answer_at = space.items[item]
        if key in hits[doc]:
            continue
        begins = max(first[doc], begin[place] - len(words))
        ends = min(first[doc + 1], begin[place] + space.spans[item] * BLOCK + len(words))
        # Most candidates lack too many of the item's words, in whatever order.
        if np.isin(space.features[item], features[begins:ends]).sum() < _needed(len(words), share):
            continue
        near = [data[i:j].tobytes() for i, j in zip(word_starts[begins:ends], word_ends[begins:ends])]
        begins -= first[doc]
        if match := _verify(words, answer_at, near, share):
            hits[doc][key] = (key, int(begins + match[0]), int(begins + match[1]), match[2])
    return [sorted(h.values()) for h in hits]


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", share: float = 0.8,
               group: int = 200) -> DataFrame:
    """Each row as struct `row`, with the benchmark items found in it as array `leaks`.

    Words, weighted by how rare they are in all documents, are projected into a latent
    space fitted to the items. An item is a candidate where a window of a document comes
    as near to it as a copy must that lacks the rarest words it may lack, whatever else
    the window holds. Windows are as long as copies of the item can be. A candidate counts
    if the document has `share` of its words in their order, within one and a half times
    its length, among them half of its answer (its last sentence, or second half).

    Case and the punctuation around words don't matter.

    Benchmarks of over `group` items are searched in groups of about that size, each in a
    latent space with room for all its items. Null and empty texts have no leaks, and items without an id or
    words are ignored; an item that occurs twice is reported once per document.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).filter(
        F.col("item_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    groups = -(-items.count() // group)
    weights = word_weights(docs, text_col) if groups else None
    found = [F.array().cast(_FOUND)]
    for number in range(groups):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == number)
        if not some.isEmpty():
            found.append(_search(_space(some, weights, share), F.col("bytes"), share))
    return (docs.select(F.struct("*").alias("row"), utf8(F.lower(text_col)).alias("bytes"))
            .select("row", F.concat(*found).alias("leaks")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    return with_leaks(docs, benchmark).filter(F.size("leaks") == 0).select("row.*")
