"""Where the tokens of two tokenizers meet in the same texts, and how often they overlap.

Both tokenizers read the text with one space before it. Byte offsets at which a token of
either one ends cut the text into groups of tokens that cover the same bytes.

Long texts are cut into byte ranges that any task can align by itself. A range yields a
fragment: the tokens before its first meeting point (open prefix), the groups between
meeting points (closed), and the tokens after the last (open suffix). Fragments form a
monoid: joining neighbours closes the group across their border, whatever is joined first,
so those of one text are reduced as a tree over tasks.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.llm.common import stored, text_pieces, utf8
from chunkwise.llm.packing import Encoder

LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_LISTS = ", ".join(f"{name} array<int>" for name in LISTS)
_JOINED_SPACE = re.compile(r"\s |^ | $")
_FRAGMENT = pa.schema([("text_no", pa.int64()), ("part", pa.int64()), ("valid", pa.bool_()),
                       *[(name, pa.list_(pa.int32())) for name in LISTS]])
_FAN_IN = 8
BATCH_ROWS = 200  # texts in one Arrow batch


@dataclass
class Fragment:
    """Token ids of a byte range, and how many tokens each group closed in it has.

    The first group is the open prefix up to and including its meeting point; tokens
    beyond the last group are the open suffix. Without groups, all tokens are open.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    valid: bool = True

    @staticmethod
    def of(a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
           valid: bool = True) -> Fragment:
        """The fragment of tokens that end at the given offsets (ascending)."""
        place = np.searchsorted(b_ends, a_ends)
        meets = np.flatnonzero(np.append(b_ends, -1)[place] == a_ends)
        return Fragment(a_ids, b_ids, np.diff(meets, prepend=-1), np.diff(place[meets], prepend=-1), valid)

    def join(self, right: Fragment) -> Fragment:
        """This fragment and the one of the bytes right after it; an empty one changes nothing."""
        def sizes(mine: np.ndarray, ids: np.ndarray, others: np.ndarray) -> np.ndarray:
            others = others.copy()
            others[:1] += len(ids) - mine.sum()
            return np.concatenate([mine, others])

        return Fragment(np.concatenate([self.a_ids, right.a_ids]), np.concatenate([self.b_ids, right.b_ids]),
                        sizes(self.a_sizes, self.a_ids, right.a_sizes),
                        sizes(self.b_sizes, self.b_ids, right.b_sizes), self.valid and right.valid)


class Pair:
    """A byte-level vocabulary (A) and a SentencePiece model (B), with the lengths of their tokens.

    Neither has a token in which a space follows anything but white space, so texts fall
    into stretches whose tokens don't depend on each other: mostly single words. Each
    distinct one is encoded and aligned once, and texts are put together from them.
    """

    def __init__(self, byte_file: str, piece_file: str, known_stretches: int = 1 << 17):
        self.encoder = Encoder(byte_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [self.encoder.bytes_of.get(i, b"") for i in range(max(self.encoder.bytes_of) + 1)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.vocab_size())]
        self.widths = tuple(np.array([len(token) for token in tokens], np.int64)
                            for tokens in (self.a_bytes, self.b_bytes))
        self.most = known_stretches
        self._forget()

    def _piece_bytes(self, token: int) -> bytes:
        piece = self.pieces.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.valid = np.zeros(0, bool)
        self.values = {name: np.zeros(0, np.int32) for name in LISTS}
        self.ends = {name: np.zeros(1, np.int64) for name in LISTS}

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches together, as one text; what can't be spelled back is found by halving."""
        text = " ".join(stretches)
        ids = [self.encoder.encode(" " + text, added_tokens=False).astype(np.int64),
               np.fromiter(itertools.chain.from_iterable(self.pieces.encode(stretches, num_threads=1)), np.int64)]
        spelled = f" {text}".encode()
        valid = all(b"".join(map(tokens.__getitem__, own.tolist())) == spelled
                    for tokens, own in zip((self.a_bytes, self.b_bytes), ids))
        if not valid and len(stretches) > 1:
            self._learn(stretches[:len(stretches) // 2])
            self._learn(stretches[len(stretches) // 2:])
            return
        ids = ids if valid else [own[:0] for own in ids]
        ends = [np.cumsum(width[own]) for width, own in zip(self.widths, ids)]
        whole = Fragment.of(*ids, *ends)
        borders = np.cumsum([len(stretch.encode()) + 1 for stretch in stretches])
        tokens = [np.searchsorted(own, borders, side="right") for own in ends]
        groups = np.searchsorted(np.cumsum(whole.a_sizes), tokens[0], side="right")
        self.places.update(zip(stretches, itertools.count(len(self.places))))
        self.valid = np.append(self.valid, np.full(len(stretches), valid))
        for name, last in zip(LISTS, (*tokens, groups, groups)):
            self.values[name] = np.append(self.values[name], getattr(whole, name).astype(np.int32))
            self.ends[name] = np.append(self.ends[name], self.ends[name][-1] + last)

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, dict[str, pa.ListArray]]:
        """Whether both tokenizers spell each text after a space, and its lists (see `align`) if so."""
        strings = [text.decode("utf-8", "replace") for text in texts]
        cut = [independent_stretches(string) if string else [] for string in strings]
        if len(self.places) > self.most:
            self._forget()
        flat = list(itertools.chain.from_iterable(cut))
        place = np.fromiter(map(self.places.get, flat, itertools.repeat(-1)), np.int64, len(flat))
        if len(new := np.flatnonzero(place < 0)):
            unknown = {flat[i] for i in new.tolist()}
            spaced = {stretch for stretch in unknown if stretch[-1:].isspace()}
            for stretch in spaced:  # what follows a final space would change its tokens
                self._learn([stretch])
            if unknown := unknown - spaced:
                self._learn(list(unknown))
            place[new] = [self.places[flat[i]] for i in new.tolist()]
        counts = np.array(list(map(len, cut)), np.int64)
        row = np.repeat(np.arange(len(texts)), counts)
        valid = np.bincount(row, ~self.valid[place], len(texts)) == 0
        valid &= [bool(text) and string.encode() == text for text, string in zip(texts, strings)]
        place, row = place[valid[row]], row[valid[row]]
        lists = {}
        for name in LISTS:
            first, sizes = self.ends[name][place], np.diff(self.ends[name])[place]
            done = np.cumsum(sizes)
            values = self.values[name][np.repeat(first - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)]
            ends = np.cumsum(np.bincount(row, sizes, len(texts)).astype(np.int32), dtype=np.int32)
            lists[name] = pa.ListArray.from_arrays(np.append(np.int32(0), ends), values)
        return valid, lists


def independent_stretches(text: str) -> list[str]:
    """Cut a text at spaces that follow no white space; a space before each part is left out."""
    parts = text.split(" ")
    if not _JOINED_SPACE.search(text):
        return parts
    joined, held = [], ""
    for part in parts[:-1]:
        held += part
        if held and not held[-1].isspace():
            joined.append(held)
            held = ""
        else:
            held += " "
    held += parts[-1]
    if not held and joined:
        held = joined.pop() + " "
    return [*joined, held]


@functools.lru_cache(maxsize=2)
def load_pair(byte_file: str, piece_file: str) -> Pair:
    return Pair(byte_file, piece_file)


def cut_ranges(text: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of about `size` of " " + text, each with the stretch to encode for it.

    No token of either tokenizer contains a visible ASCII character followed by a space,
    and none depends on what lies beyond such a place. A range is encoded from the last
    such place before it to the first one after it; the tokens that end in it are its own.
    A border inside a stretch of over half the size moves to the end of the stretch.
    Yields (start of the stretch, its end, start of the range, its end).
    """
    data = np.frombuffer(b" " + text, np.uint8)
    safe = np.flatnonzero((data[1:-1] == 32) & (data[:-2] > 32) & (data[:-2] < 127)) + 1
    safe = np.concatenate([[0], safe, [len(data)]])
    borders = np.arange(size, len(data), size)
    after = safe[np.searchsorted(safe, borders)]
    before = safe[np.searchsorted(safe, borders, side="right") - 1]
    borders = np.unique(np.concatenate([[0], np.where(after - before > size // 2, after, borders), [len(data)]]))
    for start, end in itertools.pairwise(borders.tolist()):
        yield (int(safe[np.searchsorted(safe, start, side="right") - 1]), int(safe[np.searchsorted(safe, end)]),
               start, end)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(np.concatenate(parts or [np.zeros(0)]), pa.int32()))


def _columns(fragments: list[Fragment]) -> list[pa.Array]:
    return [_lists([getattr(f, name) for f in fragments]) for name in LISTS]


def _values(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Every row of a list column as an array."""
    if isinstance(column, pa.ChunkedArray):
        return [row for chunk in column.chunks for row in _values(chunk)]
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in itertools.pairwise(ends.tolist())]


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
          range_bytes: int = 1 << 16) -> DataFrame:
    """Token ids of every text by both tokenizers, and how many tokens each group has.

    Returns the id, a_ids, b_ids, a_sizes and b_sizes. Strings of special tokens in texts
    are ordinary text. Null and empty texts have no tokens, nor have texts that either
    tokenizer can't spell back byte for byte. Texts over `range_bytes` are dealt to tasks in
    ranges; the result doesn't depend on it. Ids may be null or repeated, and every row
    keeps its own result; other columns are ignored and no rows give no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    long = F.octet_length("text") > range_bytes

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_file, piece_file)
        for batch in itertools.chain.from_iterable(text_pieces(b, "text", 1 << 19) for b in batches):
            _, lists = pair.align(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("id"), *lists.values()], names=["id", *LISTS])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_no, text in zip(batch.column("text_no").to_pylist(), batch.column("text")):
                text = text.as_py()
                for part, (first, last, start, end) in enumerate(cut_ranges(text, range_bytes)):
                    yield pa.RecordBatch.from_pylist([{
                        "text_no": text_no, "part": part, "text": text[first:last - 1],
                        "skip": start - first, "keep": end - first}])

    def encode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_file, piece_file)
        for batch in itertools.chain.from_iterable(text_pieces(b, "text", 1 << 19) for b in batches):
            valid, lists = pair.align(batch.column("text").to_pylist())
            found = []
            for *ids, good, skip, keep in zip(*(_values(lists[name]) for name in LISTS[:2]), valid.tolist(),
                                              batch.column("skip").to_pylist(), batch.column("keep").to_pylist()):
                own = []
                for some, widths in zip(ids, pair.widths):
                    ends = np.cumsum(widths[some])
                    inside = slice(*np.searchsorted(ends, [skip, keep], side="right"))
                    own.append((some[inside], ends[inside]))
                (a_ids, a_ends), (b_ids, b_ends) = own
                found.append(Fragment.of(a_ids, b_ids, a_ends, b_ends, good))
            yield pa.record_batch([batch.column("text_no"), batch.column("part"),
                                   pa.array([f.valid for f in found], pa.bool_()), *_columns(found)],
                                  schema=_FRAGMENT)

    id_type = docs.schema["id"].dataType.simpleString()
    short = docs.filter(~long).mapInArrow(whole, f"id {id_type}, {_LISTS}")
    numbered = stored(docs.filter(long).withColumn("text_no", F.monotonically_increasing_id()), "long-texts")
    fragments = stored(
        numbered.select("text_no", "text")
        .mapInArrow(cut, "text_no long, part long, text binary, skip long, keep long")
        .repartition("text_no", "part")
        .mapInArrow(encode_ranges, f"text_no long, part long, valid boolean, {_LISTS}"), "fragments")
    last = fragments.agg(F.max("part")).first()[0]
    if last is None:
        return short
    while last > 0:
        fragments = (fragments.withColumn("above", F.floor(F.col("part") / _FAN_IN)).groupBy("text_no", "above")
                     .applyInArrow(_reduce, f"text_no long, part long, valid boolean, {_LISTS}"))
        last //= _FAN_IN
    emptied = [F.when(F.col("valid"), F.col(c)).otherwise(F.array().cast("array<int>")).alias(c)
               for c in LISTS]
    return short.unionByName(numbered.select("id", "text_no").join(fragments, "text_no").select("id", *emptied))


def _reduce(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text, joined."""
    rows = rows.sort_by("part")
    columns = [_values(rows.column(name)) for name in LISTS]
    parts = [Fragment(*values) for values in zip(*columns, rows.column("valid").to_pylist())]
    while len(parts) > 1:
        pairs = [parts[i:i + 2] for i in range(0, len(parts), 2)]
        parts = [pair[0].join(pair[1]) if len(pair) == 2 else pair[0] for pair in pairs]
    return pa.table([pa.array([key[0].as_py()]), pa.array([key[1].as_py()]), pa.array([parts[0].valid]),
                     *_columns(parts)], schema=_FRAGMENT)


def _portions(batches: Iterator[pa.RecordBatch], tokens: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `tokens` ids, which bounds the arrays made for them."""
    for batch in batches:
        ends = np.cumsum(pa.compute.list_value_length(batch.column("a_ids")).to_numpy())
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + tokens, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _links(batch: pa.RecordBatch, widths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of every two tokens that overlap, as one number, and how many each row has.

    Between two neighbouring offsets at which any token ends lies the overlap of exactly
    one pair, so the pairs are read off a map of token ends.
    """
    ids = [batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("a_ids", "b_ids")]
    ends = [np.cumsum(width[own]) for width, own in zip(widths, ids)]
    marks = np.zeros(int(ends[0][-1]) + 1 if len(ids[0]) else 1, np.uint8)
    marks[ends[0]] = 1
    marks[ends[1]] |= 2
    kinds = marks[np.flatnonzero(marks)]
    a, b = (own[np.cumsum(at) - at] for own, at in zip(ids, ((kinds & 1), (kinds >> 1).astype(np.int64))))
    size = lambda name: pa.compute.list_value_length(batch.column(name)).to_numpy()
    return a.astype(np.int64) * len(widths[1]) + b, size("a_ids") + size("b_ids") - size("a_sizes")


def count_pairs(aligned: DataFrame, widths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How many overlaps each id pair has in all texts (`links`), and whether that is the most of its B id.

    `pair` is the A id times the size of vocabulary B, plus the B id. `widths` are the
    lengths in bytes of all tokens, as in `Pair`.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            pairs, links = np.unique(_links(batch, widths)[0], return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(links, pa.int64())], names=["pair", "links"])

    counted = aligned.drop("id").mapInArrow(count, "pair long, links long").groupBy("pair").agg(
        F.sum("links").alias("links"))
    most = F.max("links").over(Window.partitionBy(F.col("pair") % len(widths[1])))
    return counted.withColumn("best", F.col("links") == most)


def describe(aligned: DataFrame, widths: tuple[np.ndarray, np.ndarray], pairs_at_once: int = 1 << 21) -> DataFrame:
    """For every row of `align` the sizes of its alignment, its overlaps, and a digest of its groups.

    n_best counts overlaps whose id pair is the most frequent one of its B id, and
    count_sum adds up how frequent the pair of each overlap is, over all rows. The digest
    is the SHA-256 of `a1,a2|b1;a3|b2,b3`, or empty without tokens. Tasks see the pair counts
    in slices of at most about `pairs_at_once`, whatever the size of the vocabularies.
    """
    pairs = stored(count_pairs(aligned, widths), "pairs", BATCH_ROWS)
    slices = max(1, math.ceil(pairs.count() / pairs_at_once))
    row = f"id {aligned.schema['id'].dataType.simpleString()}"
    told = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(slices):
        some = pairs.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == part).orderBy("pair").toArrow()
        known = aligned.sparkSession.sparkContext.broadcast(
            tuple(some.column(name).to_numpy() for name in ("pair", "links", "best")))
        if part < slices - 1:
            told = stored(told.mapInArrow(_describe(known, widths, False),
                                          f"{row}, {_LISTS}, n_best long, count_sum long"), "told", BATCH_ROWS)
    return stored(told.mapInArrow(_describe(known, widths, True), (
        f"{row}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string")), "described", BATCH_ROWS)


def _describe(known: Broadcast, widths: tuple[np.ndarray, np.ndarray], last: bool):
    """Add what the known pairs contribute; the last pass replaces the lists by sizes and the digest."""
    texts = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, widths)))], "S")

    def per_row(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])[ends]
        return np.diff(sums, prepend=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in _portions(batches):
            links, sizes = _links(batch, widths)
            place = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
            hit = pairs[place] == links if len(pairs) else np.zeros(0, bool)
            sums = [pa.array(batch.column(name).to_numpy() + per_row(values, np.cumsum(sizes)), pa.int64())
                    for name, values in (("n_best", hit & best[place]), ("count_sum", hit * counts[place]))]
            if not last:
                yield pa.record_batch([*batch.columns[:5], *sums], names=batch.schema.names)
                continue
            lengths = [pa.compute.list_value_length(batch.column(name)).cast(pa.int64())
                       for name in ("a_ids", "b_ids", "a_sizes")]
            yield pa.record_batch(
                [batch.column("id"), *lengths, pa.array(sizes, pa.int64()), *sums, pa.array(_digests(batch, texts))],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return run


def _digests(batch: pa.RecordBatch, texts: np.ndarray) -> list[str]:
    """Digest of each row's groups. `texts` holds every id followed by a comma, then by a bar, then by a semicolon."""
    a, b, a_sizes, b_sizes = (batch.column(name).flatten().to_numpy(zero_copy_only=False)
                              for name in LISTS)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    order = np.empty(len(a) + len(b), np.int64)
    marked = len(texts) // 3
    a, b = a.astype(np.int64), b.astype(np.int64)
    a[a_ends - 1] += marked
    b[b_ends - 1] += 2 * marked
    order[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
    order[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
    tokens = sum(pa.compute.list_value_length(batch.column(name)).to_numpy() for name in ("a_ids", "b_ids"))
    ends = np.cumsum(tokens).tolist()
    return [hashlib.sha256(texts[order[first:end]].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if end > first
            else "" for first, end in itertools.pairwise([0, *ends])]
