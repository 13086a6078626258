"""Language-model scores of documents by a word bigram model with deleted interpolation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm import exchange
from chunkwise.llm.common import (buffers, find_words, hash_words, join_hashes, mix, text_blocks,
                                  utf8)

ADDED = 0.1  # pseudo-count of every word in the word frequencies
_START, _END = np.uint64(0x51A47), np.uint64(0xE4D)
_SINGLE = np.uint64(1 << 63)  # marks keys of single words among those of word pairs
_BINS_PER_OCTAVE = 16
_LOWEST_BIN = 1 << 12  # ratios lie between 2^-255 and 2^255

_EVENTS = "context int, bin int, n double, ratio double"
_SCORES = ("{id} long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """Log10 probability of every text under word frequencies and under a bigram model.

    The model learns from the rows where `held_out` is false and scores all rows.
    Tokens are the words, A-Z lower-cased, and one end mark per text. `base_score`
    uses word frequencies with a pseudo-count. `score` mixes them with the frequency
    of the word after its predecessor. The share of the latter depends on how often
    the predecessor was seen (in powers of two) and is learned by
    expectation-maximisation on deleted counts: every training token is predicted
    from the counts of all the others.

    A null or empty text is one end mark. A null `held_out` counts as false, rows with
    equal ids are scored one by one, other columns are ignored, and no rows give no
    rows. If nothing is left to learn from, all words are unknown.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = blocks or text_blocks(docs, "text")
    # Salted by the text, so that many rows of one id don't share a block.
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        keys, counts = tokens.training_counts()
        return exchange.pack(key[0].as_py(), keys, counts, blocks)

    def events(_key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        return _Tokens(table).deleted_events(answers, blocks)

    def score(_key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        return _Tokens(table).scores(answers, blocks, id_col)

    requests = docs.groupBy("block").applyInArrow(ask, exchange.REQUESTS)
    # Both passes over the answers read the same shuffled rows.
    answers = exchange.answer(requests, _totals, np.uint32, only_chosen=False).repartition("block")
    in_blocks = docs.groupBy("block")
    observed = (in_blocks.cogroup(answers.groupBy("block")).applyInArrow(events, _EVENTS)
                .groupBy("context", "bin").agg(F.sum("n").alias("n"), F.sum("ratio").alias("ratio")))
    sizes = (requests.groupBy("bucket").applyInArrow(_sizes, _EVENTS)
             .groupBy("context", "bin").agg(F.sum("n").alias("n"), F.sum("ratio").alias("ratio")))
    weights = (observed.unionByName(sizes).withColumn("model", F.lit(0))
               .groupBy("model").applyInArrow(_learn, "model int, weights binary"))  # one row
    told = answers.withColumn("model", F.lit(0)).join(F.broadcast(weights), "model")
    return in_blocks.cogroup(told.groupBy("block")).applyInArrow(
        score, _SCORES.format(id=f"`{id_col}`"))


class _Tokens:
    """The tokens of one block and the keys under which the corpus counts them."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks()
        texts = pa.concat_arrays(table.column("text").chunks or [pa.array([], pa.binary())])
        data, rows = buffers(texts)
        starts, ends, first = find_words(data, rows)
        words = hash_words(data, starts, ends, fold_case=True)
        self.first = first + np.arange(len(first))
        tokens = np.insert(words, first[1:], _END)
        before = np.concatenate([[_START], tokens[:-1]]).astype(np.uint64)[:len(tokens)]
        before[self.first[:-1]] = _END  # texts start as often as they end
        asked = np.concatenate([mix(tokens) | _SINGLE, join_hashes(before, tokens) & ~_SINGLE])
        del words, tokens, before
        held_out = table.column("held_out").to_numpy()
        self.learn = ~np.repeat(held_out, np.diff(self.first)).astype(bool)
        self.keys, self.which = np.unique(asked, return_inverse=True)

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        learn = np.concatenate([self.learn, self.learn])
        return self.keys, np.bincount(self.which[learn], minlength=len(self.keys)).astype(np.uint32)

    def counts(self, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training counts of each token, of its predecessor, and of both in a row."""
        totals = exchange.align(answers, self.keys, buckets, np.int64).astype(np.float64)
        single, pair = np.split(totals[self.which], 2)
        context = np.concatenate([[0.0], single[:-1]])[:len(single)]
        context[self.first[:-1]] = single[self.first[1:] - 1]
        return single, context, pair

    def deleted_events(self, answers: pa.Table, buckets: int) -> pa.Table:
        single, context, pair = (x[self.learn] - 1 for x in self.counts(answers, buckets))
        seen = context > 0
        ratio = pair[seen] / context[seen] / (single[seen] + ADDED)
        cells = np.zeros(len(ratio), np.int64)  # of ratios of zero
        cells[ratio > 0] = np.floor(np.log2(ratio[ratio > 0]) * _BINS_PER_OCTAVE) + _LOWEST_BIN
        cells += _level(context[seen]) * 2 * _LOWEST_BIN
        used, which, n = np.unique(cells, return_inverse=True, return_counts=True)
        return _event_table(used // (2 * _LOWEST_BIN), used % (2 * _LOWEST_BIN), n,
                            np.bincount(which, ratio, minlength=len(used)))

    def scores(self, answers: pa.Table, buckets: int, id_col: str) -> pa.Table:
        size, distinct, *shares = np.frombuffer(answers.column("weights")[0].as_py(), np.float64)
        single, context, pair = self.counts(answers, buckets)
        base = (single + ADDED) / (size + ADDED * (distinct + 1))
        seen = context > 0
        share = np.zeros(len(base))
        share[seen] = np.array(shares)[_level(context[seen])]
        mixed = share * pair / np.maximum(context, 1) + (1 - share) * base
        total = lambda values: np.add.reduceat(values, self.first[:-1]) if len(values) else values
        return pa.table({
            id_col: self.table.column("id"), "held_out": self.table.column("held_out"),
            "n_tokens": np.diff(self.first), "n_known": total((single > 0).astype(np.int64)),
            "train_tokens": np.full(len(self.first) - 1, int(size)),
            "base_score": total(np.log10(base)), "score": total(np.log10(mixed))})


def _level(context: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(context)).astype(np.int64)


def _event_table(context, bins, n, ratio) -> pa.Table:
    return pa.table([pa.array(context, pa.int32()), pa.array(bins, pa.int32()),
                     pa.array(n, pa.float64()), pa.array(ratio, pa.float64())],
                    names=["context", "bin", "n", "ratio"])


def _totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, counts)[which].astype(np.int64) if len(keys) else counts


def _sizes(table: pa.Table) -> pa.Table:
    """Training tokens (n) and distinct training words (ratio) of one bucket."""
    keys, _ = exchange.unpack(table.column("keys"), np.uint64)
    counts, _ = exchange.unpack(table.column("notes"), np.uint32)
    used = (keys >= _SINGLE) & (counts > 0)
    return _event_table([-1], [0], [float(counts[used].sum(dtype=np.int64))],
                        [float(len(np.unique(keys[used])))])


def _learn(table: pa.Table) -> pa.Table:
    """Training size, distinct words, and for each level of context counts the pairs' share.

    Reads one row per level and narrow range of ratios between both estimates, so
    its size doesn't depend on the corpus. Each level counts one more event, a pair
    never seen, which keeps every share below 1 and every score finite.
    """
    context, n, ratio = (table.column(c).to_numpy() for c in ("context", "n", "ratio"))
    size, distinct = n[context < 0].sum(), ratio[context < 0].sum()
    shares = np.zeros(64)
    for level in np.unique(context[context >= 0]):
        here = context == level
        better = ratio[here] / n[here] * (size - 1 + ADDED * (distinct + 1))
        share = 0.5
        for _ in range(200):
            share = np.dot(share * better / (share * better + 1 - share), n[here]) / (n[here].sum() + 1)
        shares[level] = share
    packed = np.concatenate([[size, distinct], shares]).tobytes()
    return pa.table({"model": pa.array([0], pa.int32()), "weights": pa.array([packed], pa.binary())})
