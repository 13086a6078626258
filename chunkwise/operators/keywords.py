"""Text search without embeddings: an inverted index of chunk words, ranked by BM25.

The index is cut into blocks of some thousand chunks. A block holds, for each of its words,
the chunks that use it and how often; beside the blocks stand the number of chunks of each
word and the size of the corpus. A search sends the questions to the blocks: each task reads
the lists of asked words only, scores its chunks in full and returns no more than k of them
per question, however common a word is. Pairs of a question and a chunk are never stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chunkwise.config import QUERY_GROUP_BYTES, SEARCH_K
from chunkwise.operators.search import requested_k
from chunkwise.operators.topk import RESULT_ROWS, BestRows
from chunkwise.session import few_tasks
from chunkwise.sources.snapshots import Snapshot, publish_snapshot

_WORD = r"[\p{L}\p{N}]+"
_K1, _B = 1.2, 0.75  # BM25: how fast repeats of a word saturate, how much long chunks lose
_CHUNK_KEY = ["doc_id", "chunk_id"]
_DECIMALS = 9
_TILE_QUESTIONS = 128  # questions scored at once against a block
_COMMON = 16  # a word in more than one of so many chunks of a block is scored as a matrix row

#: One row per block. The chunks of ``terms[i]`` are ``places[starts[i]:starts[i + 1]]``.
BLOCKS = T.StructType([
    T.StructField("doc_id", T.ArrayType(T.StringType())), T.StructField("chunk_id", T.ArrayType(T.IntegerType())),
    T.StructField("words", T.ArrayType(T.IntegerType())), T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("places", T.ArrayType(T.IntegerType())),
    T.StructField("uses", T.ArrayType(T.IntegerType()))])
TERMS = T.StructType([T.StructField("term", T.StringType()), T.StructField("chunks", T.LongType())])
CORPUS = T.StructType([T.StructField("chunks", T.LongType()), T.StructField("words", T.LongType())])
_HITS = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("order", T.DoubleType()), T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_id", T.IntegerType()), T.StructField("score", T.DoubleType())])


def words(text: Column) -> Column:
    """Runs of letters and digits in the lower-cased text, as the offline embedder reads them."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each batch of chunks with their words in order into one block."""
    schema = to_arrow_schema(BLOCKS)
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        found = batch.column("found")
        sizes = pc.list_value_length(found).to_numpy(zero_copy_only=False)
        coded = found.flatten().dictionary_encode()
        uses_of = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * n + np.repeat(np.arange(n), sizes)
        pairs, uses = np.unique(uses_of, return_counts=True)
        starts = np.searchsorted(pairs, np.arange(len(coded.dictionary) + 1) * n)
        columns = [batch.column("doc_id"), batch.column("chunk_id"), sizes, coded.dictionary, starts, pairs % n, uses]
        yield pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(field.type.value_type))
            .cast(field.type) for values, field in zip(columns, schema)], schema=schema)


def index_words(spark: SparkSession, chunks: DataFrame, store: str) -> Snapshot:
    """Publish the inverted index of `chunks` as the next snapshot of `store`."""
    found = few_tasks(chunks.select(*_CHUNK_KEY, "chunk_text")).select(
        *_CHUNK_KEY, words(F.coalesce("chunk_text", F.lit(""))).alias("found"))
    return publish_snapshot(spark, store, {
        "blocks": found.mapInArrow(_invert, BLOCKS),
        "terms": (found.select(F.explode(F.array_distinct("found")).alias("term"))
                  .groupBy("term").agg(F.count("*").alias("chunks"))),
        "corpus": found.agg(F.count("*").alias("chunks"), F.sum(F.size("found")).alias("words"))})


class _Scorer:
    """The k best chunks of a task's blocks for each question of a group."""

    def __init__(self, group, mean: float, at_once: int):
        self.group, self.mean, self.at_once = group, mean, at_once

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = self.group.value
        best = BestRows(asked["k"], [*_CHUNK_KEY, "score"])
        for batch in batches:
            for i in range(batch.num_rows):
                for shard in self._shards({name: batch.column(name)[i].values for name in BLOCKS.names}):
                    self._score(*shard, asked, best)
        found = best.settle()
        for start in range(0, len(found), RESULT_ROWS):
            some = found.iloc[start:start + RESULT_ROWS]
            q = some["_q"].to_numpy()
            columns = [asked["ids"][q], asked["k"][q], some["_v"], *[some[name] for name in best.keys]]
            schema = to_arrow_schema(_HITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

    def _shards(self, block: dict[str, pa.Array]):
        """The block in parts with at most `at_once` chunks."""
        keys = [block[name].to_numpy(zero_copy_only=False) for name in _CHUNK_KEY]
        sizes, starts, places, uses = (block[name].to_numpy() for name in ("words", "starts", "places", "uses"))
        for low in range(0, len(sizes), self.at_once):
            high = low + self.at_once
            inside = (places >= low) & (places < high)
            yield ([key[low:high] for key in keys], sizes[low:high], block["terms"],
                   np.append(0, np.cumsum(inside))[starts], places[inside] - low, uses[inside])

    def _score(self, keys, sizes, terms, starts, places, uses, asked: dict, best: BestRows) -> None:
        n = len(sizes)
        if len(terms) == 0:
            return
        listed = pc.index_in(asked["terms"], value_set=terms).fill_null(-1).to_numpy()  # place of each asked word
        length = np.where(listed < 0, 0, np.diff(starts)[listed])

        def gains(term: int) -> tuple[np.ndarray, np.ndarray]:
            chosen = slice(starts[listed[term]], starts[listed[term] + 1])
            at, f = places[chosen], uses[chosen]
            return at, (_K1 + 1) * f / (f + _K1 * (1 - _B) + _K1 * _B * sizes[at] / self.mean)

        common = np.flatnonzero(length * _COMMON > n)
        row_of = np.full(len(listed), -1)
        row_of[common] = np.arange(len(common))
        matrix = np.zeros((len(common), n))
        for row, term in enumerate(common):
            at, gain = gains(term)
            matrix[row, at] = gain
        rare = {term: gains(term) for term in np.flatnonzero((length > 0) & (row_of < 0))}

        for first in range(0, len(best.ks), _TILE_QUESTIONS):
            q = np.arange(first, min(first + _TILE_QUESTIONS, len(best.ks)))
            chosen = slice(asked["starts"][first], asked["starts"][q[-1] + 1])
            question, term, weight = (asked[name][chosen] for name in ("question", "term", "weight"))
            weights = np.zeros((len(q), len(common)))
            is_common = row_of[term] >= 0
            weights[question[is_common] - first, row_of[term[is_common]]] = weight[is_common]
            used = np.flatnonzero(weights.any(axis=0))
            scores = weights[:, used] @ matrix[used]
            others = ~is_common & (length[term] > 0)
            for i, t, w in zip(question[others] - first, term[others], weight[others]):
                at, gain = rare[t]
                scores[i, at] += w * gain
            least = -best.kth[q]
            unfilled = np.isinf(least) & (best.ks[q] <= n)
            for k in np.unique(best.ks[q[unfilled]]):
                some = np.flatnonzero(unfilled & (best.ks[q] == k))
                least[some] = np.partition(scores[some], n - k, axis=1)[:, n - k]
            # Scores are compared when rounded; one of 0 shares no word.
            good = scores >= np.maximum(least - 2 * 10.0 ** -_DECIMALS, np.finfo(float).tiny)[:, None]
            some = np.flatnonzero(good.any(axis=1))
            i, at = np.nonzero(good[some])
            i = some[i]
            score = scores[i, at]
            best.add(q[i], 0, -np.round(score, _DECIMALS), [*[key[at] for key in keys], score])


def _collect_asked(asked: DataFrame) -> dict:
    """A group of questions with the weights of their words, as arrays."""
    rows = asked.select("query_id", "k", "term", "weight").toArrow().combine_chunks().sort_by("query_id")
    ids, first, question = np.unique(rows["query_id"].to_numpy(), return_index=True, return_inverse=True)
    terms = rows["term"].combine_chunks().dictionary_encode()
    return {"ids": ids, "k": rows["k"].to_numpy()[first].astype(np.int64), "question": question,
            "starts": np.append(first, len(question)), "terms": terms.dictionary,
            "term": terms.indices.to_numpy(), "weight": rows["weight"].to_numpy()}


def keyword_search(questions: DataFrame, chunks: DataFrame, index: Snapshot, default_k: int = SEARCH_K,
                   group_bytes: int = QUERY_GROUP_BYTES, chunks_per_shard: int = 10_000) -> DataFrame:
    """For each question the k chunks with the best BM25 score of its distinct words.

    Scores are compared at 9 decimals; ties go to the smaller ``doc_id``, then ``chunk_id``.
    Only chunks that share a word with the question are hits, so questions without text or
    words have none. `chunks` are those that were indexed; a task scores `chunks_per_shard` at once.
    """
    spark = questions.sparkSession
    size = index.read(spark, "corpus", CORPUS).first()
    mean = (size.words or 0) / max(size.chunks, 1)
    chunks_with = F.col("chunks")
    asked = (questions.select("query_id", requested_k(default=default_k).alias("k"),
                              F.explode(F.array_distinct(words(F.col("query")))).alias("term"))
             .filter("k > 0").join(index.read(spark, "terms", TERMS), "term")
             .select("term", "query_id", "k",
                     F.log(1 + (size.chunks - chunks_with + 0.5) / (chunks_with + 0.5)).alias("weight")))

    # Each group of questions is small enough to be sent to every executor.
    total = asked.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    groups = math.ceil(total / group_bytes) or 1
    group = F.pmod(F.xxhash64("query_id"), F.lit(groups))
    blocks = few_tasks(index.read(spark, "blocks", BLOCKS))
    hits = spark.createDataFrame([], _HITS)
    for part in range(groups):
        some = _collect_asked(asked.filter(group == part))
        if len(some["ids"]):
            hits = hits.unionByName(blocks.mapInArrow(
                _Scorer(spark.sparkContext.broadcast(some), mean, chunks_per_shard), _HITS))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("order", *_CHUNK_KEY))
    return (hits.withColumn("rank", place).filter(F.col("rank") <= F.col("k"))
            .join(chunks.select(*_CHUNK_KEY, "chunk_text"), _CHUNK_KEY)
            .select("query_id", "rank", *_CHUNK_KEY, "chunk_text", "score"))
