"""Approximate nearest chunks: vectors in lists around centres, of which a search reads a few.

The centres come from k-means on a sample of bounded size; every vector is then stored in
the list of its nearest centre. A question is compared with the lists whose centres are
nearest to it; how many, a search finds out by asking some of its questions on the sample.
Lists are folders, so only those that some question asks for are opened, and no vector is
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from chunkwise.config import DIMS, SEARCH_K
from chunkwise.functions.vectors import has_dims
from chunkwise.operators.search import HIT_COLUMNS, vector_queries
from chunkwise.operators.topk import nearest
from chunkwise.sources.snapshots import Snapshot, publish_snapshot

_CHUNK_KEY = ["doc_id", "chunk_id"]
VECTORS = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("chunk_id", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("list", T.IntegerType())])
LISTS = T.StructType([
    T.StructField("list", T.IntegerType()), T.StructField("vectors", T.LongType()),
    T.StructField("centre", T.ArrayType(T.DoubleType()))])


def index_vectors(spark: SparkSession, chunks: DataFrame, store: str, dims: int = DIMS,
                  most_lists: int = 4096, sample_rows: int = 50_000, seed: int = 1) -> Snapshot:
    """Publish the vector index of `chunks` as the next snapshot of `store`.

    The number of lists is twice the square root of the number of vectors, at most `most_lists`.
    About `sample_rows` vectors, chosen by the hash of their key, place the centres; every
    usable vector is indexed. Chunks without one are left out, as in the exact search.
    """
    usable = chunks.filter(has_dims(F.col("embedding"), dims)).select(*_CHUNK_KEY, "embedding")
    total = usable.count()
    points = usable.withColumn("point", array_to_vector("embedding"))
    sampled = F.pmod(F.xxhash64(*_CHUNK_KEY), F.lit(max(1, total // sample_rows))) == 0
    fit = points.filter(sampled & F.forall("embedding", lambda x: F.abs(x) < float("inf")))  # nor NaN
    first = [list(row.embedding) for row in fit.select("embedding").distinct().limit(2).collect()]
    if len(first) == 2:
        model = KMeans(k=max(2, min(most_lists, 2 * math.isqrt(total))), maxIter=10, seed=seed, initMode="random",
                       featuresCol="point", predictionCol="list").fit(fit.select("point"))
        centres = [centre.tolist() for centre in model.clusterCenters()]
        listed = model.transform(points).drop("point")
    else:  # all vectors are equal, or there are none
        centres, listed = first or [[0.0] * dims], points.drop("point").withColumn("list", F.lit(0))
    sizes = listed.groupBy("list").agg(F.count("*").alias("vectors"))
    places = spark.createDataFrame(list(enumerate(centres)), "list int, centre array<double>")
    return publish_snapshot(spark, store, {
        # Rebalancing brings a list together but splits one that many copies have made large.
        "vectors": listed.hint("rebalance", F.col("list")),
        "sample": listed.filter(sampled),
        "lists": places.join(sizes, "list").select(*LISTS.names)}, partition_by={"vectors": ["list"]})


def _nearest_lists(lists: pd.DataFrame, least: int | None = None, reach: int = 0) -> Callable[[Column, Column], Column]:
    """All lists, nearest to a vector first.

    With `least`, the set of so many nearest lists, and more until they hold `reach` * k
    vectors: a binary with a bit for each list, which stays small for many lists.
    """
    centres = np.array(lists["centre"].tolist(), dtype=np.float64)
    names, sizes = lists["list"].to_numpy(), lists["vectors"].to_numpy()
    norms = (centres * centres).sum(axis=1)

    @F.pandas_udf("array<int>" if least is None else "binary")
    def order(vectors: pd.Series, ks: pd.Series) -> pd.Series:
        found = []
        for vector, k in zip(vectors, ks):
            nearest_first = np.argsort(norms - 2 * centres @ np.asarray(vector, dtype=np.float64), kind="stable")
            if least is None:
                found.append(names[nearest_first])
                continue
            enough = int(np.searchsorted(np.cumsum(sizes[nearest_first]), reach * k)) + 1
            chosen = np.zeros(names.max() + 1, dtype=bool)
            chosen[names[nearest_first[:max(least, enough)]]] = True
            found.append(np.packbits(chosen).tobytes())
        return pd.Series(found)

    return order


def _all_named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The union of the sets of lists in a task's rows."""
    union = None
    for batch in batches:
        for named in batch.column(0).to_pylist():
            named = np.frombuffer(named, np.uint8)
            union = named if union is None else union | named
    if union is not None:
        yield pa.RecordBatch.from_pydict({"parts": [union.tobytes()]})


def lists_needed(queries: DataFrame, index: Snapshot, recall: float, dims: int = DIMS,
                 sample_questions: int = 500) -> int:
    """How many of its nearest lists a question must read to find `recall` of its nearest chunks.

    About `sample_questions` questions are answered exactly on the index's sample of vectors.
    Neighbours in a sample are farther away than those among all vectors, and so in more
    distant lists: the number errs on the safe side.
    """
    spark = queries.sparkSession
    lists = index.read(spark, "lists", LISTS).toPandas()
    every = max(1, queries.count() // sample_questions)
    some = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(every)) == 0)
    sample = index.read(spark, "sample", VECTORS)
    hits = nearest(sample, some, metric="l2", dims=dims, keys=_CHUNK_KEY, payload=["list"])
    order = some.select("query_id", _nearest_lists(lists)("qvec", "k").alias("order"))
    place = hits.join(order, "query_id").select(F.expr("array_position(order, list)").alias("place"))
    return int(place.agg(F.percentile("place", F.lit(recall))).first()[0] or len(lists)) + 1


def approx_knn_chunks(questions: DataFrame, index: Snapshot, chunks: DataFrame, dims: int = DIMS,
                      default_k: int = SEARCH_K, recall: float = 0.95, reach: int = 4) -> DataFrame:
    """The chunks nearest each question's vector among the lists nearest to it.

    Distances are exact, and each question gets k chunks if there are as many; about `recall`
    of them are among the k nearest of all. `chunks` are those that were indexed.
    """
    spark = questions.sparkSession
    lists = index.read(spark, "lists", LISTS).toPandas()
    queries = vector_queries(questions, dims, default_k)
    if lists.empty or queries.isEmpty():
        queries = queries.limit(0).withColumn("parts", F.lit(b""))
    else:
        least = lists_needed(queries, index, recall, dims)
        queries = queries.withColumn("parts", _nearest_lists(lists, least, reach)("qvec", "k"))
    unions = [np.frombuffer(row.parts, np.uint8) for row in
              queries.select("parts").mapInArrow(_all_named, "parts binary").collect()]  # one a task
    asked = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(unions))).tolist() if unions else []
    vectors = index.read(spark, "vectors", VECTORS).filter(F.col("list").isin(asked))
    hits = nearest(vectors, queries, metric="l2", dims=dims, keys=_CHUNK_KEY, part="list")
    return (hits.join(chunks.select(*_CHUNK_KEY, "chunk_text"), _CHUNK_KEY)
            .select(*HIT_COLUMNS[:-1], F.col("value").alias("distance")))
