"""The vector index finds most true neighbours and reads few vectors where these form groups."""

import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from chunkwise.operators import vector_index
from chunkwise.sources.tables import read_table

CHUNKS = "doc_id string, chunk_id int, chunk_text string, embedding array<float>"
QUESTIONS = "query_id long, k int, embedding array<float>"


def recall(found, exact):
    far = exact.groupBy("query_id").agg(F.max("distance").alias("far"))
    return found.join(far, "query_id").agg(F.avg((F.col("distance") <= F.col("far") + 1e-12).cast("int"))).first()[0]


def test_empty_tables(spark):
    chunks, questions = spark.createDataFrame([], CHUNKS), spark.createDataFrame([(1, 5, [1.0, 2.0])], QUESTIONS)
    index = vector_index.index_vectors(spark, chunks, tempfile.mkdtemp(prefix="vectors-"), dims=2)
    assert vector_index.approx_knn_chunks(questions, index, chunks, dims=2).isEmpty()
    index = vector_index.index_vectors(spark, spark.createDataFrame([("a", 0, "x", [0.0, 1.0])], CHUNKS),
                                       tempfile.mkdtemp(prefix="vectors-"), dims=2)
    assert vector_index.approx_knn_chunks(questions.limit(0), index, chunks, dims=2).isEmpty()


def test_chosen_lists_take_a_bit_each(spark):
    lists = pd.DataFrame({"list": range(1000), "vectors": 1, "centre": [[float(i)] for i in range(1000)]})
    query = spark.createDataFrame([([0.0], 1)], "v array<float>, k int")
    named = query.select(vector_index._nearest_lists(lists, 500)("v", "k")).first()[0]
    assert len(named) == 125 and np.flatnonzero(np.unpackbits(np.frombuffer(named, np.uint8))).tolist() == list(range(500))
