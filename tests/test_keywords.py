"""Keyword search on small rows: groups, shards and questions without words."""

import tempfile

from pyspark.sql import functions as F

from chunkwise.operators import keywords

CHUNKS = [("a", 0, "The cat sat. The cat ran."), ("a", 1, "dog"), ("b", 0, "A dog and a cat"), ("c", 0, ""),
          ("d", 0, "Ünïcode 42 dog")]
QUESTIONS = [(1, "cat dog", None), (2, "DOG, cat; dog", None), (3, None, 5), (4, "?!", 5), (5, "dog", 0),
             (6, "unseen", 5), (7, "ünïcode", 9), (8, "dog", 1)]


def test_hits_do_not_depend_on_groups_and_shards(spark):
    chunks = spark.createDataFrame(CHUNKS, "doc_id string, chunk_id int, chunk_text string")
    questions = spark.createDataFrame(QUESTIONS, "query_id long, query string, k int")
    index = keywords.index_words(spark, chunks, tempfile.mkdtemp(prefix="words-"))
    search = lambda **sizes: sorted(
        (r.query_id, r.rank, r.doc_id, r.chunk_id, round(r.score, 9))
        for r in keywords.keyword_search(questions, chunks, index, **sizes).collect())
    hits = search()
    assert search(group_bytes=300, chunks_per_shard=1) == hits
    of = lambda query: [hit[1:] for hit in hits if hit[0] == query]
    assert of(1) == of(2) and of(1)[0][1:3] == ("b", 0) and len(of(1)) == 3
    assert of(3) == of(4) == of(5) == of(6) == []
    assert [hit[1:3] for hit in of(7)] == [("d", 0)] and [hit[1:3] for hit in of(8)] == [("a", 1)]


def test_empty_tables(spark):
    chunks = spark.createDataFrame([], "doc_id string, chunk_id int, chunk_text string")
    questions = spark.createDataFrame(QUESTIONS, "query_id long, query string, k int")
    index = keywords.index_words(spark, chunks, tempfile.mkdtemp(prefix="words-"))
    assert keywords.keyword_search(questions, chunks, index).isEmpty()


def test_keyword_search_keeps_no_pairs(spark):
    """Every question shares a word with every chunk; only the best chunks leave a task."""
    chunks = spark.range(300).selectExpr("cast(id as string) doc_id", "0 chunk_id", "concat('word w', id) chunk_text")
    questions = spark.range(200).selectExpr("id query_id", "concat('word w', id) query", "1 k")
    index = keywords.index_words(spark, chunks, tempfile.mkdtemp(prefix="words-"))
    hits = keywords.keyword_search(questions, chunks, index)
    assert "Aggregate" not in hits._jdf.queryExecution().optimizedPlan().toString()
    assert hits.filter(F.col("doc_id") == F.col("query_id").cast("string")).count() == hits.count() == 200
