"""Explicit schemas of the tables the jobs read and write (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

VECTOR = T.ArrayType(T.FloatType())

SUBMISSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("embedding", VECTOR),
    T.StructField("status", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("last_error", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

LEGACY_DOCUMENTS = T.StructType(DOCUMENTS.fields[:4])

CHUNKS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_id", T.IntegerType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("embedding", VECTOR),
])

INGEST_LOG = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
])

CAUSE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("message", T.StringType()),
])

ATTEMPT_FAILURES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("causes", T.ArrayType(CAUSE)),
    T.StructField("failed_at", T.TimestampType()),
])

QUESTIONS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("embedding", VECTOR),
])

HIT = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_id", T.IntegerType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])

SEARCH_HITS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    *HIT.fields,
])

VECTOR_DUMP = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_id", T.IntegerType()),
    T.StructField("vec", T.StringType()),
])

# The JSON body of an ingest event; field names are part of the wire format.
EVENT_VALUE = T.StructType([
    T.StructField("documentId", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("contentHash", T.StringType()),
    T.StructField("requestedAt", T.StringType()),
])

TABLES = {
    "submissions": SUBMISSIONS,
    "doc_store": DOCUMENTS,
    "doc_chunks": CHUNKS,
    "ingest_log": INGEST_LOG,
    "attempt_failures": ATTEMPT_FAILURES,
    "questions": QUESTIONS,
    "search_hits": SEARCH_HITS,
    "legacy_docs": LEGACY_DOCUMENTS,
    "vector_dump": VECTOR_DUMP,
}
