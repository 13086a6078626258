"""Comparisons between tables that are written separately: logged hits, events and stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chunkwise.config import ASK_K
from chunkwise.functions.text import content_hash, strip_controls
from chunkwise.operators.rag import distinct_hits
from chunkwise.sources.events import decode_value


def stale_hits(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Logged hits whose text is no longer what the chunk holds; `stored_text` is NULL if it is gone."""
    logged = distinct_hits(hits).select("query_id", "rank", "doc_id", "chunk_id",
                                        F.col("chunk_text").alias("logged_text"))
    stored = chunks.dropDuplicates(["doc_id", "chunk_id"]).select(
        "doc_id", "chunk_id", F.col("chunk_text").alias("stored_text"))
    return (logged.join(stored, ["doc_id", "chunk_id"], "left")
            .filter(~F.col("logged_text").eqNullSafe(F.col("stored_text")))
            .select("query_id", "rank", "doc_id", "chunk_id", "logged_text", "stored_text"))


def question_coverage(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Each distinct question: how often it is asked, how often without hits, and its nearest hit.

    Questions are the same if they differ only in case and in white space around them.
    Only those that ask for hits count.
    """
    nearest = hits.groupBy("query_id").agg(F.min("distance").alias("distance"), F.lit(True).alias("has_hits"))
    asked = questions.filter(F.col("query").isNotNull() & (F.coalesce("k", F.lit(ASK_K)) > 0))
    return (asked.select("query_id", "asked_at", F.lower(strip_controls(F.col("query"))).alias("same"))
            .join(nearest, "query_id", "left").groupBy("same")
            .agg(F.min("query_id").alias("query_id"), F.count("*").alias("n_asked"),
                 F.count_if(F.col("has_hits").isNull()).alias("n_without_hits"),
                 F.min("distance").alias("best_distance"), F.max("asked_at").alias("last_asked"))
            .drop("same"))


def reconcile_topic(documents: DataFrame, log: DataFrame) -> DataFrame:
    """Whether every stored document holds the content of its last valid event.

    Contents are hashed before they are compared, so no text is shuffled, and a
    record that was delivered twice changes nothing.
    """
    event = decode_value(F.col("value"))
    last = (log.select("offset", event.alias("event")).filter(~F.col("event.corrupt"))
            .select("offset", F.col("event.doc_id").alias("id"), content_hash(F.col("event.content")).alias("sent"))
            .groupBy("id").agg(F.max("offset").alias("last_offset"), F.max_by("sent", "offset").alias("sent")))
    stored = documents.select("id", "status", "content_hash", F.lit(True).alias("stored"))
    state = (F.when(F.col("last_offset").isNull(), "no_event").when(F.col("stored").isNull(), "no_document")
             .when(F.col("sent") == F.col("content_hash"), "same").otherwise("different"))
    return stored.join(last, "id", "full").select("id", "status", "last_offset", state.alias("state"))
