"""Table upkeep: inserts, upserts, deletes, pruning and summaries of the two tables.

Parquet has no MERGE, so each keyed write is a join: an anti-join removes the
rows being replaced and a union adds the new ones. Aggregations run with
map-side partial aggregation, so a hot document id is combined before it is
shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from chunkwise.config import PENDING
from chunkwise.functions.text import content_hash
from chunkwise.operators.lifecycle import DOCUMENT_COLUMNS, latest_submissions

CHUNK_COLUMNS = ("doc_id", "chunk_id", "chunk_text", "created_at", "embedding")


class IdClashError(ValueError):
    """An insert named an id that exists already or appears twice."""


def _ts(now: datetime):
    return F.lit(now).cast("timestamp")


def as_new_documents(rows: DataFrame, now: datetime) -> DataFrame:
    """Rows with ``id, text, created_at, embedding`` in the full document schema, PENDING."""
    return rows.select(
        "id", "text", "created_at", F.col("embedding").cast("array<float>").alias("embedding"),
        F.lit(PENDING).alias("status"), F.lit(None).cast("string").alias("content_hash"),
        F.lit(None).cast("string").alias("last_error"), _ts(now).alias("updated_at"))


def backfill_documents(legacy: DataFrame, now: datetime, drop_embedding: bool = False) -> DataFrame:
    """Bring the four-column legacy table to the current schema; no row added or merged."""
    migrated = as_new_documents(legacy, now)
    if drop_embedding:
        migrated = migrated.withColumn("embedding", F.lit(None).cast("array<float>"))
    return migrated


def id_clashes(legacy: DataFrame, documents: DataFrame) -> DataFrame:
    """Ids of `legacy` that exist in `documents` or occur twice in `legacy`."""
    repeated = legacy.groupBy("id").count().filter(F.col("count") > 1).select("id")
    existing = legacy.select("id").join(documents.select("id"), "id", "left_semi")
    return repeated.unionByName(existing).distinct()


def insert_documents(legacy: DataFrame, documents: DataFrame, now: datetime) -> DataFrame:
    """The document table plus the legacy rows; any id clash raises and changes nothing."""
    clashes = id_clashes(legacy, documents).limit(5).collect()
    if clashes:
        raise IdClashError(f"ids already present or repeated: {[r.id for r in clashes]}")
    return documents.select(*DOCUMENT_COLUMNS).unionByName(as_new_documents(legacy, now))


def upsert_documents(submissions: DataFrame, documents: DataFrame, now: datetime) -> DataFrame:
    """Insert new ids; for known ids replace only text, created_at and embedding.

    Status, hash, error and update time of a known row survive; a NULL vector
    overwrites a stored one.
    """
    src = latest_submissions(submissions).select(
        "id", F.col("text").alias("_text"), F.col("received_at").alias("_created"),
        F.lit(True).alias("_hit"))
    merged = documents.join(src, "id", "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    known = F.col("status").isNotNull()
    return merged.select(
        "id",
        F.when(hit, F.col("_text")).otherwise(F.col("text")).alias("text"),
        F.when(hit, F.col("_created")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(hit, F.lit(None).cast("array<float>")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(known, F.col("status")).otherwise(F.lit(PENDING)).alias("status"),
        F.when(known, F.col("content_hash")).otherwise(F.lit(None).cast("string")).alias("content_hash"),
        F.when(known, F.col("last_error")).otherwise(F.lit(None).cast("string")).alias("last_error"),
        F.when(known, F.col("updated_at")).otherwise(_ts(now)).alias("updated_at"))


def upsert_chunks(chunks: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Replace stored chunks by (doc_id, chunk_id); every other stored chunk stays."""
    kept = chunks.join(new_chunks.select("doc_id", "chunk_id"), ["doc_id", "chunk_id"], "left_anti")
    return kept.select(*CHUNK_COLUMNS).unionByName(new_chunks.select(*CHUNK_COLUMNS))


def replace_chunks(chunks: DataFrame, new_chunks: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop every chunk of `doc_ids`, then add `new_chunks` (a shrunk text leaves no tail)."""
    return delete_chunks(chunks, doc_ids).unionByName(new_chunks.select(*CHUNK_COLUMNS))


def delete_chunks(chunks: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Chunks whose document is not in `doc_ids` (column ``id``), unchanged."""
    keys = doc_ids.select(F.col("id").alias("doc_id")).filter(F.col("doc_id").isNotNull()).distinct()
    return chunks.select(*CHUNK_COLUMNS).join(keys, "doc_id", "left_anti")


def prune_stale_chunks(chunks: DataFrame) -> DataFrame:
    """Drop chunks older than their document's latest indexing run."""
    latest = chunks.groupBy("doc_id").agg(F.max("created_at").alias("_latest"))
    joined = chunks.join(latest, "doc_id", "inner")
    return joined.filter(F.col("created_at") >= F.col("_latest")).select(*CHUNK_COLUMNS)


def orphan_chunks(chunks: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id, n_chunks`` for chunk owners that have no document row."""
    per_doc = chunks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    return per_doc.join(documents.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def latest_by_id(writes: DataFrame) -> DataFrame:
    """Per id (exact match), the write with the largest seq: ``id, text, seq, received_at``."""
    latest = F.max_by(F.struct("text", "seq", "received_at"), "seq")
    return (writes.filter(F.col("id").isNotNull()).groupBy("id").agg(latest.alias("_w"))
            .select("id", "_w.text", "_w.seq", "_w.received_at"))


def corpus_size(chunks: DataFrame) -> DataFrame:
    return chunks.agg(F.count_distinct("doc_id").alias("n_docs"),
                      F.count(F.lit(1)).alias("n_chunks"))


def approx_corpus_size(chunks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct documents; mergeable, so split-independent."""
    return chunks.agg(F.approx_count_distinct("doc_id", rsd).cast("long").alias("n_docs_est"))


def duplicate_texts(documents: DataFrame) -> DataFrame:
    """Texts held by two or more ids: ``content_hash, ids, n``.

    Grouping on the SHA-256 of the text shuffles 64 characters per row instead
    of whole texts.
    """
    hashed = documents.filter(F.col("text").isNotNull()).select(
        "id", content_hash(F.col("text")).alias("content_hash"))
    grouped = hashed.groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.filter(F.col("n") >= 2).select("content_hash", "ids", "n")
