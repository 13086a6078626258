"""Table upkeep jobs: migrations, keyed writes, vector import/export and summaries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from chunkwise.config import CHUNK_LIMIT, DEFAULT_NOW, DIMS
from chunkwise.operators import chunking, lifecycle, upkeep
from chunkwise.session import run_folder
from chunkwise.sources import vector_io
from chunkwise.sources.tables import read_table, write_table


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def backfill_documents(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                       drop_embedding: bool = False, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "backfill_documents")
    migrated = upkeep.backfill_documents(read_table(spark, root, "legacy_docs"), now, drop_embedding)
    return _written(spark, migrated, f"{out}/doc_store")


def insert_documents(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                     out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "insert_documents")
    table = upkeep.insert_documents(read_table(spark, root, "legacy_docs"),
                                    read_table(spark, root, "doc_store"), now)
    return _written(spark, table, f"{out}/doc_store")


def upsert_documents(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return upkeep.upsert_documents(read_table(spark, root, "submissions"),
                                   read_table(spark, root, "doc_store"), now)


def upsert_chunks(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                  embedder: Callable | None = None, dims: int = DIMS,
                  limit: int = CHUNK_LIMIT) -> DataFrame:
    """Chunk and embed the latest text of each submitted id; overwrite by (doc_id, chunk_id).

    A document of which any chunk fails to embed keeps its stored chunks.
    """
    latest = lifecycle.latest_submissions(read_table(spark, root, "submissions"))
    pieces = chunking.chunk_documents(latest, limit, keep=("id",)).withColumnRenamed("id", "doc_id")
    embedded = _written(spark, chunking.embed_texts(pieces, embedder, dims),
                        f"{run_folder(spark, 'upsert_chunks')}/embedded")
    failed = embedded.filter(F.col("embed_error").isNotNull()).select("doc_id").distinct()
    new = embedded.join(failed, "doc_id", "left_anti").select("doc_id", "chunk_id", "chunk_text",
                          F.lit(now).cast("timestamp").alias("created_at"), "embedding")
    return upkeep.upsert_chunks(read_table(spark, root, "doc_chunks"), new)


def delete_chunks(spark: SparkSession, root: str) -> DataFrame:
    ids = read_table(spark, root, "submissions").select("id")
    return upkeep.delete_chunks(read_table(spark, root, "doc_chunks"), ids)


def prune_stale_chunks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "prune_stale_chunks")
    pruned = upkeep.prune_stale_chunks(read_table(spark, root, "doc_chunks"))
    return _written(spark, pruned, f"{out}/doc_chunks")


def orphan_chunks(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.orphan_chunks(read_table(spark, root, "doc_chunks"), read_table(spark, root, "doc_store"))


def latest_by_id(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.latest_by_id(read_table(spark, root, "submissions"))


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.corpus_size(read_table(spark, root, "doc_chunks"))


def approx_corpus_size(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.approx_corpus_size(read_table(spark, root, "doc_chunks"))


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.duplicate_texts(read_table(spark, root, "doc_store"))


def export_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vector literals of every chunk, also written as CSV text files under `out`."""
    out = out or run_folder(spark, "export_vectors")
    literals = vector_io.export_vectors(read_table(spark, root, "doc_chunks"))
    literals.write.mode("overwrite").option("header", True).csv(f"{out}/vectors")
    return literals


def import_vectors(spark: SparkSession, root: str, dims: int = DIMS,
                   out: str | None = None) -> DataFrame:
    """Well-formed vectors of the dump; invalid rows go to ``rejects`` with a reason."""
    out = out or run_folder(spark, "import_vectors")
    dump = read_table(spark, root, "vector_dump")
    write_table(vector_io.rejected_vectors(dump, dims), f"{out}/rejects")
    return vector_io.import_vectors(dump, dims)


# SQL statements of the results above, for DuckDB over the tables
# registered as views under their names; tests compare the jobs with them.

_NOW = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

MIGRATED_DOCUMENTS_SQL = f"""
SELECT id, text, created_at, embedding, 'PENDING' AS status, NULL::VARCHAR AS content_hash,
       NULL::VARCHAR AS last_error, {_NOW} AS updated_at FROM legacy_docs
"""

INSERTED_DOCUMENTS_SQL = f"SELECT * FROM doc_store UNION ALL {MIGRATED_DOCUMENTS_SQL}"

UPSERTED_DOCUMENTS_SQL = f"""
WITH s AS (SELECT id, arg_max({{'v': text}}, seq).v AS text,
                  arg_max({{'v': received_at}}, seq).v AS created
           FROM submissions WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id)
SELECT coalesce(d.id, s.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN s.text ELSE d.text END AS text,
       CASE WHEN s.id IS NOT NULL THEN s.created ELSE d.created_at END AS created_at,
       CASE WHEN s.id IS NOT NULL THEN NULL ELSE d.embedding END AS embedding,
       coalesce(d.status, 'PENDING') AS status,
       CASE WHEN d.id IS NOT NULL THEN d.content_hash END AS content_hash,
       CASE WHEN d.id IS NOT NULL THEN d.last_error END AS last_error,
       CASE WHEN d.id IS NOT NULL THEN d.updated_at ELSE {_NOW} END AS updated_at
FROM doc_store d FULL OUTER JOIN s ON s.id = d.id
"""

REMAINING_CHUNKS_SQL = """
SELECT * FROM doc_chunks WHERE doc_id NOT IN (SELECT id FROM submissions WHERE id IS NOT NULL)
"""

CURRENT_CHUNKS_SQL = """
SELECT c.* FROM doc_chunks c
WHERE c.created_at >= (SELECT max(created_at) FROM doc_chunks m WHERE m.doc_id = c.doc_id)
"""

ORPHANED_CHUNK_OWNERS_SQL = """
SELECT doc_id, count(*) AS n_chunks FROM doc_chunks
WHERE doc_id NOT IN (SELECT id FROM doc_store) GROUP BY doc_id
"""

LATEST_WRITES_SQL = """
SELECT id, arg_max({'v': text}, seq).v AS text, max(seq) AS seq,
       arg_max({'v': received_at}, seq).v AS received_at
FROM submissions WHERE id IS NOT NULL GROUP BY id
"""

CORPUS_COUNTS_SQL = "SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_chunks FROM doc_chunks"

SHARED_TEXTS_SQL = """
SELECT sha256(text) AS content_hash, list_sort(list(id)) AS ids, count(*) AS n
FROM doc_store WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
"""

LOADED_VECTORS_SQL = f"""
WITH v AS (SELECT DISTINCT doc_id, chunk_id, vec FROM vector_dump
           WHERE regexp_full_match(vec, '\\[ *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *'
                                   || '(, *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *){{{DIMS - 1}}}\\]')),
p AS (SELECT doc_id, chunk_id,
             list_transform(string_split(vec[2:-2], ','), lambda x: TRY_CAST(trim(x) AS FLOAT)) AS embedding
      FROM v)
SELECT doc_id, chunk_id, embedding FROM p
WHERE len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""
