"""Find and mend READY documents whose stored chunks or hash don't fit their text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from chunkwise.config import CHUNK_LIMIT, DIMS, READY, REINDEX_CHUNK_LIMIT
from chunkwise.functions.text import chunks as chunks_of, content_hash
from chunkwise.operators import chunking

_KEY = ["doc_id", "chunk_id"]


def chunk_differences(documents: DataFrame, chunks: DataFrame, limit: int = CHUNK_LIMIT,
                      whole_limit: int = REINDEX_CHUNK_LIMIT) -> DataFrame:
    """``doc_id, chunk_id, chunk_text, kind`` where text and stored chunks of READY documents differ.

    `kind` is missing, changed or extra; `chunk_text` is what the text gives (NULL for extra).
    Documents without a hash come from the whole-document path, which cuts at `whole_limit`.
    """
    ready = documents.filter(F.col("status") == READY).withColumnRenamed("id", "doc_id")
    pieces = F.when(F.col("content_hash").isNull(), chunks_of(F.col("text"), whole_limit)).otherwise(
        chunks_of(F.col("text"), limit))
    wanted = ready.select("doc_id", F.posexplode(pieces).alias("chunk_id", "chunk_text"), F.lit(True).alias("_w"))
    stored = (chunks.join(ready.select("doc_id"), "doc_id", "left_semi")
              .select(*_KEY, F.col("chunk_text").alias("_text"), F.lit(True).alias("_s")))
    kind = (F.when(F.col("_s").isNull(), "missing").when(F.col("_w").isNull(), "extra")
            .when(~F.col("chunk_text").eqNullSafe(F.col("_text")), "changed"))
    return (wanted.join(stored, _KEY, "full_outer").select(*_KEY, "chunk_text", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def repair_report(documents: DataFrame, differences: DataFrame) -> DataFrame:
    """``id, n_missing, n_changed, n_extra, wrong_hash`` of every document with a fault."""
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
    counts = differences.groupBy(F.col("doc_id").alias("id")).agg(*map(count, ("missing", "changed", "extra")))
    wrong = F.coalesce(F.col("content_hash") != content_hash(F.col("text")), F.lit(False))
    found = documents.filter(F.col("status") == READY).select("id", wrong.alias("wrong_hash")).join(
        counts, "id", "left")
    return found.filter(F.col("wrong_hash") | F.col("n_missing").isNotNull()).select(
        "id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_missing", "n_changed", "n_extra")], "wrong_hash")


def embed_differences(differences: DataFrame, now: datetime, embedder: Callable | None = None,
                      dims: int = DIMS, fault: Callable[[Column], Column] | None = None) -> DataFrame:
    """The missing and changed chunks with their vectors, or ``embed_error`` where that failed."""
    fault = fault or (chunking.no_failure if embedder else chunking.forced_failure)
    todo = differences.filter(F.col("kind") != "extra").withColumn("_fault", fault(F.col("doc_id")))
    embedded = chunking.embed_texts(todo, embedder, dims)
    return embedded.select(*_KEY, "chunk_text", F.lit(now).cast("timestamp").alias("created_at"), "embedding",
                           F.coalesce("_fault", "embed_error").alias("embed_error"))


def repaired_tables(documents: DataFrame, chunks: DataFrame, report: DataFrame, differences: DataFrame,
                    embedded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents and chunks after the repair, and ``id, error`` of those left as they were."""
    failed = (embedded.filter(F.col("embed_error").isNotNull()).groupBy(F.col("doc_id").alias("id"))
              .agg(F.min("embed_error").alias("error")))
    mended = report.join(failed, "id", "left_anti")
    ids = mended.select(F.col("id").alias("doc_id"))
    outdated = differences.join(ids, "doc_id", "left_semi").select(*_KEY)
    fresh = embedded.drop("embed_error").join(ids, "doc_id", "left_semi")
    new_chunks = chunks.join(outdated, _KEY, "left_anti").select(*fresh.columns).unionByName(fresh)
    hashes = mended.filter("wrong_hash").select("id", F.lit(True).alias("_wrong"))
    new_docs = documents.join(hashes, "id", "left").withColumn(
        "content_hash", F.when(F.col("_wrong"), content_hash(F.col("text"))).otherwise(F.col("content_hash")))
    return new_docs.select(*documents.columns), new_chunks, failed
