"""Cut documents into numbered paragraph chunks and embed them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from chunkwise.config import CHUNK_LIMIT, DIMS, FORCED_FAILURE_MESSAGE, FORCED_FAILURE_PREFIX, MODEL_BATCH
from chunkwise.functions import models
from chunkwise.functions.text import chunks, paragraphs
from chunkwise.session import spread


def split_paragraphs(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per trimmed paragraph: ``*keep, para_id, paragraph``."""
    return (docs.filter(F.col(text).isNotNull())
            .select(*keep, F.posexplode(paragraphs(F.col(text))).alias("para_id", "paragraph"))
            .withColumn("para_id", F.col("para_id").cast("int")))


def chunk_documents(docs: DataFrame, limit: int = CHUNK_LIMIT, text: str = "text",
                    keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per chunk: ``*keep, chunk_id, chunk_text``; chunk ids are dense from 0."""
    return (docs.filter(F.col(text).isNotNull())
            .select(*keep, F.posexplode(chunks(F.col(text), limit)).alias("chunk_id", "chunk_text"))
            .withColumn("chunk_id", F.col("chunk_id").cast("int")))


def embed_texts(rows: DataFrame, embedder: Callable | None = None, dims: int = DIMS,
                text: str = "chunk_text", batch_size: int = MODEL_BATCH) -> DataFrame:
    """Add ``embedding`` and ``embed_error`` (a failed model call is data, not a crash)."""
    result = models.embed(F.col(text), embedder, dims, batch_size)
    return (spread(rows).withColumn("_emb", result)
            .withColumn("embedding", F.col("_emb.embedding"))
            .withColumn("embed_error", F.col("_emb.error"))
            .drop("_emb"))


def forced_failure(doc_id: Column) -> Column:
    """The offline embedder's fault hook: it refuses documents whose id starts with ``fail``."""
    return F.when(F.startswith(doc_id, F.lit(FORCED_FAILURE_PREFIX)), F.lit(FORCED_FAILURE_MESSAGE))


def no_failure(doc_id: Column) -> Column:
    """Lets every document be indexed, also with the offline embedder."""
    return F.lit(None).cast("string")


def index_attempt(units: DataFrame, now: datetime, embedder: Callable | None = None,
                  dims: int = DIMS, limit: int = CHUNK_LIMIT,
                  fault: Callable[[Column], Column] | None = None,
                  stage: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Try once to index each unit of work: chunk, embed, keep all chunks or none.

    `units` has ``unit`` (a document, or one event of it), ``doc_id`` and
    ``text``. Returns ``(chunks, outcomes)``: ``chunks`` has ``unit, doc_id,
    chunk_id, chunk_text, created_at, embedding`` for the units whose every
    chunk embedded; ``outcomes`` has one row per unit with ``error`` (NULL on
    success) and ``n_chunks``. A failed unit writes no chunk, so the stored
    chunks of its document stay as they were. With `stage`, embedded chunks are
    written there once and read back, so the model is called once per chunk
    however often the result is used. `fault` maps a document id to an error that keeps
    the document from being indexed; by default the offline embedder has :func:`forced_failure`.
    """
    fault = fault or (no_failure if embedder else forced_failure)
    fail = fault(F.col("doc_id"))
    tagged = units.select("unit", "doc_id", F.col("text").alias("_text"), fail.alias("_fault"))
    pieces = (tagged.filter(F.col("_fault").isNull())
              .select("unit", "doc_id",
                      F.posexplode(chunks(F.col("_text"), limit)).alias("chunk_id", "chunk_text"))
              .withColumn("chunk_id", F.col("chunk_id").cast("int")))
    embedded = embed_texts(pieces, embedder, dims)
    if stage:
        embedded.write.mode("overwrite").parquet(stage)
        embedded = units.sparkSession.read.schema(embedded.schema).parquet(stage)
    per_unit = embedded.groupBy("unit").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("embed_error").alias("_embed_error"))
    outcomes = (tagged.join(per_unit, "unit", "left")
                .select("unit", "doc_id",
                        F.coalesce(F.col("_fault"), F.col("_embed_error")).alias("error"),
                        F.when(F.col("_fault").isNull() & F.col("_embed_error").isNull(),
                               F.coalesce(F.col("_n"), F.lit(0)))
                        .otherwise(F.lit(0)).cast("long").alias("n_chunks")))
    good = embedded.join(per_unit.filter(F.col("_embed_error").isNull()).select("unit"),
                         "unit", "left_semi")
    new_chunks = good.select("unit", "doc_id", "chunk_id", "chunk_text",
                             F.lit(now).cast("timestamp").alias("created_at"), "embedding")
    return new_chunks, outcomes
