"""Structured Streaming jobs of the ingest service.

Every job reads a table as a file stream and handles each micro-batch in
``foreachBatch`` with a checkpoint, so a stopped job resumes where it left off.
A batch writes only below its own ``batch_id=N`` folders and overwrites them,
so a batch replayed after a crash produces the same files instead of adding
duplicates; earlier state is read with ``batch_id < N`` (partition pruning),
so a replay also sees the same state. No watermark is used: a late event is
still applied, and "the latest event wins" is decided by topic offset.

Jobs drain what is available (``availableNow``) and return their final result
as a DataFrame over the written folders; ``continuous=True`` keeps them running
with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from chunkwise.config import (CHUNK_LIMIT, DEFAULT_NOW, DIMS, FAILED, MAX_ATTEMPTS, PROCESSING,
                              READY, SEARCH_K)
from chunkwise.functions.text import content_hash
from chunkwise.operators import chunking, failures, lifecycle, search
from chunkwise.plans.ingest import RECEIPT_COLUMNS, accept_submissions
from chunkwise.schemas import DOCUMENTS
from chunkwise.session import run_folder
from chunkwise.sources.events import decode_events
from chunkwise.sources.snapshots import latest_snapshot, publish_snapshot, read_or_empty
from chunkwise.sources.tables import read_table, stream_table, table_path, write_table


def _part(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _read_parts(spark: SparkSession, path: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """Rows of all batch folders below `path` (those before `before`), or none yet."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    df = read_or_empty(spark, path, full)
    return df if before is None else df.filter(F.col("batch_id") < before)


def _drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
           continuous: bool = False, name: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if continuous:
        return writer.trigger(processingTime="10 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


LATEST_EVENT = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("content", T.StringType()), T.StructField("content_hash", T.StringType())])


def _latest(df: DataFrame) -> DataFrame:
    winner = F.max_by(F.struct("offset", "content", "content_hash"), "offset")
    return df.groupBy("doc_id").agg(winner.alias("_w")).select(
        "doc_id", "_w.offset", "_w.content", "_w.content_hash")


def latest_events(spark: SparkSession, root: str, out: str | None = None,
                  max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """The last decodable event per document over the whole topic (largest offset wins)."""
    out = out or run_folder(spark, "latest_events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = decode_events(batch).filter(~F.col("corrupt"))
        write_table(_latest(valid), _part(f"{out}/winners", batch_id))

    stream = stream_table(spark, root, "ingest_log", max_files_per_trigger)
    _drain(stream, handle, f"{out}/_checkpoint", continuous)
    return _latest(_read_parts(spark, f"{out}/winners", LATEST_EVENT))


_MARK = T.StructType([T.StructField("id", T.LongType())])

STREAM_DOC = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("content_hash", T.StringType()),
    T.StructField("last_error", T.StringType()), T.StructField("n_chunks", T.LongType()),
    T.StructField("updated_at", T.TimestampType())])

STREAM_CHUNK = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("chunk_id", T.IntegerType()),
    T.StructField("chunk_text", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("offset", T.LongType())])


def _stream_rows(spark: SparkSession, out: str, name: str, schema: T.StructType,
                 before: int | None) -> DataFrame:
    """Rows of a compaction and of the batches after it, or of all batches while there is none."""
    parts = _read_parts(spark, f"{out}/{name}", schema, before)
    compact = latest_snapshot(spark, out, before)
    if compact:
        parts = parts.filter(F.col("batch_id") > compact.through)
        return parts.drop("batch_id").unionByName(compact.read(spark, name, schema))
    return parts.drop("batch_id")


def current_stream_documents(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The document state written by :func:`index_topic`: the latest offset per id."""
    rows = _stream_rows(spark, out, "documents", STREAM_DOC, before)
    latest = F.max_by(F.struct(*[f.name for f in STREAM_DOC.fields]), "offset")
    return rows.groupBy("doc_id").agg(latest.alias("_d")).select("_d.*")


def current_stream_chunks(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Chunks of each document's winning event (older runs' chunks are hidden, not rewritten)."""
    docs = current_stream_documents(spark, out, before).filter(F.col("status") == READY)
    chunks = _stream_rows(spark, out, "chunks", STREAM_CHUNK, before)
    return chunks.join(docs.select("doc_id", "offset"), ["doc_id", "offset"], "left_semi")


def finished_batches(spark: SparkSession, out: str, step: str) -> DataFrame:
    """``batch_id`` of every batch whose `step` was done to its end."""
    return _read_parts(spark, f"{out}/finished/{step}", _MARK).select("batch_id")


def once(spark: SparkSession, out: str, step: str, batch_id: int, work: Callable[[], None]) -> None:
    """Do `work` for a batch unless an earlier try of the same batch finished it."""
    if finished_batches(spark, out, step).filter(F.col("batch_id") == batch_id).isEmpty():
        work()
        write_table(spark.range(1).coalesce(1), _part(f"{out}/finished/{step}", batch_id))


def compact_stream_state(spark: SparkSession, out: str) -> DataFrame:
    """Rewrite what :func:`index_topic` left in `out` into one table of documents and one of chunks.

    Later batches and readers then read those two and the batches after them. Covers all
    finished batches, so the stream may be running. Both tables are published at once;
    vectors are copied, not computed again. Without new batches nothing is written.
    Folders that are no longer read stay until their owner removes them.
    Returns :func:`indexed_documents`.
    """
    through = finished_batches(spark, out, "index").agg(F.max("batch_id")).first()[0]
    last = latest_snapshot(spark, out)
    if through is not None and (last is None or last.through < through):
        publish_snapshot(spark, out, {
            "documents": current_stream_documents(spark, out, before=through + 1),
            "chunks": current_stream_chunks(spark, out, before=through + 1)}, through)
    return indexed_documents(spark, out)


def indexed_documents(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, status, content_hash, chunks``: every document with its chunk texts in order."""
    texts = F.transform(F.array_sort(F.collect_list(F.struct("chunk_id", "chunk_text"))),
                        lambda c: c.chunk_text)
    chunks = current_stream_chunks(spark, out).groupBy("doc_id").agg(texts.alias("chunks"))
    return current_stream_documents(spark, out).join(chunks, "doc_id", "left").select(
        "doc_id", "status", "content_hash",
        F.coalesce("chunks", F.array().cast("array<string>")).alias("chunks"))


def index_topic(topic: DataFrame, out: str, now: datetime = DEFAULT_NOW,
                embedder: Callable | None = None, dims: int = DIMS, limit: int = CHUNK_LIMIT,
                max_attempts: int = MAX_ATTEMPTS, continuous: bool = False) -> StreamingQuery:
    """Index the latest event of each document of a topic; its state is kept below `out`.

    `topic` is any streaming table with ``offset, partition, key, value``. Per micro-batch:
    decode; dead-letter corrupt records at once; keep the
    largest offset per document (and only if newer than the stored one); index
    with up to `max_attempts` attempts, logging each failed attempt; write
    chunks, dead letters and, last, the document rows. A document whose
    indexing keeps failing ends FAILED, or stays PROCESSING when its event has
    no key (no document can be named in the status update). A batch that was finished
    before a crash is not indexed again. Returns the query, which the caller may stop.
    """
    spark = topic.sparkSession

    def index(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_events(batch)
        corrupt = decoded.filter(F.col("corrupt")).select(
            "offset", "key", "value", F.lit(1).alias("attempts"),
            F.lit("undecodable record").alias("error"))
        # A record delivered again in a later batch has its dead letter already.
        corrupt = corrupt.join(_read_parts(spark, f"{out}/dead_letters", DEAD_SCHEMA, before=batch_id)
                               .select("offset"), "offset", "left_anti")
        winners = (decoded.filter(~F.col("corrupt"))
                   .groupBy("doc_id").agg(F.max_by(F.struct("offset", "key", "value", "content"),
                                                   "offset").alias("_e"))
                   .select("doc_id", "_e.*"))
        known = current_stream_documents(spark, out, before=batch_id).select(
            "doc_id", F.col("offset").alias("_stored"))
        fresh = (winners.join(known, "doc_id", "left")
                 .filter(F.col("_stored").isNull() | (F.col("offset") > F.col("_stored")))
                 .drop("_stored"))
        work = f"{out}/work/batch_id={batch_id}"
        fresh.write.mode("overwrite").parquet(f"{work}/fresh")
        fresh = spark.read.parquet(f"{work}/fresh")

        pending = fresh.select(F.col("offset").alias("unit"), "doc_id", F.col("content").alias("text"))
        done, chunk_parts, log_parts = [], [], []
        for attempt in range(1, max_attempts + 1):
            new_chunks, outcomes = chunking.index_attempt(
                pending, now, embedder, dims, limit, stage=f"{work}/round={attempt}/chunks")
            outcomes.withColumn("attempt", F.lit(attempt)).write.mode("overwrite").parquet(
                f"{work}/round={attempt}/outcomes")
            outcomes = spark.read.parquet(f"{work}/round={attempt}/outcomes")
            chunk_parts.append(new_chunks)
            failed = outcomes.filter(F.col("error").isNotNull())
            log_parts.append(failed.select(F.col("unit").alias("offset"), "attempt", "error"))
            done.append(outcomes.filter(F.col("error").isNull()))
            if attempt == max_attempts:
                done.append(failed)
                break
            if failed.limit(1).count() == 0:
                break
            pending = pending.join(failed.select("unit"), "unit", "left_semi")

        outcomes = done[0]
        for part in done[1:]:
            outcomes = outcomes.unionByName(part)
        log = log_parts[0]
        for part in log_parts[1:]:
            log = log.unionByName(part)
        keyed = fresh.select(F.col("offset").alias("unit"), "key", "value", "content")
        write_table(log.join(keyed.withColumnRenamed("unit", "offset"), "offset")
                    .select("offset", "key", "attempt", F.lit(now).cast("timestamp").alias("failed_at"),
                            "error"), _part(f"{out}/attempt_log", batch_id))

        chunks = chunk_parts[0]
        for part in chunk_parts[1:]:
            chunks = chunks.unionByName(part)
        write_table(chunks.select("doc_id", "chunk_id", "chunk_text", "created_at", "embedding",
                                  F.col("unit").alias("offset")), _part(f"{out}/chunks", batch_id))

        final = outcomes.join(keyed, "unit")
        gave_up = final.filter(F.col("error").isNotNull()).select(
            F.col("unit").alias("offset"), "key", "value", F.col("attempt").alias("attempts"), "error")
        write_table(corrupt.unionByName(gave_up), _part(f"{out}/dead_letters", batch_id))

        ok = F.col("error").isNull()
        status = (F.when(ok, F.lit(READY)).when(F.col("key").isNotNull(), F.lit(FAILED))
                  .otherwise(F.lit(PROCESSING)))
        docs = final.select("doc_id", F.col("unit").alias("offset"), status.alias("status"),
                            content_hash(F.col("content")).alias("content_hash"),
                            F.when(~ok & F.col("key").isNotNull(), F.col("error")).alias("last_error"),
                            "n_chunks", F.lit(now).cast("timestamp").alias("updated_at"))
        write_table(docs, _part(f"{out}/documents", batch_id))

    return _drain(topic, lambda batch, n: once(spark, out, "index", n, lambda: index(batch, n)),
                  f"{out}/_checkpoint", continuous)


def ingest_stream(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                  embedder: Callable | None = None, dims: int = DIMS, limit: int = CHUNK_LIMIT,
                  max_attempts: int = MAX_ATTEMPTS, out: str | None = None,
                  max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Consume the ingest topic with :func:`index_topic`: ``doc_id, status, content_hash, n_chunks``."""
    out = out or run_folder(spark, "ingest_stream")
    stream = stream_table(spark, root, "ingest_log", max_files_per_trigger)
    index_topic(stream, out, now, embedder, dims, limit, max_attempts, continuous)
    return current_stream_documents(spark, out).select("doc_id", "status", "content_hash", "n_chunks")


HIT_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("doc_id", T.StringType()), T.StructField("chunk_id", T.IntegerType()),
    T.StructField("chunk_text", T.StringType()), T.StructField("distance", T.DoubleType())])


def stream_semantic_search(spark: SparkSession, root: str, dims: int = DIMS,
                           default_k: int = SEARCH_K, out: str | None = None,
                           max_files_per_trigger: int | None = None,
                           continuous: bool = False) -> DataFrame:
    """Answer questions as they arrive with their k nearest chunks of the current table."""
    out = out or run_folder(spark, "stream_semantic_search")
    chunks = read_table(spark, root, "doc_chunks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            hits = search.knn_chunks(batch, chunks, dims, default_k)
            write_table(hits, _part(f"{out}/hits", batch_id))
            write_table(search.unusable_questions(batch, dims), _part(f"{out}/unusable", batch_id))
        finally:
            batch.unpersist()

    stream = stream_table(spark, root, "questions", max_files_per_trigger)
    _drain(stream, handle, f"{out}/_checkpoint", continuous)
    return _read_parts(spark, f"{out}/hits", HIT_SCHEMA).drop("batch_id")


RECEIPT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("doc_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("skipped", T.BooleanType()),
    T.StructField("content_hash", T.StringType())])


def current_documents(spark: SparkSession, base: DataFrame, out: str, ids: DataFrame,
                      before: int | None = None) -> DataFrame:
    """Stored documents named in `ids`, with what earlier batches changed (latest batch wins)."""
    overlay = _read_parts(spark, f"{out}/documents", DOCUMENTS, before)
    rows = base.select(*DOCUMENTS.fieldNames(), F.lit(-1).cast("long").alias("batch_id")) \
        .unionByName(overlay).join(ids, "id", "left_semi")
    latest = F.max_by(F.struct(*DOCUMENTS.fieldNames()), "batch_id")
    return rows.groupBy("id").agg(latest.alias("_d")).select("_d.*")


def stream_submissions(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                       out: str | None = None, max_files_per_trigger: int | None = None,
                       continuous: bool = False) -> DataFrame:
    """Accept submissions as they arrive: receipts, rejects, document updates and events."""
    out = out or run_folder(spark, "stream_submissions")
    base = read_table(spark, root, "doc_store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        work = f"{out}/work/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(f"{work}/input")
        subs = spark.read.schema(batch.schema).parquet(f"{work}/input")
        docs = current_documents(spark, base, out, subs.select("id").distinct(), before=batch_id)
        issued, registered = accept_submissions(spark, subs, docs, now, work)
        write_table(issued, _part(f"{out}/receipts", batch_id))
        touched = issued.filter(~F.col("skipped")).select(F.col("doc_id").alias("id")).distinct()
        write_table(registered.join(touched, "id", "left_semi"), _part(f"{out}/documents", batch_id))

    stream = stream_table(spark, root, "submissions", max_files_per_trigger)
    _drain(stream, handle, f"{out}/_checkpoint", continuous)
    return _read_parts(spark, f"{out}/receipts", RECEIPT_SCHEMA).select(*RECEIPT_COLUMNS)


DEAD_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType())])


def stream_dead_letters(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                        max_attempts: int = MAX_ATTEMPTS, out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        continuous: bool = False) -> DataFrame:
    """Emit each dead letter once, as soon as a record's last attempt has failed.

    The failed-document updates (``id, error, updated_at``) are written beside the dead
    letters, after them, and so are the rows of stored documents that become FAILED.
    """
    from chunkwise.schemas import ATTEMPT_FAILURES

    out = out or run_folder(spark, "stream_dead_letters")
    documents = read_or_empty(spark, table_path(root, "doc_store"), DOCUMENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, _part(f"{out}/attempts", batch_id))
        seen = _read_parts(spark, f"{out}/attempts", ATTEMPT_FAILURES, before=batch_id + 1)
        touched = batch.select("offset").distinct()
        emitted = _read_parts(spark, f"{out}/dead_letters", DEAD_SCHEMA, before=batch_id).select("offset")
        letters = (failures.dead_letter(seen.join(touched, "offset", "left_semi").drop("batch_id"),
                                        max_attempts)
                   .join(emitted, "offset", "left_anti"))
        write_table(letters, _part(f"{out}/dead_letters", batch_id))
        stored = spark.read.schema(DEAD_SCHEMA).parquet(_part(f"{out}/dead_letters", batch_id))
        failed = failures.failed_documents(stored)
        write_table(failed.withColumn("updated_at", F.lit(now).cast("timestamp")),
                    _part(f"{out}/failed_documents", batch_id))
        marked = lifecycle.mark_failed(documents.join(failed.select("id"), "id", "left_semi"), failed, now)
        write_table(marked, _part(f"{out}/documents", batch_id))

    stream = stream_table(spark, root, "attempt_failures", max_files_per_trigger)
    _drain(stream, handle, f"{out}/_checkpoint", continuous)
    return _read_parts(spark, f"{out}/dead_letters", DEAD_SCHEMA).drop("batch_id")
