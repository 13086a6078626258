"""The live path as two streams: submissions become events of a topic, events become chunks.

Both sides take any streaming table, and events leave through a writer that the caller
supplies, so a message broker fits as well as the folder topic below. The result depends
neither on how the input is cut into batches, nor on restarts, nor on how far one stream
lags behind the other: a submission is only skipped if the last event of its document
has the same text.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from chunkwise.config import DEFAULT_NOW, READY
from chunkwise.operators import lifecycle
from chunkwise.plans.ingest import receipts
from chunkwise.schemas import INGEST_LOG
from chunkwise.session import run_folder
from chunkwise.sources.events import encode_events
from chunkwise.sources.tables import stream_table, write_table
from chunkwise.streaming.jobs import (RECEIPT_SCHEMA, _drain, _part, _read_parts,
                                      current_stream_documents, index_topic, once)

_SENT = T.StructType([T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
                      T.StructField("content_hash", T.StringType())])

EventWriter = Callable[[DataFrame, int], None]


def accept_submissions(submissions: DataFrame, publish: EventWriter, out: str, index_out: str,
                       continuous: bool = False) -> StreamingQuery:
    """Accept a stream of ``seq, id, text, received_at`` and publish an event for each change.

    Writes ``rejects`` (no id or no text) and ``receipts`` below `out`. A submission is skipped
    if its document is READY in `index_out`, the state of :func:`index_topic`, with the text
    that was last sent. `publish` receives ``seq, key, value`` of the other ones and the
    number of the batch. It must send a key's events in the order of seq. After a crash it may
    get a batch again, always with the same events. Returns the query, which the caller may stop.
    """
    spark = submissions.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        work = f"{out}/work/batch_id={batch_id}"

        def decide() -> None:
            write_table(batch, f"{work}/input")
            subs = spark.read.schema(batch.schema).parquet(f"{work}/input")
            ids = lifecycle.accepted(subs).select("id").distinct()
            sent = (_read_parts(spark, f"{out}/sent", _SENT, before=batch_id).join(ids, "id", "left_semi")
                    .groupBy("id").agg(F.max_by("content_hash", "seq").alias("content_hash")))
            indexed = current_stream_documents(spark, index_out).filter(F.col("status") == READY)
            unchanged = indexed.select(F.col("doc_id").alias("id"), "status", "content_hash").join(
                sent, ["id", "content_hash"], "left_semi")
            write_table(lifecycle.rejected(subs), _part(f"{out}/rejects", batch_id))
            write_table(receipts(subs, unchanged), _part(f"{out}/receipts", batch_id))

        def send() -> None:
            subs = spark.read.schema(batch.schema).parquet(f"{work}/input")
            issued = spark.read.schema(RECEIPT_SCHEMA).parquet(_part(f"{out}/receipts", batch_id))
            issued = issued.filter(~F.col("skipped"))
            last = F.max_by(F.struct("seq", "content_hash"), "seq")
            write_table(issued.groupBy(F.col("doc_id").alias("id")).agg(last.alias("_s"))
                        .select("id", "_s.*"), _part(f"{out}/sent", batch_id))
            publish(encode_events(subs.join(issued.select("seq"), "seq", "left_semi")), batch_id)

        # What to skip depends on how far the other stream is, so it's decided once.
        once(spark, out, "decide", batch_id, decide)
        once(spark, out, "send", batch_id, send)

    return _drain(submissions, handle, f"{out}/_checkpoint", continuous)


def folder_topic(path: str, now: datetime = DEFAULT_NOW, name: str = "documents.ingest") -> EventWriter:
    """A writer of events into a folder that :func:`read_folder_topic` streams; seq is the offset."""
    def publish(events: DataFrame, batch_id: int) -> None:
        write_table(events.select(
            F.col("seq").alias("offset"), "key", "value", F.lit(name).alias("topic"),
            F.lit(0).alias("partition"), F.lit(now).cast("timestamp").alias("ts")), _part(path, batch_id))

    return publish


def read_folder_topic(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the events of a folder topic, which may still be empty.

    A batch that is published again replaces its files; events read twice change nothing.
    """
    reader = spark.readStream.schema(INGEST_LOG).option("recursiveFileLookup", "true").option(
        "ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path}/batch_id=*")


def live_ingest(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, out: str | None = None,
                max_files_per_trigger: int | None = None, **model) -> DataFrame:
    """Run both streams over the submissions of `root` until nothing is left to do.

    The document and chunk tables start empty. `model` holds options of :func:`index_topic`.
    Returns ``doc_id, status, content_hash, n_chunks``.
    """
    out = out or run_folder(spark, "live_ingest")
    submissions = stream_table(spark, root, "submissions", max_files_per_trigger)
    accept_submissions(submissions, folder_topic(f"{out}/topic", now), f"{out}/accept", f"{out}/index")
    index_topic(read_folder_topic(spark, f"{out}/topic", max_files_per_trigger), f"{out}/index", now, **model)
    return current_stream_documents(spark, f"{out}/index").select(
        "doc_id", "status", "content_hash", "n_chunks")
