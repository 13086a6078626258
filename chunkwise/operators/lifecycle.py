"""Document lifecycle as keyed updates over whole tables.

Each per-document operation of the service (validate, hash, skip if unchanged,
register as PENDING, move between statuses) becomes one equi-join between the
stored document table and a table of ids. Id sets are de-duplicated before they
are joined, so a document submitted many times is one key on the shuffle, and
every update is a left join that keeps the document table whole.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, functions as F

from chunkwise.config import ERROR, FAILED, PENDING, PROCESSING, READY
from chunkwise.functions.text import content_hash, is_blank

STATUS_COLUMNS = ("id", "status", "last_error", "updated_at")
DOCUMENT_COLUMNS = ("id", "text", "created_at", "embedding", "status", "content_hash",
                    "last_error", "updated_at")


def _ts(now: datetime) -> Column:
    return F.lit(now).cast("timestamp")


def reject_reason(require_text: bool = False) -> Column:
    """Why a submission is refused: ``null_id``, ``null_text``, ``blank_text`` or NULL."""
    reason = (F.when(F.col("id").isNull(), F.lit("null_id"))
              .when(F.col("text").isNull(), F.lit("null_text")))
    if require_text:
        reason = reason.when(is_blank(F.col("text")), F.lit("blank_text"))
    return reason


def validate_requests(submissions: DataFrame, require_text: bool = False) -> DataFrame:
    """``seq, reject_reason`` for every submission (NULL reason means accepted)."""
    return submissions.select("seq", reject_reason(require_text).alias("reject_reason"))


def accepted(submissions: DataFrame, require_text: bool = False) -> DataFrame:
    """Submissions that pass validation (plain NOT NULL tests, so they reach the scan)."""
    kept = submissions.filter(F.col("id").isNotNull() & F.col("text").isNotNull())
    return kept.filter(~is_blank(F.col("text"))) if require_text else kept


def rejected(submissions: DataFrame, require_text: bool = False) -> DataFrame:
    """Submissions that fail validation, with ``reject_reason``."""
    return (submissions.withColumn("reject_reason", reject_reason(require_text))
            .filter(F.col("reject_reason").isNotNull()))


def hash_content(submissions: DataFrame) -> DataFrame:
    return submissions.select("seq", content_hash(F.col("text")).alias("content_hash"))


def submitted_ids(submissions: DataFrame) -> DataFrame:
    """Distinct non-NULL ids of a batch (a pre-aggregated key set, skew-safe)."""
    return submissions.select("id").filter(F.col("id").isNotNull()).distinct()


def lookup_documents(submissions: DataFrame, documents: DataFrame) -> DataFrame:
    """Stored rows of the documents named in a batch; unknown ids give nothing."""
    return documents.join(submitted_ids(submissions), "id", "left_semi")


def _ready_hashes(documents: DataFrame) -> DataFrame:
    return (documents.filter((F.col("status") == READY) & F.col("content_hash").isNotNull())
            .select("id", F.col("content_hash").alias("_stored_hash")))


def skip_unchanged(submissions: DataFrame, documents: DataFrame) -> DataFrame:
    """``seq, doc_id, content_hash, unchanged`` for each submission with id and text.

    Unchanged means the stored row is READY with the same hash of the raw text.
    """
    subs = accepted(submissions).select("seq", "id", content_hash(F.col("text")).alias("content_hash"))
    joined = subs.join(_ready_hashes(documents), "id", "left")
    unchanged = F.coalesce(F.col("_stored_hash") == F.col("content_hash"), F.lit(False))
    return joined.select("seq", F.col("id").alias("doc_id"), "content_hash",
                         unchanged.alias("unchanged"))


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """Per id, the accepted submission with the largest seq (partial aggregation, skew-safe)."""
    latest = F.max_by(F.struct("seq", "text", "received_at"), "seq")
    return (accepted(submissions).groupBy("id").agg(latest.alias("_s"))
            .select("id", "_s.seq", "_s.text", "_s.received_at"))


def changed_submissions(submissions: DataFrame, documents: DataFrame) -> DataFrame:
    """Latest submission per id, unless its document is READY with the same hash."""
    latest = latest_submissions(submissions).withColumn("content_hash", content_hash(F.col("text")))
    unchanged = latest.join(_ready_hashes(documents), "id", "inner").filter(
        F.col("_stored_hash") == F.col("content_hash")).select("id")
    return latest.join(unchanged, "id", "left_anti")


def register_pending(submissions: DataFrame, documents: DataFrame, now: datetime) -> DataFrame:
    """The document table after registering every changed submission as PENDING.

    New text and hash, error and vector cleared, ``updated_at = now``;
    ``created_at`` is kept for known ids and set to `now` for new ones.
    """
    src = changed_submissions(submissions, documents).select(
        "id", F.col("text").alias("_text"), F.col("content_hash").alias("_hash"),
        F.lit(True).alias("_hit"))
    merged = documents.join(src, "id", "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        "id",
        F.when(hit, F.col("_text")).otherwise(F.col("text")).alias("text"),
        F.when(hit, F.coalesce(F.col("created_at"), _ts(now))).otherwise(F.col("created_at"))
        .alias("created_at"),
        F.when(hit, F.lit(None).cast("array<float>")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(hit, F.lit(PENDING)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_hash")).otherwise(F.col("content_hash")).alias("content_hash"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"))


def _flag(documents: DataFrame, ids: DataFrame) -> DataFrame:
    keys = ids.select(F.col("id")).filter(F.col("id").isNotNull()).distinct()
    return documents.join(keys.withColumn("_hit", F.lit(True)), "id", "left").withColumn(
        "_hit", F.coalesce(F.col("_hit"), F.lit(False)))


def mark_processing(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Compare-and-set: PENDING rows among `ids` become PROCESSING; all else unchanged."""
    flagged = _flag(documents, ids)
    moved = F.col("_hit") & (F.col("status") == PENDING)
    return flagged.withColumn("status", F.when(moved, F.lit(PROCESSING)).otherwise(F.col("status"))) \
        .drop("_hit")


def mark_ready(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows among `ids` become READY from any state; error and update time stay."""
    flagged = _flag(documents, ids)
    return flagged.withColumn("status", F.when(F.col("_hit"), F.lit(READY)).otherwise(F.col("status"))) \
        .drop("_hit")


def mark_error(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows among `ids` become ERROR; the message is dropped, nothing else changes."""
    flagged = _flag(documents, ids)
    return flagged.withColumn("status", F.when(F.col("_hit"), F.lit(ERROR)).otherwise(F.col("status"))) \
        .drop("_hit")


def mark_failed(documents: DataFrame, failures: DataFrame, now: datetime) -> DataFrame:
    """Rows named in `failures` (``id, error``, one per id) become FAILED with the error."""
    src = failures.select("id", F.col("error").alias("_error"), F.lit(True).alias("_hit"))
    joined = documents.join(src, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[c for c in documents.columns if c not in ("status", "last_error", "updated_at")],
        F.when(hit, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_error")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"))


def count_matched(documents: DataFrame, ids: DataFrame, condition: Column | None = None) -> DataFrame:
    """Number of stored rows an ``UPDATE ... WHERE id IN ids [AND condition]`` selects."""
    keys = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    hit = documents.join(keys, "id", "left_semi")
    if condition is not None:
        hit = hit.filter(condition)
    return hit.agg(F.count(F.lit(1)).alias("matched"))


def apply_statuses(documents: DataFrame, picked_up: DataFrame, failures: DataFrame, now: datetime,
                   observation: Observation) -> DataFrame:
    """One batch's status updates in one pass: picked up, then indexed, then failed.

    Equals :func:`mark_processing`, :func:`mark_ready` and :func:`mark_failed` one after
    another. `picked_up` has ``id`` and whether it was ``indexed``, `failures` ``id`` and
    ``error``. While the result is written, `observation` counts the stored rows that each
    update matches (``processing``, ``ready``, ``failed``).
    """
    yes, none = F.lit(True), F.lit(None)
    named = (picked_up.select("id", yes.alias("_picked"), F.col("indexed").alias("_indexed"),
                              none.cast("boolean").alias("_failed"), none.cast("string").alias("_error"))
             .unionByName(failures.select("id", none.cast("boolean").alias("_picked"),
                                          none.cast("boolean").alias("_indexed"), yes.alias("_failed"),
                                          F.col("error").alias("_error")))
             .filter(F.col("id").isNotNull()).groupBy("id")
             .agg(*[F.max(name).alias(name) for name in ("_picked", "_indexed", "_failed", "_error")]))
    joined = documents.join(named, "id", "left").withColumn(
        "_picked", F.col("_picked") & (F.col("status") == PENDING))
    failed = F.coalesce(F.col("_failed"), F.lit(False))
    return (joined.observe(observation, F.count_if("_picked").alias("processing"),
                           F.count_if("_indexed").alias("ready"), F.count_if("_failed").alias("failed"))
            .withColumn("status", F.when(failed, F.lit(FAILED)).when(F.col("_indexed"), F.lit(READY))
                        .when(F.col("_picked"), F.lit(PROCESSING)).otherwise(F.col("status")))
            .withColumn("last_error", F.when(failed, F.col("_error")).otherwise(F.col("last_error")))
            .withColumn("updated_at", F.when(failed, _ts(now)).otherwise(F.col("updated_at")))
            .select(*documents.columns))


def stuck_documents(documents: DataFrame, now: datetime, max_age: timedelta) -> DataFrame:
    """PENDING or PROCESSING rows last updated before ``now - max_age``."""
    cutoff = now - max_age
    age = F.unix_micros(_ts(now)) - F.unix_micros(F.col("updated_at"))
    return (documents.filter(F.col("status").isin(PENDING, PROCESSING)
                             & (F.col("updated_at") < _ts(cutoff)))
            .select("id", "status", "updated_at", (age / F.lit(1e6)).alias("age_seconds")))


def requeue_failed(documents: DataFrame, now: datetime) -> DataFrame:
    """FAILED rows resubmitted with their own text: PENDING, new hash, error cleared."""
    return (documents.filter(F.col("status") == FAILED)
            .select("id", F.lit(PENDING).alias("status"),
                    content_hash(F.col("text")).alias("content_hash"),
                    F.lit(None).cast("string").alias("last_error"),
                    _ts(now).alias("updated_at")))


def apply_requeue(documents: DataFrame, now: datetime) -> DataFrame:
    """The whole document table after :func:`requeue_failed`."""
    failed = F.col("status") == FAILED
    return documents.select(
        "id", "text", "created_at", "embedding",
        F.when(failed, F.lit(PENDING)).otherwise(F.col("status")).alias("status"),
        F.when(failed, content_hash(F.col("text"))).otherwise(F.col("content_hash")).alias("content_hash"),
        F.when(failed, F.lit(None).cast("string")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(failed, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"))


def status_counts(documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """Documents per status, and how many of them have at least one chunk."""
    with_chunks = chunks.select(F.col("doc_id").alias("id")).distinct().withColumn("_has", F.lit(True))
    joined = documents.select("id", "status").join(with_chunks, "id", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.coalesce(F.col("_has"), F.lit(False))).alias("n_with_chunks"))
