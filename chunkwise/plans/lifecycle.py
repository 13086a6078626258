"""Lifecycle jobs: validation, hashing, skip checks and status updates of documents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from chunkwise.config import DEFAULT_NOW, FORCED_FAILURE_PREFIX
from chunkwise.operators import failures, lifecycle
from chunkwise.session import run_folder
from chunkwise.sources.events import named_documents
from chunkwise.sources.tables import read_table, write_table


def validate_requests(spark: SparkSession, root: str, require_text: bool = False,
                      out: str | None = None) -> DataFrame:
    """Reason per submission; accepted and rejected rows go to separate tables under `out`."""
    subs = read_table(spark, root, "submissions")
    out = out or run_folder(spark, "validate_requests")
    write_table(lifecycle.accepted(subs, require_text), f"{out}/accepted")
    write_table(lifecycle.rejected(subs, require_text), f"{out}/rejected")
    return lifecycle.validate_requests(subs, require_text)


def hash_content(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.hash_content(read_table(spark, root, "submissions"))


def lookup_documents(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.lookup_documents(read_table(spark, root, "submissions"),
                                      read_table(spark, root, "doc_store"))


def skip_unchanged(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.skip_unchanged(read_table(spark, root, "submissions"),
                                    read_table(spark, root, "doc_store"))


def register_pending(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return lifecycle.register_pending(read_table(spark, root, "submissions"),
                                      read_table(spark, root, "doc_store"), now)


def picked_up_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents named by a decodable event of the ingest topic."""
    return named_documents(read_table(spark, root, "ingest_log"))


def indexed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents of decodable events that index successfully (no forced failure)."""
    return picked_up_ids(spark, root).filter(no_forced_failure())


def no_forced_failure() -> Column:
    return ~F.startswith(F.col("id"), F.lit(FORCED_FAILURE_PREFIX))


def dead_lettered(spark: SparkSession, root: str) -> DataFrame:
    """``id, error`` of keyed dead letters; the largest offset wins per id."""
    return failures.failed_documents(failures.dead_letter(read_table(spark, root, "attempt_failures")))


def mark_processing(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "doc_store")
    return lifecycle.mark_processing(docs, picked_up_ids(spark, root)).select(*lifecycle.STATUS_COLUMNS)


def mark_ready(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "doc_store")
    return lifecycle.mark_ready(docs, indexed_ids(spark, root)).select(*lifecycle.STATUS_COLUMNS)


def mark_failed(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    docs = read_table(spark, root, "doc_store")
    return lifecycle.mark_failed(docs, dead_lettered(spark, root), now).select(*lifecycle.STATUS_COLUMNS)


def mark_error(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "doc_store")
    keys = read_table(spark, root, "attempt_failures").select(F.col("key").alias("id"))
    return lifecycle.mark_error(docs, keys).select(*lifecycle.STATUS_COLUMNS)


def count_updates(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                  out: str | None = None) -> DataFrame:
    """Apply one batch's status updates to the documents, and report how many rows each matched.

    The updated table is written to `doc_store` below `out`; the counts are taken on the way.
    """
    picked_up = picked_up_ids(spark, root).withColumn("indexed", no_forced_failure())
    matched = Observation()
    updated = lifecycle.apply_statuses(read_table(spark, root, "doc_store"), picked_up,
                                       dead_lettered(spark, root), now, matched)
    write_table(updated, f"{out or run_folder(spark, 'count_updates')}/doc_store")
    return spark.createDataFrame(list(matched.get.items()), "update string, matched long")


def stuck_documents(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                    max_age: timedelta = timedelta(hours=1)) -> DataFrame:
    return lifecycle.stuck_documents(read_table(spark, root, "doc_store"), now, max_age)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.status_counts(read_table(spark, root, "doc_store"),
                                   read_table(spark, root, "doc_chunks"))


def requeue_failed(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                   out: str | None = None) -> DataFrame:
    """Reset FAILED documents to PENDING, write the table and one ingest event each."""
    from chunkwise.sources.events import encode_events

    docs = read_table(spark, root, "doc_store")
    out = out or run_folder(spark, "requeue_failed")
    write_table(lifecycle.apply_requeue(docs, now), f"{out}/doc_store")
    failed = docs.filter(F.col("status") == "FAILED").select(
        F.lit(0).cast("long").alias("seq"), "id", "text", F.lit(now).cast("timestamp").alias("received_at"))
    write_table(encode_events(failed).drop("seq"), f"{out}/events")
    return lifecycle.requeue_failed(docs, now)


# SQL statements of the results above, for DuckDB over the tables
# registered as views under their names; tests compare the jobs with them.

VALID_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT "offset", key, CASE WHEN json_valid(value) THEN value END AS j
           FROM ingest_log)
SELECT "offset", key, json_extract_string(j, '$.documentId') AS doc_id,
       json_extract_string(j, '$.content') AS content
FROM r
WHERE coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.documentId') = 'VARCHAR'
               AND json_type(j, '$.content') = 'VARCHAR', false)
"""

REJECT_REASONS_SQL = """
SELECT seq, CASE WHEN id IS NULL THEN 'null_id' WHEN text IS NULL THEN 'null_text' END AS reject_reason
FROM submissions
"""

SUBMISSION_HASHES_SQL = "SELECT seq, sha256(text) AS content_hash FROM submissions"

SUBMITTED_DOCUMENTS_SQL = """
SELECT * FROM doc_store WHERE id IN (SELECT id FROM submissions WHERE id IS NOT NULL)
"""

UNCHANGED_SUBMISSIONS_SQL = """
SELECT s.seq, s.id AS doc_id, sha256(s.text) AS content_hash,
       coalesce(d.status = 'READY' AND d.content_hash = sha256(s.text), false) AS unchanged
FROM submissions s LEFT JOIN doc_store d ON d.id = s.id
WHERE s.id IS NOT NULL AND s.text IS NOT NULL
"""

REGISTERED_DOCUMENTS_SQL = """
WITH latest AS (
  SELECT id, arg_max({'v': text}, seq).v AS text FROM submissions
  WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id),
changed AS (
  SELECT l.id, l.text, sha256(l.text) AS h FROM latest l LEFT JOIN doc_store d ON d.id = l.id
  WHERE NOT coalesce(d.status = 'READY' AND d.content_hash = sha256(l.text), false))
SELECT coalesce(d.id, c.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.text ELSE d.text END AS text,
       CASE WHEN c.id IS NOT NULL THEN coalesce(d.created_at, TIMESTAMPTZ '2025-07-01 00:00:00+00')
            ELSE d.created_at END AS created_at,
       CASE WHEN c.id IS NOT NULL THEN NULL ELSE d.embedding END AS embedding,
       CASE WHEN c.id IS NOT NULL THEN 'PENDING' ELSE d.status END AS status,
       CASE WHEN c.id IS NOT NULL THEN c.h ELSE d.content_hash END AS content_hash,
       CASE WHEN c.id IS NOT NULL THEN NULL ELSE d.last_error END AS last_error,
       CASE WHEN c.id IS NOT NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE d.updated_at END
         AS updated_at
FROM doc_store d FULL OUTER JOIN changed c ON c.id = d.id
"""

PROCESSING_MARKED_SQL = f"""
WITH ids AS (SELECT DISTINCT doc_id AS id FROM ({VALID_EVENTS_SQL}))
SELECT d.id, CASE WHEN d.status = 'PENDING' AND d.id IN (SELECT id FROM ids) THEN 'PROCESSING'
                  ELSE d.status END AS status, d.last_error, d.updated_at
FROM doc_store d
"""

READY_MARKED_SQL = f"""
WITH ids AS (SELECT DISTINCT doc_id AS id FROM ({VALID_EVENTS_SQL}) WHERE NOT starts_with(doc_id, 'fail'))
SELECT d.id, CASE WHEN d.id IN (SELECT id FROM ids) THEN 'READY' ELSE d.status END AS status,
       d.last_error, d.updated_at
FROM doc_store d
"""

ERROR_MARKED_SQL = """
SELECT d.id, CASE WHEN d.id IN (SELECT key FROM attempt_failures WHERE key IS NOT NULL) THEN 'ERROR'
                  ELSE d.status END AS status, d.last_error, d.updated_at
FROM doc_store d
"""

STALLED_DOCUMENTS_SQL = """
SELECT id, status, updated_at,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(updated_at)) / 1e6 AS age_seconds
FROM doc_store
WHERE status IN ('PENDING', 'PROCESSING')
  AND updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1 HOUR
"""

REQUEUED_DOCUMENTS_SQL = """
SELECT id, 'PENDING' AS status, sha256(text) AS content_hash, NULL::VARCHAR AS last_error,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM doc_store WHERE status = 'FAILED'
"""

DOCUMENTS_PER_STATUS_SQL = """
SELECT status, count(*) AS n_docs,
       count(*) FILTER (WHERE id IN (SELECT doc_id FROM doc_chunks)) AS n_with_chunks
FROM doc_store GROUP BY status
"""

DEAD_LETTER_KEYS_SQL = """
WITH per AS (
  SELECT "offset", max(attempt) AS attempts, arg_max({'v': key}, attempt).v AS key,
         arg_max({'v': causes}, attempt).v AS last_causes,
         bool_or(len(list_filter(causes, lambda c: ends_with(c.type, 'DeserializationException'))) > 0)
           AS undecodable
  FROM attempt_failures GROUP BY "offset"),
dead AS (
  SELECT "offset", key,
         CASE WHEN len(last_causes) = 0 THEN NULL
              WHEN last_causes[-1].message IS NOT NULL
                   AND regexp_matches(last_causes[-1].message, '[^ \\t\\n\\x0B\\f\\r]')
                THEN substring(last_causes[-1].message, 1, 500)
              ELSE substring(regexp_extract(last_causes[-1].type, '([^.]*)$', 1), 1, 500) END AS error
  FROM per WHERE attempts >= 4 OR undecodable)
SELECT key AS id, arg_max({'v': error}, "offset").v AS error FROM dead
WHERE key IS NOT NULL GROUP BY key
"""

FAILED_MARKED_SQL = f"""
WITH f AS ({DEAD_LETTER_KEYS_SQL})
SELECT d.id, CASE WHEN f.id IS NOT NULL THEN 'FAILED' ELSE d.status END AS status,
       CASE WHEN f.id IS NOT NULL THEN f.error ELSE d.last_error END AS last_error,
       CASE WHEN f.id IS NOT NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE d.updated_at END
         AS updated_at
FROM doc_store d LEFT JOIN f ON f.id = d.id
"""

UPDATE_MATCHES_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}), f AS ({DEAD_LETTER_KEYS_SQL})
SELECT 'processing' AS "update",
       (SELECT count(*) FROM doc_store WHERE status = 'PENDING' AND id IN (SELECT doc_id FROM ev))
         AS matched
UNION ALL
SELECT 'ready', (SELECT count(*) FROM doc_store
                 WHERE id IN (SELECT doc_id FROM ev WHERE NOT starts_with(doc_id, 'fail')))
UNION ALL
SELECT 'failed', (SELECT count(*) FROM doc_store WHERE id IN (SELECT id FROM f))
"""
