"""Failure jobs: error summaries, the attempt log, dead letters and failure health."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from chunkwise.config import DEFAULT_NOW
from chunkwise.operators import failures, lifecycle
from chunkwise.session import run_folder
from chunkwise.sources.events import decode_events
from chunkwise.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)


def summarize_errors(spark: SparkSession, root: str) -> DataFrame:
    return failures.summarize_errors(read_table(spark, root, "attempt_failures"))


def attempt_log(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append every failed attempt, with its short error, to the attempt log table."""
    rows = failures.attempt_log(read_table(spark, root, "attempt_failures"))
    path = log_path or f"{run_folder(spark, 'attempt_log')}/attempts"
    write_table(rows, path, mode="append")
    return rows


def dead_letter(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                out: str | None = None) -> DataFrame:
    """Dead letters of the attempt log; their keyed documents become FAILED.

    The dead letters are written first; the status update is a separate write
    that reads them back, so a failing status write never loses a dead letter.
    """
    out = out or run_folder(spark, "dead_letter")
    letters = failures.dead_letter(read_table(spark, root, "attempt_failures"))
    write_table(letters, f"{out}/dead_letters", mode="append")
    stored = spark.read.schema(letters.schema).parquet(f"{out}/dead_letters")
    try:
        docs = read_table(spark, root, "doc_store")
        updated = lifecycle.mark_failed(docs, failures.failed_documents(stored), now)
        write_table(updated, f"{out}/doc_store")
    except Exception:
        # The dead letters are already durable; a later run retries the status update.
        _log.exception("marking dead-lettered documents FAILED did not complete")
    return letters


def failures_by_cause(spark: SparkSession, root: str) -> DataFrame:
    return failures.failures_by_cause(read_table(spark, root, "attempt_failures"))


def quarantine_corrupt(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Undecodable records, exactly as received, to the dead-letter table; never retried."""
    out = out or run_folder(spark, "quarantine_corrupt")
    decoded = decode_events(read_table(spark, root, "ingest_log"))
    corrupt = decoded.filter(F.col("corrupt")).select("offset", "key", "value",
                                                      F.lit(1).alias("attempts"))
    write_table(corrupt, f"{out}/dead_letters", mode="append")
    return corrupt


# SQL statements of the results above, for DuckDB over the tables
# registered as views under their names; tests compare the jobs with them.

_ERROR_OF_CAUSES = """
CASE WHEN len({c}) = 0 THEN NULL
     WHEN {c}[-1].message IS NOT NULL AND regexp_matches({c}[-1].message, '[^ \\t\\n\\x0B\\f\\r]')
       THEN substring({c}[-1].message, 1, 500)
     ELSE substring(regexp_extract({c}[-1].type, '([^.]*)$', 1), 1, 500) END
"""

ATTEMPT_ERRORS_SQL = f"""
SELECT "offset", attempt, {_ERROR_OF_CAUSES.format(c='causes')} AS error FROM attempt_failures
"""

ATTEMPT_LOG_SQL = f"""
SELECT "offset", key, attempt, failed_at, {_ERROR_OF_CAUSES.format(c='causes')} AS error
FROM attempt_failures
"""

DEAD_LETTERS_SQL = f"""
WITH per AS (
  SELECT "offset", max(attempt) AS attempts, arg_max({{'v': key}}, attempt).v AS key,
         arg_max({{'v': value}}, attempt).v AS value, arg_max({{'v': causes}}, attempt).v AS last_causes,
         bool_or(len(list_filter(causes, lambda c: ends_with(c.type, 'DeserializationException'))) > 0)
           AS undecodable
  FROM attempt_failures GROUP BY "offset")
SELECT "offset", key, value, attempts, {_ERROR_OF_CAUSES.format(c='last_causes')} AS error
FROM per WHERE attempts >= 4 OR undecodable
"""

FAILURES_PER_CAUSE_SQL = f"""
WITH dead AS (SELECT "offset" FROM ({DEAD_LETTERS_SQL})),
a AS (SELECT "offset", CASE WHEN len(causes) > 0 THEN causes[-1].type END AS cause FROM attempt_failures)
SELECT cause, count(*) AS n_attempts, count(DISTINCT "offset") AS n_records,
       count(DISTINCT "offset") FILTER (WHERE "offset" IN (SELECT "offset" FROM dead)) AS n_dead
FROM a GROUP BY cause
"""

CORRUPT_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT "offset", key, value, CASE WHEN json_valid(value) THEN value END AS j
           FROM ingest_log)
SELECT "offset", key, value, 1 AS attempts FROM r
WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.documentId') = 'VARCHAR'
                   AND json_type(j, '$.content') = 'VARCHAR', false)
"""
