"""Jobs that find where logged hits, ingest events and stored documents have drifted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkwise.operators import audit
from chunkwise.plans.ingest import LATEST_EVENTS_SQL
from chunkwise.sources.tables import read_table


def stale_hits(spark: SparkSession, root: str) -> DataFrame:
    """Logged search hits to renew, because their chunk has changed or is gone."""
    return audit.stale_hits(read_table(spark, root, "search_hits"), read_table(spark, root, "doc_chunks"))


def question_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What users ask, how often, and how near the stored documents come to it."""
    return audit.question_coverage(read_table(spark, root, "questions"), read_table(spark, root, "search_hits"))


def reconcile_topic(spark: SparkSession, root: str) -> DataFrame:
    """Documents and events of which the other half was lost or differs."""
    return audit.reconcile_topic(read_table(spark, root, "doc_store"), read_table(spark, root, "ingest_log"))


# SQL statements of the results above, for DuckDB over the tables
# registered as views under their names; tests compare the jobs with them.

STALE_HITS_SQL = """
SELECT DISTINCT h.query_id, h.rank, h.doc_id, h.chunk_id, h.chunk_text AS logged_text,
       c.chunk_text AS stored_text
FROM search_hits h LEFT JOIN doc_chunks c ON c.doc_id = h.doc_id AND c.chunk_id = h.chunk_id
WHERE h.chunk_text IS DISTINCT FROM c.chunk_text
"""

QUESTION_COVERAGE_SQL = """
WITH q AS (SELECT query_id, asked_at,
                  lower(regexp_replace(query, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS same
           FROM questions WHERE query IS NOT NULL AND (k IS NULL OR k > 0))
SELECT min(query_id) AS query_id, count(*) AS n_asked,
       count(*) FILTER (query_id NOT IN (SELECT query_id FROM search_hits)) AS n_without_hits,
       min((SELECT min(distance) FROM search_hits h WHERE h.query_id = q.query_id)) AS best_distance,
       max(asked_at) AS last_asked
FROM q GROUP BY same
"""

TOPIC_STATE_SQL = f"""
SELECT coalesce(d.id, e.doc_id) AS id, d.status, e."offset" AS last_offset,
       CASE WHEN e.doc_id IS NULL THEN 'no_event' WHEN d.id IS NULL THEN 'no_document'
            WHEN sha256(e.content) = d.content_hash THEN 'same' ELSE 'different' END AS state
FROM doc_store d FULL JOIN ({LATEST_EVENTS_SQL}) e ON e.doc_id = d.id
"""
