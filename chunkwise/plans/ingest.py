"""Ingest jobs: accept submissions, publish events, index and re-index documents.

These are the batch forms of the service's write path. Each job reads the
current tables, writes new versions under ``out`` (never over a path it reads)
and returns its report. Model output is staged to storage before it is reused,
so a retry or a second use of a result never calls the model again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from chunkwise.config import (CHUNK_LIMIT, DEFAULT_NOW, DIMS, FAILED, FORCED_FAILURE_MESSAGE,
                              MAX_ATTEMPTS, PENDING, PROCESSING, READY, REINDEX_CHUNK_LIMIT)
from chunkwise.functions.text import content_hash
from chunkwise.operators import chunking, lifecycle, repair, upkeep
from chunkwise.plans import search as search_sql
from chunkwise.schemas import TABLES
from chunkwise.session import run_folder
from chunkwise.sources.events import decode_events, encode_events, valid_events
from chunkwise.sources.snapshots import latest_snapshot, publish_snapshot
from chunkwise.sources.tables import read_table, write_table

RECEIPT_COLUMNS = ("seq", "doc_id", "status", "skipped", "content_hash")


def _ts(now: datetime):
    return F.lit(now).cast("timestamp")


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def chunk_documents(spark: SparkSession, root: str, limit: int = CHUNK_LIMIT) -> DataFrame:
    """Every submitted text cut into numbered chunks: ``seq, chunk_id, chunk_text``."""
    return chunking.chunk_documents(read_table(spark, root, "submissions"), limit)


def split_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted text split into trimmed paragraphs: ``seq, para_id, paragraph``."""
    return chunking.split_paragraphs(read_table(spark, root, "submissions"))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The ingest topic decoded, one row per record, corrupt records flagged."""
    return decode_events(read_table(spark, root, "ingest_log")).drop("value")


def publish(events: DataFrame, path: str) -> None:
    """Write keyed events as JSON lines, each key's events together and in seq order.

    What an earlier attempt of the same run left in `path` is replaced.
    """
    (events.repartition("key").sortWithinPartitions("key", "seq")
     .write.mode("overwrite").json(path))


def publish_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One keyed JSON ingest event per submission with id and text."""
    out = out or run_folder(spark, "publish_events")
    events = encode_events(read_table(spark, root, "submissions"))
    publish(events, f"{out}/events")
    return events


def receipts(submissions: DataFrame, documents: DataFrame) -> DataFrame:
    """Receipt per accepted submission, judged in seq order against the stored table.

    A submission is skipped while its document is READY with the same hash and
    no earlier submission of the same id in this batch changed it. The first
    change per id is found with a grouped minimum (combined map-side, so a hot
    id costs one row per partition on the shuffle) and joined back.
    """
    subs = lifecycle.accepted(submissions).select(
        "seq", "id", content_hash(F.col("text")).alias("content_hash"))
    stored = documents.filter(F.col("status") == READY).select(
        "id", F.col("content_hash").alias("_stored_hash"))
    judged = subs.join(stored, "id", "left").withColumn(
        "_same", F.coalesce(F.col("_stored_hash") == F.col("content_hash"), F.lit(False)))
    first_change = judged.groupBy("id").agg(
        F.min(F.when(~F.col("_same"), F.col("seq"))).alias("_first_change"))
    judged = judged.join(first_change, "id", "left")
    skipped = F.col("_same") & (F.col("_first_change").isNull()
                                | (F.col("seq") < F.col("_first_change")))
    return judged.select("seq", F.col("id").alias("doc_id"), F.lit(PENDING).alias("status"),
                         skipped.alias("skipped"), "content_hash")


def register_receipts(submissions: DataFrame, documents: DataFrame, issued: DataFrame,
                      now: datetime) -> DataFrame:
    """The document table after the non-skipped submissions: the last one per id wins."""
    live = issued.filter(~F.col("skipped")).select(F.col("doc_id").alias("id"), "seq")
    latest = (submissions.join(live, ["id", "seq"], "left_semi")
              .groupBy("id").agg(F.max_by(F.struct("text", "seq"), "seq").alias("_s"))
              .select("id", F.col("_s.text").alias("_text"), F.lit(True).alias("_hit")))
    merged = documents.join(latest, "id", "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        "id",
        F.when(hit, F.col("_text")).otherwise(F.col("text")).alias("text"),
        F.when(hit, F.coalesce(F.col("created_at"), _ts(now))).otherwise(F.col("created_at"))
        .alias("created_at"),
        F.when(hit, F.lit(None).cast("array<float>")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(hit, F.lit(PENDING)).otherwise(F.col("status")).alias("status"),
        F.when(hit, content_hash(F.col("_text"))).otherwise(F.col("content_hash")).alias("content_hash"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"))


def accept_submissions(spark: SparkSession, submissions: DataFrame, documents: DataFrame,
                       now: datetime, out: str) -> tuple[DataFrame, DataFrame]:
    """Rejects, receipts, the registered document table and events, written under `out`.

    Returns ``(receipts, documents)`` as read back from storage.
    """
    write_table(lifecycle.rejected(submissions), f"{out}/rejects")
    issued = _written(spark, receipts(submissions, documents), f"{out}/receipts")
    registered = _written(spark, register_receipts(submissions, documents, issued, now),
                          f"{out}/doc_store")
    live = submissions.join(issued.filter(~F.col("skipped")).select("seq"), "seq", "left_semi")
    publish(encode_events(live), f"{out}/events")
    return issued, registered


def ingest_submissions(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                       out: str | None = None) -> DataFrame:
    """Validate, hash, skip unchanged READY documents, register the rest, emit receipts."""
    out = out or run_folder(spark, "ingest_submissions")
    issued, _ = accept_submissions(spark, read_table(spark, root, "submissions"),
                                   read_table(spark, root, "doc_store"), now, out)
    return issued.select(*RECEIPT_COLUMNS)


def incremental_ingest(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                       embedder: Callable | None = None, dims: int = DIMS,
                       limit: int = CHUNK_LIMIT, out: str | None = None) -> DataFrame:
    """Apply a batch of submissions to the stored documents and chunks.

    Only changed documents are chunked and embedded; each indexed document's
    old chunks are all replaced, so a shrunk or blanked text leaves nothing
    stale. A document that fails to index becomes FAILED, keeps its old chunks
    and is written to the dead letters.
    """
    out = out or run_folder(spark, "incremental_ingest")
    subs = read_table(spark, root, "submissions")
    docs = read_table(spark, root, "doc_store")
    chunks = read_table(spark, root, "doc_chunks")
    write_table(lifecycle.rejected(subs), f"{out}/rejects")

    changed = lifecycle.changed_submissions(subs, docs)
    units = changed.select(F.col("id").alias("unit"), F.col("id").alias("doc_id"), "text")
    new_chunks, outcomes = chunking.index_attempt(units, now, embedder, dims, limit,
                                                  stage=f"{out}/staged_chunks")
    outcomes = _written(spark, outcomes, f"{out}/outcomes")

    src = (changed.select("id", F.col("text").alias("_text"), F.col("content_hash").alias("_hash"))
           .join(outcomes.select(F.col("unit").alias("id"), F.col("error").alias("_error")), "id")
           .withColumn("_hit", F.lit(True)))
    merged = docs.join(src, "id", "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    ok = hit & F.col("_error").isNull()
    new_docs = merged.select(
        "id",
        F.when(hit, F.col("_text")).otherwise(F.col("text")).alias("text"),
        F.when(hit, F.coalesce(F.col("created_at"), _ts(now))).otherwise(F.col("created_at"))
        .alias("created_at"),
        F.when(hit, F.lit(None).cast("array<float>")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(ok, F.lit(READY)).when(hit, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_hash")).otherwise(F.col("content_hash")).alias("content_hash"),
        F.when(hit, F.col("_error")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"))
    new_docs = _written(spark, new_docs, f"{out}/doc_store")

    indexed = outcomes.filter(F.col("error").isNull()).select(F.col("unit").alias("id"))
    table = upkeep.replace_chunks(chunks, new_chunks.drop("unit"), indexed)
    table = _written(spark, table, f"{out}/doc_chunks")

    dead = outcomes.filter(F.col("error").isNotNull()).join(
        changed.select(F.col("id").alias("unit"), "seq", "text", "content_hash"), "unit")
    write_table(dead.select("unit", "seq", "content_hash", "error"), f"{out}/dead_letters",
                mode="append")

    counts = table.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n_chunks"))
    report = new_docs.select("id", "status", "content_hash", "last_error").join(counts, "id", "left")
    return report.select("id", "status", "content_hash", "last_error",
                         F.coalesce(F.col("n_chunks"), F.lit(0)).cast("long").alias("n_chunks"))


def index_documents(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                    embedder: Callable | None = None, dims: int = DIMS,
                    limit: int = CHUNK_LIMIT, out: str | None = None) -> DataFrame:
    """Index PENDING and PROCESSING documents; return the whole chunk table afterwards.

    Indexed documents get exactly their new chunks (old ones, including a
    longer text's tail, are removed) and become READY; documents that fail are
    left as they were.
    """
    out = out or run_folder(spark, "index_documents")
    docs = read_table(spark, root, "doc_store")
    chunks = read_table(spark, root, "doc_chunks")
    todo = docs.filter(F.col("status").isin(PENDING, PROCESSING)).select(
        F.col("id").alias("unit"), F.col("id").alias("doc_id"), "text")
    new_chunks, outcomes = chunking.index_attempt(todo, now, embedder, dims, limit,
                                                  stage=f"{out}/staged_chunks")
    indexed = _written(spark, outcomes.filter(F.col("error").isNull())
                       .select(F.col("unit").alias("id")), f"{out}/indexed")
    table = _written(spark, upkeep.replace_chunks(chunks, new_chunks.drop("unit"), indexed),
                     f"{out}/doc_chunks")
    write_table(lifecycle.mark_ready(docs, indexed), f"{out}/doc_store")
    return table


def reindexed_tables(spark: SparkSession, root: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Documents and chunks of the store's newest snapshot, or those of `root` while it has none."""
    found = latest_snapshot(spark, store)
    return tuple(found.read(spark, name, TABLES[name]) if found else read_table(spark, root, name)
                 for name in ("doc_store", "doc_chunks"))


def reindex_documents(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                      embedder: Callable | None = None, dims: int = DIMS,
                      limit: int = REINDEX_CHUNK_LIMIT, out: str | None = None) -> DataFrame:
    """Whole-document path: store each submitted document READY with its own vector.

    Its chunks are deleted and rebuilt at `limit`. A document whose vector or
    any chunk fails to embed keeps its row and chunks unchanged. Documents and chunks
    are published as one snapshot of the store `out`, so readers never see a new row with
    old chunks, and a later run on the same store goes on from there
    (:func:`reindexed_tables` reads it).
    """
    out = out or run_folder(spark, "reindex_documents")
    docs, chunks = reindexed_tables(spark, root, out)
    work = run_folder(spark, "reindex_work")
    latest = lifecycle.latest_submissions(read_table(spark, root, "submissions"))
    doc_vectors = _written(spark, chunking.embed_texts(latest.select("id", "text"), embedder, dims,
                                                       text="text"), f"{work}/doc_vectors")
    units = latest.select(F.col("id").alias("unit"), F.col("id").alias("doc_id"), "text")
    new_chunks, outcomes = chunking.index_attempt(units, now, embedder, dims, limit, fault=chunking.no_failure,
                                                  stage=f"{work}/staged_chunks")
    done = (outcomes.filter(F.col("error").isNull()).select(F.col("unit").alias("id"), "n_chunks")
            .join(doc_vectors.filter(F.col("embed_error").isNull()).select("id", "text", "embedding"),
                  "id"))
    done = _written(spark, done, f"{work}/done")
    rows = done.select("id", "text", _ts(now).alias("created_at"), "embedding",
                       F.lit(READY).alias("status"), F.lit(None).cast("string").alias("content_hash"),
                       F.lit(None).cast("string").alias("last_error"), _ts(now).alias("updated_at"))
    new_docs = docs.join(done.select("id"), "id", "left_anti").unionByName(rows)
    table = upkeep.replace_chunks(chunks, new_chunks.drop("unit"), done.select("id"))
    publish_snapshot(spark, out, {"doc_store": new_docs, "doc_chunks": table})
    return rows.join(done.select("id", "n_chunks"), "id").select(
        "id", "status", "content_hash", "created_at", "n_chunks")


def repair_index(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                 embedder: Callable | None = None, dims: int = DIMS, out: str | None = None) -> DataFrame:
    """Mend READY documents whose chunks or hash don't fit their text; report what was wrong.

    Only missing and changed chunks are embedded. Both tables are published as one
    snapshot of the store `out`, with the table ``unrepaired`` of documents that were left
    as they were because embedding failed. Returns ``id, n_missing, n_changed, n_extra, wrong_hash``.
    """
    out = out or run_folder(spark, "repair_index")
    work = run_folder(spark, "repair_work")
    docs, chunks = reindexed_tables(spark, root, out)
    differences = _written(spark, repair.chunk_differences(docs, chunks), f"{work}/differences")
    report = _written(spark, repair.repair_report(docs, differences), f"{work}/report")
    embedded = _written(spark, repair.embed_differences(differences, now, embedder, dims), f"{work}/embedded")
    new_docs, new_chunks, failed = repair.repaired_tables(docs, chunks, report, differences, embedded)
    publish_snapshot(spark, out, {"doc_store": new_docs, "doc_chunks": new_chunks, "unrepaired": failed})
    return report


def retry_failed(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                 embedder: Callable | None = None, dims: int = DIMS, limit: int = CHUNK_LIMIT,
                 max_attempts: int = MAX_ATTEMPTS, out: str | None = None) -> DataFrame:
    """Index every decodable event with up to `max_attempts` attempts, in rounds.

    Each round attempts only the events that failed in the round before and is
    written to storage before the next starts. Failed attempts are appended to
    the attempt log; events still failing after the last round are dead letters.
    Returns ``offset, doc_id, attempts, outcome``.
    """
    out = out or run_folder(spark, "retry_failed")
    events = _written(spark, valid_events(read_table(spark, root, "ingest_log"))
                      .select("offset", "key", "value", "doc_id", "content"), f"{out}/events")
    pending = events.select(F.col("offset").alias("unit"), "doc_id", F.col("content").alias("text"))
    finished = []
    for attempt in range(1, max_attempts + 1):
        new_chunks, outcomes = chunking.index_attempt(
            pending, now, embedder, dims, limit, stage=f"{out}/round={attempt}/chunks")
        outcomes = _written(spark, outcomes.withColumn("attempt", F.lit(attempt)),
                            f"{out}/round={attempt}/outcomes")
        failed = outcomes.filter(F.col("error").isNotNull())
        log = failed.join(events.select(F.col("offset").alias("unit"), "key"), "unit").select(
            F.col("unit").alias("offset"), "key", F.col("attempt").cast("int"),
            _ts(now).alias("failed_at"), "error")
        write_table(log, f"{out}/attempt_log", mode="append")
        finished.append(outcomes.filter(F.col("error").isNull())
                        .select("unit", "attempt", F.lit(READY).alias("outcome")))
        if attempt == max_attempts:
            finished.append(failed.select("unit", "attempt", F.lit(FAILED).alias("outcome")))
            dead = failed.join(events.select(F.col("offset").alias("unit"), "key", "value"), "unit")
            write_table(dead.select(F.col("unit").alias("offset"), "key", "value",
                                    F.col("attempt").alias("attempts"), "error"),
                        f"{out}/dead_letters", mode="append")
            break
        if failed.limit(1).count() == 0:
            break
        pending = pending.join(failed.select("unit"), "unit", "left_semi")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.join(events.select(F.col("offset").alias("unit"), "doc_id"), "unit").select(
        F.col("unit").alias("offset"), "doc_id", F.col("attempt").cast("int").alias("attempts"),
        "outcome")


# SQL statements of the results above, for DuckDB over the tables
# registered as views under their names; tests compare the jobs with them.

_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _paragraphs_sql(text: str) -> str:
    normalized = _strip(f"replace({text}, chr(13) || chr(10), chr(10))")
    parts = rf"string_split_regex({normalized}, '\n[ \t\n\x0B\f\r]*\n')"
    return f"list_filter(list_transform({parts}, lambda p: {_strip('p')}), lambda p: length(p) > 0)"


def _piece_pattern(limit: int) -> str:
    # The SQL regex engine caps a repeat count at 1000, so a longer piece is two repeats.
    if limit <= 1000:
        return f"(?s).{{1,{limit}}}"
    return f"(?s).{{1,{limit // 2}}}.{{0,{limit - limit // 2}}}"


def _chunks_sql(text: str, limit: int) -> str:
    pieces = f"regexp_extract_all(p, '{_piece_pattern(limit)}')"
    return (f"flatten(list_transform({_paragraphs_sql(text)}, "
            f"lambda p: list_transform({pieces}, lambda y: {_strip('y')})))")


DOCUMENT_CHUNKS_SQL = f"""
WITH c AS (SELECT seq, {_chunks_sql('text', CHUNK_LIMIT)} AS pieces FROM submissions
           WHERE text IS NOT NULL)
SELECT seq, (generate_subscripts(pieces, 1) - 1)::INTEGER AS chunk_id, unnest(pieces) AS chunk_text
FROM c
"""

DOCUMENT_PARAGRAPHS_SQL = f"""
WITH c AS (SELECT seq, {_paragraphs_sql('text')} AS parts FROM submissions WHERE text IS NOT NULL)
SELECT seq, (generate_subscripts(parts, 1) - 1)::INTEGER AS para_id, unnest(parts) AS paragraph
FROM c
"""

SUBMISSION_RECEIPTS_SQL = """
WITH s AS (SELECT seq, id, sha256(text) AS h FROM submissions
           WHERE id IS NOT NULL AND text IS NOT NULL),
j AS (SELECT s.*, coalesce(d.status = 'READY' AND d.content_hash = s.h, false) AS same
      FROM s LEFT JOIN doc_store d ON d.id = s.id),
f AS (SELECT id, min(seq) FILTER (WHERE NOT same) AS first_change FROM j GROUP BY id)
SELECT j.seq, j.id AS doc_id, 'PENDING' AS status,
       j.same AND (f.first_change IS NULL OR j.seq < f.first_change) AS skipped, j.h AS content_hash
FROM j JOIN f ON f.id = j.id
"""

_VALID_RECORDS = """
WITH r AS (SELECT DISTINCT "offset", key, value, CASE WHEN json_valid(value) THEN value END AS j
           FROM ingest_log)
SELECT "offset", key, value, json_extract_string(j, '$.documentId') AS doc_id,
       json_extract_string(j, '$.content') AS content,
       CASE WHEN json_type(j, '$.contentHash') = 'VARCHAR'
            THEN json_extract_string(j, '$.contentHash') END AS sent_hash
FROM r
WHERE coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.documentId') = 'VARCHAR'
               AND json_type(j, '$.content') = 'VARCHAR', false)
"""

EVENT_ATTEMPTS_SQL = f"""
SELECT "offset", doc_id,
       CASE WHEN starts_with(doc_id, 'fail') THEN {MAX_ATTEMPTS} ELSE 1 END AS attempts,
       CASE WHEN starts_with(doc_id, 'fail') THEN 'FAILED' ELSE 'READY' END AS outcome
FROM ({_VALID_RECORDS})
"""

LATEST_EVENTS_SQL = f"""
SELECT doc_id, max("offset") AS "offset", arg_max({{'v': content}}, "offset").v AS content,
       arg_max({{'v': sent_hash}}, "offset").v AS content_hash
FROM ({_VALID_RECORDS}) GROUP BY doc_id
"""

STREAMED_DOCUMENTS_SQL = f"""
WITH w AS (SELECT doc_id, arg_max({{'v': content}}, "offset").v AS content,
                  arg_max({{'v': key}}, "offset").v AS key
           FROM ({_VALID_RECORDS}) GROUP BY doc_id)
SELECT doc_id,
       CASE WHEN NOT starts_with(doc_id, 'fail') THEN 'READY'
            WHEN key IS NOT NULL THEN 'FAILED' ELSE 'PROCESSING' END AS status,
       sha256(content) AS content_hash,
       CASE WHEN starts_with(doc_id, 'fail') THEN 0
            ELSE len({_chunks_sql('content', CHUNK_LIMIT)}) END::BIGINT AS n_chunks
FROM w
"""

INCREMENTAL_REPORT_SQL = f"""
WITH latest AS (
  SELECT id, arg_max({{'v': text}}, seq).v AS text FROM submissions
  WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id),
changed AS (
  SELECT l.id, l.text, sha256(l.text) AS h, starts_with(l.id, 'fail') AS fails
  FROM latest l LEFT JOIN doc_store d ON d.id = l.id
  WHERE NOT coalesce(d.status = 'READY' AND d.content_hash = sha256(l.text), false)),
stored AS (SELECT doc_id AS id, count(*) AS n FROM doc_chunks GROUP BY doc_id),
ids AS (SELECT id FROM doc_store UNION SELECT id FROM latest)
SELECT i.id,
       CASE WHEN c.id IS NULL THEN d.status WHEN c.fails THEN 'FAILED' ELSE 'READY' END AS status,
       CASE WHEN c.id IS NULL THEN d.content_hash ELSE c.h END AS content_hash,
       CASE WHEN c.id IS NULL THEN d.last_error WHEN c.fails THEN '{FORCED_FAILURE_MESSAGE}' END
         AS last_error,
       CASE WHEN c.id IS NOT NULL AND NOT c.fails THEN len({_chunks_sql('c.text', CHUNK_LIMIT)})
            ELSE coalesce(s.n, 0) END::BIGINT AS n_chunks
FROM ids i LEFT JOIN doc_store d ON d.id = i.id LEFT JOIN changed c ON c.id = i.id
LEFT JOIN stored s ON s.id = i.id
"""

_INDEXED_CHUNKS = f"""(
  WITH c AS (SELECT id AS doc_id, {_chunks_sql('text', CHUNK_LIMIT)} AS pieces FROM doc_store
             WHERE status IN ('PENDING', 'PROCESSING') AND NOT starts_with(id, 'fail'))
  SELECT doc_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS chunk_id,
         unnest(pieces) AS chunk_text FROM c) AS fresh"""

INDEXED_CHUNK_TABLE_SQL = f"""
WITH e AS ({search_sql.embedding_sql(_INDEXED_CHUNKS, "doc_id, chunk_id", "chunk_text")}),
n AS (SELECT * FROM {_INDEXED_CHUNKS})
SELECT c.* FROM doc_chunks c
WHERE c.doc_id NOT IN (SELECT id FROM doc_store WHERE status IN ('PENDING', 'PROCESSING')
                       AND NOT starts_with(id, 'fail'))
UNION ALL
SELECT n.doc_id, n.chunk_id, n.chunk_text, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS created_at,
       e.embedding
FROM n JOIN e ON e.doc_id = n.doc_id AND e.chunk_id = n.chunk_id
"""

def _latest_chunks(limit: int) -> str:
    return f"""(
  WITH l AS (SELECT id, arg_max({{'v': text}}, seq).v AS text FROM submissions
             WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id),
  c AS (SELECT id AS doc_id, {_chunks_sql('text', limit)} AS pieces FROM l)
  SELECT doc_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS chunk_id,
         unnest(pieces) AS chunk_text FROM c) AS fresh"""


UPSERTED_CHUNK_TABLE_SQL = f"""
WITH e AS ({search_sql.embedding_sql(_latest_chunks(CHUNK_LIMIT), "doc_id, chunk_id", "chunk_text")}),
n AS (SELECT * FROM {_latest_chunks(CHUNK_LIMIT)})
SELECT c.* FROM doc_chunks c
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.doc_id = c.doc_id AND n.chunk_id = c.chunk_id)
UNION ALL
SELECT n.doc_id, n.chunk_id, n.chunk_text, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS created_at,
       e.embedding
FROM n JOIN e ON e.doc_id = n.doc_id AND e.chunk_id = n.chunk_id
"""

REINDEX_REPORT_SQL = f"""
WITH l AS (SELECT id, arg_max({{'v': text}}, seq).v AS text FROM submissions
           WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id)
SELECT id, 'READY' AS status, NULL::VARCHAR AS content_hash,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS created_at,
       len({_chunks_sql('text', REINDEX_CHUNK_LIMIT)})::BIGINT AS n_chunks
FROM l
"""

LIVE_DOCUMENTS_SQL = f"""
WITH l AS (SELECT id, arg_max({{'v': text}}, seq).v AS text FROM submissions
           WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id)
SELECT id AS doc_id, CASE WHEN starts_with(id, 'fail') THEN 'FAILED' ELSE 'READY' END AS status,
       sha256(text) AS content_hash,
       CASE WHEN starts_with(id, 'fail') THEN 0
            ELSE len({_chunks_sql('text', CHUNK_LIMIT)}) END::BIGINT AS n_chunks
FROM l
"""

INDEX_FAULTS_SQL = f"""
WITH r AS (SELECT id, coalesce(content_hash <> sha256(text), false) AS wrong_hash,
                  CASE WHEN content_hash IS NULL THEN {_chunks_sql('text', REINDEX_CHUNK_LIMIT)}
                       ELSE {_chunks_sql('text', CHUNK_LIMIT)} END AS pieces
           FROM doc_store WHERE status = 'READY'),
w AS (SELECT id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS chunk_id, unnest(pieces) AS piece FROM r),
s AS (SELECT doc_id AS id, chunk_id, chunk_text FROM doc_chunks WHERE doc_id IN (SELECT id FROM r)),
n AS (SELECT id, count(*) FILTER (WHERE chunk_text IS NULL) AS n_missing,
             count(*) FILTER (WHERE chunk_text <> piece) AS n_changed,
             count(*) FILTER (WHERE piece IS NULL) AS n_extra
      FROM w FULL JOIN s USING (id, chunk_id) GROUP BY id)
SELECT r.id, coalesce(n_missing, 0) AS n_missing, coalesce(n_changed, 0) AS n_changed,
       coalesce(n_extra, 0) AS n_extra, wrong_hash
FROM r LEFT JOIN n ON n.id = r.id
WHERE wrong_hash OR n_missing > 0 OR n_changed > 0 OR n_extra > 0
"""
