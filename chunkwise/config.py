"""Defaults shared by the jobs. Every one of them is also a parameter."""

from __future__ import annotations

from datetime import datetime, timezone

# Chunk length limits, in code points: the live indexer and the whole-document path.
CHUNK_LIMIT = 1200
REINDEX_CHUNK_LIMIT = 2000

# Result counts used when a question carries no k of its own.
SEARCH_K = 3
ASK_K = 5

# Vector length of the stored tables and of the offline embedder.
DIMS = 64

# Vector length of the hosted embedding model.
HOSTED_DIMS = 1536

# Most texts or prompts that a model receives in one call.
MODEL_BATCH = 256

# Processing attempts per ingest event before it is dead-lettered (1 + 3 retries).
MAX_ATTEMPTS = 4

# Longest error text kept on a document row or a dead letter.
ERROR_MAX_CHARS = 500

# Document statuses.
PENDING = "PENDING"
PROCESSING = "PROCESSING"
READY = "READY"
FAILED = "FAILED"
ERROR = "ERROR"
STATUSES = (PENDING, PROCESSING, READY, FAILED, ERROR)

# The reply a grounded answer gives when the sources do not contain the answer.
NO_ANSWER = "I don't know based on the provided sources."

# Ids the test embedder refuses, to exercise retries and dead letters, and its message.
FORCED_FAILURE_PREFIX = "fail"
FORCED_FAILURE_MESSAGE = "forced failure for DLQ test"

# Job clock used when a job is not given `now`: it keeps reruns reproducible.
# Production schedulers pass the run's own time.
DEFAULT_NOW = datetime(2025, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

# Size, in bytes, of one broadcast group of query vectors with the lists of their best rows.
QUERY_GROUP_BYTES = 32 * 1024 * 1024
