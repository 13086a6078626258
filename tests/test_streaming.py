"""Streams split into several files and restarted give the same result as one batch."""

import os
import tempfile

import pyarrow.parquet as pq

from chunkwise.streaming import jobs

from conftest import rows_of_spark


def _split(src_root, dst_root, table, key, parts, upto=None):
    """Write `table` as several files ordered by `key` (the first `upto` files only)."""
    data = pq.read_table(f"{src_root}/{table}.parquet").sort_by(key)
    os.makedirs(f"{dst_root}/{table}.parquet", exist_ok=True)
    size = -(-data.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(data.slice(i * size, size), f"{dst_root}/{table}.parquet/part-{i:03d}.parquet")


def _link(src_root, dst_root, table):
    os.symlink(f"{src_root}/{table}.parquet", f"{dst_root}/{table}.parquet")


def test_ingest_stream_is_split_and_restart_independent(spark, root):
    whole = rows_of_spark(jobs.ingest_stream(spark, root))
    split_root = tempfile.mkdtemp(prefix="stream-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split(root, split_root, "ingest_log", "offset", 4, upto=2)
    jobs.ingest_stream(spark, split_root, out=out, max_files_per_trigger=1).collect()
    _split(root, split_root, "ingest_log", "offset", 4)
    resumed = rows_of_spark(jobs.ingest_stream(spark, split_root, out=out, max_files_per_trigger=1))
    assert resumed == whole


def test_latest_events_and_dead_letters_split(spark, root):
    split_root = tempfile.mkdtemp(prefix="stream-")
    _split(root, split_root, "ingest_log", "offset", 3)
    _split(root, split_root, "attempt_failures", "offset", 3)
    assert (rows_of_spark(jobs.latest_events(spark, split_root, max_files_per_trigger=1))
            == rows_of_spark(jobs.latest_events(spark, root)))
    assert (rows_of_spark(jobs.stream_dead_letters(spark, split_root, max_files_per_trigger=1))
            == rows_of_spark(jobs.stream_dead_letters(spark, root)))


def test_submissions_and_search_split(spark, root):
    split_root = tempfile.mkdtemp(prefix="stream-")
    _split(root, split_root, "submissions", "seq", 3)
    _split(root, split_root, "questions", "query_id", 3)
    _link(root, split_root, "doc_store")
    _link(root, split_root, "doc_chunks")
    assert (rows_of_spark(jobs.stream_submissions(spark, split_root, max_files_per_trigger=1))
            == rows_of_spark(jobs.stream_submissions(spark, root)))
    assert (rows_of_spark(jobs.stream_semantic_search(spark, split_root, max_files_per_trigger=1))
            == rows_of_spark(jobs.stream_semantic_search(spark, root)))
