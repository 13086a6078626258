"""Tables that switch together: re-indexing, compaction of stream state, and the live path."""

import tempfile

import pytest
from pyspark.sql import functions as F

from chunkwise.plans import ingest
from chunkwise.sources import snapshots
from chunkwise.streaming import jobs, live
from conftest import data_dir, rows_of_duck, rows_of_spark
from test_streaming import _split


def stop_at(monkeypatch, name):
    """Let the write of table `name` of a snapshot fail, as if the job was killed there."""
    write = snapshots.write_table

    def stop(df, path, **options):
        if path.endswith(name):
            raise RuntimeError("stopped")
        write(df, path, **options)

    monkeypatch.setattr(snapshots, "write_table", stop)


def test_reindex_switches_documents_and_chunks_together(spark, monkeypatch):
    root, store = data_dir("sf0.001"), tempfile.mkdtemp(prefix="store-")
    tables = lambda: [rows_of_spark(t.drop("embedding")) for t in ingest.reindexed_tables(spark, root, store)]
    before = tables()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_at(patch, "doc_chunks")
        ingest.reindex_documents(spark, root, out=store)
    assert tables() == before
    report = {r.id: r.n_chunks for r in ingest.reindex_documents(spark, root, out=store).collect()}
    docs, chunks = ingest.reindexed_tables(spark, root, store)
    assert docs.join(spark.createDataFrame([(i,) for i in report], "id string"), "id").filter(
        "status = 'READY' AND content_hash IS NULL").count() == len(report)
    stored = {r.doc_id: r["count"] for r in chunks.groupBy("doc_id").count().collect()}
    assert all(stored.get(i, 0) == n for i, n in report.items())
    after = tables()
    ingest.reindex_documents(spark, root, out=store)  # goes on from the store
    assert tables() == after and after != before


def test_reindex_stores_ids_that_only_look_like_failures(spark):
    root = tempfile.mkdtemp(prefix="reindex-")
    spark.createDataFrame([(1, "failover", "a\n\nb", None), (2, None, "x", None), (3, "", None, None)],
                          "seq long, id string, text string, received_at timestamp").write.parquet(
        f"{root}/submissions.parquet")
    for name in ("doc_store", "doc_chunks"):
        spark.createDataFrame([], ingest.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    assert [(r.id, r.n_chunks) for r in ingest.reindex_documents(spark, root).collect()] == [("failover", 2)]


def test_compaction_changes_nothing_for_readers_and_streams(spark, monkeypatch):
    root = data_dir("sf0.001")
    log, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="state-")
    _split(root, log, "ingest_log", "offset", 5, upto=3)
    jobs.ingest_stream(spark, log, out=out, max_files_per_trigger=1)
    seen = lambda: (rows_of_spark(jobs.current_stream_documents(spark, out)),
                    rows_of_spark(jobs.current_stream_chunks(spark, out)))
    before = seen()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_at(patch, "chunks")
        jobs.compact_stream_state(spark, out)
    assert snapshots.latest_snapshot(spark, out) is None and seen() == before
    jobs.compact_stream_state(spark, out)
    first = snapshots.latest_snapshot(spark, out)
    assert first.through == 2 and seen() == before
    documents = first.read(spark, "documents", jobs.STREAM_DOC)
    assert documents.count() == documents.select("doc_id").distinct().count() == len(before[0])
    jobs.compact_stream_state(spark, out)
    assert snapshots.latest_snapshot(spark, out) == first
    _split(root, log, "ingest_log", "offset", 5)
    resumed = rows_of_spark(jobs.ingest_stream(spark, log, out=out, max_files_per_trigger=1))
    assert resumed == rows_of_spark(jobs.ingest_stream(spark, root))
    compacted = rows_of_spark(jobs.compact_stream_state(spark, out))
    assert compacted == rows_of_spark(jobs.indexed_documents(spark, out)) and len(compacted) == len(resumed)


def test_live_path_in_any_cut_and_lag(spark, root, duck):
    whole = rows_of_spark(live.live_ingest(spark, root))
    assert whole == rows_of_duck(duck, ingest.LIVE_DOCUMENTS_SQL)
    cut, out = tempfile.mkdtemp(prefix="cut-"), tempfile.mkdtemp(prefix="live-")
    for upto in (1, 2, 3):  # each run starts both streams again; the second one lags in between
        _split(root, cut, "submissions", "seq", 3, upto=upto)
        found = live.live_ingest(spark, cut, out=out, max_files_per_trigger=1)
    assert rows_of_spark(found) == whole


def test_published_batches_are_the_same_after_a_crash(spark):
    root, out = tempfile.mkdtemp(prefix="crash-"), tempfile.mkdtemp(prefix="live-")
    rows = [(1, "a", "one", None), (2, "a", "two", None), (3, "b", "one", None), (4, None, "x", None)]
    spark.createDataFrame(rows, "seq long, id string, text string, received_at timestamp").coalesce(
        1).write.parquet(f"{root}/submissions.parquet")
    sent, broken = [], [True]

    def publish(events, batch_id):
        sent.append((batch_id, rows_of_spark(events)))
        if broken.pop() if broken else False:
            raise RuntimeError("no broker")

    def run():
        live.accept_submissions(jobs.stream_table(spark, root, "submissions"), publish, f"{out}/accept",
                                f"{out}/index")

    with pytest.raises(Exception, match="no broker"):
        run()
    run()
    run()
    assert len(sent) == 2 and sent[0] == sent[1] and len(sent[0][1]) == 3
    assert spark.read.parquet(f"{out}/accept/rejects").filter(F.col("seq") == 4).count() == 1


def test_streams_can_be_stopped(spark):
    topic = live.read_folder_topic(spark, tempfile.mkdtemp(prefix="topic-"))
    query = jobs.index_topic(topic, tempfile.mkdtemp(prefix="index-"), continuous=True)
    assert query.isActive
    query.stop()
    assert not query.isActive
