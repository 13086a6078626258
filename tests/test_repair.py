"""A repaired index has no faults left but those of documents that can't be embedded."""

import tempfile

from chunkwise.plans import ingest
from chunkwise.sources.snapshots import latest_snapshot
from conftest import data_dir, rows_of_spark


def test_second_repair_finds_only_what_failed(spark):
    root, store = data_dir("sf0.01"), tempfile.mkdtemp(prefix="repair-")
    docs, chunks = ingest.reindexed_tables(spark, root, store)
    first = ingest.repair_index(spark, root, out=store)
    failed = {r.id for r in latest_snapshot(spark, store).read(spark, "unrepaired", first.select("id").schema).collect()}
    new_docs, new_chunks = ingest.reindexed_tables(spark, root, store)
    assert first.count() > len(failed)
    assert new_docs.count() == docs.count() and new_chunks.filter("embedding IS NULL").isEmpty()
    touched = first.select(first.id.alias("doc_id"))
    others = lambda table: rows_of_spark(table.select(chunks.columns).join(touched, "doc_id", "left_anti"))
    assert others(new_chunks) == others(chunks)
    assert {r.id for r in ingest.repair_index(spark, root, out=store).collect()} == failed
