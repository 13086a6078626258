"""Published events parse back to their submissions; the distinct-document estimate is bounded."""

import hashlib
import json
from datetime import datetime, timezone

from chunkwise.plans import ingest, upkeep
from chunkwise.sources.events import decode_value
from chunkwise.sources.tables import read_table


def test_published_events_round_trip(spark, root):
    events = {r.seq: r for r in ingest.publish_events(spark, root).collect()}
    subs = read_table(spark, root, "submissions").collect()
    accepted = [s for s in subs if s.id is not None and s.text is not None]
    assert set(events) == {s.seq for s in accepted}
    for s in accepted:
        body = json.loads(events[s.seq].value)
        assert events[s.seq].key == s.id
        assert body["documentId"] == s.id and body["content"] == s.text
        assert body["contentHash"] == hashlib.sha256(s.text.encode()).hexdigest()
        sent = datetime.fromisoformat(body["requestedAt"].replace("Z", "+00:00"))
        assert sent == s.received_at.replace(tzinfo=timezone.utc)


def test_published_events_decode(spark, root):
    from pyspark.sql import functions as F

    events = ingest.publish_events(spark, root)
    decoded = events.select("key", decode_value(F.col("value")).alias("e")).collect()
    assert all(not r.e.corrupt and r.e.doc_id == r.key for r in decoded)


def test_distinct_estimate_within_bound_and_split_free(spark, root):
    exact = upkeep.corpus_size(spark, root).first().n_docs
    estimate = upkeep.approx_corpus_size(spark, root).first().n_docs_est
    assert abs(estimate - exact) <= 0.05 * exact
    from chunkwise.operators.upkeep import approx_corpus_size

    chunks = read_table(spark, root, "doc_chunks")
    assert approx_corpus_size(chunks.repartition(5)).first().n_docs_est == estimate
