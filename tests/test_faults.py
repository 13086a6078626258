"""Odd but valid input, failing models and repeated deliveries, with expected values by hand."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chunkwise.config import DEFAULT_NOW
from chunkwise.operators import chunking
from chunkwise.plans import upkeep
from chunkwise.sources.events import decode_value, encode_events
from chunkwise.sources.tables import read_table
from chunkwise.sources.vector_io import reject_reason
from conftest import data_dir


def models():
    """Embedders that workers receive by value, as they can't import this file."""
    def refuse(texts):
        raise ValueError("no service")

    def embed_two(texts):
        return [[float(len(t)), 1.0] for t in texts]

    return refuse, embed_two


refuse, embed_two = models()


def test_long_literal_is_rejected_quickly(spark):
    literal = "[" + ",".join(["1000"] * 63 + ["NaN"]) + "]"
    start = time.perf_counter()
    reason = spark.createDataFrame([(literal,)], "v string").select(reject_reason(F.col("v"), 64)).first()[0]
    assert reason is not None and time.perf_counter() - start < 10


@pytest.mark.parametrize("requested, expected", [
    ("2025-03-01T12:30:00Z", datetime(2025, 3, 1, 12, 30)),
    ("2025-03-01T12:30:00.1234567+02:00", datetime(2025, 3, 1, 10, 30, 0, 123456)),
    ("1740832200.5", datetime(2025, 3, 1, 12, 30, 0, 500000)),
    ("12:30", None), ("2025-03-01", None), ("2025-03-01T12:30:00", None), ("9" * 28, None)])
def test_request_times(spark, requested, expected):
    value = f'{{"documentId":"a","content":"b","requestedAt":"{requested}"}}'
    event = spark.createDataFrame([(value,)], "v string").select(decode_value(F.col("v")).alias("e")).first().e
    assert (event.corrupt, event.requested_at) == (False, expected)


@pytest.mark.parametrize("value, corrupt", [
    ('{"documentId":"a","content":"b"}', False), ('{"documentId":"a","content":"b"} xyz', True),
    ('{"documentId":"a","content":"b","content":"c"}', False),
    ('{"documentId":"a","content":"b"},{"x":1}', True), ('{"documentId":"a"}', True), ("[]", True)])
def test_corrupt_values(spark, value, corrupt):
    event = spark.createDataFrame([(value,)], "v string").select(decode_value(F.col("v")).alias("e")).first().e
    assert event.corrupt is corrupt


def test_event_times_are_utc_in_any_session(spark):
    row = (1, "a", "b", datetime(2025, 7, 1, 23, 30, 5, 42))
    rows = spark.createDataFrame([row], "seq long, id string, text string, received_at timestamp").cache()
    rows.count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert '"requestedAt":"2025-07-01T23:30:05.000042Z"' in encode_events(rows).first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_the_offline_embedder_refuses_ids(spark):
    units = spark.createDataFrame([(1, "failover-guide", "some text")], "unit long, doc_id string, text string")
    outcome = lambda **model: chunking.index_attempt(units, DEFAULT_NOW, **model)[1].first().error
    assert outcome() is not None
    assert outcome(embedder=embed_two, dims=2) is None


def test_failing_model_leaves_stored_chunks(spark):
    root = data_dir("sf0.001")
    before = read_table(spark, root, "doc_chunks")
    after = upkeep.upsert_chunks(spark, root, embedder=refuse)
    assert after.count() == before.count()
    assert after.filter("embedding is null").count() == 0
