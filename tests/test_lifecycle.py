"""Document lifecycle rules on small tables built here (ids and texts are made up for the test)."""

from datetime import datetime, timezone
import hashlib

from pyspark.sql import Observation, functions as F

from chunkwise.operators import failures, lifecycle
from chunkwise.plans.ingest import receipts

NOW = datetime(2025, 7, 1, tzinfo=timezone.utc)
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
DOC_DDL = ("id string, text string, created_at timestamp, embedding array<float>, status string, "
           "content_hash string, last_error string, updated_at timestamp")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def docs(spark, rows):
    return spark.createDataFrame(rows, DOC_DDL)


def subs(spark, rows):
    return spark.createDataFrame([(s, i, t, T0) for s, i, t in rows],
                                 "seq long, id string, text string, received_at timestamp")


def test_skip_only_ready_with_same_hash(spark):
    stored = docs(spark, [("r", "x", T0, None, "READY", sha("x"), None, T0),
                          ("p", "x", T0, None, "PENDING", sha("x"), "old", T0),
                          ("n", "x", T0, None, "READY", None, None, T0)])
    batch = subs(spark, [(1, "r", "x"), (2, "r", "x\r\n"), (3, "p", "x"), (4, "n", "x"),
                         (5, "other", "x"), (6, None, "x"), (7, "r", None)])
    got = {r.seq: r.unchanged for r in lifecycle.skip_unchanged(batch, stored).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_register_pending_keeps_created_at_and_clears_error(spark):
    stored = docs(spark, [("p", "old", T0, [1.0], "FAILED", sha("old"), "boom", T0),
                          ("r", "same", T0, None, "READY", sha("same"), None, T0)])
    batch = subs(spark, [(1, "p", "new"), (2, "r", "same"), (3, "fresh", "t")])
    out = {r.id: r for r in lifecycle.register_pending(batch, stored, NOW).collect()}
    assert out["p"].status == "PENDING" and out["p"].last_error is None and out["p"].embedding is None
    assert out["p"].created_at.replace(tzinfo=timezone.utc) == T0
    assert out["r"].status == "READY"
    assert out["fresh"].status == "PENDING" and out["fresh"].content_hash == sha("t")


def test_status_updates(spark):
    stored = docs(spark, [("a", "t", T0, None, "PENDING", None, None, T0),
                          ("b", "t", T0, None, "READY", None, "kept", T0)])
    ids = spark.createDataFrame([("a",), ("b",), ("ghost",)], "id string")
    processing = {r.id: r.status for r in lifecycle.mark_processing(stored, ids).collect()}
    assert processing == {"a": "PROCESSING", "b": "READY"}
    ready = {r.id: (r.status, r.last_error) for r in lifecycle.mark_ready(stored, ids).collect()}
    assert ready == {"a": ("READY", None), "b": ("READY", "kept")}
    fail = spark.createDataFrame([("b", "bad")], "id string, error string")
    failed = {r.id: (r.status, r.last_error) for r in lifecycle.mark_failed(stored, fail, NOW).collect()}
    assert failed == {"a": ("PENDING", None), "b": ("FAILED", "bad")}
    assert lifecycle.count_matched(stored, ids, F.col("status") == "PENDING").first().matched == 1
    nobody = spark.createDataFrame([("ghost",)], "id string")
    assert lifecycle.count_matched(stored, nobody).first().matched == 0


def test_all_status_updates_at_once(spark):
    states = ["PENDING", "PROCESSING", "READY", "FAILED", "ERROR"]
    stored = docs(spark, [(f"{kind}-{state}", "t", T0, None, state, None, "kept", T0)
                          for kind in ("picked", "indexed", "failed", "both", "other") for state in states])
    ids = lambda *kinds: stored.select("id").filter(F.split_part("id", F.lit("-"), F.lit(1)).isin(*kinds))
    picked_up = ids("picked", "indexed", "both").withColumn("indexed", ~F.startswith("id", F.lit("picked")))
    failed = ids("failed", "both").withColumn("error", F.lit("bad"))
    matched = Observation()
    once = lifecycle.apply_statuses(stored, picked_up.union(picked_up), failed, NOW, matched).collect()
    steps = lifecycle.mark_processing(stored, picked_up)
    steps = lifecycle.mark_failed(lifecycle.mark_ready(steps, picked_up.filter("indexed")), failed, NOW)
    assert sorted(once) == sorted(steps.select(*stored.columns).collect())
    assert matched.get == {"processing": 3, "ready": 10, "failed": 10}


def test_receipts_follow_seq_order(spark):
    stored = docs(spark, [("r", "x", T0, None, "READY", sha("x"), None, T0)])
    batch = subs(spark, [(1, "r", "x"), (2, "r", "y"), (3, "r", "x"), (4, "", "blank ok")])
    got = {r.seq: r.skipped for r in receipts(batch, stored).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_error_summary_and_dead_letters(spark):
    long = "m" * 600
    rows = [(1, "k1", "v", 1, [("a.B", "outer"), ("java.io.IOException", "  ")], T0),
            (2, "k2", "v", 1, [("x.Y", long)], T0),
            (3, "k3", "v", 1, [], T0),
            (4, None, "{bad", 1, [("org.DeserializationException", "cannot read")], T0),
            (5, "k5", "v", 4, [("x.Z", "fourth")], T0)]
    attempts = spark.createDataFrame(
        rows, "offset long, key string, value string, attempt int, "
              "causes array<struct<type:string,message:string>>, failed_at timestamp")
    errors = {r.offset: r.error for r in failures.summarize_errors(attempts).collect()}
    assert errors[1] == "IOException" and errors[2] == "m" * 500 and errors[3] is None
    dead = {r.offset: (r.attempts, r.error) for r in failures.dead_letter(attempts).collect()}
    assert dead == {4: (1, "cannot read"), 5: (4, "fourth")}
