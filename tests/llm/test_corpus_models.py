"""Learned operators: language-model scores and quality rules."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chunkwise.llm import quality, scoring
from chunkwise.llm.scoring import score_documents


def test_scores(spark):
    rows = [(i, " ".join(["The cat sat", "the dog ran", "a cat ran"][(i + j) % 3] for j in range(i % 7)))
            for i in range(60)] + [(60, None), (61, "unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    found = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 5 == 1, blocks=3).collect()}
    tokens = {doc: [*(text or "").lower().split(), None] for doc, text in rows}
    counts = Counter(t for doc, own in tokens.items() if doc % 5 != 1 for t in own)
    size = sum(counts.values())
    for doc, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (size + 0.1 * (len(counts) + 1))) for t in own)
        row = found[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), size)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held_out = [r for r in found.values() if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_unseen_pairs_have_finite_scores(spark):
    docs = spark.createDataFrame([(1, "a b " * 500), (2, "a a"), (3, "b b b a")], "doc_id long, text string")
    scores = [r.score for r in score_documents(docs, F.col("doc_id") > 1).collect()]
    assert len(scores) == 3 and all(math.isfinite(s) and s < 0 for s in scores)


def test_totals_exceed_32_bits():
    keys, counts = np.array([5, 6, 5], np.uint64), np.array([3 << 30, 1, 3 << 30], np.uint32)
    assert scoring._totals(keys, counts).tolist() == [6 << 30, 1, 6 << 30]


def test_text_counts(spark):
    text = "a b c d e\na b c d e\n\né# $x\n \n"
    counts = spark.createDataFrame([(text,), (None,)], "t string").select(
        quality.text_counts("t").alias("c")).select("c.*").collect()
    assert tuple(counts[0])[:5] == (12, 14, 2, 1, 10)
    assert tuple(counts[1])[:5] == (0, 0, 0, 0, 0)


def test_rules_find_what_separates(spark):
    rng = np.random.default_rng(4)
    values = {"x": rng.random(3000), "y": rng.random(3000)}
    bad = ((values["x"] > 0.8) & (values["y"] < 0.5)) | (values["y"] > 0.95)
    rules = quality.learn_rules(values, bad)
    rows = spark.createDataFrame([(float(x), float(y)) for x, y in zip(values["x"], values["y"])],
                                 "x double, y double")
    kept = [r[0] for r in rows.select(quality.keeps(rules, {c: F.col(c) for c in "xy"})).collect()]
    assert np.mean(np.array(kept) == ~bad) > 0.98


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(50)))), (None, None), (2, "too short")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.doc_id for r in quality.keep_good(docs, labels).collect()] == [1]
