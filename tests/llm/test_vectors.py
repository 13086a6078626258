"""Near-duplicate vectors and whitening against plain versions on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def odd_rows():
    return [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 5, 1), (9004, [1.0, None, 0.0, 0.0, 0.0], 1),
            (9005, [float("nan")] * 5, 1), (9006, [float("inf")] + [0.0] * 4, 2)]


@pytest.mark.parametrize("block_rows", [3, 40, 1024])
def test_near_vectors_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 5))
    vectors = [(c + rng.normal(scale=0.07, size=5) * rng.random()) * 10.0 ** rng.integers(-3, 4)
               for c in centres for _ in range(12)]
    vectors += vectors[:40] + [vectors[3]] * 30
    rows = [(i, [float(x) for x in np.float32(v)], int(i % 3) if i % 11 else None) for i, v in enumerate(vectors)]
    rows += odd_rows() + [(9007, [1.0, 2.0], 1), (9008, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in neighbours.near_duplicates(
        spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("own")), block_rows=block_rows).collect()}
    links = {row[0]: set() for row in rows}
    for i, v, label in rows[:-8]:
        for j, w, other in rows[:i]:
            if label is not None and label == other:
                if np.dot(v, w) / math.sqrt(np.dot(v, v) * np.dot(w, w)) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    links[9007], links[9008] = {9008}, {9007}
    assert len(found) == len(rows)
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links[i]), min(reached), i == min(reached))


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 5)) @ np.diag([3, 1, 0.5, 0.01, 0]) + 4
    rows = [(i, [float(x) for x in np.float32(v)], 1) for i, v in enumerate(vectors)]
    rows.append((400, rows[0][1], 1))
    clean = np.floor(np.array([r[1] for r in rows]) * 1024) + 100_000
    found = whitening.whiten(spark.createDataFrame(rows + odd_rows()[:2] + odd_rows()[3:], SCHEMA)
                             .withColumn("x", F.lit("own"))).toPandas()
    variance, axes = np.linalg.eigh(np.cov(clean.T, bias=True))
    variance, axes = variance[::-1][:4], axes[:, ::-1][:, :4]
    assert sorted(set(found["component"])) == [1, 2, 3, 4]  # the last dimension is constant
    total = [int(s) for s in clean.sum(axis=0)]
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (clean - clean.mean(axis=0)) @ axes / np.sqrt(variance)
    assert np.allclose(np.abs(wide), np.abs(expected), rtol=1e-6, atol=1e-7)
    assert np.allclose(np.cov(wide.T, bias=True), np.eye(4), atol=1e-9) and found["identity_error"].max() < 1e-9
    for row in found[found["component"] == 1].itertuples():
        assert row.deviation == sum((len(rows) * int(x) - s) ** 2 for x, s in zip(clean[row.vec_id], total))
        assert row.n == 401 and math.isclose(row.explained, variance[0] / variance.sum(), rel_tol=1e-9)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.near_duplicates(none).count() == whitening.whiten(none).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3, SCHEMA)).count() == 0
