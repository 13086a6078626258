"""Distance functions and search orders on hand-made vectors, including zero and NULL ones."""

import math

import pytest
from pyspark.sql import functions as F

from chunkwise.functions.vectors import cosine_distance, cosine_similarity, l2_distance

DOCS = [("a", [1.0, 0.0, 0.0]), ("b", [0.0, 1.0, 0.0]), ("c", [-1.0, 0.0, 0.0]),
        ("d", [2.0, 0.0, 0.0]), ("z", [0.0, 0.0, 0.0]), ("n", None)]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, f"text {i}", "READY", v) for i, v in DOCS],
                                 "id string, text string, status string, embedding array<float>")


@pytest.fixture()
def query(spark):
    return spark.createDataFrame([(1, 10, [1.0, 0.0, 0.0])], "query_id long, k int, embedding array<float>")


def test_pairwise_values(spark, docs):
    q = F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)).cast("array<float>")
    rows = {r.id: r for r in docs.select("id", l2_distance("embedding", q).alias("l2"),
                                         cosine_distance("embedding", q).alias("cd"),
                                         cosine_similarity("embedding", q).alias("cs")).collect()}
    assert rows["b"].l2 == pytest.approx(math.sqrt(2))
    assert rows["z"].l2 == 1.0 and math.isnan(rows["z"].cd) and rows["z"].cs == 0.0
    assert rows["c"].cd == 2.0 and rows["d"].cs == 1.0
    assert rows["n"].l2 is None and rows["n"].cd is None
