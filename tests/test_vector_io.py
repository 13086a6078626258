"""Vector literals: export then import is the identity; malformed literals are rejected."""

from chunkwise.sources import vector_io


def test_round_trip(spark, root):
    from chunkwise.sources.tables import read_table

    chunks = read_table(spark, root, "doc_chunks")
    literals = vector_io.export_vectors(chunks).withColumnRenamed("vec", "vec")
    back = vector_io.import_vectors(literals, dims=64)
    original = sorted((r.doc_id, r.chunk_id, tuple(r.embedding)) for r in chunks.collect())
    loaded = sorted((r.doc_id, r.chunk_id, tuple(r.embedding)) for r in back.collect())
    assert original == loaded


def test_rejects(spark):
    rows = [("a", 0, "[1, 2.5e-1,3]"), ("b", 0, None), ("c", 0, ""), ("d", 0, "[]"),
            ("e", 0, "[1,2"), ("f", 0, "[1,NaN,3]"), ("g", 0, "[1,2]"), ("h", 0, "[1,1e999,3]"),
            ("i", 0, "[1,,3]"), ("a", 0, "[1, 2.5e-1,3]")]
    dump = spark.createDataFrame(rows, "doc_id string, chunk_id int, vec string")
    ok = vector_io.import_vectors(dump, dims=3).collect()
    assert [(r.doc_id, list(r.embedding)) for r in ok] == [("a", [1.0, 0.25, 3.0])]
    reasons = {r.doc_id for r in vector_io.rejected_vectors(dump, dims=3).collect()}
    assert reasons == {"b", "c", "d", "e", "f", "g", "h", "i"}
