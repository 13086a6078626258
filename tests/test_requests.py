"""Files of request bodies, readable and not; the bodies are made up for the test."""

from chunkwise.sources.requests import read_requests

BODIES = ['{"seq":1,"id":"a","text":"x\\r\\ny\\u0001"}', '{"text":"","other":[1],"seq":2,"id":null}',
          '{"seq":3}', '{"seq":4,"id":"a","te', "no json"]


def test_unreadable_bodies_are_set_aside(spark, tmp_path):
    (tmp_path / "bodies").write_text("\n".join(BODIES))
    found = read_requests(spark, str(tmp_path / "bodies"), str(tmp_path / "rejects"))
    assert sorted(map(tuple, found.collect())) == [(1, "a", "x\r\ny\x01"), (2, None, ""), (3, None, None)]
    assert {r.line for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} == set(BODIES[3:])
