"""Chunker rules and laws on small texts built here, including odd ones."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from chunkwise.functions.text import chunks, paragraphs
from chunkwise.operators.chunking import chunk_documents

CASES = [
    ("A.\n\nB.", 1200, ["A.", "B."]),
    ("a\r\n\r\nb", 1200, ["a", "b"]),
    ("a\n \t\n\n\nb", 1200, ["a", "b"]),
    ("a\nb", 1200, ["a\nb"]),
    ("a\r\rb", 1200, ["a\r\rb"]),
    ("", 5, []),
    (" \n\t\n ", 5, []),
    ("abcdefghij", 4, ["abcd", "efgh", "ij"]),
    ("abcdefgh", 4, ["abcd", "efgh"]),
    ("abc def", 4, ["abc", "def"]),
    ("ab      cd", 3, ["ab", "", "c", "d"]),
    ("\t\x01a\x01\t", 5, ["a"]),
    ("a\n\xa0\nb", 9, ["a\n\xa0\nb"]),
    ("a\U0001F600b", 2, ["a\U0001F600", "b"]),
]


def _chunk(spark, text, limit):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(chunks(F.col("t"), limit).alias("c")).first()["c"]


@pytest.mark.parametrize("text,limit,expected", CASES)
def test_chunk_cases(spark, text, limit, expected):
    assert _chunk(spark, text, limit) == expected


def test_paragraphs_keep_single_newline(spark):
    df = spark.createDataFrame([("x\ny\n\n\n z \n\n",)], "t string")
    assert df.select(paragraphs(F.col("t")).alias("p")).first()["p"] == ["x\ny", "z"]


def test_null_and_blank_texts_give_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   "), (4, "ok")], "seq long, text string")
    rows = chunk_documents(df).collect()
    assert [(r.seq, r.chunk_id, r.chunk_text) for r in rows] == [(4, 0, "ok")]


def _expected_chunks(text: str, limit: int) -> list[str]:
    """Straightforward statement of the rule, used as a brute-force check."""
    import re

    def strip(s: str) -> str:
        return s.strip("".join(chr(c) for c in range(0x21)))

    parts = re.split("\n[ \t\n\x0b\f\r]*\n", strip(text.replace("\r\n", "\n")))
    out = []
    for part in (strip(p) for p in parts):
        if part:
            out.extend(strip(part[i:i + limit]) for i in range(0, len(part), limit))
    return out


alphabet = st.sampled_from(list("ab \n\t\r\x0b\f\xa0é") + ["\U0001F600"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet, max_size=40), min_size=1, max_size=8),
       st.integers(min_value=1, max_value=7))
def test_chunk_laws(spark, texts, limit):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, text string")
    got = {}
    for r in chunk_documents(df, limit).collect():
        got.setdefault(r.seq, []).append((r.chunk_id, r.chunk_text))
    for i, text in enumerate(texts):
        pieces = [c for _, c in sorted(got.get(i, []))]
        assert [cid for cid, _ in sorted(got.get(i, []))] == list(range(len(pieces)))
        assert all(len(p) <= limit for p in pieces)
        assert pieces == _expected_chunks(text, limit)
        kept = "".join(ch for ch in "".join(pieces) if ord(ch) > 0x20)
        assert kept == "".join(ch for ch in text if ord(ch) > 0x20)
