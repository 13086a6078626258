"""Passage and line removal against direct scans of all earlier text."""

import random

import pytest
from pyspark.sql import functions as F

from chunkwise.llm.lines import remove_similar_lines, within_edits
from chunkwise.llm.repeats import remove_repeats


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "b"]) + text[at + rng.randrange(2):]
    return text


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(12)))
        b, most = changed(rng, a, rng.randrange(5)), rng.randrange(4)
        assert within_edits(a.encode(), b.encode(), most) == (edits(a, b) <= most), (a, b, most)


def test_edits_count_characters(spark):
    line = "сегодня 今天天气很好我们去公园散步"
    lines = [line, line[:9] + "明" + line[10:-1], "жз" + line, line[:5] + "🎉" + line[5:], "жзи" + line[::-1]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = remove_similar_lines(docs, blocks=2).collect()
    assert sorted(r.doc_id for r in found if r.n_removed) == [1, 2, 3]


@pytest.mark.parametrize("window, blocks", [(3, 1), (8, 5), (20, 5)])
def test_repeated_passages(spark, window, blocks):
    rng = random.Random(2)
    pool = [[rng.choice("abcdefgh") for _ in range(60)] for _ in range(4)]
    rows = [(100, None), (101, ""), (102, "a b")]
    for doc in range(50):
        words = []
        for _ in range(rng.randrange(4)):
            at = rng.randrange(30)
            words += rng.choice(pool)[at:at + rng.randrange(5, 30)] + [rng.choice("xyz")]
        rows.append((doc, rng.choice([" ", "\n", " \t"]).join(words)))
    expected, seen = {}, set()
    for doc, text in sorted(rows):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - window + 1):
            if tuple(words[at:at + window]) in seen:
                gone |= set(range(at, at + window))
            seen.add(tuple(words[at:at + window]))
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("other"))
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(docs, window, blocks=blocks).collect()} == expected


@pytest.mark.parametrize("most, blocks", [(0, 4), (2, 1), (2, 5)])
def test_similar_lines(spark, most, blocks):
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcdef gh") for _ in range(rng.randrange(8, 40))) for _ in range(20)]
    rows = [(doc, "\n".join(changed(rng, rng.choice(pool), rng.choice([0, 0, 1, 2, 4]))
                            for _ in range(rng.randrange(5)))) for doc in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "}\n \t\n天天\n}"), (104, "天天\n \t\n{")]
    expected, seen = {}, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        kept, lines = [], (text or "").split("\n")
        for line in lines:
            near = line in seen or len(line) >= 12 and any(
                len(s) >= 12 and edits(s, line) <= most for s in seen)
            if not line.strip() or not near:
                kept.append(line)
            seen.append(line)
        expected[doc] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("other"))
    found = remove_similar_lines(docs, most, 12, blocks=blocks)
    assert found.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).count() == remove_similar_lines(docs).count() == 0
