"""Secrets in texts: credential patterns and strings that look random, with their places.

Everything here is a Spark expression, so texts never leave the JVM.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each kind: what its matches look like, and how long the part that counts must be.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 24
_STRETCH = 200  # characters of a long string that are scanned together
# Candidates of each character class, and the bits per character that a random window has.
CLASSES = {
    "hex": (r"(?<![A-Za-z0-9])(?=[0-9A-Fa-f]*[0-9])(?=[0-9A-Fa-f]*[A-Fa-f])[0-9A-Fa-f]{24,}"
            r"(?![A-Za-z0-9])", 3.0),
    "base64": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}",
               4.0),
    "lower": (r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{24,}(?![A-Za-z0-9])", 3.7),
}
# Strings that look random but are public: samples, alphabets, UUIDs, words joined by marks.
ALLOWED = (r"EXAMPLE|(?i:abcdefghijklm|0123456789)"
           r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|^([A-Za-z]+|[0-9]{1,4})([-_/+]([A-Za-z]+|[0-9]{1,4}))+$")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: str = ALLOWED) -> DataFrame:
    """For every row its id and `secrets`: (start, rank, end, kind), ordered by start.

    Places are code points, ends exclusive; `rank` is the place of the kind in KINDS.
    Matches of one kind don't overlap. Kind `entropy` marks what no other kind covers:
    the part of a candidate string whose sliding windows reach their class's entropy,
    unless the string fits `allowed`.

    Null and empty texts have no secrets, repeated rows are judged one by one, other
    columns are ignored.
    """
    text = F.col("text")
    value_length = lambda found: F.length(F.regexp_extract(found, ASSIGN, 1))
    found = (docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .withColumn("assign", _matches(text, ASSIGN, 0))
             .withColumn("access", _matches(text, ACCESS, 1))
             .withColumn("hex", _matches(text, HEX, 2))
             .withColumn("assign", F.filter("assign", lambda m: value_length(m.found) >= 6))
             .withColumn("known", F.concat("assign", "access", "hex")))
    for name, (pattern, bits) in CLASSES.items():
        # What lies inside a known span can't add one.
        apart = F.filter(_matches(text, pattern, 3), lambda m: ~F.exists(
            "known", lambda k: (k.start <= m.start) & (m.end <= k.end)))
        found = found.withColumn(f"random_{name}", _random_parts(apart, bits, allowed))
    apart_from = lambda others: lambda m: ~F.exists(others, lambda k: (k.start < m.end) & (m.start < k.end))
    # Candidates in lower case may be parts of those in mixed case.
    found = found.withColumn("random_lower", F.filter("random_lower", apart_from("random_base64")))
    random = F.filter(F.concat(*[f"random_{name}" for name in CLASSES]), apart_from("known"))
    spans = F.transform(F.concat("known", F.array_distinct(random)), lambda m: F.struct(
        m.start, m.rank, m.end, F.element_at(F.array(*map(F.lit, KINDS)), m.rank + 1).alias("kind")))
    return found.select(id_col, F.array_sort(spans).alias("secrets"))


def _span(start: Column, end: Column, rank: int | Column, found: Column) -> Column:
    rank = F.lit(rank) if isinstance(rank, int) else rank
    return F.struct(start.cast("long").alias("start"), rank.alias("rank"),
                    end.cast("long").alias("end"), found.alias("found"))


def _matches(text: Column, pattern: str, rank: int) -> Column:
    """All matches with their places, from the lengths of the matches and of what lies between."""
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,found:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("before"))
    located = F.aggregate(
        steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")),
        lambda so_far, step: F.struct(
            (so_far["at"] + F.length(step["before"]) + F.length(step["found"])).alias("at"),
            F.concat(so_far["spans"], F.array(_span(
                so_far["at"] + F.length(step["before"]),
                so_far["at"] + F.length(step["before"]) + F.length(step["found"]),
                rank, step["found"]))).alias("spans")),
        lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), located).otherwise(none)


def _added(count: Column) -> Column:
    """By how much c * log2(c) grows when one more character joins `count` equal ones."""
    weights = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 1)]
    return F.get(F.array(*[F.lit(b - a) for a, b in itertools.pairwise(weights)]), count)


def _random_parts(candidates: Column, bits: float, allowed: str) -> Column:
    """Of each candidate, the stretch from its first random window to the end of its last."""
    judged = F.transform(
        F.filter(candidates, lambda m: ~F.regexp_like(m.found, F.lit(allowed))),
        lambda m: F.struct(m.alias("match"), _random_windows(m.found, bits).alias("windows")))
    return F.transform(
        F.filter(judged, lambda j: F.exists(j.windows, lambda w: w.first.isNotNull())),
        lambda j: _span(j.match.start + F.array_min(j.windows.first),
                        j.match.start + F.array_max(j.windows.last) + WINDOW, 3, F.lit("")))


def _random_windows(string: Column, bits: float) -> Column:
    """For each stretch of a string, the first and last offset of a window that looks random.

    Those windows have at least `bits` of Shannon entropy per character. With c the
    count of each character, a window's entropy is log2(WINDOW) less the sum of
    c * log2(c) over WINDOW. Moving on by one character changes two counts, so the sum is
    carried along. Stretches share no window; each brings the start of the next one.
    """
    most = WINDOW * (F.log2(F.lit(float(WINDOW))) - bits) + 1e-9
    parts = F.regexp_extract_all(string, F.lit(f".{{1,{_STRETCH}}}"), F.lit(0))
    following = F.concat(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")))
    stretches = F.transform(F.arrays_zip(parts.alias("part"), following.alias("next")),
                            lambda s, i: F.struct((i * _STRETCH).alias("offset"), F.concat(
                                s.part, F.left(s.next, F.lit(WINDOW - 1))).alias("part")))
    return F.transform(stretches, lambda s: _scan(s.part, s.offset, most))


def _scan(part: Column, offset: Column, most: Column) -> Column:
    at = lambda i: F.substr(part, i, F.lit(1))

    def count(window: Column, character: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, character, F.lit("")))

    def enter(total: Column, i: Column) -> Column:
        before = count(F.substr(part, F.greatest(i - WINDOW + 1, F.lit(1)),
                                F.least(i - 1, F.lit(WINDOW - 1))), at(i))
        return total + _added(before)

    def leave(total: Column, i: Column) -> Column:
        gone = F.greatest(i - WINDOW, F.lit(1))
        before = count(F.substr(part, gone, F.lit(WINDOW)), at(gone))
        return F.when(i > WINDOW, total - _added(before - 1)).otherwise(total)

    def step(so_far: Column, i: Column) -> Column:
        hit = F.when((i >= WINDOW) & (so_far.total <= most), offset + i - WINDOW)
        return F.struct(so_far.total.alias("total"), F.coalesce(so_far.first, hit).alias("first"),
                        F.coalesce(hit, so_far.last).alias("last"))

    none = F.lit(None).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), F.length(part)),
        F.struct(F.lit(0.0).alias("total"), none.alias("first"), none.alias("last")),
        lambda so_far, i: F.element_at(F.transform(F.array(F.struct(
            enter(leave(so_far.total, i), i).alias("total"), so_far.first.alias("first"),
            so_far.last.alias("last"))), lambda moved: step(moved, i)), 1),
        lambda done: F.struct(done.first.alias("first"), done.last.alias("last")))
