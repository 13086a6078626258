"""Quality rules: an ordered list of threshold conditions learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.common import (SPACE, buffers, find_words, hash_words, inside, join_hashes,
                                  text_pieces, utf8, window_hashes)

REPEAT_WINDOW = 5
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_distinct_words", "n_digits", "n_capitals", "n_punctuation"]
_STATS = ", ".join(f"{name}: long" for name in _COUNTS)


def _marks(characters: str) -> np.ndarray:
    mask = np.zeros(256, dtype=np.int64)
    mask[list(characters.encode())] = 1
    return mask


_CHARACTERS = (np.arange(256) & 0xC0 != 0x80).astype(np.int64) - SPACE
_BYTE_SUMS = np.stack([_CHARACTERS, _marks("#*$%&|<>"), _marks("0123456789"),
                       _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marks(".,;:!?'\"()-")], axis=1)


def text_counts(text: str | Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    n_repeat_words are the words inside five-word windows found at least twice in the
    text; n_dup_lines are lines with a word that equal an earlier line.
    """
    @F.arrow_udf(f"struct<{_STATS}>")
    def count(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        parts = [_count(piece.column(0)) for piece in text_pieces(batch, "text")]
        table = np.concatenate([np.zeros((0, len(_COUNTS)), np.int64), *parts])
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T.copy()], names=_COUNTS)

    return count(utf8(text))


def _count(texts: pa.Array) -> np.ndarray:
    data, rows = buffers(texts)
    starts, ends, first = find_words(data, rows)
    words = hash_words(data, starts, ends)
    row_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[first])

    kept = np.flatnonzero(inside(first, REPEAT_WINDOW))
    windows = join_hashes(window_hashes(words, REPEAT_WINDOW)[kept], row_of[kept])
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    again = kept[times[which] > 1]
    np.add.at(change, again, 1)
    np.add.at(change, again + REPEAT_WINDOW, -1)
    new = np.zeros(len(words), dtype=bool)
    new[np.unique(join_hashes(words, row_of), return_index=True)[1]] = True

    lines = []
    for text in texts:
        own = [line for line in text.as_py().split(b"\n") if line.strip()]
        lines.append((len(own), len(own) - len(set(own))))
    lines = np.array(lines, np.int64).reshape(-1, 2)
    chars = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(rows[:-1], rows[1:])],
                     np.int64).reshape(-1, 256) @ _BYTE_SUMS
    return np.stack([np.diff(first), chars[:, 0], chars[:, 1], lines[:, 1],
                     per_row(np.cumsum(change)[:-1] > 0), lines[:, 0], per_row(new),
                     chars[:, 2], chars[:, 3], chars[:, 4]], axis=1)


def features(counts: Column) -> dict[str, Column]:
    """The numbers that rules compare with thresholds: rates, so that length matters little."""
    words = F.greatest(counts.n_words, F.lit(1))
    chars = F.greatest(counts.word_chars, F.lit(1))
    return {
        "n_words": counts.n_words.cast("double"),
        "mean_word_chars": counts.word_chars / words,
        "symbols_per_word": counts.n_symbols / words,
        "duplicate_lines": counts.n_dup_lines / F.greatest(counts.n_lines, F.lit(1)),
        "repeated_words": counts.n_repeat_words / words,
        "distinct_words": counts.n_distinct_words / words,
        "words_per_line": counts.n_words / F.greatest(counts.n_lines, F.lit(1)),
        "digits_per_char": counts.n_digits / chars,
        "capitals_per_char": counts.n_capitals / chars,
        "punctuation_per_word": counts.n_punctuation / words,
    }


@dataclass(frozen=True)
class Condition:
    """`feature` is at least `threshold`, or at most it."""

    feature: str
    at_least: bool
    threshold: float

    def holds(self, values):
        """For a dict of columns or of arrays."""
        value = values[self.feature]
        return value >= self.threshold if self.at_least else value <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
                min_rows: int = 5, max_conditions: int = 4, seed: int = 1) -> list[Rule]:
    """Sequential covering: rules that each find bad rows the rules before them missed.

    Two thirds of the rows grow a rule, condition by condition, by information gain.
    The rest prune it: conditions are dropped from its end while that doesn't lower
    the rule's worth on rows it wasn't grown on. Learning stops at the first rule that
    covers under `min_rows` rows or is right about less than `precision` of them.
    """
    rules: list[Rule] = []
    grows = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), dtype=bool)
    while (left & bad & grows).any():
        rule = _grow(values, bad, left & grows, max_conditions)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)),
                   key=lambda r: _worth(r, values, bad, left & ~grows))
        covered = left & _covers(rule, values, len(bad))
        if covered.sum() < min_rows or bad[covered].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covers(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, dtype=bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _worth(rule: Rule, values, bad: np.ndarray, among: np.ndarray) -> float:
    covered = among & _covers(rule, values, len(bad))
    hits = (covered & bad).sum()
    return (2 * hits - covered.sum()) / max(1, covered.sum()) if covered.any() else -1.0


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray,
          max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and (among & ~bad).any():
        before = np.log2(bad[among].mean())
        best, gain = None, 1e-9
        for name, column in values.items():
            order = np.argsort(column[among], kind="stable")
            value, hit = column[among][order], bad[among][order]
            for at_least in (False, True):
                if at_least:
                    value, hit = value[::-1], hit[::-1]
                hits, rows = np.cumsum(hit), np.arange(1, len(hit) + 1)
                gains = hits * (np.log2(np.maximum(hits, 0.5) / rows) - before)
                cuts = np.flatnonzero(value[1:] != value[:-1])  # equal values stay together
                if len(cuts) and gains[cuts].max() > gain:
                    cut = cuts[gains[cuts].argmax()]
                    gain = gains[cut]
                    best = Condition(name, at_least, float((value[cut] + value[cut + 1]) / 2))
        if best is None:
            break
        rule += (best,)
        among = among & best.holds(values)
    return rule


def keeps(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The rules as one conditional expression: the first that holds rejects the row."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        found = F.lit(True)
        for condition in rule:
            found = found & condition.holds(values)
        verdict = verdict.when(found, False)
    return verdict.otherwise(True)


def labelled_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality",
                   max_labels: int = 20_000) -> list[Rule]:
    """Learn from at most `max_labels` labelled documents, chosen by a hash of their ids.

    A label of 0 marks a bad document. Labels without an id or value are ignored, and so
    are documents that the base check rejects anyway.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(max_labels))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "label", text_counts("text").alias("counts"))
            .filter(~_base_failed(F.col("counts")))
            .select("id", "label", *[c.alias(n) for n, c in features(F.col("counts")).items()])
            .orderBy("id", "label", "n_words").limit(2 * max_labels).toPandas())
    names = list(features(F.col("counts")))
    return learn_rules({n: rows[n].to_numpy(float) for n in names}, rows["label"].to_numpy() == 0)


def _base_failed(counts: Column) -> Column:
    return (counts.n_words < 10) | (100 * counts.n_repeat_words > 20 * counts.n_words)


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Each row as struct `row`, with its `counts`, `base_failed` and `kept`.

    The base check rejects texts of under ten words and texts with over a fifth of
    their words in repeated windows; the rules judge the others.
    """
    counts = F.col("counts")
    return (docs.select(F.struct("*").alias("row"), text_counts(text_col).alias("counts"))
            .withColumn("base_failed", _base_failed(counts))
            .withColumn("kept", ~F.col("base_failed") & keeps(rules, features(counts))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base check and rules learned from `labels`.

    All columns stay. Null and empty texts fail; repeated rows get the same verdict;
    without usable labels only the base check applies.
    """
    return judge(docs, labelled_rules(docs, labels)).filter("kept").select("row.*")
