"""Failed attempts, dead letters and failure health, from the attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chunkwise.config import MAX_ATTEMPTS
from chunkwise.functions.text import summarize_causes

UNDECODABLE = "DeserializationException"


def summarize_errors(attempts: DataFrame) -> DataFrame:
    return attempts.select("offset", "attempt", summarize_causes(F.col("causes")).alias("error"))


def attempt_log(attempts: DataFrame) -> DataFrame:
    """One row per failed attempt with its place in the topic and its short error."""
    return attempts.select("offset", "key", "attempt", "failed_at",
                           summarize_causes(F.col("causes")).alias("error"))


def _undecodable(causes) -> F.Column:
    return F.exists(causes, lambda c: F.endswith(c["type"], F.lit(UNDECODABLE)))


def record_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per offset: its record, last attempt and whether it is a dead letter.

    Dead means the last allowed attempt failed, or a cause shows the record
    could not be decoded (never retried).
    """
    last = F.max_by(F.struct("key", "value", "causes"), "attempt")
    grouped = attempts.groupBy("offset").agg(
        F.max("attempt").alias("attempts"), last.alias("_last"),
        F.bool_or(F.coalesce(_undecodable(F.col("causes")), F.lit(False))).alias("_undecodable"))
    dead = (F.col("attempts") >= max_attempts) | F.col("_undecodable")
    return grouped.select("offset", F.col("_last.key").alias("key"), F.col("_last.value").alias("value"),
                          "attempts", summarize_causes(F.col("_last.causes")).alias("error"),
                          dead.alias("dead"))


def dead_letter(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """``offset, key, value, attempts, error`` for every record that will not be retried."""
    return (record_outcomes(attempts, max_attempts).filter(F.col("dead"))
            .select("offset", "key", "value", "attempts", "error"))


def failed_documents(dead_letters: DataFrame) -> DataFrame:
    """``id, error`` per keyed document of the dead letters; the largest offset wins."""
    winner = F.max_by(F.struct("error"), "offset")
    return (dead_letters.filter(F.col("key").isNotNull()).groupBy(F.col("key").alias("id"))
            .agg(winner.alias("_w")).select("id", "_w.error"))


def failures_by_cause(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per root cause type: failed attempts, failing records and dead letters."""
    root = F.element_at(F.col("causes"), -1)["type"]
    per_attempt = attempts.select("offset", F.when(F.size("causes") > 0, root).alias("cause"))
    dead = record_outcomes(attempts, max_attempts).select("offset", "dead")
    joined = per_attempt.join(dead, "offset", "left")
    return joined.groupBy("cause").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("offset").alias("n_records"),
        F.count_distinct(F.when(F.col("dead"), F.col("offset"))).alias("n_dead"))
