"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns what the next one works on. `root` is a
folder of tables; the stages read `labels` and `benchmark` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm import leaks, lines, packing, quality, simhash
from chunkwise.llm.common import stored
from chunkwise.llm.queries import table, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the base check or the learned quality rules reject."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; documents with nothing left go."""
    kept = lines.remove_similar_lines(docs).filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.drop_leaked(docs, table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of the remaining documents in sequences of 2048."""
    return packing.pack(packing.tokenised_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`, each result stored before the next stage reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
