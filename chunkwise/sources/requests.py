"""Submissions as the service receives them: files of JSON request bodies, one to a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chunkwise.sources.tables import write_table

REQUEST = "seq long, id string, text string, unreadable string"


def read_requests(spark: SparkSession, path: str, rejects: str) -> DataFrame:
    """Columns seq, id and text of every readable line below `path`.

    A member that is null or missing gives NULL; other members are ignored. Lines
    that can't be read are written unchanged to a table at `rejects`.
    """
    body = F.from_json("value", REQUEST, {"columnNameOfCorruptRecord": "unreadable"})
    lines = spark.read.text(path).withColumn("body", body)
    readable = F.col("body").isNotNull() & F.col("body.unreadable").isNull()
    write_table(lines.filter(~readable).select(F.col("value").alias("line")), rejects)
    return lines.filter(readable).select("body.seq", "body.id", "body.text")
