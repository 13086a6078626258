"""Tables that change together: each version of them is published by one small row.

A store is a folder. The tables of a new version are written below it first. Then one
row that names them all is added to the store's manifest, as a single file that Spark
moves into place when it is complete. Readers take the newest row, so they see every
table of a version or none of it, and a job that stops before that row leaves the version
before in use. Nothing is overwritten: running readers keep their tables. One job at a
time may write to a store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from chunkwise.sources.tables import write_table

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("through", T.LongType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType()))])


@dataclass(frozen=True)
class Snapshot:
    """One version: where its tables lie, and the last stream batch they cover, if any."""

    version: int
    tables: dict[str, str]
    through: int | None = None

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.tables[name])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`; one that was never written has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, store: str, before: int | None = None) -> Snapshot | None:
    """The newest version in `store`; with `before`, the newest that covers only earlier batches."""
    rows = read_or_empty(spark, f"{store}/manifest", _MANIFEST)
    if before is not None:
        rows = rows.filter(F.col("through") < before)
    row = rows.orderBy(F.desc("version")).first()
    return row and Snapshot(row.version, row.tables, row.through)


def publish_snapshot(spark: SparkSession, store: str, tables: dict[str, DataFrame],
                     through: int | None = None,
                     partition_by: dict[str, list[str]] | None = None) -> Snapshot:
    """Write `tables` as the store's next version and switch readers to all of them at once.

    `partition_by` names the columns by which a table's folders are laid out.
    """
    before = latest_snapshot(spark, store)
    version = before.version + 1 if before else 1
    folder = f"{store}/version-{version}-{uuid.uuid4().hex[:12]}"  # a stopped job may have left one
    places = {name: f"{folder}/{name}" for name in tables}
    for name, table in tables.items():
        write_table(table, places[name], partition_by=(partition_by or {}).get(name))
    (spark.createDataFrame([(version, through, places)], _MANIFEST).coalesce(1)
     .write.mode("append").parquet(f"{store}/manifest"))
    return Snapshot(version, places, through)
