"""Read and write the service's tables as Parquet with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chunkwise import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` below `root` (a folder of ``<name>.parquet`` entries)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream; new files dropped into it arrive as new batches.

    A table stored as a single file is addressed through a one-name glob, which
    the file source accepts where it refuses a plain file path.
    """
    path = table_path(root, name)
    if os.path.isfile(path):
        parent, base = os.path.split(path)
        path = f"{parent}/{{{base}}}"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as Parquet. Callers never overwrite a path the same plan reads."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back, cutting the lineage at a stored table.

    Used where a plan would otherwise call a model twice or re-run a long chain.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_with_errors(spark: SparkSession, df: DataFrame, error: str, out: str) -> DataFrame:
    """Write the results of a model once, and the rows it failed also to the table ``errors`` below `out`.

    Returns the stored rows without the column `error`.
    """
    stored = materialize(spark, df, f"{out}/results")
    write_table(stored.filter(stored[error].isNotNull()), f"{out}/errors")
    return stored.drop(error)
