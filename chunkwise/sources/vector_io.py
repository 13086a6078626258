"""Vector literals: ``[x1,x2,...]`` text for loading into (or out of) a vector database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chunkwise.config import DIMS
from chunkwise.functions.vectors import vector_literal

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def literal_pattern(dims: int) -> str:
    """Regex of a literal with exactly `dims` decimal numbers, spaces allowed around each."""
    if dims < 1:
        return r"^\[ *\]\z"
    item = f" *{_NUMBER} *"
    return rf"^\[{item}(?:,{item}){{{dims - 1}}}\]\z"


def export_vectors(chunks: DataFrame) -> DataFrame:
    """``doc_id, chunk_id, vec``; each element is printed so it reads back as the same float."""
    return chunks.select("doc_id", "chunk_id", vector_literal(F.col("embedding")).alias("vec"))


def _elements(vec: Column) -> Column:
    inner = F.substring(vec, 2, F.length(vec) - 2)
    return F.transform(F.split(inner, ","), lambda x: F.trim(x).try_cast("float"))


def reject_reason(vec: Column, dims: int = DIMS) -> Column:
    """Why a literal cannot be loaded, or NULL when it can."""
    parsed = _elements(vec)
    finite = F.forall(parsed, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return (F.when(vec.isNull(), F.lit("null"))
            .when(F.length(F.trim(vec)) == 0, F.lit("empty"))
            .when(~vec.rlike(literal_pattern(dims)),
                  F.when(vec.rlike(r"^\[.*\]$"), F.lit("malformed_or_wrong_length"))
                  .otherwise(F.lit("malformed")))
            .when(~finite, F.lit("not_finite")))


def import_vectors(dump: DataFrame, dims: int = DIMS) -> DataFrame:
    """``doc_id, chunk_id, embedding`` per distinct valid row; elements are the nearest floats."""
    rows = dump.dropDuplicates(["doc_id", "chunk_id", "vec"])
    valid = rows.filter(reject_reason(F.col("vec"), dims).isNull())
    return valid.select("doc_id", "chunk_id", _elements(F.col("vec")).alias("embedding"))


def rejected_vectors(dump: DataFrame, dims: int = DIMS) -> DataFrame:
    """Rows that cannot be loaded, with ``reason``."""
    return (dump.withColumn("reason", reject_reason(F.col("vec"), dims))
            .filter(F.col("reason").isNotNull()))
