"""Vector expressions on ``array<float>`` columns, computed in double.

Sums are left folds over the elements in order, so a value computed here is
bit-for-bit the value the search kernel computes for the same pair.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _d(x: Column) -> Column:
    return x.cast("double")


def _fold(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def has_dims(v: Column, dims: int) -> Column:
    """True when `v` is a non-NULL vector of exactly `dims` non-NULL elements."""
    return (v.isNotNull() & (F.size(v) == dims)
            & F.forall(v, lambda x: x.isNotNull()))


def squared_l2(a: Column | str, b: Column | str) -> Column:
    return _fold(F.zip_with(a, b, lambda x, y: (_d(x) - _d(y)) * (_d(x) - _d(y))))


def l2_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance (not squared); NULL if either side is NULL or lengths differ."""
    a, b = _c(a), _c(b)
    return F.when(F.size(a) == F.size(b), F.sqrt(squared_l2(a, b)))


def dot(a: Column | str, b: Column | str) -> Column:
    return _fold(F.zip_with(a, b, lambda x, y: _d(x) * _d(y)))


def squared_norm(a: Column) -> Column:
    return _fold(F.transform(a, lambda x: _d(x) * _d(x)))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """``1 - dot / (|a| |b|)``; NaN when either vector is zero, NULL when either is NULL."""
    a, b = _c(a), _c(b)
    na, nb = squared_norm(a), squared_norm(b)
    value = F.lit(1.0) - dot(a, b) / (F.sqrt(na) * F.sqrt(nb))
    return (F.when(a.isNull() | b.isNull() | (F.size(a) != F.size(b)), F.lit(None).cast("double"))
            .when((na == 0) | (nb == 0), F.lit(float("nan")))
            .otherwise(value))


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """``dot / (sqrt(|a|^2) sqrt(|b|^2))``; 0.0 when either vector is zero.

    Vectors of different lengths raise an error rather than being padded.
    """
    a, b = _c(a), _c(b)
    na, nb = squared_norm(a), squared_norm(b)
    value = dot(a, b) / (F.sqrt(na) * F.sqrt(nb))
    checked = F.when(F.size(a) != F.size(b),
                     F.raise_error(F.lit("vectors differ in length")).cast("double"))
    return (checked.when((na == 0) | (nb == 0), F.lit(0.0))
            .otherwise(value))


def vector_literal(v: Column) -> Column:
    """Text form ``[x1,x2,...]`` with no spaces, each element as its shortest float text."""
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: x.cast("string")), ","),
                    F.lit("]"))
