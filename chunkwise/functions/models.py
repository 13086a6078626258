"""Model calls: embedding and answer generation as Arrow-batched Python tasks.

A model is a plain Python callable that takes a batch of inputs and returns one
output per input. Spark ships batches of rows to it through Arrow, so a hosted
model sees many texts per call, concurrency is capped by the number of
partitions, and a failure is returned as data on its row instead of failing the
job. Two deterministic offline models let every job run without a network:
a feature-hashing embedder and an extractive answerer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, functions as F, types as T

from chunkwise.config import DIMS, MODEL_BATCH, NO_ANSWER

# Tokens of the offline embedder: maximal runs of Unicode letters and digits.
_TOKEN = regex.compile(r"[\p{L}\p{N}]+")

EMBED_RESULT = T.StructType([
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("error", T.StringType()),
])

ANSWER_RESULT = T.StructType([
    T.StructField("answer", T.StringType()),
    T.StructField("error", T.StringType()),
])


class HashingEmbedder:
    """Signed feature hashing (Weinberger et al., 2009) of lower-cased word tokens.

    For each token, h is the first eight hex digits of the MD5 of its UTF-8 bytes;
    the token adds +1 to element ``h mod dims`` when ``h < 2**31`` and -1 otherwise.
    The vector is scaled to unit length; text without tokens gives the zero vector.
    It stands in for a hosted embedding model: equal texts give equal vectors and
    case and punctuation do not matter.
    """

    def __init__(self, dims: int = DIMS):
        self.dims = dims

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        cache: dict[str, tuple[int, float]] = {}
        out = []
        for text in texts:
            vec = np.zeros(self.dims, dtype=np.float64)
            for token in _TOKEN.findall(text.lower()):
                hit = cache.get(token)
                if hit is None:
                    h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
                    hit = (h % self.dims, 1.0 if h < 2 ** 31 else -1.0)
                    cache[token] = hit
                vec[hit[0]] += hit[1]
            norm = np.sqrt(np.dot(vec, vec))
            if norm > 0:
                vec = vec / norm
            out.append(vec.astype(np.float32))
        return out


def extractive_answerer(prompts: Sequence[str], sources: Sequence) -> list[str]:
    """Offline stand-in for a chat model: quote the best source and cite it.

    Returns the rank-1 hit's text, a space and ``[doc_id#chunk_id]``, or the fixed
    no-answer reply when a question has no sources.
    """
    answers = []
    for hits in sources:
        if hits is None or len(hits) == 0:
            answers.append(NO_ANSWER)
        else:
            top = hits[0]
            answers.append(f"{top['chunk_text']} [{top['doc_id']}#{top['chunk_id']}]")
    return answers


def _describe(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def _call(model: Callable, batch_size: int, *inputs: list) -> tuple[list, list]:
    """The model's result or the error of each input, from calls with at most `batch_size` of them.

    After a failed call its inputs are sent one by one, so a bad one only fails itself.
    """
    n = len(inputs[0])
    results: list = [None] * n
    errors: list = [None] * n
    for first in range(0, n, batch_size):
        some = range(first, min(first + batch_size, n))
        try:
            found = list(model(*[values[first:some.stop] for values in inputs]))
            if len(found) != len(some):
                raise ValueError("model returned a different number of results")
            results[first:some.stop] = found
        except Exception:
            for i in some:
                try:
                    results[i] = model(*[values[i:i + 1] for values in inputs])[0]
                except Exception as exc:
                    errors[i] = _describe(exc)
    return results, errors


def embed(text: Column, embedder: Callable[[Sequence[str]], Sequence] | None = None,
          dims: int = DIMS, batch_size: int = MODEL_BATCH) -> Column:
    """struct<embedding, error> for each text, from calls with at most `batch_size` texts.

    A vector of the wrong length is an error, not a result. NULL text gives NULL.
    """
    model = embedder or HashingEmbedder(dims)

    def vectors_of(texts: pd.Series) -> pd.DataFrame:
        present = np.flatnonzero(texts.notna())
        vectors: list = [None] * len(texts)
        errors: list = [None] * len(texts)
        results, failed = _call(model, batch_size, texts.iloc[present].tolist())
        for slot, vec, error in zip(present, results, failed):
            if error is None:
                arr = np.asarray(vec, dtype=np.float32)
                if arr.shape == (dims,):
                    vectors[slot] = arr
                else:
                    error = f"ValueError: expected {dims} values, got {arr.size}"
            errors[slot] = error
        return pd.DataFrame({"embedding": vectors, "error": errors})

    # Vectors are far larger than texts: each call's go to Spark before the next call.
    @F.pandas_udf(EMBED_RESULT)
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for first in range(0, max(len(texts), 1), batch_size):
                yield vectors_of(texts.iloc[first:first + batch_size])

    return _embed(text)


def generate(prompt: Column, sources: Column,
             model: Callable[[Sequence[str], Sequence], Sequence[str]] | None = None,
             batch_size: int = MODEL_BATCH) -> Column:
    """struct<answer, error> for each prompt, from calls with at most `batch_size` prompts.

    Every row is sent, also those without sources. Failures come back per row.
    """
    chat = model or extractive_answerer

    @F.pandas_udf(ANSWER_RESULT)
    def _generate(prompts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        answers, errors = _call(chat, batch_size, prompts.tolist(), hits.tolist())
        return pd.DataFrame({"answer": answers, "error": errors})

    return _generate(prompt, sources)
