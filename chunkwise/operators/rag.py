"""Question answering over retrieved hits: cited context, prompt, answer, sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from chunkwise.config import ASK_K, DIMS, MODEL_BATCH, NO_ANSWER
from chunkwise.functions import models
from chunkwise.functions.vectors import has_dims
from chunkwise.schemas import HIT
from chunkwise.operators.search import knn_chunks, stored_questions

# Fixed instructions at the head of every prompt (our own wording).
INSTRUCTIONS = (
    "You answer questions for a document search service.\n"
    "Answer using ONLY the sources listed below.\n"
    f"If the sources do not contain the answer, reply exactly: \"{NO_ANSWER}\"\n"
    "Cite every source you use as [docId#chunkId] right after the sentence that uses it.\n"
)

CONTEXT_SEPARATOR = "\n\n---\n\n"

SOURCES_TYPE = f"array<struct<{', '.join(f'{f.name}:{f.dataType.simpleString()}' for f in HIT.fields)}>>"


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Logged hits with each (query_id, rank) once; a hit logged twice counts once."""
    return hits.dropDuplicates(["query_id", "rank"])


def asked(questions: DataFrame) -> DataFrame:
    """Questions that carry a text; each gets exactly one answer row."""
    return questions.filter(F.col("query").isNotNull()).select("query_id", "query")


def _block(hit: Column) -> Column:
    return F.concat(F.lit("[source: "), hit["doc_id"], F.lit("#"), hit["chunk_id"].cast("string"),
                    F.lit("]\n"), hit["chunk_text"])


def gather_hits(hits: DataFrame) -> DataFrame:
    """One row per query_id: its hits as an array in rank order, and the cited context."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "doc_id", "chunk_id", "chunk_text",
                                                  "distance")))
    grouped = hits.groupBy("query_id").agg(ranked.alias("_hits"))
    return grouped.select(
        "query_id",
        F.transform("_hits", lambda h: F.struct(h["doc_id"].alias("doc_id"),
                                                h["chunk_id"].alias("chunk_id"),
                                                h["chunk_text"].alias("chunk_text"),
                                                h["distance"].alias("distance"))).alias("sources"),
        F.array_join(F.transform("_hits", _block), CONTEXT_SEPARATOR).alias("context"))


def with_hits(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Questions left-joined to their gathered hits: ``query_id, query, sources, context``.

    A question without hits gets an empty ``sources`` and an empty ``context``.
    """
    joined = asked(questions).join(gather_hits(hits), "query_id", "left")
    return joined.select(
        "query_id", "query",
        F.coalesce(F.col("sources"), F.array().cast(SOURCES_TYPE)).alias("sources"),
        F.coalesce(F.col("context"), F.lit("")).alias("context"))


def prompt_text(question: Column, context: Column) -> Column:
    """The grounded prompt. Plain concatenation keeps braces and % in the data literal."""
    return F.concat(F.lit(INSTRUCTIONS + "\nQuestion:\n"), question, F.lit("\n\nSources:\n"),
                    context, F.lit("\n"))


def build_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    return with_hits(questions, distinct_hits(hits)).select("query_id", "context")


def collect_sources(questions: DataFrame, hits: DataFrame) -> DataFrame:
    return with_hits(questions, distinct_hits(hits)).select("query_id", "sources")


def render_prompts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    ctx = with_hits(questions, distinct_hits(hits))
    return ctx.select("query_id", prompt_text(F.col("query"), F.col("context")).alias("prompt"))


def answer(prepared: DataFrame, model: Callable | None = None, batch_size: int = MODEL_BATCH) -> DataFrame:
    """Add ``prompt``, ``answer`` and ``answer_error`` to rows of :func:`with_hits`.

    The model is called once per question, also when it has no sources; a
    failed call leaves ``answer`` NULL and the error on the row.
    """
    with_prompt = prepared.withColumn("prompt", prompt_text(F.col("query"), F.col("context")))
    result = models.generate(F.col("prompt"), F.col("sources"), model, batch_size)
    return (with_prompt.withColumn("_gen", result)
            .withColumn("answer", F.col("_gen.answer"))
            .withColumn("answer_error", F.col("_gen.error"))
            .drop("_gen"))


def generate_answers(questions: DataFrame, hits: DataFrame,
                     model: Callable | None = None) -> DataFrame:
    """One answer per question, or the error that kept the model from giving it."""
    return answer(with_hits(questions, distinct_hits(hits)), model).select(
        "query_id", "answer", "answer_error")


def answer_from_hits(questions: DataFrame, hits: DataFrame,
                     model: Callable | None = None) -> DataFrame:
    answered = answer(with_hits(questions, distinct_hits(hits)), model)
    return answered.select("query_id", F.col("query").alias("question"), "context", "answer",
                           "sources", "answer_error")


def ask(questions: DataFrame, chunks: DataFrame, embedder: Callable | None = None,
        model: Callable | None = None, dims: int = DIMS, default_k: int = ASK_K) -> DataFrame:
    """Retrieve the nearest chunks of each question's text, then answer with citations.

    A question that couldn't be embedded has no answer (NULL), not a reply that the
    sources don't hold one. ``answer_error`` tells which model failed it, and how.
    """
    embedded = stored_questions(questions, embedder, dims)
    answered = answer(with_hits(questions, knn_chunks(embedded, chunks, dims, default_k)), model)
    failed = embedded.filter(F.col("embed_error").isNotNull()).select(
        "query_id", F.col("embed_error").alias("_failed"))
    return answered.join(failed, "query_id", "left").select(
        "query_id", F.col("query").alias("question"), "context",
        F.when(F.col("_failed").isNull(), F.col("answer")).alias("answer"), "sources",
        F.coalesce("_failed", "answer_error").alias("answer_error"))


def ask_from_vectors(questions: DataFrame, chunks: DataFrame, model: Callable | None = None,
                     dims: int = DIMS, default_k: int = ASK_K) -> DataFrame:
    """Like :func:`ask`, but search with the vector that came with each question.

    Questions whose vector can't be searched give no row (see `unusable_questions`).
    """
    usable = questions.filter(has_dims(F.col("embedding"), dims))
    answered = answer(with_hits(usable, knn_chunks(usable, chunks, dims, default_k)), model)
    return answered.select("query_id", F.col("query").alias("question"), "context", "answer", "sources",
                           "answer_error")
