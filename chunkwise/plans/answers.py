"""Question answering jobs over logged hits or fresh retrieval."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chunkwise.config import ASK_K, DIMS, MODEL_BATCH, NO_ANSWER
from chunkwise.operators import rag
from chunkwise.operators.search import unusable_questions
from chunkwise.plans import search as search_sql
from chunkwise.session import run_folder
from chunkwise.sources.tables import read_table, store_with_errors, write_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "questions"), read_table(spark, root, "search_hits")


def build_context(spark: SparkSession, root: str) -> DataFrame:
    return rag.build_context(*_inputs(spark, root))


def collect_sources(spark: SparkSession, root: str) -> DataFrame:
    return rag.collect_sources(*_inputs(spark, root))


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    return rag.render_prompts(*_inputs(spark, root))


def generate_answers(spark: SparkSession, root: str, model: Callable | None = None,
                     out: str | None = None) -> DataFrame:
    """Answers to all questions from their logged hits; failed ones are listed in `errors` below `out`."""
    return store_with_errors(spark, rag.generate_answers(*_inputs(spark, root), model=model), "answer_error",
                             out or run_folder(spark, "generate_answers"))


def answer_from_hits(spark: SparkSession, root: str, model: Callable | None = None,
                     out: str | None = None) -> DataFrame:
    """Like :func:`generate_answers`, with each question's context and sources."""
    return store_with_errors(spark, rag.answer_from_hits(*_inputs(spark, root), model=model), "answer_error",
                             out or run_folder(spark, "answer_from_hits"))


def answer_with_model(spark: SparkSession, root: str, model: Callable | None = None,
                      batch_size: int = MODEL_BATCH) -> DataFrame:
    """Answers from a user-supplied chat model, with the prompt and any per-row error."""
    questions, hits = _inputs(spark, root)
    answered = rag.answer(rag.with_hits(questions, rag.distinct_hits(hits)), model, batch_size)
    return answered.select("query_id", "prompt", "answer", "answer_error")


def ask(spark: SparkSession, root: str, embedder: Callable | None = None,
        model: Callable | None = None, dims: int = DIMS, default_k: int = ASK_K,
        out: str | None = None) -> DataFrame:
    """Retrieve, build a cited prompt and answer every question of the table.

    Questions that either model failed are listed with the error in `errors` below `out`.
    """
    answered = rag.ask(read_table(spark, root, "questions"), read_table(spark, root, "doc_chunks"),
                       embedder, model, dims, default_k)
    return store_with_errors(spark, answered, "answer_error", out or run_folder(spark, "ask"))


def ask_from_vectors(spark: SparkSession, root: str, model: Callable | None = None, dims: int = DIMS,
                     default_k: int = ASK_K, out: str | None = None) -> DataFrame:
    """Answer questions from the vectors their clients sent; no text is embedded.

    Questions with a missing or unfit vector go to the table `unusable` below `out`, those
    that the model failed to `errors`.
    """
    questions = read_table(spark, root, "questions")
    out = out or run_folder(spark, "ask_from_vectors")
    write_table(unusable_questions(questions.filter("query is not null"), dims), f"{out}/unusable")
    answered = rag.ask_from_vectors(questions, read_table(spark, root, "doc_chunks"), model, dims, default_k)
    return store_with_errors(spark, answered, "answer_error", out)


# SQL statements of the results above, for DuckDB over the tables
# registered as views under their names; tests compare the jobs with them.

def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_GATHERED = """
WITH h AS (SELECT DISTINCT ON (query_id, rank) * FROM {hits} ORDER BY query_id, rank),
g AS (SELECT query_id,
             string_agg('[source: ' || doc_id || '#' || chunk_id::VARCHAR || ']' || chr(10) || chunk_text,
                        chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY rank) AS context,
             list({{'doc_id': doc_id, 'chunk_id': chunk_id, 'chunk_text': chunk_text,
                   'distance': distance}} ORDER BY rank) AS sources,
             arg_min(chunk_text || ' [' || doc_id || '#' || chunk_id::VARCHAR || ']', rank) AS top
      FROM h GROUP BY query_id),
a AS (SELECT q.query_id, q.query, coalesce(g.context, '') AS context,
             coalesce(g.sources, []) AS sources, g.top
      FROM questions q LEFT JOIN g ON g.query_id = q.query_id WHERE q.query IS NOT NULL)
"""

_LOGGED = _GATHERED.format(hits="search_hits")

CITED_CONTEXT_SQL = _LOGGED + "SELECT query_id, context FROM a"

NESTED_SOURCES_SQL = _LOGGED + "SELECT query_id, sources FROM a"

GROUNDED_PROMPTS_SQL = _LOGGED + f"""
SELECT query_id, {_literal(rag.INSTRUCTIONS + chr(10) + 'Question:' + chr(10))} || query
       || chr(10) || chr(10) || 'Sources:' || chr(10) || context || chr(10) AS prompt FROM a
"""

EXTRACTIVE_ANSWERS_SQL = _LOGGED + f"""
SELECT query_id, coalesce(top, {_literal(NO_ANSWER)}) AS answer FROM a
"""

ANSWERS_FROM_HITS_SQL = _LOGGED + f"""
SELECT query_id, query AS question, context, coalesce(top, {_literal(NO_ANSWER)}) AS answer, sources
FROM a
"""

ASKED_SQL = _GATHERED.format(
    hits=f"({search_sql.nearest_chunks_sql(search_sql.text_questions_sql(ASK_K))})") + f"""
SELECT query_id, query AS question, context, coalesce(top, {_literal(NO_ANSWER)}) AS answer, sources
FROM a
"""

ASKED_WITH_VECTORS_SQL = _GATHERED.format(
    hits=f"({search_sql.nearest_chunks_sql(search_sql.usable_questions_sql(ASK_K))})") + f"""
SELECT query_id, query AS question, context, coalesce(top, {_literal(NO_ANSWER)}) AS answer, sources
FROM a SEMI JOIN (SELECT query_id FROM questions WHERE len(embedding) = {DIMS}) v USING (query_id)
"""
