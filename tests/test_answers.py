"""Context, prompt and answer rules (question texts are made up for the test)."""

from chunkwise.config import NO_ANSWER
from chunkwise.operators import rag


def test_context_prompt_and_answer(spark):
    questions = spark.createDataFrame([(1, "What is {x} 100%?"), (2, "No hits?"), (3, None)],
                                      "query_id long, query string")
    hits = spark.createDataFrame(
        [(1, 1, "d1", 1, "Second part.", 0.1), (1, 2, "d1", 0, "First part.", 0.2),
         (1, 2, "d1", 0, "First part.", 0.2), (9, 1, "zz", 0, "ignored", 0.0)],
        "query_id long, rank int, doc_id string, chunk_id int, chunk_text string, distance double")
    rows = {r.query_id: r for r in rag.answer_from_hits(questions, hits).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].context == "[source: d1#1]\nSecond part.\n\n---\n\n[source: d1#0]\nFirst part."
    assert rows[1].answer == "Second part. [d1#1]"
    assert [s.chunk_id for s in rows[1].sources] == [1, 0]
    assert rows[2].context == "" and rows[2].sources == [] and rows[2].answer == NO_ANSWER
    prompts = {r.query_id: r.prompt for r in rag.render_prompts(questions, hits).collect()}
    assert prompts[1].endswith("Question:\nWhat is {x} 100%?\n\nSources:\n" + rows[1].context + "\n")
    assert NO_ANSWER in prompts[2]


def test_model_errors_stay_on_their_row(spark):
    questions = spark.createDataFrame([(1, "a"), (2, "boom")], "query_id long, query string")
    hits = spark.createDataFrame([], "query_id long, rank int, doc_id string, chunk_id int, "
                                     "chunk_text string, distance double")

    def flaky(prompts, sources):
        if any("boom" in p for p in prompts):
            raise RuntimeError("model unavailable")
        return ["fine" for _ in prompts]

    rows = {r.query_id: r for r in rag.answer(rag.with_hits(questions, hits), flaky).collect()}
    assert rows[1].answer == "fine" and rows[1].answer_error is None
    assert rows[2].answer is None and "model unavailable" in rows[2].answer_error
