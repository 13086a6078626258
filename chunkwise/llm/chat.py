"""Chat formatting with any template, and the places of its turns found by rendering alone."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

# A control string, or one with backslashes after its first character.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    r"""Put a backslash into every control string: `[INST]` becomes `[\INST]`."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def inst_template(turns: Sequence[Turn]) -> str:
    """`<s>[INST] role [/INST] text</s>` for each turn; control strings in texts are escaped."""
    return "".join(f"<s>[INST] {escape(role)} [/INST] {escape(text)}</s>" for role, text in turns)


class Place(NamedTuple):
    start: int
    end: int
    text_start: int
    text_end: int


def locate(template: Template, turns: Sequence[Turn]) -> tuple[str, list[Place], bool]:
    """Render a conversation; find each turn and the text in it; tell if history is rewritten.

    The template is a black box. Successive prefixes of the conversation are rendered,
    and what a prefix adds to the one before is its last turn. Two renderings that
    differ in one character of the last text show where that text begins and how
    much follows it. A template that changes earlier output when a turn arrives has
    no fixed places; then the list is empty and the flag true. Time grows with the
    square of the number of turns.
    """
    shown, places = template([]), []
    for n, turn in enumerate(turns, 1):
        before, shown = shown, template(turns[:n])
        if not shown.startswith(before):
            return template(turns), [], True
        probes = [template([*turns[:n - 1], Turn(turn.role, letter)]) for letter in "AB"]
        start = len(os.path.commonprefix(probes))
        places.append(Place(len(before), len(shown), start, len(shown) - (len(probes[0]) - start - 1)))
    return shown, places, False


def format_conversations(conversations: DataFrame, template: Template = inst_template,
                         trained_role: str = "assistant", id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: formatted text, places of the turns, and the loss mask.

    Expects columns turn, role and text. Turns are ordered by number, then role and
    text; a missing number comes last. Null roles and texts are empty, repeated rows are
    repeated turns, other columns are ignored. `turns` holds role, start, end,
    text_start and text_end in code points; `loss` the places of the texts of
    `trained_role`. Both are empty if the template rewrites history.
    """
    turns = conversations.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("last"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("said"))

    def render(batches):
        for batch in batches:
            rows = []
            for key, said in zip(batch["id"], batch["said"]):
                said = [Turn(t["role"], t["text"]) for t in said]
                text, places, rewritten = locate(template, said)
                found = [{"role": t.role, **p._asdict()} for t, p in zip(said, places)]
                loss = [{"start": p.text_start, "end": p.text_end}
                        for t, p in zip(said, places) if t.role == trained_role]
                rows.append((key, text, found, loss, rewritten))
            yield pd.DataFrame(rows, columns=["id", "formatted", "turns", "loss", "rewritten"])

    key_type = turns.schema["id"].dataType.simpleString()
    return turns.mapInPandas(render, (
        f"id {key_type}, formatted string, turns array<struct<role:string,start:long,end:long,"
        "text_start:long,text_end:long>>, loss array<struct<start:long,end:long>>, rewritten boolean"
    )).withColumnRenamed("id", id_col)


_INST_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*)</s>", re.DOTALL)


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of what `inst_template` wrote, recovered from the formatted text and its places.

    turns_sha256 covers role, newline, text, newline for each turn; loss_sha256 the
    texts under the loss mask.
    """
    def digest(batches):
        for batch in batches:
            rows = []
            for key, text, turns, loss in zip(batch["id"], batch["formatted"], batch["turns"],
                                              batch["loss"]):
                said = [_INST_TURN.fullmatch(text[t["start"]:t["end"]]).groups() for t in turns]
                whole = "".join(f"{unescape(role)}\n{unescape(words)}\n" for role, words in said)
                masked = "".join(unescape(text[x["start"]:x["end"]]) for x in loss)
                rows.append((key, len(said), hashlib.sha256(whole.encode()).hexdigest(), len(masked),
                             hashlib.sha256(masked.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["id", "n_turns", "turns_sha256", "loss_chars",
                                              "loss_sha256", "formatted_chars"])

    key_type = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(F.col(id_col).alias("id"), "formatted", "turns", "loss").mapInPandas(
        digest, f"id {key_type}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_col)
