"""Text expressions: paragraph splitting, chunking, hashing and error summaries.

All of them are native Spark expressions (no Python), so they run inside the
scan's generated code and scale with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from chunkwise.config import ERROR_MAX_CHARS

# Characters U+0000 to U+0020: what the chunker strips from both ends of a text,
# a paragraph and a piece (a no-break space and other Unicode spaces are kept).
STRIP_CHARS = "".join(chr(c) for c in range(0x21))

# A paragraph break: LF, then any run of space, tab, LF, VT, FF or CR, then LF.
PARAGRAPH_BREAK = "\n[ \t\n\u000b\f\r]*\n"


def strip_controls(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def paragraphs(text: Column) -> Column:
    """array<string> of the trimmed, non-empty paragraphs of `text` (NULL for NULL)."""
    normalized = strip_controls(F.replace(text, F.lit("\r\n"), F.lit("\n")))
    parts = F.transform(F.split(normalized, PARAGRAPH_BREAK, -1), strip_controls)
    return F.filter(parts, lambda p: F.length(p) > 0)


def chunks(text: Column, limit: int) -> Column:
    """array<string> of the chunks of `text` at `limit` code points.

    Each paragraph is cut every `limit` code points from its start, with no
    overlap and no word boundaries, and each piece is trimmed; a piece that is
    all blank stays as ``""`` so chunk numbers stay stable.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    piece = f"(?s).{{1,{int(limit)}}}"
    cut = F.transform(paragraphs(text),
                      lambda p: F.transform(F.regexp_extract_all(p, F.lit(piece), 0),
                                            strip_controls))
    return F.flatten(cut)


def is_blank(text: Column) -> Column:
    """True when `text` is empty or made only of characters U+0000..U+0020."""
    return F.length(strip_controls(text)) == 0


def content_hash(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the raw text (NULL for NULL)."""
    return F.sha2(text, 256)


def summarize_causes(causes: Column, max_chars: int = ERROR_MAX_CHARS) -> Column:
    """One short message for an exception chain (outermost cause first).

    The deepest cause's message when it has a non-blank character, else the
    simple class name of its type; cut to `max_chars` code points. NULL for an
    empty chain.
    """
    root = F.element_at(causes, -1)
    message = root.getField("message")
    simple_type = F.regexp_extract(root.getField("type"), r"([^.]*)$", 1)
    has_text = message.isNotNull() & F.regexp_like(message, F.lit(r"\S"))
    chosen = F.when(has_text, message).otherwise(simple_type)
    return F.when(F.size(causes) > 0, F.substring(chosen, 1, max_chars))
