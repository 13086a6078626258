"""Groups of tokens of two tokenizers against a plain version, whole and in fragments."""

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from chunkwise.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts: tokens of several bytes, spaces of all kinds, names of special tokens, no spaces at all.
TEXTS = [None, "", " ", "a", "It's  a test.\n\n  Next  line\t end ", "naïve café 中文字符 🎉🎉 done", "<|endoftext|> <s> </s>",
         "▁ is a sign", " starts with a space", "  ", "a ", "a  ", "a \n b\n\n c  d", "а б в, г", "　 x", "a\x1c b", "　wide space", "x" * 300, "中文" * 150, "It's  a test.\n\n  Next  line\t end "]


def expected():
    """Ids, groups and links of every text, from the tokenizers' own output."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else \
            second.id_to_piece(i).replace("▁", " ").encode()

    for text in TEXTS:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(byte_of[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
            yield [], [], []
            continue
        ends = [list(itertools.accumulate(map(len, s))) for s in spelled]
        groups, links, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append((a[at[0]:to[0]], b[at[1]:to[1]]))
            at = to
        for i, j in itertools.product(range(len(a)), range(len(b))):
            if max(ends[0][i] - len(spelled[0][i]), ends[1][j] - len(spelled[1][j])) < min(ends[0][i], ends[1][j]):
                links.append((a[i], b[j]))
        yield groups, links, a


@pytest.mark.parametrize("range_bytes", [7, 40, 1 << 16])
def test_alignment_equals_a_plain_version(spark, range_bytes):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("a_ids", F.lit("own"))
    aligned = alignment.stored(alignment.align(docs, *FILES, range_bytes=range_bytes), "aligned")
    widths = alignment.load_pair(*FILES).widths
    found = {r.id: r for r in alignment.describe(aligned, widths, pairs_at_once=60).collect()}
    wanted = list(expected())
    counts = Counter(link for _, links, _ in wanted for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(TEXTS)
    for i, (groups, links, a) in enumerate(wanted):
        joined = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert tuple(found[i])[1:] == (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(joined.encode()).hexdigest() if groups else ""), TEXTS[i]


def test_fragments_join_in_any_order():
    pair, rng = alignment.load_pair(*FILES), random.Random(3)
    valid, lists = pair.align(["Fragments of naïve text join,  whatever is joined first.".encode()])
    a, b = (lists[name].flatten().to_numpy() for name in ("a_ids", "b_ids"))
    ends = [width[ids].cumsum() for width, ids in zip(pair.widths, (a, b))]
    whole = alignment.Fragment.of(a, b, *ends, bool(valid[0]))
    for _ in range(30):
        borders = sorted({0, int(ends[0][-1]), *(rng.randrange(int(ends[0][-1])) for _ in range(5))})
        parts = []
        for low, high in itertools.pairwise(borders):
            own = [(e > low) & (e <= high) for e in ends]
            parts.append(alignment.Fragment.of(a[own[0]], b[own[1]], ends[0][own[0]], ends[1][own[1]]))
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [parts[i].join(parts[i + 1])]
        for name in alignment.LISTS:
            assert getattr(parts[0], name).tolist() == getattr(whole, name).tolist()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(docs, *FILES)
    assert alignment.describe(aligned, alignment.load_pair(*FILES).widths).count() == 0
