"""Jobs over a folder of corpus tables (`<root>/<table>.parquet`)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm import (alignment, chat, leaks, lines, neighbours, packing, quality, repeats, scoring,
                           secret_scan, simhash, warc, whitening)
from chunkwise.llm.common import stored
from chunkwise.session import run_folder
from chunkwise.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary (by default the byte-level one) in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack(packing.tokenised_pieces(table(spark, root, "documents"), tokenizer_file()))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, and whether it is good enough to train on."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    return quality.judge(docs, quality.labelled_rules(docs, labels)).select(
        "row.doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept")


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model learned from nine tenths of them."""
    share = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    return scoring.score_documents(table(spark, root, "documents"), share == 0)


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return digests of what the output holds."""
    return chat.read_back(chat.format_conversations(conversations))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    found = leaks.with_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def remove_similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return lines.remove_similar_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the pattern matches, all places."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s.kind == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    kept = repeats.remove_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read the archives back."""
    path = run_folder(spark, "archives")
    warc.write_archives(warc.mark_repeats(table(spark, root, "pages")), path)
    return warc.read_archives(spark, path)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary meet in every document."""
    files = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    aligned = stored(alignment.align(table(spark, root, "documents"), *files), "aligned", alignment.BATCH_ROWS)
    return alignment.describe(aligned, alignment.load_pair(*files).widths).withColumnRenamed("id", "doc_id")


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings of one label."""
    return neighbours.near_duplicates(table(spark, root, "embeddings"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first 8 principal components, with unit variance."""
    white = whitening.whiten(table(spark, root, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
