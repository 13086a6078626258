"""Web archives (WARC) of Zstandard records with a dictionary of their own."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.common import utf8

DICTIONARY_FRAME = 0x184D2A5D  # a skippable frame, which the archive begins with
# An empty skippable frame. Spark's text writer puts it after each record; readers skip it.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_READ = "page_id {kind}, payload_bytes long, payload_digest string, record_type string, refers_to {kind}"


def mark_repeats(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Columns page_id, url, payload, digest (SHA-1) and refers_to.

    Of pages with equal payloads of at least `min_bytes` bytes the one with the largest
    id is stored whole and refers to nothing; the others refer to it. A page without an
    id is stored whole unless another page has its payload. A null html is an empty
    payload.
    """
    pages = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    repeated = (pages.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
                .select("digest", "kept"))
    return pages.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z",
                   sample_bytes: int = 4 << 20, dictionary_bytes: int = 64 << 10) -> None:
    """Write the rows of `mark_repeats` as one archive per partition below `path`.

    Each archive begins with a dictionary made from its own first records (at most
    `sample_bytes` of them); every record is a frame of its own, so one can be read
    without those before it. Spark's writer moves the bytes, which works on any
    file system it knows and replaces the files of lost tasks.
    """
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in _records(batch, date))
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= sample_bytes:
                break
        if not sample:
            return
        dictionary = _dictionary(sample, dictionary_bytes)
        raw = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        yield _frames([struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw])
        frames, size = [], 0
        for source in (sample, records):
            for record in source:
                frames.append(compressor.compress(record))
                size += len(frames[-1])
                if size > 4 << 20:
                    yield _frames(frames)
                    frames, size = [], 0
        if frames:
            yield _frames(frames)

    (pages.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).text(path))


def _frames(frames: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(frames, pa.binary())], names=["frame"])


def _dictionary(sample: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the sample's own first bytes if it is too small to train on."""
    heads = [record[:16 << 10] for record in sample]
    try:
        return zstandard.train_dictionary(size, heads)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(heads)[:size],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _record_id(page_id) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _records(batch: pa.RecordBatch, date: str) -> Iterator[bytes]:
    for row in batch.to_pylist():
        digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
        block = http if row["refers_to"] is not None else http + row["payload"]
        url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"] or "about:blank")
        head = ["WARC/1.1", f"WARC-Type: {'revisit' if row['refers_to'] is not None else 'response'}",
                f"WARC-Record-ID: {_record_id(row['page_id'])}", f"WARC-Date: {date}",
                f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
        if row["refers_to"] is not None:
            head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: {_record_id(row['refers_to'])}"]
        head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
        yield "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("an archive begins with its dictionary")
    dictionary = zstandard.ZstdCompressionDict(content[8:8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        content, read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record ends with two empty lines")
        yield headers, block


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per record: page, full payload's size and digest, type, and what it revisits.

    The digest of a stored payload is computed anew; a record whose payload doesn't fit
    its digest fails the job.
    """
    def page(record_id: str | None):
        value = record_id and record_id.removeprefix("<urn:page:").removesuffix(">")
        return None if value in (None, "none") else int(value)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_archive(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and digest != _sha1(payload):
                        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                    rows.append({
                        "page_id": page(headers["WARC-Record-ID"]),
                        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        "payload_digest": digest, "record_type": headers["WARC-Type"],
                        "refers_to": page(headers.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64())]))

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInArrow(parse, _READ.format(kind=id_type))


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
