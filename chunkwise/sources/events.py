"""The ingest topic: encode accepted submissions as keyed JSON events and decode them.

An event is ``key = document id`` and a JSON ``value`` with ``documentId``,
``content``, ``contentHash`` and ``requestedAt``. Decoding runs natively on
Spark's variant type, so type checks (a string, not a number) and corrupt
values are handled without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chunkwise.functions.text import content_hash

_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                r"(Z|[+-][0-9]{2}:[0-9]{2})$")
_EPOCH_SECONDS = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"


_LAST_SECOND = 253402300799  # of the year 9999


def iso_instant(time: Column) -> Column:
    """ISO-8601 UTC with microseconds, whatever the session's time zone."""
    micros = F.unix_micros(time)
    of_day = F.pmod(micros, F.lit(86_400_000_000))
    part = lambda size, count, width: F.lpad(
        F.pmod(F.floor(of_day / size), F.lit(count)).cast("string"), width, "0")
    days = F.floor((micros - of_day) / 86_400_000_000).cast("int")
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"), part(3_600_000_000, 24, 2),
                    F.lit(":"), part(60_000_000, 60, 2), F.lit(":"), part(1_000_000, 60, 2),
                    F.lit("."), part(1, 1_000_000, 6), F.lit("Z"))


def encode_events(submissions: DataFrame) -> DataFrame:
    """``seq, key, value`` for each submission with id and text, in their given order."""
    accepted = submissions.filter(F.col("id").isNotNull() & F.col("text").isNotNull())
    value = F.to_json(F.struct(
        F.col("id").alias("documentId"),
        F.col("text").alias("content"),
        content_hash(F.col("text")).alias("contentHash"),
        iso_instant(F.col("received_at")).alias("requestedAt")))
    return accepted.select("seq", F.col("id").alias("key"), value.alias("value"))


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "string")


def _is_string(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant")) == F.lit("STRING")


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant (``Z`` or numeric offset) or decimal epoch seconds, to microseconds.

    An instant needs its date, time and offset, and a year up to 9999. Digits below the microsecond are dropped; anything else gives NULL.
    """
    seconds = F.when(text.rlike(_EPOCH_SECONDS), F.trim(text).try_cast("decimal(38,9)"))
    seconds = F.when(F.abs(seconds) <= _LAST_SECOND, seconds)
    micros = (seconds * F.lit(1000000)).cast("long")
    iso = F.when(text.rlike(_ISO_INSTANT),
                 F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1").try_cast("timestamp"))
    return F.when(seconds.isNotNull(), F.timestamp_micros(micros)).otherwise(iso)


def decode_value(value: Column) -> Column:
    """struct<doc_id, content, content_hash, requested_at, corrupt> for one JSON value.

    A value is corrupt unless it is a JSON object whose ``documentId`` and
    ``content`` are strings (JSON null counts as missing). Text after the object
    makes it corrupt: the parser stops at its end, so the value is also read inside
    an array and inside an object.
    """
    whole = (F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull())
    doc = F.try_parse_json(value)
    is_object = F.startswith(F.schema_of_variant(doc), F.lit("OBJECT"))
    valid = (doc.isNotNull() & whole & is_object & _is_string(doc, "documentId")
             & _is_string(doc, "content"))
    valid = F.coalesce(valid, F.lit(False))

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    return F.struct(
        keep(_field(doc, "documentId")).alias("doc_id"),
        keep(_field(doc, "content")).alias("content"),
        keep(F.when(_is_string(doc, "contentHash"), _field(doc, "contentHash"))).alias("content_hash"),
        keep(parse_instant(_field(doc, "requestedAt"))).alias("requested_at"),
        (~valid).alias("corrupt"))


def distinct_records(log: DataFrame) -> DataFrame:
    """The topic with each delivered record once (a redelivery repeats the whole row)."""
    return log.dropDuplicates(["partition", "offset"])


def decode_events(log: DataFrame) -> DataFrame:
    """One row per record: ``offset, key, doc_id, content, content_hash, requested_at, corrupt``."""
    decoded = distinct_records(log).select("offset", "key", "value",
                                           decode_value(F.col("value")).alias("_e"))
    return decoded.select("offset", "key", "value", "_e.*")


def valid_events(log: DataFrame) -> DataFrame:
    """Decoded records that name a document and carry content."""
    return decode_events(log).filter(~F.col("corrupt"))


def named_documents(log: DataFrame) -> DataFrame:
    """`id` of the document of every valid record; a redelivered record comes again.

    Reads no more than that, so jobs that only need to know the documents shuffle no texts.
    """
    return (log.select(decode_value(F.col("value")).alias("event")).filter(~F.col("event.corrupt"))
            .select(F.col("event.doc_id").alias("id")))
