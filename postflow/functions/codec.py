"""Codecs between post rows and topic message bytes.

All of them are Spark built-ins, so they stay inside whole-stage code generation
and run the same on a stream and on a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.schemas import POST


# Multi-byte UTF-8 sequences by length, as patterns over characters that stand for one byte each.
_TAIL = "[\\x80-\\xBF]"
_TWO = f"[\\xC2-\\xDF]{_TAIL}"
_THREE = (
    f"\\xE0[\\xA0-\\xBF]{_TAIL}|[\\xE1-\\xEC\\xEE\\xEF]{_TAIL}{_TAIL}|\\xED[\\x80-\\x9F]{_TAIL}"
)
_FOUR = (
    f"\\xF0[\\x90-\\xBF]{_TAIL}{_TAIL}|[\\xF1-\\xF3]{_TAIL}{_TAIL}{_TAIL}|\\xF4[\\x80-\\x8F]{_TAIL}{_TAIL}"
)
# A first byte that starts no sequence, or a later byte that none of the three before it leads to.
_STRAY_BYTE = (
    f"(?!{_TWO}|{_THREE}|{_FOUR})[\\xC0-\\xFF]"
    f"|(?<!(?={_TWO}|{_THREE}|{_FOUR})[\\xC2-\\xF4])"
    f"(?<!(?={_THREE}|{_FOUR})[\\xE0-\\xF4]{_TAIL})"
    f"(?<!(?={_FOUR})[\\xF0-\\xF4]{_TAIL}{_TAIL}){_TAIL}"
)
_REPLACEMENT_BYTES = "\u00ef\u00bf\u00bd"  # U+FFFD in UTF-8, one character for each byte


def to_text(value: Column | str) -> Column:
    """Message bytes to text; every byte outside a valid UTF-8 sequence becomes one U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    per_byte = F.decode(value.cast("binary"), "ISO-8859-1")
    mended = F.encode(F.regexp_replace(per_byte, _STRAY_BYTE, _REPLACEMENT_BYTES), "ISO-8859-1")
    return F.when(F.is_valid_utf8(text), text).otherwise(mended.cast("string"))


def to_bytes(text: Column | str) -> Column:
    """Text to UTF-8 message bytes."""
    return F.encode(F.col(text) if isinstance(text, str) else text, "UTF-8")


def encode_json(*columns: Column | str, pretty: bool = False) -> Column:
    """One JSON object per row with the given columns as keys, in that order.

    Nulls are written as JSON null rather than left out, so a reader always
    finds every key. `pretty` indents the object over several lines (the
    values read back the same either way).
    """
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(*columns), options)


def parse_post(text: Column | str, schema: T.StructType = POST) -> Column:
    """Permissive JSON parse of a message against a fixed schema.

    Unparseable text gives a null struct; a field of the wrong type is null on
    its own while the others are kept. Matching of keys is case-sensitive,
    single quotes are accepted and text after the first object is ignored.
    The last value of a repeated key counts, also where its type is wrong:
    number fields are first read as they stand and then taken if they are whole.
    """
    raw = T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.IntegerType() else f.dataType) for f in schema])

    def typed(post: Column) -> Column:
        fields = [
            F.when(F.schema_of_variant(post[f.name]) == "BIGINT", F.try_variant_get(post[f.name], "$", "int")).alias(f.name)
            if f.dataType == T.IntegerType()
            else post[f.name].alias(f.name)
            for f in schema
        ]
        return F.when(post.isNotNull(), F.struct(*fields))

    # One-element array: the text is parsed once, however many fields are taken from it.
    return F.transform(F.array(F.from_json(F.col(text) if isinstance(text, str) else text, raw)), typed)[0]


def payload_bytes(value: Column | str) -> Column:
    """Length of a binary payload in bytes (null for a null payload)."""
    return F.octet_length(F.col(value) if isinstance(value, str) else value)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
