"""Column -> Column functions: message codecs and title text normalization."""

from postflow.functions.codec import encode_json, parse_post, payload_bytes, to_bytes, to_text, utc_day

__all__ = [
    "encode_json",
    "parse_post",
    "payload_bytes",
    "to_bytes",
    "to_text",
    "utc_day",
]
