"""Scalar column expressions: text decoding, word splitting, traces, codecs."""

from textflow.functions.codec import bytes_to_long, long_to_bytes
from textflow.functions.text import (
    PREFIX,
    decode_text,
    encode_text,
    fail_on_null,
    is_utf8,
    lower_text,
    lowercase_words,
    prefix_value,
    update_trace_line,
    word_trace_line,
    words,
)

__all__ = [
    "PREFIX",
    "bytes_to_long",
    "decode_text",
    "encode_text",
    "fail_on_null",
    "is_utf8",
    "long_to_bytes",
    "lower_text",
    "lowercase_words",
    "prefix_value",
    "update_trace_line",
    "word_trace_line",
    "words",
]
