"""Column expressions for text records.

Every function here takes and returns a ``Column`` built from Spark's own
expressions, so it runs inside whole-stage code generation and works the same
on batch and streaming DataFrames.

The word rule is the one of ``String.split("\\W+")`` on the JVM: words are the
maximal runs of ASCII letters, digits and ``_``; trailing empty strings are
dropped; a text that starts with a separator and still holds a word gets one
leading empty word; the empty text is one empty word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text the prefix job puts before every value.
PREFIX = "Transformed in Kafka Streams: "

# Java's ``\w`` without UNICODE_CHARACTER_CLASS: ASCII letters, digits and '_'.
WORD_PATTERN = r"\w+"
# A text that starts with a separator and still holds a word character.
LEADING_SEPARATOR = r"^\W+\w"

# Letters whose lower case in the JVM depends on the default locale (the
# Turkish, Azeri and Lithuanian rules of Unicode's SpecialCasing), and their
# lower case under the default rules. U+0130 lowers to two characters.
LOCALE_FREE_LOWER_CASE = [
    ("I", "i"),
    ("J", "j"),
    ("\u00cc", "\u00ec"),
    ("\u00cd", "\u00ed"),
    ("\u0128", "\u0129"),
    ("\u012e", "\u012f"),
    ("\u0130", "i\u0307"),
]

# Trace line formats: one per word entering the count, one per update leaving it.
WORD_TRACE_FORMAT = "Word: (%s, %s)"
UPDATE_TRACE_FORMAT = "Outgoing record (%s, %d)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: Column | str) -> Column:
    """Bytes to text as a UTF-8 string codec does.

    Each maximal ill-formed subsequence becomes one U+FFFD; valid text is kept
    exactly. Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null input."""
    return F.is_valid_utf8(_col(c).cast("string"))


def encode_text(c: Column | str) -> Column:
    """Text to its UTF-8 bytes; null stays null."""
    return _col(c).cast("binary")


def words(text: Column | str) -> Column:
    """The word list of a text, as ``array<string>`` (null for a null text).

    Only one branch of the CASE runs, so the text is scanned by the word
    pattern once, plus an anchored check of its start.
    """
    t = _col(text)
    found = F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0)
    leading_empty = (t == F.lit("")) | t.rlike(LEADING_SEPARATOR)
    return F.when(leading_empty, F.concat(F.array(F.lit("")), found)).otherwise(found)


def lower_text(text: Column | str) -> Column:
    """Lower-case with Unicode default rules and no locale.

    The Kelvin sign U+212A becomes ``k`` and joins a word; U+0130 becomes
    ``i`` plus U+0307, which separates. Spark lowers pure-ASCII text without
    regard to locale, but other text with the JVM's default locale, so in
    such text the few letters a Turkish, Azeri or Lithuanian locale would
    lower differently are mapped first; the result is then the same on every
    machine.
    """
    t = _col(text)
    # Byte-level replacements: cheaper than a per-character translation.
    mapped = t
    for upper, lower in LOCALE_FREE_LOWER_CASE:
        mapped = F.replace(mapped, F.lit(upper), F.lit(lower))
    ascii_only = F.octet_length(t) == F.length(t)
    return F.when(ascii_only, F.lower(t)).otherwise(F.lower(mapped))


def lowercase_words(text: Column | str) -> Column:
    """Lower-case first, then split: the order matters for U+212A."""
    return words(lower_text(text))


def prefix_value(text: Column | str, prefix: str = PREFIX) -> Column:
    """The prefix job's value: a null text is rendered as ``null``."""
    return F.concat(F.lit(prefix), F.coalesce(_col(text), F.lit("null")))


def word_trace_line(key: Column | str, word: Column | str) -> Column:
    """``Word: (KEY, WORD)``; a null key prints as ``null``."""
    return F.format_string(
        WORD_TRACE_FORMAT, F.coalesce(_col(key), F.lit("null")), _col(word)
    )


def update_trace_line(word: Column | str, count: Column | str) -> Column:
    """``Outgoing record (WORD, TOTAL)`` with the total in plain decimal."""
    return F.format_string(UPDATE_TRACE_FORMAT, _col(word), _col(count))


def fail_on_null(value: Column | str, message: str) -> Column:
    """Passes the value through, or stops the job when it is null."""
    v = _col(value)
    return F.when(v.isNull(), F.raise_error(F.lit(message))).otherwise(v)
