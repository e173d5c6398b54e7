"""Fixed-width integer codecs for count records.

A count travels as 8 bytes, big-endian two's complement. ``CAST(bigint AS
BINARY)`` is rejected under ANSI mode, so the encoding goes through hex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_BYTES = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_bytes(c: Column | str) -> Column:
    """A BIGINT as 8 big-endian bytes, e.g. 256 gives 00 00 00 00 00 00 01 00."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 2 * LONG_BYTES, "0"))


def bytes_to_long(c: Column | str) -> Column:
    """8 bytes read as a big-endian signed BIGINT; null for any other length."""
    b = _col(c)
    return F.when(
        F.octet_length(b) == LONG_BYTES,
        F.conv(F.hex(b), 16, -10).cast("long"),
    )
