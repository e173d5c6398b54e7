"""Producer retries: records equal to the one before them in their partition."""

from datetime import datetime

from textflow.operators.inspect import producer_retries
from textflow.schemas import ENVELOPE


def test_equal_neighbours_are_retries_and_shifted_nulls_are_not(spark):
    at = datetime(2024, 1, 1)
    contents = [
        (b"k", b"v"), (b"k", b"v"), (b"k", b"v"),  # a chain
        (None, b"k"), (b"k", None), (b"k", None),  # nulls do not enter a hash
        (b"k", b"v"),  # equal to an earlier record, but not to the last
    ]
    rows = [(k, v, "t", 0, 2 * i, at, 0) for i, (k, v) in enumerate(contents)]
    # Every record is delivered three times.
    found = producer_retries(spark.createDataFrame(rows * 3, ENVELOPE)).collect()
    assert sorted((r.offset, r.prev_offset) for r in found) == [(2, 0), (4, 2), (10, 8)]
