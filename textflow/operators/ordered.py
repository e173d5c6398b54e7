"""Order-dependent operators that stay balanced under skew.

A window over ``PARTITION BY topic, partition ORDER BY offset`` puts a whole
topic partition into one task, and one partition (or one hot word) may hold a
third of all rows. These helpers cut the order into blocks of ``block``
consecutive offsets: the per-row work runs in a window per block, and only one
row per block (its total, its maximum or its last row) goes through a second,
much smaller window per group. The results equal those of the plain window.

``order`` must be a non-negative BIGINT, unique within a group, and the
group columns must not be null (topic, partition and offset of a record, or a
word, never are); stating it once keeps both uses of the input identical, so
its upstream shuffle runs once. Block totals and maxima come from a hash
aggregation with a partial step; a block's last row comes from the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: bounds the rows one window partition can hold.
DEFAULT_BLOCK = 1 << 18

BLOCK = "_block"


def block_of(order: str, block: int) -> Column:
    """The block of a row: ``order div block`` (orders are non-negative)."""
    return F.expr(f"`{order}` div {int(block)}")


def _non_null_keys(d: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Stated once before the plan branches, so that both branches of the
    # self-join stay identical and share one shuffle.
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return d.where(cond)


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    cols: Sequence[str],
    *,
    block: int = DEFAULT_BLOCK,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + c`` for ``order`` and each of ``cols``: the values of the
    row just before in ``order`` within ``by`` (null for the first row)."""
    by = list(by)
    carried = [order, *[c for c in cols if c != order]]
    d = _non_null_keys(df.withColumn(BLOCK, block_of(order, block)), [*by, BLOCK])
    w_in = Window.partitionBy(*by, BLOCK).orderBy(order)
    d = d.withColumns({f"_in_{c}": F.lag(c).over(w_in) for c in carried})
    d = d.withColumn("_next", F.lead(order).over(w_in))
    # The last row of each block (no next row in it), read from the same
    # shuffled and sorted blocks, then the last row of the block before.
    last = d.where(F.col("_next").isNull()).select(
        *by, BLOCK, F.struct(*carried).alias("_last")
    )
    w_blk = Window.partitionBy(*by).orderBy(BLOCK)
    last = last.select(*by, BLOCK, F.lag("_last").over(w_blk).alias("_prev_last"))
    out = d.join(last, [*by, BLOCK], "left")
    first_in_block = F.col(f"_in_{order}").isNull()
    out = out.withColumns(
        {
            f"{prefix}{c}": F.when(first_in_block, F.col("_prev_last")[c]).otherwise(
                F.col(f"_in_{c}")
            )
            for c in carried
        }
    )
    return out.drop(BLOCK, "_next", "_prev_last", *[f"_in_{c}" for c in carried])


def with_running_max_before(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    out_col: str,
    *,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value`` among rows strictly before in
    ``order`` within ``by`` (null for the first row)."""
    by = list(by)
    keys = [*by, BLOCK]
    d = _non_null_keys(df.withColumn(BLOCK, block_of(order, block)), keys)
    # Block maxima by a hash aggregation with a partial step (one small row
    # per block), then the maximum of the earlier blocks of each group.
    blocks = d.groupBy(*keys).agg(F.max(value).alias("_block_max"))
    w_blk = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(*keys, F.max("_block_max").over(w_blk).alias("_before"))
    w_in = (
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_in_max", F.max(value).over(w_in))
    out = d.join(blocks, keys, "left")
    out = out.withColumn(out_col, F.greatest("_in_max", "_before"))
    return out.drop(BLOCK, "_in_max", "_before")


def _deal(df: DataFrame, major: Sequence[str]) -> DataFrame:
    # Blocks move whole and so fill partitions unevenly. With more partitions than
    # in other shuffles, the fullest one still holds no more rows than theirs.
    n = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *major, BLOCK)


def deal_blocks(
    df: DataFrame, major: Sequence[str], order: str, *, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Puts each block of ``order`` within ``major`` into one task, and adds the
    ``BLOCK`` column.

    Done before rows are split into many, it moves the whole rows and not their
    parts: ``with_running_count`` over the parts then leaves them where they are.
    """
    return _deal(df.withColumn(BLOCK, block_of(order, block)), major)


def with_running_count(
    df: DataFrame,
    by: Sequence[str],
    major: Sequence[str],
    order: str,
    minor: Sequence[str],
    out_col: str,
    *,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``out_col``: the number of rows of the same ``by`` group at or
    before this one, in the order (``major``, ``order``, ``minor``).

    ``major`` columns (such as the topic partition) and blocks of ``order``
    form the blocks; a hot group is spread over all its blocks. Rows that
    ``deal_blocks`` has dealt keep their blocks, with the same ``major``.
    """
    by, major, minor = list(by), list(major), list(minor)
    keys = [*by, *major, BLOCK]
    dealt = BLOCK in df.columns
    d = _non_null_keys(df if dealt else df.withColumn(BLOCK, block_of(order, block)), keys)
    # Block sizes by a count with a partial step (one small row per block),
    # then the rows of the earlier blocks of each group. Counting ``order`` keeps
    # it in both uses of the input, which so share the shuffle of dealt rows.
    sizes = d.groupBy(*keys).agg(F.count(order).alias("_added"))
    w_blk = Window.partitionBy(*by).orderBy(*major, BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = sizes.select(*keys, F.sum("_added").over(w_blk).alias("_added")).where("_added > 0")
    if dealt:
        earlier = _deal(earlier, major)
    # The earlier blocks' rows enter their block as one row with a null order,
    # which sorts first, so that one running sum adds up both.
    both = d.withColumn("_added", F.lit(1).cast("long")).unionByName(earlier, allowMissingColumns=True)
    w_in = Window.partitionBy(*keys).orderBy(order, *minor).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = both.withColumn(out_col, F.sum("_added").over(w_in)).where(F.col(order).isNotNull())
    return out.drop(BLOCK, "_added")
