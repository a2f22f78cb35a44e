"""Prefix computations over an ordered key without a single-task global window.

Rows are cut into blocks of consecutive key values.  Each block is summarised, the (small)
block table gets its running aggregate on one task, and every row then combines the prefix
of the blocks before it with a window inside its own block, which runs in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.runtime import checkpoint

MAX_BLOCKS = 1 << 20
MIN_BLOCK_WIDTH = 1 << 10


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` is a unique integer key.  Null when no earlier row has a value.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return df.withColumn(out_col, F.lit(None).cast(df.schema[value_col].dataType))
    width = max(MIN_BLOCK_WIDTH, math.ceil((hi - lo + 1) / MAX_BLOCKS))
    blocked = df.withColumn("_blk", F.call_function("div", F.col(order_col) - F.lit(lo), F.lit(width)))
    block_max = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    # The block table has at most MAX_BLOCKS rows: a running max on one task, then broadcast.
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_blk", F.max("_bmax").over(earlier_blocks).alias("_prefix"))
    earlier_in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(F.broadcast(prefix), "_blk")
        .withColumn(out_col, F.greatest(F.col("_prefix"), F.max(value_col).over(earlier_in_block)))
        .drop("_blk", "_prefix")
    )


def number_by(df: DataFrame, order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``: each row's place, from 1, in ``order``, which must leave no ties.

    Rows are sorted into ranges and written once; each range is then numbered on its own and
    starts after the sizes of the ranges before it, one row per task of the write.
    """
    ranges = checkpoint(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(offsets), "_range").withColumn(out_col, place).drop("_range", "_offset")
