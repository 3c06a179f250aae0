"""Dense row numbering in a global order, without a single-task window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(
    df: DataFrame,
    order: list[Column],
    name: str,
    blocks: list[Column],
    block_order: list[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole frame.

    ``blocks`` are expressions that coarsen the leading sort keys (for
    example the file and ``line_no div 2^20``), so that sorting by the blocks
    and then by ``order`` is the same as sorting by ``order``.  Each block is
    numbered by a window of its own (bounded work per task, spread by the
    block keys), and a small table with one row per block gives every block
    the number of rows before it.  ``block_order`` names the direction of
    each block key ("asc" or "desc", default "asc").

    Unlike ``row_number()`` over an unpartitioned window, no task ever holds
    more than one block; unlike numbering by partition ids, the result does
    not depend on how Spark partitions or coalesces the data.
    """
    keys = [f"_blk{i}" for i in range(len(blocks))]
    directions = block_order or ["asc"] * len(blocks)
    keyed = df.select("*", *[b.alias(k) for b, k in zip(blocks, keys)])
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = [
        (F.col(k).desc_nulls_last() if d == "desc" else F.col(k).asc_nulls_first()) for k, d in zip(keys, directions)
    ]
    before = Window.orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"{k}_o") for k in keys],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    same_block = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_o")) for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order)
    return (
        keyed.join(offsets, same_block)
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset", *keys, *[f"{k}_o" for k in keys])
    )
