"""Log quality checks: double-logged lines and lines written late in their file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import strip_cr


def repeated_adjacent_lines(lines: DataFrame, value: str = "value", block_lines: int = 1 << 20) -> DataFrame:
    """Lines whose non-empty text equals exactly the line just before them in the same file.

    Lines are compared with their predecessor by a window inside blocks of
    ``block_lines`` line numbers per file (one shuffle of the log, bounded
    work per task however large a file is).  The first line of a block is
    compared with the last line of the block before by a join of those
    boundary rows only, one pair per block.
    """
    text = strip_cr(value)
    keyed = lines.select(
        "file_path",
        "line_no",
        text.alias("value"),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long").alias("_blk"),
    )
    in_block = Window.partitionBy("file_path", "_blk").orderBy("line_no")
    paired = keyed.select(
        "*",
        F.lag("line_no").over(in_block).alias("_prev_no"),
        F.lag("value").over(in_block).alias("_prev_value"),
        F.lead("line_no").over(in_block).alias("_next_no"),
    )
    within = paired.where(
        (F.col("_prev_no") == F.col("line_no") - 1) & (F.col("_prev_value") == F.col("value")) & (F.col("value") != "")
    )
    firsts = paired.where(F.col("_prev_no").isNull() & (F.col("value") != ""))
    lasts = paired.where(F.col("_next_no").isNull()).select(
        "file_path", (F.col("line_no") + 1).alias("line_no"), "value"
    )
    across = firsts.join(lasts, ["file_path", "line_no", "value"], "left_semi")
    return within.unionByName(across).select("file_path", "line_no", "value")


def prior_max_in_file(events: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Add ``prior_max``: the largest ``ts`` among earlier lines (smaller ``line_no``) of the file.

    A segmented prefix maximum: lines are cut into blocks of ``block_lines``
    line numbers; each block's maximum is combined over the earlier blocks of
    the file (a table of one row per block), and a window inside each block
    adds the lines before it.  Every task handles at most one block, however
    large a file is.
    """
    blocked = events.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_lines)).cast("long"))
    per_block = blocked.groupBy("file_path", "_blk").agg(F.max("ts").alias("_blk_max"))
    earlier_blocks = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("file_path", "_blk", F.max("_blk_max").over(earlier_blocks).alias("_before"))
    earlier_lines = Window.partitionBy("file_path", "_blk").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    inside = blocked.withColumn("_inside", F.max("ts").over(earlier_lines))
    return (
        inside.join(before, ["file_path", "_blk"])
        .withColumn("prior_max", F.greatest("_inside", "_before"))
        .drop("_blk", "_inside", "_before")
    )
